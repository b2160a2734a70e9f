"""Mart queries over the star schema: revenue, payments, claims and providers.

Money is summed as DECIMAL(18,2) with each value rounded to cents and
NULL counted as 0. Fact rows are aggregated before they meet a dimension,
and every dimension is first reduced to one row per key, so joins never
multiply fact rows; small dimensions are left to adaptive execution,
which broadcasts them once their measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions.exprs import claim_site_to_datasource, money, money_sum, ratio, source_key
from medledger.operators.quality import current_valid


def agreed(col: str) -> Column:
    """The value all rows of a group share (NULLs included), else NULL."""
    c = F.col(col)
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))


def one_per_key(dim: DataFrame, key: str, attrs: dict, alias: str = "_k") -> DataFrame:
    """Reduce a dimension to one row per non-NULL key; disagreeing attributes become NULL.

    ``attrs`` maps source column -> output name.
    """
    return (dim.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias))
            .agg(*[agreed(src).alias(out) for src, out in attrs.items()]))


def valid_claims(silver_claims: DataFrame) -> DataFrame:
    """Current, valid claims with the EMR datasource their site tag stands for."""
    return current_valid(silver_claims).withColumn(
        "emr_datasource", claim_site_to_datasource("datasource"))


def matches_fact(fact: DataFrame, tx: str, ds: str, key: Column | None = None) -> Column:
    """A claim side (columns ``tx``, ``ds``) matches a fact row when both parts are equal.

    The equality on the fact's own key (``<id>-<site>``) is the join key, so
    the fact keeps its partitioning by that key; the exact pair test is a
    further join condition, since different pairs can spell the same key.
    ``key`` is a column that holds the claim side's key already.
    """
    key = F.concat(F.col(tx), F.lit("-"), F.col(ds)) if key is None else key
    pair = F.coalesce((fact["src_transactionid"] == F.col(tx)) & (fact["datasource"] == F.col(ds)), F.lit(False))
    return (fact["transactionid_key"] == key) & pair


# --------------------------------------------------------------------------
# star join
# --------------------------------------------------------------------------


def star_join(fact: DataFrame, dims: dict) -> DataFrame:
    """Every fact row once, with its patient, provider, department, diagnosis and
    procedure attributes (personal identifiers left out)."""
    pat = one_per_key(dims["patients"], "patient_key", {
        "firstname": "patient_firstname", "lastname": "patient_lastname",
        "gender": "patient_gender", "dob": "patient_dob"}, "_pk")
    prov = one_per_key(dims["providers"], "providerid", {
        "firstname": "provider_firstname", "lastname": "provider_lastname", "npi": "provider_npi"}, "_vk")
    dept = one_per_key(dims["departments"], "dept_id", {"name": "department_name"}, "_dk")
    icd = one_per_key(dims["icd"], "icd_code", {"code_description": "icd_description"}, "_ik")
    cpt = one_per_key(dims["cpt"], "cpt_codes", {
        "procedure_code_descriptions": "cpt_description", "procedure_code_category": "cpt_category"}, "_ck")
    f = fact.select("transactionid_key", "datasource", "servicedate", "amount", "paidamount",
                    "fk_patientid", "fk_providerid", "fk_deptid", "icdcode", "procedurecode")
    out = (f.join(pat, f["fk_patientid"] == pat["_pk"], "left")
           .join(prov, F.col("fk_providerid") == prov["_vk"], "left")
           .join(dept, F.col("fk_deptid") == dept["_dk"], "left")
           .join(icd, F.col("icdcode") == icd["_ik"], "left")
           .join(cpt, F.col("procedurecode") == cpt["_ck"], "left"))
    return out.select(
        "transactionid_key", "datasource", "servicedate", "amount", "paidamount",
        "patient_firstname", "patient_lastname", "patient_gender", "patient_dob",
        "provider_firstname", "provider_lastname", "provider_npi", "department_name",
        "icd_description", "cpt_description", "cpt_category")


# --------------------------------------------------------------------------
# payments and claims
# --------------------------------------------------------------------------


def claims_per_transaction(claims: DataFrame) -> DataFrame:
    """Current valid claims summed per (transaction, EMR site): partial aggregation first."""
    c = valid_claims(claims).filter(F.col("emr_datasource").isNotNull())
    return c.groupBy(F.col("transactionid").alias("_tx"), F.col("emr_datasource").alias("_ds")).agg(*_claim_sums())


def _claim_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("claim_count"),
        money_sum("paidamount").alias("payor_paid"),
        F.sum(money("deductible") + money("coinsurance") + money("copay")).cast("decimal(18,2)")
        .alias("patient_paid"),
        F.min("claimdate").alias("claim_date"),
    ]


def payment_fact(fact: DataFrame, claims: DataFrame) -> DataFrame:
    """Each transaction's charge split into payor paid, patient paid and adjustment."""
    per_tx = claims_per_transaction(claims)
    return _payments(fact.join(per_tx, matches_fact(fact, "_tx", "_ds"), "left"))


def claims_by_fact_key(claims: DataFrame) -> DataFrame:
    """Current valid claims of known sites with ``fact_key``, the key of the fact row they belong to."""
    key = F.concat_ws("-", "transactionid", "emr_datasource")
    return valid_claims(claims).filter("transactionid IS NOT NULL AND emr_datasource IS NOT NULL").select(key.alias("fact_key"), "*")


def payment_fact_by_key(fact: DataFrame, claims: DataFrame) -> DataFrame:
    """:func:`payment_fact` with claims that carry their ``fact_key``.

    Where both tables are stored by these keys nothing is shuffled: claims are summed and joined in place.
    """
    c = claims.groupBy("fact_key", F.col("transactionid").alias("_tx"), F.col("emr_datasource").alias("_ds")).agg(*_claim_sums())
    return _payments(fact.join(c, matches_fact(fact, "_tx", "_ds", c["fact_key"]), "left"))


def _payments(j: DataFrame) -> DataFrame:
    charge = money("amount")
    return j.select(
        "transactionid_key", "datasource",
        charge.alias("charge_amount"),
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        "payor_paid", "patient_paid",
        (charge - F.col("payor_paid") - F.col("patient_paid")).cast("decimal(18,2)").alias("adjustment"),
        "claim_date",
    )


CLAIM_GROUP = ("datasource", "payorid", "claimstatus")


def claim_values() -> dict[str, Column]:
    """The amounts of a claim that payment totals add up."""
    return {"claimed": money("claimamount"), "paid": money("paidamount"), "patient_share": money("deductible") + money("coinsurance") + money("copay")}


def claim_payments(claims: DataFrame) -> DataFrame:
    """Per site, payor and status: counts, amounts, patient share and paid share."""
    sums = [F.sum(value).alias(name) for name, value in claim_values().items()]
    return with_paid_ratio(current_valid(claims).groupBy(*CLAIM_GROUP).agg(F.count(F.lit(1)).alias("claim_count"), *sums))


def with_paid_ratio(totals: DataFrame) -> DataFrame:
    """Claim totals as reported: amounts in cents, and the share of the claimed amount that was paid."""
    amounts = [F.col(name).cast("decimal(18,2)").alias(name) for name in claim_values()]
    return totals.select(*CLAIM_GROUP, "claim_count", *amounts).withColumn("paid_ratio", ratio("paid", "claimed"))


def payor_denial_rates(claims: DataFrame) -> DataFrame:
    """Per payor: claims, denied or rejected ones, and the denial share."""
    status = F.lower(F.trim(F.col("claimstatus")))
    c = current_valid(claims)
    out = c.groupBy("payorid").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(status.isin("denied", "rejected")).alias("denied_count"),
    )
    return out.withColumn("denial_rate", F.col("denied_count").cast("double") / F.col("claim_count"))


def claim_reconciliation(fact: DataFrame, claims: DataFrame) -> DataFrame:
    """Valid current claims with no fact transaction, or whose amount differs from it."""
    c = valid_claims(claims).filter(F.col("claimid_key").isNotNull()).select(
        "claimid_key", "transactionid", "datasource", "emr_datasource",
        F.col("claimamount").cast("decimal(18,2)").alias("claim_amount"))
    f = fact.select("transactionid_key", "src_transactionid", "datasource",
                    F.col("amount").cast("decimal(18,2)").alias("_amount"), F.lit(True).alias("_hit"))
    c = c.withColumnRenamed("datasource", "_claim_site")
    j = c.join(f, matches_fact(f, "transactionid", "emr_datasource"), "left") \
        .drop("src_transactionid", "datasource").withColumnRenamed("_claim_site", "datasource")
    differs = (F.col("claim_amount").isNull() | F.col("_amount").isNull()
               | (F.col("claim_amount") != F.col("_amount")))
    per_claim = j.groupBy("claimid_key", "transactionid", "datasource", "claim_amount").agg(
        F.count("_hit").alias("_matches"),
        F.count_if(F.col("_hit") & differs).alias("_differing"),
        F.min(F.when(F.col("_hit") & differs, F.col("_amount"))).alias("fact_amount"),
    )
    issue = F.when(F.col("_matches") == 0, F.lit("no_transaction")) \
             .when(F.col("_differing") > 0, F.lit("amount_mismatch"))
    return (per_claim.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("claimid_key", "transactionid", "datasource", "claim_amount",
                    F.when(F.col("_matches") > 0, F.col("fact_amount")).alias("fact_amount"), "issue"))


def unclaimed_transactions(fact: DataFrame, claims: DataFrame) -> DataFrame:
    """Fact transactions that no valid current claim covers."""
    c = valid_claims(claims).select(F.col("transactionid").alias("_tx"), F.col("emr_datasource").alias("_ds"))
    out = fact.join(c, matches_fact(fact, "_tx", "_ds"), "left_anti")
    return out.select("transactionid_key", "datasource", "servicedate", "amount", "claimid")


def claim_amount_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile claim amount per payor.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a payor holding a third of all claims costs no
    more memory than a small one. The rank error is at most n / accuracy.
    """
    c = current_valid(claims).filter(F.col("claimamount").isNotNull())
    q = F.percentile_approx("claimamount", [0.5, 0.9, 0.99], accuracy)
    out = c.groupBy("payorid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("payorid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# --------------------------------------------------------------------------
# revenue
# --------------------------------------------------------------------------


def patient_transactions(fact: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient: transactions, billed, paid, balance, first and last service date."""
    per = fact.groupBy("fk_patientid").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("billed"),
        money_sum("paidamount").alias("paid"),
        F.min("servicedate").alias("first_service_date"),
        F.max("servicedate").alias("last_service_date"),
    )
    names = one_per_key(patients, "patient_key", {"firstname": "firstname", "lastname": "lastname"}, "_pk")
    j = per.join(names, per["fk_patientid"] == names["_pk"], "left")
    return j.select("fk_patientid", "firstname", "lastname", "transaction_count", "billed", "paid",
                    (F.col("billed") - F.col("paid")).cast("decimal(18,2)").alias("balance"),
                    "first_service_date", "last_service_date")


def provider_performance(fact: DataFrame, providers: DataFrame, departments: DataFrame) -> DataFrame:
    """Per provider: transactions, distinct patients, billed, paid and paid share,
    with the provider's home department."""
    per = fact.groupBy("fk_providerid").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("fk_patientid").alias("distinct_patients"),
        money_sum("amount").alias("billed"),
        money_sum("paidamount").alias("paid"),
    )
    prov = one_per_key(providers, "providerid",
                       {"firstname": "firstname", "lastname": "lastname", "deptid": "_home"}, "_vk")
    dept = one_per_key(departments, "dept_id", {"name": "department_name"}, "_dk")
    j = (per.join(prov, per["fk_providerid"] == prov["_vk"], "left")
         .join(dept, F.col("_home") == dept["_dk"], "left"))
    return j.select("fk_providerid", "firstname", "lastname", "department_name", "transaction_count",
                    "distinct_patients", "billed", "paid", ratio("paid", "billed").alias("paid_ratio"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per site and service month: transactions, billed and paid."""
    return fact.groupBy("datasource", F.trunc("servicedate", "month").alias("service_month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("billed"),
        money_sum("paidamount").alias("paid"),
    )


def collection_curve(fact: DataFrame) -> DataFrame:
    """Per site and service month: what had been paid by each month after service, and its share of the billed amount.

    The fact is first summed per month of payment, so the running totals see one row for each of those.
    """
    months = 12 * (F.year("paiddate") - F.year("servicedate")) + F.month("paiddate") - F.month("servicedate")
    per_month = (fact.filter(F.col("servicedate").isNotNull())
                 .groupBy("datasource", F.trunc("servicedate", "month").alias("service_month"), months.alias("months_after"))
                 .agg(money_sum("amount").alias("_billed"), money_sum("paidamount").alias("paid")))
    served = Window.partitionBy("datasource", "service_month")
    billed = per_month.withColumn("billed", F.sum("_billed").over(served).cast("decimal(18,2)"))
    so_far = F.sum("paid").over(served.orderBy("months_after")).cast("decimal(18,2)")
    paid = billed.filter(F.col("months_after").isNotNull()).withColumn("cumulative_paid", so_far)
    return paid.select("datasource", "service_month", "months_after", "billed", "paid", "cumulative_paid",
                       ratio("cumulative_paid", "billed").alias("collected_share"))


def keys_found(fact: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Per site, the fact rows whose ``fk`` has a row in a dimension.

    Rows are counted per key before the join, so a key that many rows share is one row in it.
    """
    per_key = fact.groupBy("datasource", fk).agg(F.count(F.lit(1)).alias("_rows"))
    found = per_key.join(dim.select(F.col(key).alias("_key")), F.col(fk) == F.col("_key"), "left_semi")
    return found.groupBy("datasource").agg(F.sum("_rows").alias("found"))


def site_coverage(fact: DataFrame, patients: DataFrame, providers: DataFrame, departments: DataFrame) -> DataFrame:
    """Per site: fact rows, billed amount, and how many rows find their patient, provider and department."""
    out = fact.groupBy("datasource").agg(F.count(F.lit(1)).alias("transaction_count"), money_sum("amount").alias("billed"))
    for name, fk, dim, key in (("with_patient", "fk_patientid", patients, "patient_key"),
                               ("with_provider", "fk_providerid", providers, "providerid"),
                               ("with_department", "fk_deptid", departments, "dept_id")):
        found = keys_found(fact, fk, dim, key).select(F.col("datasource").alias("_site"), F.col("found").alias(name))
        out = out.join(found, F.col("datasource").eqNullSafe(F.col("_site")), "left").drop("_site").fillna(0, [name])
    return out


# --------------------------------------------------------------------------
# patients
# --------------------------------------------------------------------------


def patient_master_index(patients: DataFrame) -> DataFrame:
    """Each patient record with the key that all records of the same person share.

    Records are one person's if their social security numbers have the same nine digits and their
    birth dates are equal; a record that lacks either stands alone. The number itself is not given out.
    """
    digits = F.regexp_replace("ssn", "[^0-9]", "")
    records = patients.select("patient_key", "datasource", F.when(F.length(digits) == 9, digits).alias("_digits"), F.col("dob").alias("_dob"))
    persons = (records.filter(F.col("_digits").isNotNull() & F.col("_dob").isNotNull()).groupBy("_digits", "_dob")
               .agg(F.min("patient_key").alias("person_key"), F.count(F.lit(1)).alias("record_count"),
                    F.count_distinct("datasource").alias("site_count")))
    return records.join(persons, ["_digits", "_dob"], "left").select(
        "patient_key", F.coalesce("person_key", "patient_key").alias("person_key"),
        F.coalesce("record_count", F.lit(1)).cast("long").alias("record_count"),
        F.coalesce("site_count", F.lit(1)).cast("long").alias("site_count"))


def transactions_with_patient_version(transactions: DataFrame, patients: DataFrame) -> DataFrame:
    """Each current, valid transaction with its patient as on record when the transaction was loaded.

    Both arguments are silver histories. At most one version of a patient is in force at a time, so
    every transaction stays one row; without such a version the patient's columns are NULL.
    """
    facts = current_valid(transactions).select("transactionid_key", source_key("patientid").alias("fk_patientid"),
                                               F.col("audit_insertdate").alias("recorded_at"))
    known = patients.select("patient_key", "inserted_date", "modified_date", "is_current", "firstname", "lastname", "gender", "dob")
    in_force = (F.col("inserted_date") <= F.col("recorded_at")) & (F.col("is_current") | (F.col("modified_date") > F.col("recorded_at")))
    return facts.join(known, (F.col("fk_patientid") == F.col("patient_key")) & in_force, "left").select(
        "transactionid_key", "fk_patientid", "recorded_at", "firstname", "lastname", "gender", "dob",
        (~F.col("is_current")).alias("superseded"))


AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"))


def receivables_aging(fact: DataFrame, report_date: str = "2024-04-01") -> DataFrame:
    """Open balances by days since service, per site, as of ``report_date``."""
    outstanding = money("amount") - money("paidamount")
    age = F.datediff(F.lit(report_date).cast("date"), F.col("servicedate"))
    bucket = None
    for upper, label in AGING_BUCKETS:
        bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    bucket = F.when(F.col("servicedate").isNull(), F.lit(None).cast("string")).otherwise(
        bucket.otherwise(F.lit("121+")))
    open_rows = fact.select("datasource", bucket.alias("bucket"), outstanding.alias("outstanding")) \
                    .filter(F.col("outstanding") > 0)
    return open_rows.groupBy("datasource", "bucket").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.sum("outstanding").cast("decimal(18,2)").alias("outstanding"),
    )


def department_revenue(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: transactions, distinct patients, billed and paid."""
    per = fact.groupBy("fk_deptid").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("fk_patientid").alias("distinct_patients"),
        money_sum("amount").alias("billed"),
        money_sum("paidamount").alias("paid"),
    )
    dept = one_per_key(departments, "dept_id", {"name": "department_name"}, "_dk")
    j = per.join(dept, per["fk_deptid"] == dept["_dk"], "left")
    return j.select("fk_deptid", "department_name", "transaction_count", "distinct_patients", "billed", "paid")


def approx_distinct_patients(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per provider from a HyperLogLog++ sketch (relative std. error ``rsd``)."""
    return fact.groupBy("fk_providerid").agg(
        F.approx_count_distinct("fk_patientid", rsd).cast("double").alias("approx_patients"))


DENIED_STATUSES = ("denied", "rejected")
PAID_STATUSES = ("paid",)


def payor_first_pass_yield(silver_claims: DataFrame) -> DataFrame:
    """Per payor and claim month: claims whose current version is paid and that were
    never denied or rejected in any version, as a share of all current valid claims.

    Statuses are compared trimmed and case-folded. Each claim key is reduced
    to one row (its current valid version and an ever-denied flag) by a
    fixed-size aggregate, so a payor's claims never gather in one task.
    """
    status = F.lower(F.trim(F.col("claimstatus")))
    valid_now = F.col("is_current") & ~F.col("is_quarantined")
    per_claim = (silver_claims.filter(F.col("claimid_key").isNotNull())
                 .groupBy("claimid_key").agg(
                     F.max(F.when(valid_now, F.struct(F.col("payorid").alias("payorid"),
                                                      F.col("claimdate").alias("claimdate"),
                                                      status.alias("status")))).alias("_now"),
                     F.max(status.isin(*DENIED_STATUSES)).alias("_denied"))
                 .filter(F.col("_now").isNotNull()))
    paid = F.col("_now.status").isin(*PAID_STATUSES)
    first_pass = paid & ~F.coalesce(F.col("_denied"), F.lit(False))
    out = per_claim.groupBy(F.col("_now.payorid").alias("payorid"),
                            F.trunc(F.col("_now.claimdate"), "month").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(paid).alias("paid_claims"),
        F.count_if(first_pass).alias("first_pass_claims"),
    )
    return out.withColumn("first_pass_rate", F.col("first_pass_claims").cast("double") / F.col("claims"))


def episodes_of_care(encounters: DataFrame, fact: DataFrame, gap: int = 30) -> DataFrame:
    """Each patient's visits in episodes: a visit more than ``gap`` days after the one before starts a new one.

    Transactions are summed per visit before they meet the visits, and count for the visit they name, whichever patient they name.
    """
    visits = current_valid(encounters).where(F.col("encounterdate").isNotNull()).select(source_key("patientid").alias("patient_key"), "encounterdate", "src_encounterid", "datasource")
    billed = fact.where(F.col("encounterid").isNotNull()).groupBy(F.col("encounterid").alias("of_visit"), F.col("datasource").alias("of_site")).agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("visit_billed"), money_sum("paidamount").alias("visit_paid"))
    with_money = visits.join(billed, (F.col("src_encounterid") == F.col("of_visit")) & (F.col("datasource") == F.col("of_site")), "left")
    # one row per patient and day is enough to find where episodes start
    days = with_money.groupBy("patient_key", "encounterdate").agg(F.count(F.lit(1)).alias("visits"), F.sum("transactions").alias("transactions"), F.sum("visit_billed").alias("billed"), F.sum("visit_paid").alias("paid"))
    in_order = Window.partitionBy("patient_key").orderBy("encounterdate")
    starts = F.coalesce(F.date_diff("encounterdate", F.lag("encounterdate").over(in_order)) > gap, F.lit(True)).cast("int")
    episodes = days.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order)).groupBy("patient_key", "episode")
    zero = F.lit(0)
    return episodes.agg(F.min("encounterdate").alias("episode_start"), F.max("encounterdate").alias("episode_end"), F.sum("visits").alias("visit_count"),
                        F.coalesce(F.sum("transactions"), zero).cast("long").alias("transaction_count"), F.coalesce(F.sum("billed"), zero).cast("decimal(18,2)").alias("billed"),
                        F.coalesce(F.sum("paid"), zero).cast("decimal(18,2)").alias("paid")).drop("episode")


def repaired_transactions(transactions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Current quarantined transactions, with a missing patient or visit date taken from their encounter.

    All silver columns stay; ``filled_columns`` names what was filled in, and ``recovered`` tells whether nothing that the
    quarantine asks for is missing any more. Values that are there stay, even if the encounter disagrees.
    """
    held = transactions.where(F.col("is_current") & F.col("is_quarantined") & F.col("transactionid_key").isNotNull())
    known = current_valid(encounters).select(F.col("src_encounterid").alias("of_visit"), F.col("datasource").alias("of_site"), F.col("patientid").alias("visit_patient"), F.col("encounterdate").alias("visit_day"))
    found = held.join(known, (F.col("encounterid") == F.col("of_visit")) & (F.col("datasource") == F.col("of_site")), "left")
    missing = {"patientid": "visit_patient", "visitdate": "visit_day"}
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(v).isNotNull(), F.lit(c)) for c, v in missing.items()]))
    found = found.withColumn("filled_columns", filled).withColumns({c: F.coalesce(c, v) for c, v in missing.items()})
    return found.withColumn("recovered", F.col("encounterid").isNotNull() & F.col("patientid").isNotNull() & F.col("visitdate").isNotNull()).drop("of_visit", "of_site", "visit_patient", "visit_day")
