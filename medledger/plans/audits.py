"""Data-quality and history reports over raw, silver and gold tables.

Every report is a fixed-size aggregate or a filter: nothing collects a
group's rows, so a hot key or site costs no more memory than a cold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions.exprs import parse_iso_date, row_hash, site_from_path
from medledger.operators.history import HistorySpec
from medledger.operators.quality import missing_columns, quarantine_flag
from medledger.plans.entities import PATIENT_SITE_B_NAMES, rename_columns


def history_as_of(silver: DataFrame, instant: str, inserted: str = "inserted_date",
                  modified: str = "modified_date", current: str = "is_current") -> DataFrame:
    """Versions in force at ``instant``: inserted by then and not yet closed."""
    t = F.lit(instant).cast("timestamp")
    in_force = (F.col(inserted) <= t) & (F.col(current) | (F.col(modified) > t))
    return silver.filter(in_force).drop(modified, current)


def change_report(silver: DataFrame, key: str, audit=("audit_insertdate", "audit_modifieddate", "is_current"),
                  order_col: str = "audit_insertdate") -> DataFrame:
    """Keys with several versions: the count and the sorted names of columns that
    changed between consecutive versions (NULL compared as a value).

    Per column a boolean ``max`` over the versions says whether it ever
    changed, so the result is built from a fixed number of aggregates.
    """
    from pyspark.sql import Window

    cols = sorted(c for c in silver.columns if c != key and c not in audit)
    w = Window.partitionBy(key).orderBy(order_col)
    keyed = silver.filter(F.col(key).isNotNull())
    prev = F.lag(F.struct(*cols)).over(w)
    has_prev = prev.isNotNull()
    flags = keyed.select(key, *[(has_prev & ~F.col(c).eqNullSafe(prev[c])).alias(f"_c_{i}")
                                for i, c in enumerate(cols)])
    per_key = flags.groupBy(key).agg(F.count(F.lit(1)).alias("version_count"),
                                     *[F.max(f"_c_{i}").alias(f"_c_{i}") for i in range(len(cols))])
    names = F.array_compact(F.array(*[F.when(F.col(f"_c_{i}"), F.lit(c)) for i, c in enumerate(cols)]))
    return (per_key.filter(F.col("version_count") >= 2)
            .select(key, "version_count", names.alias("changed_columns")))


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per site and load: rows loaded and rows whose modified date predates the previous load.

    Rows are first counted per (site, load, modified date), which is small,
    then compared with the previous load's date.
    """
    from pyspark.sql import Window

    counts = rows.groupBy("datasource", "loaded_at", "modifieddate").agg(F.count(F.lit(1)).alias("n"))
    loads = rows.select("loaded_at").distinct()
    loads = loads.withColumn("_prev", F.lag("loaded_at").over(Window.orderBy("loaded_at")))
    j = counts.join(loads, "loaded_at", "left")
    late = F.col("_prev").isNotNull() & (F.col("modifieddate") < F.to_date("_prev"))
    return j.groupBy("datasource", "loaded_at").agg(
        F.sum("n").cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def cross_site_id_collisions(site_a: DataFrame, site_b: DataFrame) -> DataFrame:
    """Patient ids used at both sites, with each site's row count."""
    a = site_a.filter(F.col("patientid").isNotNull()).groupBy("patientid").agg(
        F.count(F.lit(1)).alias("rows_a"))
    b = site_b.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("patientid")).agg(
        F.count(F.lit(1)).alias("rows_b"))
    return a.join(b, "patientid", "inner").select("patientid", "rows_a", "rows_b")


def quarantine_counts(rows: DataFrame, entity: str, site, flag) -> DataFrame:
    site_col = F.col(site) if isinstance(site, str) else site
    return rows.select(F.lit(entity).alias("entity"), site_col.cast("string").alias("datasource"),
                       flag.alias("_q"))


def quarantine_report(raw) -> DataFrame:
    """Per entity and site: raw rows and rows the quality rules would quarantine."""
    patients_b = rename_columns(raw.emr_patients_b, PATIENT_SITE_B_NAMES)
    parts = [
        quarantine_counts(raw.emr_patients_a, "patients", "datasource",
                          quarantine_flag(["patientid", "dob", "firstname"])),
        quarantine_counts(patients_b, "patients", "datasource",
                          quarantine_flag(["patientid", "dob", "firstname"])),
        quarantine_counts(raw.emr_encounters, "encounters", "datasource",
                          quarantine_flag(["encounterid", "patientid"])),
        quarantine_counts(raw.emr_transactions, "transactions", "datasource",
                          quarantine_flag(["transactionid", "encounterid", "patientid", "visitdate"])),
        quarantine_counts(raw.claim_files, "claims", site_from_path("file_path"),
                          quarantine_flag(["claimid", "transactionid", "patientid",
                                           parse_iso_date("servicedate")])),
        quarantine_counts(raw.cpt_files, "cpt_codes", F.lit(None),
                          quarantine_flag(["cpt_codes", "procedure_code_descriptions"])),
        quarantine_counts(raw.emr_providers, "providers", "datasource",
                          quarantine_flag(["providerid", "deptid"])),
        quarantine_counts(raw.emr_departments, "departments", "datasource",
                          quarantine_flag(["deptid", "name"])),
    ]
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy("entity", "datasource").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("_q").alias("quarantined_count"))


TRANSACTION_REQUIRED = ["transactionid", "encounterid", "patientid", "visitdate"]


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Raw transaction rows failing the required-column rule, with the columns they lack."""
    return rows.filter(quarantine_flag(TRANSACTION_REQUIRED)).select(
        "transactionid", "encounterid", "patientid", "datasource", "loaded_at", "modifieddate",
        missing_columns(TRANSACTION_REQUIRED).alias("missing_columns"))


def orphan_fact_keys(fact: DataFrame, dims: dict) -> DataFrame:
    """Per relation: fact rows whose key finds no dimension row, and distinct such keys."""
    relations = [
        ("patient", "fk_patientid", dims["patients"], "patient_key"),
        ("provider", "fk_providerid", dims["providers"], "providerid"),
        ("department", "fk_deptid", dims["departments"], "dept_id"),
        ("icd", "icdcode", dims["icd"], "icd_code"),
        ("cpt", "procedurecode", dims["cpt"], "cpt_codes"),
    ]
    parts = []
    for name, fk, dim, key in relations:
        keys = dim.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        # counted per key first, so a key that many fact rows share is one row in the join
        per_key = fact.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = per_key.join(keys, per_key["_fk"] == keys["_k"], "left_anti")
        parts.append(orphans.agg(F.lit(name).alias("relation"),
                                 F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"),
                                 F.count("_fk").alias("orphan_keys")))
    return reduce(DataFrame.unionByName, parts)


def changed_histories(before: DataFrame, after: DataFrame, spec: HistorySpec, shown: dict) -> DataFrame:
    """The keys whose versions differ between two states of a history, in number or in any column.

    ``shown`` maps a name to the column whose current value is given as ``<name>_before`` and
    ``<name>_after``. A key has one version per load at most, so versions are paired by the time they
    were inserted. Rows without a key are left out.
    """
    def side(history: DataFrame, name: str) -> DataFrame:
        # hashes stand for the rows, so that whole rows are not shuffled
        return history.filter(F.col(spec.key).isNotNull()).select(
            F.col(spec.key).alias(f"{name}_key"), F.col(spec.inserted).alias(f"{name}_at"),
            *[row_hash(spec.output_columns, seed).alias(f"{name}_row{seed}") for seed in (0, 1)],
            *[F.when(F.col(spec.current), F.col(column)).alias(f"{what}_{name}") for what, column in shown.items()])

    paired = side(before, "before").join(side(after, "after"), (F.col("before_key") == F.col("after_key")) & (F.col("before_at") == F.col("after_at")), "full_outer")
    same = F.col("before_row0").eqNullSafe(F.col("after_row0")) & F.col("before_row1").eqNullSafe(F.col("after_row1"))
    return (paired.groupBy(F.coalesce("before_key", "after_key").alias(spec.key))
            .agg(F.count("before_key").alias("versions_before"), F.count("after_key").alias("versions_after"),
                 *[F.max(name).alias(name) for name in (f"{what}_{when}" for what in shown for when in ("before", "after"))],
                 F.max(~same).alias("_differs"))
            .filter("_differs").drop("_differs"))


def duplicate_dimension_keys(dims: dict) -> DataFrame:
    """Dimension keys on several rows, with their row and distinct-row counts."""
    keyed = [("dim_patients", dims["patients"], "patient_key"),
             ("dim_providers", dims["providers"], "providerid"),
             ("dim_departments", dims["departments"], "dept_id"),
             ("dim_cpt_codes", dims["cpt"], "cpt_codes"),
             ("dim_icd_codes", dims["icd"], "icd_code"),
             ("dim_npi", dims["npi"], "npi_id")]
    parts = []
    for name, dim, key in keyed:
        whole = F.struct(*[F.col(c) for c in dim.columns])
        per = (dim.filter(F.col(key).isNotNull())
               .groupBy(F.col(key).cast("string").alias("key_value"))
               .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("distinct_rows")))
        parts.append(per.filter(F.col("row_count") > 1).select(F.lit(name).alias("dimension"), "*"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and exact repeats of one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_row_count"))


RAW_TABLES = ("emr_patients_a", "emr_patients_b", "emr_encounters", "emr_transactions", "emr_providers",
              "emr_departments", "claim_files", "cpt_files", "icd_nodes", "npi_index", "npi_details",
              "load_config")


def duplicate_rows_report(raw, tables=RAW_TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(raw.table(t), t) for t in tables])


def provider_npi_match(providers: DataFrame, index: DataFrame, details: DataFrame) -> DataFrame:
    """Each distinct (provider, NPI) checked against the registry index and records."""
    def numbers(df: DataFrame, flag: str) -> DataFrame:
        digits = F.col("number").rlike("^[0-9]+$")
        return (df.filter(digits).select(F.col("number").try_cast("bigint").alias(f"_{flag}"))
                .filter(F.col(f"_{flag}").isNotNull()).distinct())

    p = providers.filter(F.col("npi").isNotNull()).select("providerid", "npi").distinct()
    idx, rec = numbers(index, "idx"), numbers(details, "rec")
    j = p.join(idx, p["npi"] == idx["_idx"], "left").join(rec, F.col("npi") == rec["_rec"], "left")
    return j.select("providerid", "npi", F.col("_idx").isNotNull().alias("in_index"),
                    F.col("_rec").isNotNull().alias("has_record"))


def claim_status_transitions(silver_claims: DataFrame) -> DataFrame:
    """Per payor: how often a claim's status moved from one value to another between
    consecutive versions (versions ordered by insert time; the later version's payor)."""
    from pyspark.sql import Window

    w = Window.partitionBy("claimid_key").orderBy("audit_insertdate")
    keyed = silver_claims.filter(F.col("claimid_key").isNotNull())
    moves = keyed.select("payorid", F.lag("claimstatus").over(w).alias("from_status"),
                         F.col("claimstatus").alias("to_status"),
                         F.lag("audit_insertdate").over(w).isNotNull().alias("_has_prev"))
    moves = moves.filter(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("payorid", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def encounter_transaction_gaps(silver_encounters: DataFrame, fact: DataFrame) -> DataFrame:
    """Per site: current valid encounters that no fact transaction points to, and fact
    transactions whose encounter is not a current valid encounter of the same site."""
    from medledger.operators.quality import current_valid

    enc = current_valid(silver_encounters).select(F.col("src_encounterid").alias("_e"),
                                                  F.col("datasource").alias("_ds")).distinct()
    tx = fact.select(F.col("encounterid").alias("_e"), F.col("datasource").alias("_ds"))
    cond_e = ["_e", "_ds"]
    idle = enc.join(tx.distinct(), cond_e, "left_anti").groupBy("_ds").agg(
        F.count(F.lit(1)).alias("encounters_without_transactions"))
    orphan = tx.join(enc, cond_e, "left_anti").groupBy("_ds").agg(
        F.count(F.lit(1)).alias("transactions_without_encounter"))
    out = idle.join(orphan, "_ds", "full_outer")
    return out.select(F.col("_ds").alias("datasource"),
                      F.coalesce("encounters_without_transactions", F.lit(0)).alias("encounters_without_transactions"),
                      F.coalesce("transactions_without_encounter", F.lit(0)).alias("transactions_without_encounter"))


def silver_load_report(histories: dict) -> DataFrame:
    """Per entity and load: versions inserted, versions closed and NULL-key rows added.

    ``histories`` maps an entity name to ``(history, spec)``. Each version
    counts once at its insert time and, when closed, once at its closing
    time; everything is a fixed-size aggregate per (entity, load).
    """
    parts = []
    for name, (df, spec) in histories.items():
        ins = df.select(F.lit(name).alias("entity"), F.col(spec.inserted).cast("timestamp").alias("load_time"),
                        F.lit(1).alias("_ins"), F.lit(0).alias("_closed"),
                        F.col(spec.key).isNull().cast("int").alias("_null"))
        closed = df.filter(~F.col(spec.current)).select(
            F.lit(name).alias("entity"), F.col(spec.modified).cast("timestamp").alias("load_time"),
            F.lit(0).alias("_ins"), F.lit(1).alias("_closed"), F.lit(0).alias("_null"))
        parts += [ins, closed]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("entity", "load_time").agg(
        F.sum("_ins").cast("bigint").alias("versions_inserted"),
        F.sum("_closed").cast("bigint").alias("versions_closed"),
        F.sum("_null").cast("bigint").alias("null_key_rows_added"))
