"""Runnable jobs over one landing folder of raw tables.

Every job takes the session and the folder holding the raw tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that persist
state write it under the session's shared working folder
(``spark.checkpoint.dir``) in a fresh run folder, or below ``target``, a
lasting folder whose tables each run reloads.
"""

from __future__ import annotations

import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medledger.operators import codesets, quality
from medledger.operators.conform import normalize_columns
from medledger.plans import audits, bronze, catalog, gold, mart, publication, release, silver, summaries
from medledger.plans import entities as E
from medledger.session import pin_utc, work_root
from medledger.sources import ingest
from medledger.sources.sinks import bucketed_save
from medledger.sources.state import VersionedTable
from medledger.sources.tables import RawTables
from medledger.steps import Step, run_steps

# Publish time of the gold tables: the last monthly load, 2024-04-01 02:00 UTC.
PUBLISH_AS_OF = "2024-04-01 02:00:00"

# Target types of the claim columns in silver; the raw claim lines are all text.
CLAIM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("claimid", "transactionid", "patientid", "encounterid",
                                               "providerid", "deptid")]
    + [T.StructField(c, T.DateType()) for c in ("servicedate", "claimdate")]
    + [T.StructField("payorid", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("claimamount", "paidamount")]
    + [T.StructField(c, T.StringType()) for c in ("claimstatus", "payortype")]
    + [T.StructField(c, T.DoubleType()) for c in ("deductible", "coinsurance", "copay")]
    + [T.StructField(c, T.DateType()) for c in ("insertdate", "modifieddate")]
)


def job(fn):
    """Mark a job: its session is pinned to UTC before the plan is built."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        pin_utc(spark)
        return fn(spark, root, *args, **kwargs)
    return run


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return f"{work_root(spark)}/medledger/{job}-{uuid.uuid4().hex[:12]}"


def store_for(spark: SparkSession, job: str, target: str | None = None) -> VersionedTable:
    """The table ``job`` below the lasting folder ``target``, or else a fresh one for this run."""
    return VersionedTable(spark, f"{target.rstrip('/')}/{job}" if target else run_folder(spark, job))


# --------------------------------------------------------------------------
# silver (computed from raw; the *_job forms also write a new state)
# --------------------------------------------------------------------------


def silver_patients_df(raw: RawTables) -> DataFrame:
    """Patient history of both sites, replayed over every load (not written)."""
    return silver.silver_patients(raw.emr_patients_a, raw.emr_patients_b)


def silver_encounters_df(raw: RawTables) -> DataFrame:
    """Encounter history, replayed over every load (not written)."""
    return silver.silver_encounters(raw.emr_encounters)


def silver_transactions_df(raw: RawTables) -> DataFrame:
    """Transaction history, replayed over every load (not written)."""
    return silver.silver_transactions(raw.emr_transactions)


def silver_claims_df(raw: RawTables) -> DataFrame:
    """Claim history, one load per month of claim files (not written)."""
    return silver.silver_claims(raw.claim_files)


def silver_cpt_df(raw: RawTables) -> DataFrame:
    """Procedure code history, one load per dated code file (not written)."""
    return silver.silver_cpt_codes(raw.cpt_files)


def silver_npi_df(raw: RawTables) -> DataFrame:
    """Provider registry history, one load per fetch (not written)."""
    return silver.silver_npi(raw.npi_index, raw.npi_details)


def silver_icd_df(raw: RawTables) -> DataFrame:
    """Diagnosis codes upserted over every fetch of the code tree (not written)."""
    return silver.silver_icd_from_nodes(raw.icd_nodes)


def silver_providers_df(raw: RawTables) -> DataFrame:
    """Providers of all sites, flagged, exact repeats removed (not written)."""
    return silver.silver_providers(raw.emr_providers)


def silver_departments_df(raw: RawTables) -> DataFrame:
    """Departments of all sites with site-qualified keys, flagged (not written)."""
    return silver.silver_departments(raw.emr_departments)


@job
def silver_patients(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Conform both sites' patients, flag invalid rows, keep type-2 history; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_patients(raw.emr_patients_a, raw.emr_patients_b,
                                  store_for(spark, "silver_patients", target))


@job
def silver_encounters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Conform encounters, flag invalid rows, keep type-2 history; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_encounters(raw.emr_encounters, store_for(spark, "silver_encounters", target))


@job
def silver_transactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Conform financial transactions, flag invalid rows, keep type-2 history; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_transactions(raw.emr_transactions, store_for(spark, "silver_transactions", target))


@job
def silver_claims(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type, key and flag claim lines and keep their history month by month; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_claims(raw.claim_files, store_for(spark, "silver_claims", target))


@job
def silver_cpt_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the history of the procedure code list across its dated files; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_cpt_codes(raw.cpt_files, store_for(spark, "silver_cpt_codes", target))


@job
def silver_npi(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the history of flattened registry records across fetches; writes a new state."""
    raw = RawTables(spark, root)
    return silver.silver_npi(raw.npi_index, raw.npi_details, store_for(spark, "silver_npi", target))


@job
def silver_icd_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert diagnosis leaf codes from every fetch (new codes added, changes in place)."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "silver_icd_codes", target), silver_icd_df(raw))


@job
def silver_providers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reload providers of all sites with snake-case names, flagged, exact repeats removed."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "silver_providers", target), silver_providers_df(raw))


@job
def silver_departments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reload departments of all sites with site-qualified keys, flagged."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "silver_departments", target), silver_departments_df(raw))


# --------------------------------------------------------------------------
# gold
# --------------------------------------------------------------------------


def fact_df(raw: RawTables, as_of=PUBLISH_AS_OF) -> DataFrame:
    """The transaction fact computed from the raw tables (not written).

    A transaction key is NULL only when its id is (the site of a row is
    always set by its load), and such rows are quarantined, so the fact is
    built from the current keyed rows alone. They are hash-partitioned by
    the key, and joins on the key reuse that partitioning.
    """
    return gold.fact_transactions(silver.current_from_loads(E.conform_transactions(raw.emr_transactions), E.TRANSACTIONS_SPEC), as_of)


def dim_patients_df(raw: RawTables) -> DataFrame:
    """The patient dimension from the current rows alone; a row without a key has no id and is quarantined."""
    return gold.dim_patients(silver.current_from_loads(E.conform_patients(raw.emr_patients_a, raw.emr_patients_b), E.PATIENTS_SPEC))


def dim_cpt_df(raw: RawTables, as_of=PUBLISH_AS_OF) -> DataFrame:
    """The procedure code dimension from the current rows alone; a row without a code is quarantined."""
    return gold.dim_cpt_codes(silver.current_from_loads(E.conform_cpt(normalize_columns(raw.cpt_files)), E.CPT_SPEC), as_of)


def dims_df(raw: RawTables, as_of=PUBLISH_AS_OF) -> dict:
    """The six gold dimensions computed from the raw tables (not written)."""
    return {
        "patients": dim_patients_df(raw),
        "providers": gold.dim_providers(silver_providers_df(raw)),
        "departments": gold.dim_departments(silver_departments_df(raw)),
        "cpt": dim_cpt_df(raw, as_of),
        "icd": gold.dim_icd_codes(silver_icd_df(raw), as_of),
        "npi": gold.dim_npi(silver_npi_df(raw), as_of),
    }


@job
def gold_fact_transactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the fact: current, valid transactions with derived foreign keys."""
    return gold.publish(store_for(spark, "gold_fact_transactions", target), fact_df(RawTables(spark, root)))


@job
def gold_dim_patients(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the patient dimension: current, valid patient versions."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_patients", target), dim_patients_df(raw))


@job
def gold_dim_providers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the provider dimension with site-qualified department keys."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_providers", target), gold.dim_providers(silver_providers_df(raw)))


@job
def gold_dim_departments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the department dimension: distinct valid departments."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_departments", target),
                        gold.dim_departments(silver_departments_df(raw)))


@job
def gold_dim_cpt_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the procedure code dimension: current, valid codes of any status."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_cpt_codes", target),
                        dim_cpt_df(raw))


@job
def gold_dim_icd_codes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the diagnosis code dimension: distinct current codes."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_icd_codes", target),
                        gold.dim_icd_codes(silver_icd_df(raw), PUBLISH_AS_OF))


@job
def gold_dim_npi(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the registry dimension: current registry rows."""
    raw = RawTables(spark, root)
    return gold.publish(store_for(spark, "gold_dim_npi", target), gold.dim_npi(silver_npi_df(raw), PUBLISH_AS_OF))


# --------------------------------------------------------------------------
# bronze and code lists
# --------------------------------------------------------------------------


@job
def bronze_claims(spark: SparkSession, root: str) -> DataFrame:
    """Land every claim line as text, tagged with the hospital its file path names."""
    raw = RawTables(spark, root)
    return bronze.bronze_claims(raw.claim_files, run_folder(spark, "bronze_claims"))


@job
def bronze_cpt_codes(spark: SparkSession, root: str) -> DataFrame:
    """Land procedure code lines with normalized column names."""
    raw = RawTables(spark, root)
    return bronze.bronze_cpt_codes(raw.cpt_files, run_folder(spark, "bronze_cpt_codes"))


@job
def bronze_icd_codes(spark: SparkSession, root: str) -> DataFrame:
    """Walk each fetched code tree and append its leaf codes, one part per fetch."""
    raw = RawTables(spark, root)
    return bronze.bronze_icd_codes(raw.icd_nodes, run_folder(spark, "bronze_icd_codes"))


@job
def bronze_npi(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the registry records of indexed numbers; the catalog table ``npi_extract`` shows the last fetch."""
    raw = RawTables(spark, root)
    return bronze.bronze_npi(raw.npi_index, raw.npi_details, run_folder(spark, "bronze_npi"), "npi_extract")


@job
def registry_search(spark: SparkSession, root: str, state: str = "OR", city: str = "Fernhaven",
                    limit: int = 20) -> DataFrame:
    """The first ``limit`` registry numbers listed for one place, smallest first."""
    return codesets.registry_search(RawTables(spark, root).npi_index, state, city, limit)


@job
def icd_code_paths(spark: SparkSession, root: str) -> DataFrame:
    """Leaf codes of the latest fetch with their coded ancestors and depth."""
    return codesets.icd_code_paths(RawTables(spark, root).icd_nodes)


# --------------------------------------------------------------------------
# ingestion
# --------------------------------------------------------------------------

# EMR source tables per configured table name; patients differ per site.
PATIENT_TABLE_BY_SITE = {"hos-a": "emr_patients_a", "hos-b": "emr_patients_b"}


def emr_reader(raw: RawTables):
    """Map a configured (site, table) to its source rows; None when the site has no such table."""
    def read(site: str, table: str):
        if table == "patients":
            name = PATIENT_TABLE_BY_SITE.get(site)
            return None if name is None else raw.table(name)
        if table in ("encounters", "transactions", "providers", "departments"):
            return raw.table(f"emr_{table}")
        return None
    return read


@job
def active_load_plan(spark: SparkSession, root: str) -> DataFrame:
    """The source tables an ingestion run copies: load type, watermark, bronze target."""
    return ingest.active_load_plan(RawTables(spark, root).load_config)


@job
def ingest_from_config(spark: SparkSession, root: str, as_of: str = PUBLISH_AS_OF) -> DataFrame:
    """One configured ingestion on an empty load log; returns the log."""
    raw = RawTables(spark, root)
    folder = run_folder(spark, "ingest")
    log = ingest.LoadLog(spark, f"{folder}/audit/load_logs")
    return ingest.ingest_from_config(raw.load_config, emr_reader(raw), f"{folder}/bronze", log, as_of)


@job
def incremental_rerun_log(spark: SparkSession, root: str,
                          runs=("2024-03-01 02:00:00", "2024-04-01 02:00:00")) -> DataFrame:
    """Configured ingestion run twice on one log: the second copies only changed rows."""
    raw = RawTables(spark, root)
    folder = run_folder(spark, "ingest")
    log = ingest.LoadLog(spark, f"{folder}/audit/load_logs")
    for t in runs:
        ingest.ingest_from_config(raw.load_config, emr_reader(raw), f"{folder}/bronze", log, t)
    return log.read()


@job
def ingest_full(spark: SparkSession, root: str, site: str = "hos-a", table: str = "providers") -> DataFrame:
    """A full load run twice: bronze holds the site's rows once."""
    raw = RawTables(spark, root)
    folder = run_folder(spark, "ingest")
    log = ingest.LoadLog(spark, f"{folder}/audit/load_logs")
    target = VersionedTable(spark, f"{folder}/bronze/{site.replace('-', '')}/{table}")
    source = emr_reader(raw)(site, table)
    ingest.ingest_full(source, site, target, log, f"dbo.{table}", PUBLISH_AS_OF)
    return ingest.ingest_full(source, site, target, log, f"dbo.{table}", PUBLISH_AS_OF)


@job
def ingest_incremental(spark: SparkSession, root: str, site: str = "hos-b", table: str = "transactions",
                       watermark: str = "modifieddate",
                       runs=("2024-03-01 02:00:00", "2024-04-01 02:00:00")) -> DataFrame:
    """Incremental loads on one log; returns the rows the last run copied."""
    raw = RawTables(spark, root)
    folder = run_folder(spark, "ingest")
    log = ingest.LoadLog(spark, f"{folder}/audit/load_logs")
    target = VersionedTable(spark, f"{folder}/bronze/{site.replace('-', '')}/{table}")
    source = emr_reader(raw)(site, table)
    copied = None
    for t in runs:
        copied = ingest.ingest_incremental(source, site, watermark, target, log, f"dbo.{table}", t)
    return copied


@job
def load_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per active incremental source: highest watermark, rows without one, all rows."""
    raw = RawTables(spark, root)
    return ingest.load_watermarks(raw.load_config, emr_reader(raw))


@job
def partitioned_bronze_write(spark: SparkSession, root: str) -> DataFrame:
    """Bronze transactions partitioned by load date; the last load is written twice."""
    rows = RawTables(spark, root).emr_transactions.withColumn("load_date", F.to_date("loaded_at"))
    table = VersionedTable(spark, f"{run_folder(spark, 'bronze_transactions')}/transactions")
    ingest.partitioned_write(table, rows, "load_date")
    last = rows.agg(F.max("load_date").alias("d"))
    again = rows.join(last, rows["load_date"] == last["d"], "left_semi")
    return ingest.partitioned_write(table, again, "load_date")


@job
def schema_validate(spark: SparkSession, root: str) -> DataFrame:
    """Raw claim lines against the silver claim types: status, NULL and unreadable counts."""
    return quality.schema_validate(RawTables(spark, root).claim_files, CLAIM_SCHEMA)


# --------------------------------------------------------------------------
# mart
# --------------------------------------------------------------------------


@job
def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row once with patient, provider, department, diagnosis and procedure attributes."""
    raw = RawTables(spark, root)
    return mart.star_join(fact_df(raw), dims_df(raw))


@job
def payment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's charge split into payor paid, patient paid and adjustment."""
    raw = RawTables(spark, root)
    return mart.payment_fact(fact_df(raw), silver_claims_df(raw))


@job
def payments_from_saved_tables(spark: SparkSession, root: str, schema: str = "mart", buckets: int | None = None) -> DataFrame:
    """Save the fact and its claims side by side in buckets of transactions, and split each charge from there.

    Afterwards ``<schema>.fact_transactions`` and ``<schema>.fact_claims`` can be joined by transaction without a
    shuffle, as often as needed. ``buckets`` is the session's number of shuffle partitions if not given.
    """
    raw, buckets = RawTables(spark, root), buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = bucketed_save(fact_df(raw), f"{schema}.fact_transactions", "transactionid_key", buckets)
    claims = bucketed_save(mart.claims_by_fact_key(silver_claims_df(raw)), f"{schema}.fact_claims", "fact_key", buckets)
    return mart.payment_fact_by_key(fact, claims)


@job
def patient_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: transactions, billed, paid, balance, first and last service date."""
    raw = RawTables(spark, root)
    return mart.patient_transactions(fact_df(raw), dim_patients_df(raw))


@job
def provider_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: transactions, distinct patients, billed, paid, paid share, department."""
    raw = RawTables(spark, root)
    return mart.provider_performance(fact_df(raw), gold.dim_providers(silver_providers_df(raw)),
                                     gold.dim_departments(silver_departments_df(raw)))


@job
def claim_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per site, payor and claim status: counts, amounts, patient share and paid share."""
    return mart.claim_payments(silver_claims_df(RawTables(spark, root)))


@job
def claim_payments_by_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same totals as :func:`claim_payments`, kept in one place and corrected by what each load of claim files changed.

    With the ``target`` folder of an earlier run only loads that are new, or have gained rows, are worked in.
    """
    rows, folder = E.conform_claims(RawTables(spark, root).claim_files), target or run_folder(spark, "claim_totals")
    history, totals = VersionedTable(spark, f"{folder}/silver/claims"), VersionedTable(spark, f"{folder}/totals/claim_payments")
    loads = silver.load_times(rows)
    for n in range(1, len(loads) + 1) or [0]:
        silver.replay_into(history, rows.filter(silver.in_loads(loads[:n])), E.CLAIMS_SPEC, loads[:n][-1:])
        found = summaries.correct_totals(totals, history, list(mart.CLAIM_GROUP), "claim_count", mart.claim_values())
    return mart.with_paid_ratio(found)


@job
def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per site and service month: transactions, billed and paid."""
    return mart.monthly_revenue(fact_df(RawTables(spark, root)))


@job
def collection_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per site and service month: how much had been collected by each month after service."""
    return mart.collection_curve(fact_df(RawTables(spark, root)))


@job
def patient_master_index(spark: SparkSession, root: str) -> DataFrame:
    """Each patient record with the one key that all records of the same person share."""
    return mart.patient_master_index(dim_patients_df(RawTables(spark, root)))


@job
def transactions_with_patient_version(spark: SparkSession, root: str) -> DataFrame:
    """Each fact transaction with the patient details on record when it was loaded."""
    raw = RawTables(spark, root)
    return mart.transactions_with_patient_version(silver_transactions_df(raw), silver_patients_df(raw))


@job
def receivables_aging(spark: SparkSession, root: str, report_date: str = "2024-04-01") -> DataFrame:
    """Open balances by days since service, per site, as of ``report_date``."""
    return mart.receivables_aging(fact_df(RawTables(spark, root)), report_date)


@job
def department_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per department: transactions, distinct patients, billed and paid."""
    raw = RawTables(spark, root)
    return mart.department_revenue(fact_df(raw), gold.dim_departments(silver_departments_df(raw)))


@job
def payor_denial_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per payor: claims, denied or rejected claims and the denial share."""
    return mart.payor_denial_rates(silver_claims_df(RawTables(spark, root)))


@job
def claim_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Valid current claims with no fact transaction, or whose amount differs from it."""
    raw = RawTables(spark, root)
    return mart.claim_reconciliation(fact_df(raw), silver_claims_df(raw))


@job
def unclaimed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fact transactions that no valid current claim covers."""
    raw = RawTables(spark, root)
    return mart.unclaimed_transactions(fact_df(raw), silver_claims_df(raw))


@job
def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per provider from a HyperLogLog++ sketch."""
    return mart.approx_distinct_patients(fact_df(RawTables(spark, root)))


@job
def claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile claim amount per payor."""
    return mart.claim_amount_quantiles(silver_claims_df(RawTables(spark, root)))


# --------------------------------------------------------------------------
# audits
# --------------------------------------------------------------------------


@job
def history_as_of(spark: SparkSession, root: str, instant: str = "2024-02-15 00:00:00") -> DataFrame:
    """Each patient as the silver history knew them at ``instant``."""
    return audits.history_as_of(silver_patients_df(RawTables(spark, root)), instant)


@job
def change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction with several versions: version count and columns that changed."""
    return audits.change_report(silver_transactions_df(RawTables(spark, root)), "transactionid_key")


@job
def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per site and load: rows loaded and rows that arrived a load late."""
    return audits.late_arrivals(RawTables(spark, root).emr_transactions)


@job
def cross_site_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids used at both sites, with each site's row count."""
    raw = RawTables(spark, root)
    return audits.cross_site_id_collisions(raw.emr_patients_a, raw.emr_patients_b)


@job
def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and site: raw rows and rows the quality rules would quarantine."""
    return audits.quarantine_report(RawTables(spark, root))


@job
def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction rows that fail the required-column rule, with what they lack."""
    return audits.quarantine_rows(RawTables(spark, root).emr_transactions)


@job
def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per relation: fact rows and distinct keys with no row in their gold dimension."""
    raw = RawTables(spark, root)
    return audits.orphan_fact_keys(fact_df(raw), dims_df(raw))


@job
def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys on several rows, which would multiply fact rows in joins."""
    return audits.duplicate_dimension_keys(dims_df(RawTables(spark, root)))


@job
def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and exact repeats."""
    return audits.duplicate_rows_report(RawTables(spark, root))


@job
def provider_npi_match(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's NPI checked against the registry index and records."""
    raw = RawTables(spark, root)
    return audits.provider_npi_match(raw.emr_providers, raw.npi_index, raw.npi_details)


# --------------------------------------------------------------------------
# compatibility modes and the end-to-end run
# --------------------------------------------------------------------------


@job
def silver_claims_restamp(spark: SparkSession, root: str) -> DataFrame:
    """Claim history built with the restamping two-statement merge (compatibility mode)."""
    return silver.silver_claims_restamp(RawTables(spark, root).claim_files)


@job
def silver_compat_mode(spark: SparkSession, root: str) -> DataFrame:
    """All silver histories built in compatibility mode, summarised per table.

    ``<>`` change tests miss changes to or from NULL, copay-only claim
    changes are ignored, procedure codes are integers, NULL-key rows are
    inserted again on every load (twice for patients) and a retitled
    diagnosis code loses its current flag for good.
    """
    raw = RawTables(spark, root)
    histories = {
        "patients": (lambda: silver.silver_patients_compat(raw.emr_patients_a, raw.emr_patients_b), "patient_key"),
        "encounters": (lambda: silver.silver_encounters_compat(raw.emr_encounters), "encounter_key"),
        "transactions": (lambda: silver.silver_transactions_compat(raw.emr_transactions), "transactionid_key"),
        "claims": (lambda: silver.silver_claims_compat(raw.claim_files), "claimid_key"),
        "cpt_codes": (lambda: silver.silver_cpt_codes_compat(raw.cpt_files), "cpt_codes"),
        "npi": (lambda: silver.silver_npi_compat(raw.npi_index, raw.npi_details).withColumnRenamed("is_current_flag", "is_current"), "npi_id"),
        "icd_codes": (lambda: silver.silver_icd_from_nodes(raw.icd_nodes, compat=True).withColumnRenamed("is_current_flag", "is_current"), "icd_code"),
    }
    # the loads of a history wait for each other, those of different histories don't
    built = run_steps(spark, [Step(name, build) for name, (build, _) in histories.items()])
    parts = []
    for name, (_, key) in histories.items():
        if isinstance(built[name], Exception):
            raise built[name]
        parts.append(built[name].agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("versions"),
                            F.count_if(F.col("is_current")).alias("current_rows"),
                            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                            F.count_distinct(key).alias("keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def full_refresh_run(spark: SparkSession, root: str, as_of: str = PUBLISH_AS_OF, target: str | None = None) -> DataFrame:
    """Ingest, land, conform and publish everything for one ``as_of``; returns the run report.

    With the ``target`` folder of an earlier run its tables are brought up to date.
    """
    from medledger.plans.pipeline import full_refresh

    return full_refresh(spark, RawTables(spark, root), target or run_folder(spark, "refresh"), emr_reader, as_of)


@job
def publish_after_each_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the patient dimension and the fact after each load in one place; returns what each publication changed.

    With the ``target`` folder of an earlier run only loads that are new are published.
    """
    raw = RawTables(spark, root)
    landed = {"patients": E.conform_patients(raw.emr_patients_a, raw.emr_patients_b), "transactions": E.conform_transactions(raw.emr_transactions)}
    return publication.publish_loads(spark, target or run_folder(spark, "publication"), landed)


@job
def claim_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per payor: claim status moves between consecutive claim versions."""
    return audits.claim_status_transitions(silver_claims_df(RawTables(spark, root)))


@job
def encounter_transaction_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per site: encounters with no transaction and transactions with no encounter."""
    raw = RawTables(spark, root)
    return audits.encounter_transaction_gaps(silver_encounters_df(raw), fact_df(raw))


@job
def payor_first_pass_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per payor and claim month: share of claims paid without ever being denied or rejected."""
    return mart.payor_first_pass_yield(silver_claims_df(RawTables(spark, root)))


@job
def silver_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per silver entity and load: versions inserted, versions closed and NULL-key rows added."""
    raw = RawTables(spark, root)
    return audits.silver_load_report({
        "patients": (silver_patients_df(raw), E.PATIENTS_SPEC),
        "encounters": (silver_encounters_df(raw), E.ENCOUNTERS_SPEC),
        "transactions": (silver_transactions_df(raw), E.TRANSACTIONS_SPEC),
        "claims": (silver_claims_df(raw), E.CLAIMS_SPEC),
        "cpt_codes": (silver_cpt_df(raw), E.CPT_SPEC),
        "npi": (silver_npi_df(raw), E.NPI_SPEC),
    })


@job
def gold_catalog_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the seven gold tables under their catalog names and profile every column, read by name."""
    raw = RawTables(spark, root)
    dims = dims_df(raw)
    tables = {f"dim_{name}": dims[short] for name, short in (("patients", "patients"), ("providers", "providers"), ("departments", "departments"), ("cpt_codes", "cpt"), ("icd_codes", "icd"), ("npi", "npi"))}
    tables["fact_transactions"] = fact_df(raw)
    catalog.publish_by_name(spark, target or run_folder(spark, "gold_by_name"), tables)
    return catalog.catalog_profile(spark, list(tables))


# Years, a winter across two of them, and everything.
ACTIVITY_PERIODS = [("2021-01-01", "2021-12-31"), ("2022-01-01", "2022-12-31"), ("2023-01-01", "2023-12-31"), ("2023-11-01", "2024-02-29"), ("2021-01-01", "2024-03-31")]


@job
def provider_activity_any_period(spark: SparkSession, root: str, periods=None) -> DataFrame:
    """Providers' transactions, money and distinct patients in any periods of whole months, from stored monthly summaries."""
    summary = summaries.keep_monthly_activity(store_for(spark, "provider_months"), fact_df(RawTables(spark, root)))
    return summaries.activity_in_periods(summary, periods or ACTIVITY_PERIODS)


@job
def receivables_rollforward(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Close the receivables after each load: what new charges, corrections and payments did to each hospital's open balance.

    With the ``target`` folder of an earlier run only loads that are new are closed.
    """
    rows, folder = E.conform_transactions(RawTables(spark, root).emr_transactions), target or run_folder(spark, "closes")
    balances, closes = VersionedTable(spark, f"{folder}/balances"), VersionedTable(spark, f"{folder}/closes")
    for t in silver.load_times(rows):
        fact = gold.fact_transactions(silver.current_from_loads(rows.filter(F.col(E.LOAD) <= F.lit(t)), E.TRANSACTIONS_SPEC), t)
        summaries.close_books(balances, closes, fact, t)
    return closes.read()


@job
def episodes_of_care(spark: SparkSession, root: str, gap: int = 30) -> DataFrame:
    """Patients' visits grouped into episodes of care, with visits, billed and paid of each."""
    raw = RawTables(spark, root)
    return mart.episodes_of_care(silver_encounters_df(raw), fact_df(raw), gap)


@job
def quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined transactions whose encounter supplies what they lack; the recovered ones are published in the fact's form."""
    raw = RawTables(spark, root)
    # only the newest row of each key counts here, so no history is built
    moves = silver.current_from_loads(E.conform_transactions(raw.emr_transactions), E.TRANSACTIONS_SPEC)
    visits = silver.current_from_loads(E.conform_encounters(raw.emr_encounters), E.ENCOUNTERS_SPEC)
    repaired = gold.publish(store_for(spark, "repaired_transactions"), mart.repaired_transactions(moves, visits))
    gold.publish(store_for(spark, "recovered_transactions"), gold.fact_transactions(repaired.where("recovered").withColumn("is_quarantined", F.lit(False)), PUBLISH_AS_OF))
    return repaired.select("transactionid_key", "encounterid", "patientid", "visitdate", "filled_columns", "recovered", "amount")


@job
def deidentified_release(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The fact for research, without anything that identifies a patient.

    The same ``secret`` gives the same pseudonyms; without one they hold for this run only.
    """
    raw = RawTables(spark, root)
    rows = release.release_transactions(fact_df(raw), dim_patients_df(raw), secret or os.urandom(32))
    return gold.publish(store_for(spark, "research_release"), rows)


def silver_from_batches(spark: SparkSession, landed: list[str], folder: str) -> DataFrame:
    """Silver transactions from landed batches whose columns and types drift; bronze keeps each batch as it came."""
    bronzed = [f"{folder}/bronze/transactions/{i}" for i in range(len(landed))]
    for source, path in zip(landed, bronzed):
        spark.read.parquet(source).write.parquet(path)
    return silver.silver_transactions(ingest.read_batches(spark, bronzed), VersionedTable(spark, f"{folder}/silver/transactions"))
