"""The end-to-end refresh: ingestion, bronze, silver and gold in dependency order.

Each step is a Spark job that writes a new state of its table from the
tables of the zone before it. A history is backfilled in one pass on its
first run; later runs into the same folder apply the loads that are new or
have gained rows since. Steps that don't need each other run at the same
time. A step runs only when every step it reads from succeeded; otherwise it
is skipped and the table keeps its previous state, so a failed input never
publishes a half-refreshed mart. The report lists every step with the rows
it wrote (counted during the write) and the table's location. It is kept
under ``audit/refreshes``, and the refresh then fails if a step did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.exprs import site_from_path
from medledger.operators.codesets import registry_rows
from medledger.operators.conform import normalize_columns
from medledger.plans import bronze, gold, silver
from medledger.plans import entities as E
from medledger.sources import ingest
from medledger.sources.sinks import table_at
from medledger.sources.state import VersionedTable
from medledger.sources.tables import RawTables, union_by_name
from medledger.steps import Skipped, Step, run_steps

REPORT_SCHEMA = "step string, status string, rows_written bigint, location string, detail string"


class RefreshFailed(Exception):
    """A refresh whose steps did not all succeed; ``report`` has a row for each."""

    def __init__(self, report: list[tuple]):
        super().__init__("; ".join(f"{step} {status}: {detail}" for step, status, _, _, detail in report if status != "ok"))
        self.report = report


def report_of(results: dict) -> list[tuple]:
    """A row for each step: what it wrote, or why it did not."""
    rows = []
    for name, result in results.items():
        if isinstance(result, Skipped):
            rows.append((name, "skipped", None, None, str(result)))
        elif isinstance(result, Exception):
            rows.append((name, "failed", None, None, f"{type(result).__name__}: {result}"))
        else:
            rows.append((name, "ok", (result.latest() or {}).get("rows_written"), result.root, None))
    return rows


class SiteUnion:
    """The bronze tables of one source table across sites, read as one."""

    def __init__(self, spark: SparkSession, bronze_root: str, table: str, targets):
        self.tables = [VersionedTable(spark, f"{bronze_root}/{t}/{table}") for t in targets]
        self.table = table
        self.root = f"{bronze_root}/*/{table}"

    def latest(self):
        rows = [t.latest()["rows_written"] for t in self.tables if t.latest() is not None]
        return {"rows_written": sum(r or 0 for r in rows)}

    def read(self) -> DataFrame:
        frames = [t.read() for t in self.tables if t.latest() is not None]
        if not frames:
            raise LookupError(f"no bronze {self.table} for any site")
        if self.table == "patients":
            frames = [E.rename_columns(f, E.PATIENT_SITE_B_NAMES) for f in frames]
        return union_by_name(frames, allow_missing=True)


def full_refresh(spark: SparkSession, raw: RawTables, folder: str, reader_for, as_of, catalog_schema: str | None = None) -> DataFrame:
    """Run every layer for one ``as_of`` under ``folder``; returns one report row per step.

    With a ``catalog_schema`` its tables show the gold tables under their names.
    """
    bronze_root = f"{folder}/bronze"
    log = ingest.LoadLog(spark, f"{folder}/audit/load_logs")
    config = raw.load_config

    def store(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{folder}/{name}")

    def ingest_all() -> VersionedTable:
        ingest.ingest_from_config(config, reader_for(raw), bronze_root, log, as_of)
        return log.table

    def snapshot(name: str, df: DataFrame) -> VersionedTable:
        t = store(name)
        t.commit(df, as_of=as_of)
        return t

    def published(name: str, df: DataFrame) -> VersionedTable:
        t = snapshot(f"gold/{name}", df)
        if catalog_schema:
            table_at(f"{catalog_schema}.{name}", t)
        return t

    def history(name: str, conformed: DataFrame, spec) -> VersionedTable:
        """Backfill a history on its first run; later runs apply only loads that are new or have gained rows."""
        t = store(name)
        if t.latest() is None:
            return silver.replay_keys(t, conformed, spec, silver.load_marks(conformed, spec))
        return silver.replay_into(t, conformed, spec)

    def code_trees() -> VersionedTable:
        bronze.append_fetches(store("bronze/icd_codes"), bronze.icd_bronze_rows(raw.icd_nodes))
        return store("bronze/icd_codes")

    targets = [r[0] for r in ingest.active_load_plan(config).select(
        F.expr("substr(target, 1, instr(target, '/') - 1)")).distinct().collect()]
    sites = [Step(f"bronze.{t}", lambda _, t=t: SiteUnion(spark, bronze_root, t, targets), ("ingest",))
             for t in ("patients", "encounters", "transactions", "providers", "departments")]
    results = run_steps(spark, [
        Step("ingest", ingest_all),
        *sites,
        # bronze keeps file names and fetch times, since they tell silver which load a row belongs to
        Step("bronze.claims", lambda: snapshot("bronze/claims", raw.claim_files.withColumn("datasource", site_from_path("file_path")))),
        Step("bronze.cpt_codes", lambda: snapshot("bronze/cpt_codes", normalize_columns(raw.cpt_files))),
        Step("bronze.icd_codes", code_trees),
        Step("bronze.npi", lambda: snapshot("bronze/npi", registry_rows(raw.npi_index, raw.npi_details))),
        Step("silver.patients", lambda b: history("silver/patients", E.conform_patient_rows(b.read()), E.PATIENTS_SPEC), ("bronze.patients",)),
        Step("silver.encounters", lambda b: history("silver/encounters", E.conform_encounters(b.read()), E.ENCOUNTERS_SPEC), ("bronze.encounters",)),
        Step("silver.transactions", lambda b: history("silver/transactions", E.conform_transactions(b.read()), E.TRANSACTIONS_SPEC), ("bronze.transactions",)),
        Step("silver.claims", lambda b: history("silver/claims", E.conform_claims(b.read()), E.CLAIMS_SPEC), ("bronze.claims",)),
        Step("silver.cptcodes", lambda b: history("silver/cptcodes", E.conform_cpt(b.read()), E.CPT_SPEC), ("bronze.cpt_codes",)),
        Step("silver.npi_extract", lambda b: history("silver/npi_extract", silver.registry_loads(b.read()), E.NPI_SPEC), ("bronze.npi",)),
        Step("silver.icd_codes", lambda b: snapshot("silver/icd_codes", silver.silver_icd_codes(b.read())), ("bronze.icd_codes",)),
        Step("silver.providers", lambda b: snapshot("silver/providers", silver.silver_providers(b.read())), ("bronze.providers",)),
        Step("silver.departments", lambda b: snapshot("silver/departments", silver.silver_departments(b.read())), ("bronze.departments",)),
        Step("gold.dim_patients", lambda s: published("dim_patients", gold.dim_patients(s.read())), ("silver.patients",)),
        Step("gold.dim_providers", lambda s: published("dim_providers", gold.dim_providers(s.read())), ("silver.providers",)),
        Step("gold.dim_departments", lambda s: published("dim_departments", gold.dim_departments(s.read())), ("silver.departments",)),
        Step("gold.dim_cpt_codes", lambda s: published("dim_cpt_codes", gold.dim_cpt_codes(s.read(), as_of)), ("silver.cptcodes",)),
        Step("gold.dim_icd_codes", lambda s: published("dim_icd_codes", gold.dim_icd_codes(s.read(), as_of)), ("silver.icd_codes",)),
        Step("gold.dim_npi", lambda s: published("dim_npi", gold.dim_npi(s.read(), as_of)), ("silver.npi_extract",)),
        Step("gold.fact_transactions", lambda s: published("fact_transactions", gold.fact_transactions(s.read(), as_of)), ("silver.transactions",)),
    ])
    report = report_of(results)
    rows = spark.createDataFrame(report, REPORT_SCHEMA)
    store("audit/refreshes").commit(rows.withColumn("as_of", F.lit(as_of).cast("timestamp")), mode="append")
    if any(status != "ok" for _, status, *_ in report):
        raise RefreshFailed(report)
    return rows
