"""Bronze: raw inputs landed as Parquet in their source shape.

Each bronze table is a :class:`VersionedTable`: a run that "overwrites"
commits a new snapshot, an appending run adds a folder, so a stopped run
never leaves a half-written table behind and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions.exprs import site_from_path
from medledger.operators import codesets
from medledger.operators.conform import normalize_columns
from medledger.plans.entities import CLAIM_TEXT_COLUMNS
from medledger.sources.sinks import table_at
from medledger.sources.state import VersionedTable, iso

ICD_BRONZE_COLUMNS = ("icd_code", "icd_code_type", "code_description", "inserted_date", "updated_date",
                      "is_current_flag")
NPI_BRONZE_COLUMNS = ("npi_id", "first_name", "last_name", "position", "organisation_name",
                      "last_updated", "refreshed_at")


def claims_landing_to_bronze(lines: DataFrame) -> DataFrame:
    """Claim lines as text, tagged 'hosa' / 'hosb' by their file path; the path is dropped."""
    return lines.select(*[F.col(c).cast("string").alias(c) for c in CLAIM_TEXT_COLUMNS],
                        site_from_path("file_path").alias("datasource"))


def bronze_claims(lines: DataFrame, folder: str) -> DataFrame:
    """Land every claim line in bronze, replacing its previous content."""
    table = VersionedTable(lines.sparkSession, f"{folder}/claims")
    table.commit(claims_landing_to_bronze(lines), mode="replace")
    return table.read()


def bronze_cpt_codes(files: DataFrame, folder: str) -> DataFrame:
    """Land procedure code lines with normalized column names, replacing the previous content."""
    table = VersionedTable(files.sparkSession, f"{folder}/cpt_codes")
    table.commit(normalize_columns(files), mode="replace")
    return table.read()


def icd_bronze_rows(nodes: DataFrame) -> DataFrame:
    """Leaf codes of every fetch's tree, stamped with the fetch's UTC date."""
    leaves = codesets.icd_leaves_all_fetches(nodes)
    day = F.to_date("fetched_at")
    return leaves.select(
        F.col("code").alias("icd_code"), F.lit("ICD-10").alias("icd_code_type"),
        F.col("title").alias("code_description"), day.alias("inserted_date"),
        day.alias("updated_date"), F.lit(True).alias("is_current_flag"), "fetched_at")


def bronze_icd_codes(nodes: DataFrame, folder: str) -> DataFrame:
    """Walk each fetch's tree and append its leaf codes, one run per fetch; a fetch that is stored already is left alone."""
    table, rows = VersionedTable(nodes.sparkSession, f"{folder}/icd_codes"), icd_bronze_rows(nodes)
    append_fetches(table, rows, ICD_BRONZE_COLUMNS)
    return rows.select(*ICD_BRONZE_COLUMNS) if table.latest() is None else table.read()


def append_fetches(table: VersionedTable, rows: DataFrame, columns=("*",)) -> None:
    """Add the ``rows`` of every ``fetched_at`` that the table does not hold yet."""
    rows, stored = rows.checkpoint(), table.applied()
    for f in [r[0] for r in rows.select("fetched_at").distinct().orderBy("fetched_at").collect()]:
        if iso(f) not in stored:
            table.commit(rows.filter(F.col("fetched_at") == F.lit(f)).select(*columns), as_of=f, mode="append", applied={iso(f): "fetched"})


def npi_bronze_rows(index: DataFrame, details: DataFrame) -> DataFrame:
    return codesets.registry_rows(index, details)


def bronze_npi(index: DataFrame, details: DataFrame, folder: str, table_name: str | None = None) -> DataFrame:
    """Flatten the registry records of indexed numbers, one snapshot per fetch.

    Each fetch replaces the bronze folder (and the catalog table
    ``table_name``, when given); a fetch with no record leaves bronze as it
    was. The returned rows are every fetch's rows together.
    """
    table = VersionedTable(index.sparkSession, f"{folder}/npi")
    rows = npi_bronze_rows(index, details).checkpoint()
    fetches = [r[0] for r in rows.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for f in fetches:
        fetch = rows.filter(F.col("fetched_at") == F.lit(f)).select(*NPI_BRONZE_COLUMNS)
        table.commit(fetch, as_of=f, mode="replace")
        if table_name:
            table_at(table_name, table)
    return rows.select(*NPI_BRONZE_COLUMNS)
