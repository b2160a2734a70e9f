"""From landed files to gold: claim and procedure code CSV files and saved code service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.exprs import site_from_path
from medledger.operators.codesets import registry_rows
from medledger.operators.conform import normalize_columns
from medledger.plans import bronze, gold, silver
from medledger.plans import entities as E
from medledger.sources.sinks import table_at
from medledger.sources.state import VersionedTable
from medledger.sources.tables import csv_scan, json_scan, union_by_name

# Saved responses of the diagnosis code service, one tree node each, and of the provider registry.
TREE_NODE = "url string, child array<string>, code string, title struct<`@value`: string>, fetched_at timestamp"
REGISTRY_RECORD = "number string, enumeration_type string, basic array<struct<key: string, value: string>>, fetched_at timestamp"


def land_files(spark: SparkSession, files: str, index: DataFrame, folder: str, as_of, catalog_table: str) -> DataFrame:
    """Take the files below ``files`` through bronze, silver and gold under ``folder``; returns the row counts.

    ``files`` has the subfolders ``claims`` and ``cptcodes`` (CSV files with a header) and ``icd`` and
    ``npi`` (saved responses as JSON lines); ``index`` lists the provider numbers to keep. Each zone is
    computed from the zone before it and replaces its last state, so a second run on the same files
    gives the same tables. ``catalog_table`` shows the registry extract. There is one row per entity;
    ``gold_rows`` is NULL for claims, which have no table in gold.
    """
    def write(name: str, rows: DataFrame) -> DataFrame:
        return gold.publish(VersionedTable(spark, f"{folder}/{name}"), rows)

    landed = {
        "claims": csv_scan(spark, f"{files}/claims", with_path=True, multiline=True),
        "cpt_codes": csv_scan(spark, f"{files}/cptcodes", with_path=True, multiline=True),
        "icd_codes": json_scan(spark, f"{files}/icd", TREE_NODE),
        "npi": json_scan(spark, f"{files}/npi", REGISTRY_RECORD),
    }
    # bronze keeps file names and fetch times, since they tell silver which load a row belongs to
    bronzed = {
        "claims": write("bronze/claims", landed["claims"].withColumn("datasource", site_from_path("file_path"))),
        "cpt_codes": write("bronze/cpt_codes", normalize_columns(landed["cpt_codes"])),
        "icd_codes": write("bronze/icd_codes", bronze.icd_bronze_rows(landed["icd_codes"])),
        "npi": write("bronze/npi", registry_rows(index, landed["npi"])),
    }
    table_at(catalog_table, VersionedTable(spark, f"{folder}/bronze/npi"))
    silvered = {
        "claims": write("silver/claims", silver.silver_claims(bronzed["claims"])),
        "cpt_codes": write("silver/cpt_codes", silver.silver_cpt_codes(bronzed["cpt_codes"])),
        "icd_codes": write("silver/icd_codes", silver.silver_icd_codes(bronzed["icd_codes"])),
        "npi": write("silver/npi", silver.history_from_loads(silver.registry_loads(bronzed["npi"]), E.NPI_SPEC)),
    }
    published = {
        "cpt_codes": write("gold/dim_cpt_codes", gold.dim_cpt_codes(silvered["cpt_codes"], as_of)),
        "icd_codes": write("gold/dim_icd_codes", gold.dim_icd_codes(silvered["icd_codes"], as_of)),
        "npi": write("gold/dim_npi", gold.dim_npi(silvered["npi"], as_of)),
    }
    return zone_counts({"landed": landed, "bronze": bronzed, "silver": silvered, "gold": published})


def zone_counts(zones: dict) -> DataFrame:
    """One row per entity with the rows it has in each zone, and its quarantined silver rows."""
    counts = []
    for zone, tables in zones.items():
        for entity, rows in tables.items():
            flagged = F.count_if("is_quarantined") if "is_quarantined" in rows.columns else F.lit(0).cast("long")
            counts.append(rows.agg(F.count(F.lit(1)).alias("n"), flagged.alias("flagged")).select(
                F.lit(entity).alias("entity"), F.lit(zone).alias("zone"), "n", "flagged"))

    def of(zone: str, column: str = "n"):
        return F.max(F.when(F.col("zone") == zone, F.col(column)))

    return union_by_name(counts).groupBy("entity").agg(
        of("landed").alias("landed_rows"), of("bronze").alias("bronze_rows"), of("silver").alias("silver_rows"),
        of("silver", "flagged").alias("quarantined_rows"), of("gold").alias("gold_rows"))
