"""Writing tables: Parquet folders and catalog tables.

Folder writes go through :class:`VersionedTable`, so "overwrite" commits
a new snapshot instead of deleting the folder a job may still be reading.
Catalog tables use Spark's own DDL and ``insertInto`` for deployments
that publish through a metastore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from medledger.sources.state import VersionedTable


def parquet_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``; returns the table as read back."""
    table = VersionedTable(df.sparkSession, path)
    table.commit(df, mode="replace")
    return table.read()


def parquet_append(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` to the table at ``path``, duplicates included; returns the whole table."""
    table = VersionedTable(df.sparkSession, path)
    table.commit(df, mode="append")
    return table.read()


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_create(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create the namespace and a Parquet table if absent; existing rows survive."""
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.')[0]}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet")


def table_save(df: DataFrame, name: str) -> None:
    """Save a DataFrame as a named table, replacing it."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def bucketed_save(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` in ``buckets`` files by the hash of ``key``, each sorted by it; returns it as read by ``name``.

    Two tables saved with one number of buckets join on their keys, or are grouped by them, without a shuffle.
    Each run makes a table of its own and then points the view ``name`` to it. So a query that still reads the
    rows of an earlier run can finish, and a run that stops midway changes nothing.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.')[0]}`")
    stored = f"{name}_{uuid.uuid4().hex[:12]}"
    # dealt out by the same hash, so that each bucket is one file
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(stored)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {stored}")
    return spark.table(name)


def table_refresh(df: DataFrame, name: str) -> None:
    """Truncate and reload a named table in one statement, columns matched by name."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=True)


def table_at(name: str, table: VersionedTable) -> None:
    """Let the catalog table ``name`` show the latest state of ``table``; no file is copied or deleted.

    The state must be one write, as after a replacing commit.
    """
    spark, (run,) = table.spark, table.latest()["runs"]
    path = table.path_of(run)
    if not spark.catalog.tableExists(name):
        if "." in name:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.')[0]}`")
        spark.catalog.createTable(name, path=path, source="parquet", schema=table.schema())
        return
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
