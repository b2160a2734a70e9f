"""Gold by name: the star schema as catalog tables, and a profile of every column as analysts read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.sources.sinks import table_at
from medledger.sources.state import VersionedTable
from medledger.sources.tables import union_by_name
from medledger.steps import Step, run_steps


def publish_by_name(spark: SparkSession, folder: str, tables: dict[str, DataFrame], schema: str = "gold") -> None:
    """Reload each of ``tables`` below ``folder`` and show it as ``<schema>.<name>``, created if absent.

    Readers see a table's old rows until its new ones are complete. If a table can't be loaded the others
    still are, and the run ends with its error.
    """
    def load(name: str) -> None:
        table = VersionedTable(spark, f"{folder}/{name}")
        table.commit(tables[name])
        table_at(f"{schema}.{name}", table)

    for result in run_steps(spark, [Step(name, lambda name=name: load(name)) for name in tables]).values():
        if isinstance(result, Exception):
            raise result


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """A row per column: all rows, NULLs and different values, compared exactly.

    One scan gives every column's values, which are counted before they are shuffled; so a column with few values
    costs little, and one value on most rows is no burden.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in table.columns])).alias("v")
    counted = table.select(values).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct"))
    # an empty table has its columns too
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    zero = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", F.coalesce("n", zero).alias("row_count"),
                                                           F.coalesce("nulls", zero).alias("null_count"), F.coalesce("distinct", zero).alias("distinct_count"))


def catalog_profile(spark: SparkSession, names: list[str], schema: str = "gold") -> DataFrame:
    """The profiles of catalog tables, read by name."""
    return union_by_name([column_profile(spark.table(f"{schema}.{name}"), name) for name in names])
