"""Reading raw inputs: Parquet tables, headered CSV files and saved JSON responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medledger.sources.state import VersionedTable


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder or file, or the latest state of a table written by this library.

    Filters and projections push into the scan.
    """
    written = VersionedTable(spark, path).read()
    return spark.read.parquet(path) if written is None else written


class RawTables:
    """The raw tables of one landing folder, read lazily as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return parquet_scan(self.spark, self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def csv_scan(spark: SparkSession, glob: str, schema: T.StructType | None = None, with_path: bool = False,
             multiline: bool = False) -> DataFrame:
    """Headered CSV files below a path as text; an empty field is NULL.

    Quotes within a value are doubled. ``with_path`` adds ``file_path``, the file of each row.
    ``multiline`` allows line breaks within values. A file that has any is read by one task; a first scan finds
    those files, and all others are still read in parts.

    Without a schema every column is a string and each file's header is
    checked against the first one, so files whose columns differ fail
    instead of being matched by position.
    """
    options = {"header": True, "escape": '"', "recursiveFileLookup": True}
    if schema is None:
        first = spark.read.options(**options, multiLine=multiline).csv(glob).schema
        schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in first.fields])
    path = F.col("_metadata.file_path")

    def read(whole: bool) -> DataFrame:
        return spark.read.options(**options, enforceSchema=False, multiLine=whole).schema(schema).csv(glob)

    def named(rows: DataFrame) -> DataFrame:
        return rows.select("*", path.alias("file_path")) if with_path else rows

    broken = files_with_open_quotes(spark, glob) if multiline else []
    if not broken:
        return named(read(False))
    return named(read(False).filter(~path.isin(broken))).unionByName(named(read(True).filter(path.isin(broken))))


def files_with_open_quotes(spark: SparkSession, glob: str) -> list[str]:
    """The text files below a path in which a line has an odd number of double quotes.

    A value with a line break opens its quotes on one line and closes them on another.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(glob)
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    return [r.file_path for r in lines.filter(odd).select("_metadata.file_path").distinct().collect()]


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Saved API responses (JSON lines) read with an explicit schema; no inference pass."""
    return spark.read.schema(schema).json(path)


def union_by_name(frames, allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name, duplicates kept; any number of sites."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def union_by_position(frames) -> DataFrame:
    """``UNION ALL`` by position; names come from the first frame."""
    return reduce(DataFrame.union, frames)


def sql_views(spark: SparkSession, frames: dict) -> SparkSession:
    """Expose DataFrames to SQL under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark
