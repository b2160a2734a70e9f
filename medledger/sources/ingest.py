"""Configured ingestion of EMR tables into bronze, with a load log.

The load configuration has one row per (site, source table): its load
type, watermark column, active flag and bronze target. A full load
replaces the bronze table; an incremental load appends the rows whose
watermark is on or after the cutoff, the time of the last logged load of
that (site, table). Each copy is counted while it is written
(``DataFrame.observe``), and its log row is appended only after the copy
has committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medledger.sources.state import VersionedTable
from medledger.sources.tables import union_by_name
from medledger.steps import Step, run_steps

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("data_source", T.StringType()),
    T.StructField("tablename", T.StringType()),
    T.StructField("numberofrowscopied", T.LongType()),
    T.StructField("watermarkcolumnname", T.StringType()),
    T.StructField("loaddate", T.TimestampType()),
])

Reader = Callable[[str, str], "DataFrame | None"]


def active_load_plan(config: DataFrame, keep_tablename: bool = False) -> DataFrame:
    """Active configured tables with their load type, watermark and bronze target."""
    source_table = F.expr("substr(tablename, instr(tablename, '.') + 1)")
    extra = ["tablename"] if keep_tablename else []
    return config.filter(F.col("is_active") == 1).select(
        "datasource",
        source_table.alias("source_table"),
        "loadtype",
        "watermark",
        F.concat(F.col("targetpath"), F.lit("/"), source_table).alias("target"),
        *extra,
    )


class LoadLog:
    """Append-only log of copies, kept across runs; emptied only by :meth:`reset`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        df = self.table.read()
        return self.spark.createDataFrame([], LOAD_LOG_SCHEMA) if df is None else df

    def append(self, data_source: str, tablename: str, rows: int, watermark: str | None, loaddate) -> None:
        self.append_all([(data_source, tablename, int(rows), watermark)], loaddate)

    def append_all(self, copies: list[tuple], loaddate) -> None:
        """Log copies that ended together: site, table, rows copied and watermark column of each."""
        entries = self.spark.createDataFrame(copies, "data_source string, tablename string, numberofrowscopied bigint, watermarkcolumnname string")
        self.table.commit(entries.withColumn("loaddate", F.lit(loaddate).cast("timestamp")), mode="append")

    def reset(self) -> None:
        self.table.commit(self.spark.createDataFrame([], LOAD_LOG_SCHEMA), mode="replace")

    def cutoffs(self) -> dict:
        """The last logged load time of every (site, table)."""
        last = self.read().groupBy("data_source", "tablename").agg(F.max("loaddate").alias("c"))
        return {(r["data_source"], r["tablename"]): r["c"] for r in last.collect()}

    def cutoff(self, data_source: str, tablename: str):
        """The last logged load time of (site, table), or None."""
        row = (self.read().filter((F.col("data_source") == data_source) & (F.col("tablename") == tablename))
               .agg(F.max("loaddate").alias("c")).first())
        return None if row is None else row["c"]


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")


def changed_since(df: DataFrame, watermark: str, cutoff) -> DataFrame:
    """Rows whose watermark is NULL or on/after ``cutoff``; a DATE watermark is
    compared with the cutoff's date. The cutoff is a literal, so it pushes down."""
    if cutoff is None:
        return df
    col = resolve_column(df, watermark)
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        bound = F.lit(cutoff).cast("timestamp").cast("date")
    else:
        bound = F.lit(cutoff).cast("timestamp")
    return df.filter(F.col(col).isNull() | (F.col(col) >= bound))


def _copy(rows: DataFrame, target: VersionedTable, mode: str):
    """Write a copy; its row count is observed during the write and kept with the state."""
    state = target.commit(rows, mode=mode)
    return state, int(state["rows_written"] or 0)


def ingest_full(source: DataFrame, datasource: str, target: VersionedTable, log: LoadLog,
                tablename: str, as_of) -> DataFrame:
    """Copy a site's whole table to bronze, replacing what was there, and log the count."""
    rows = source.filter(F.col("datasource") == F.lit(datasource))
    state, n = _copy(rows, target, "replace")
    log.append(datasource, tablename, n, None, as_of)
    return target.read()


def ingest_incremental(source: DataFrame, datasource: str, watermark: str, target: VersionedTable,
                       log: LoadLog, tablename: str, as_of) -> DataFrame:
    """Append a site's rows changed since the last logged load; returns the rows copied."""
    cutoff = log.cutoff(datasource, tablename)
    rows = changed_since(source.filter(F.col("datasource") == F.lit(datasource)), watermark, cutoff)
    state, n = _copy(rows, target, "append")
    log.append(datasource, tablename, n, watermark, as_of)
    return target.read_run(state)


def ingest_from_config(config: DataFrame, readers: Reader, bronze_root: str, log: LoadLog, as_of) -> DataFrame:
    """Load every active configured table by its load type; returns the load log.

    The plan is a handful of configuration rows, so it is read on the
    driver; each copy is a distributed job, and copies run at the same time.
    The copies that succeeded are logged even if another one fails.
    """
    spark, cutoffs, steps, logged = config.sparkSession, log.cutoffs(), [], {}
    for p in active_load_plan(config, True).orderBy("datasource", "source_table").collect():
        source = readers(p["datasource"], p["source_table"])
        if source is None:
            continue
        site, full = p["datasource"], (p["loadtype"] or "").lower() == "full"
        rows = source.filter(F.col("datasource") == F.lit(site))
        if not full:
            rows = changed_since(rows, p["watermark"], cutoffs.get((site, p["tablename"])))
        target, name = VersionedTable(spark, f"{bronze_root}/{p['target']}"), f"{site} {p['tablename']} {len(steps)}"
        logged[name] = (site, p["tablename"], None if full else p["watermark"])
        steps.append(Step(name, lambda rows=rows, target=target, mode="replace" if full else "append": _copy(rows, target, mode)[1]))
    copied = run_steps(spark, steps)
    done = {name: n for name, n in copied.items() if not isinstance(n, Exception)}
    log.append_all([(site, table, done[name], watermark) for name, (site, table, watermark) in logged.items() if name in done], as_of)
    for error in copied.values():
        if isinstance(error, Exception):
            raise error
    return log.read()


def load_watermarks(config: DataFrame, readers: Reader) -> DataFrame:
    """Per active incremental source: highest watermark, rows lacking one and all rows."""
    frames = []
    plan = active_load_plan(config, True).filter(F.lower("loadtype") == "incremental")
    for p in plan.orderBy("datasource", "source_table").collect():
        source = readers(p["datasource"], p["source_table"])
        if source is None:
            continue
        rows = source.filter(F.col("datasource") == F.lit(p["datasource"]))
        col = F.col(resolve_column(rows, p["watermark"]))
        frames.append(rows.agg(
            F.lit(p["datasource"]).alias("datasource"),
            F.lit(p["tablename"]).alias("tablename"),
            F.max(col.cast("timestamp")).alias("max_watermark"),
            F.count_if(col.isNull()).alias("null_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        ))
    if not frames:
        return config.sparkSession.createDataFrame(
            [], "datasource string, tablename string, max_watermark timestamp, null_rows bigint, total_rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower=None, upper=None, num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a source table over JDBC, split into ranges of a numeric or date column.

    With a partition column, ``num_partitions`` tasks each read one
    range, so a large table is pulled in parallel; filters on the result
    are pushed into each range query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", num_partitions))
    return reader.load()


def partitioned_write(table: VersionedTable, rows: DataFrame, column: str) -> DataFrame:
    """Write rows partitioned by ``column``; only the partitions present are replaced."""
    table.commit(rows, mode="partitions", partitioned_by=column)
    return table.read()


def common_type(types: list[T.DataType]) -> T.DataType:
    """The narrowest type that holds the values of all ``types``: the widest number, or text if they have nothing else in common."""
    kinds = list(dict.fromkeys(t.simpleString() for t in types if not isinstance(t, T.NullType))) or ["void"]
    whole, real = ["tinyint", "smallint", "int", "bigint"], ["float", "double"]
    if len(kinds) == 1:
        return next(t for t in types if t.simpleString() == kinds[0])
    for numbers in (whole, ["tinyint", "smallint", "int", *real], real):  # a bigint does not fit into a double
        if set(kinds) <= set(numbers):
            widest = max(kinds, key=numbers.index)
            return T.DoubleType() if widest in real else next(t for t in types if t.simpleString() == widest)
    if set(kinds) == {"date", "timestamp"}:
        return T.TimestampType()
    return T.StringType()


def read_batches(spark: SparkSession, batches: list[str]) -> DataFrame:
    """Parquet batches written in schemas of their own as one table.

    It has every column of any batch, NULL where a batch lacks it, in a type that holds the values of all. Batches with
    the same schema are read by one scan; the order of ``batches`` makes no difference but to that of the columns.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in batches:
        schema = spark.read.parquet(path).schema
        groups.setdefault(schema.simpleString(), (schema, []))[1].append(path)
    types: dict[str, list[T.DataType]] = {}
    for schema, _ in groups.values():
        for field in schema:
            types.setdefault(field.name, []).append(field.dataType)
    common = {name: common_type(found) for name, found in types.items()}
    frames = [spark.read.schema(schema).parquet(*paths).select(*[F.col(f"`{f.name}`").cast(common[f.name]).alias(f.name) for f in schema]) for schema, paths in groups.values()]
    return union_by_name(frames, allow_missing=True)


def schema_evolve(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet batches whose later files gained columns; older rows get NULL there."""
    return spark.read.option("mergeSchema", True).parquet(*paths)
