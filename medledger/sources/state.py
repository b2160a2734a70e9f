"""Table state on plain Parquet: a new folder per run and one pointer.

Spark has no ``MERGE`` on Parquet, and overwriting a folder that the same
job reads destroys it. Each run therefore writes to a folder of its own,
and a pointer, a small JSON file, names the runs that make up the table now:

    <root>/data/_run=<run>/...
    <root>/pointers/<number>.json

The pointer is written last (a hidden file renamed into place), so readers
never see a run that stopped midway: its folder exists but nothing names
it. Nothing is deleted, and earlier states stay readable.

A table may be partitioned by a column. Spark writes and reads the
partitions, and each is read from the newest run that has it. So a run
replaces the partitions it writes to and leaves the others as they are.
A partition column whose name starts with ``_`` only lays the table out and
is left out when the table is read.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "_run"


def instant(value) -> dt.datetime | None:
    """A timezone-aware UTC datetime from a collected timestamp or an ISO text.

    Collected timestamps are naive local times; naive text is read as UTC,
    the zone every job runs in.
    """
    if value is None:
        return None
    if isinstance(value, str):
        v = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def iso(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        # collected timestamps are naive local times; store the instant with its offset
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


class VersionedTable:
    """A table whose every state is a set of immutable Parquet folders, one per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict | None = None

    # -- the pointer -------------------------------------------------------
    def _fs(self, path: str):
        """The Hadoop file system and path object for ``path`` (local, HDFS or object store)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def state(self, number: int) -> dict:
        """The latest or an earlier state, as its pointer describes it."""
        fs, p = self._fs(f"{self.root}/pointers/{number:08d}.json")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def latest(self) -> dict | None:
        """The newest state, or None for a table never written.

        A table has one writer; the state this object committed last is
        remembered, so only a table first opened here is looked up in storage.
        """
        if self._known is None:
            fs, folder = self._fs(f"{self.root}/pointers")
            if fs.isDirectory(folder.getParent()) and fs.exists(folder):
                names = [st.getPath().getName() for st in fs.listStatus(folder)]
                numbers = [int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith(".")]
                self._known = self.state(max(numbers)) if numbers else None
        return self._known

    def last_as_of(self) -> str | None:
        m = self.latest()
        return None if m is None else m["as_of"]

    def schema(self) -> T.StructType | None:
        m = self.latest()
        return None if m is None else T.StructType.fromJson(json.loads(m["schema"]))

    def applied(self) -> dict:
        """The marks of what the latest state holds (see :meth:`commit`)."""
        m = self.latest()
        return {} if m is None else m["applied"]

    def path_of(self, run: str) -> str:
        return f"{self.root}/data/{RUN}={run}"

    # -- reads -------------------------------------------------------------
    def read(self, state: dict | None = None, layout: bool = False) -> DataFrame | None:
        """Every row of the latest state, or of an earlier one; None for a table never written.

        Filters on the column that partitions the table limit the folders that are read. ``layout`` keeps
        that column if it only lays the table out.
        """
        m = state or self.latest()
        if m is None:
            return None
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        columns = [f"`{c}`" for c in schema.names if layout or c != m["partitioned_by"] or not c.startswith("_")]
        paths = [self.path_of(run) for run in m["runs"]]
        if not m["partitioned_by"]:
            return self.spark.read.schema(schema).parquet(*paths).select(*columns)
        # the values of both columns stand in the folder names
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])).option("basePath", f"{self.root}/data").parquet(*paths)
        column = F.col(f"`{m['partitioned_by']}`")
        place = F.concat(F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("-")), F.lit("/"), F.col(RUN))
        if len(paths) > 1:
            newest = rows.groupBy(column).agg(F.max(RUN).alias(RUN)).select(place)  # a row per partition
            rows = rows.where(place.isin([r[0] for r in newest.collect()]))
        return rows.select(*columns)

    def read_run(self, state: dict) -> DataFrame:
        """Only the rows written by the run that committed ``state``."""
        return self.read({**state, "runs": state["runs"][-1:]})

    # -- writes ------------------------------------------------------------
    def commit(self, rows: DataFrame, as_of=None, mode: str = "replace", partitioned_by: str | None = None,
               applied: dict | None = None) -> dict:
        """Write ``rows`` to a new run's folder and switch to the new state, which is returned.

        ``mode`` is 'replace' (the rows become the whole table), 'append' (they are added) or 'partitions' (each value of
        ``partitioned_by`` present, NULL included, replaces that partition). ``applied`` adds marks of what the
        state now holds, such as loads, to those noted before.
        """
        m = self.latest()
        number = 0 if m is None else m["seq"] + 1
        run, observed = f"{number:08d}-{uuid.uuid4().hex[:12]}", Observation()
        writer = rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        (writer.partitionBy(partitioned_by) if partitioned_by else writer).parquet(self.path_of(run))
        return self._switch({
            "seq": number,
            "as_of": iso(as_of),
            "runs": [*(m["runs"] if m and mode != "replace" else []), run],
            "partitioned_by": partitioned_by,
            "schema": rows.schema.json(),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "rows_written": int(observed.get["rows"]),
            "applied": {**self.applied(), **(applied or {})},
        })

    def note(self, as_of, applied: dict) -> dict:
        """Add marks to the latest state; its rows stay as they are."""
        m = self.latest()
        return self._switch({**m, "seq": m["seq"] + 1, "as_of": iso(as_of), "rows_written": 0, "applied": {**m["applied"], **applied}})

    def _switch(self, state: dict) -> dict:
        """Write the pointer under a hidden name, then rename it into place."""
        name = f"{state['seq']:08d}.json"
        fs, tmp = self._fs(f"{self.root}/pointers/.{name}.{uuid.uuid4().hex[:12]}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(state).encode("utf-8")))
        finally:
            out.close()
        _, final = self._fs(f"{self.root}/pointers/{name}")
        if not fs.rename(tmp, final):
            raise IOError(f"could not commit {final}")
        self._known = state
        return state
