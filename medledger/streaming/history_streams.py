"""Structured Streaming jobs that keep silver history current as files arrive.

Each micro-batch is landed and applied as an incremental batch run does
(:func:`medledger.plans.silver.replay_into`), inside ``foreachBatch``.
Progress lives in the query's checkpoint; the history lives in a
:class:`VersionedTable` whose pointer notes the loads it holds. Files of
one load may come in any order and in several micro-batches, and a stop
and restart anywhere leaves the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medledger.operators.history import latest_per_key
from medledger.plans import entities as E
from medledger.plans.silver import land_new_rows, load_times, replay_into, sent_hashes
from medledger.sources.state import VersionedTable


def claim_files_stream(spark, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim CSV files arriving in ``folder`` as a stream of text lines with their ``file_path``.

    Every column is read as text (no inference), and the path comes from the
    file's metadata, so the site tag and the claim month can be derived.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in E.CLAIM_TEXT_COLUMNS])
    reader = spark.readStream.schema(schema).option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).select("*", F.col("_metadata.file_path").alias("file_path"))


def _apply_loads(store: VersionedTable, spec, conform):
    """Land each micro-batch beside the history, then bring the history up to date with all landed rows.

    Rows that landed before are left out, so a repeated micro-batch changes nothing. If a run stops
    between the two steps, its loads still count as changed when the micro-batch comes again.
    """
    landed = VersionedTable(store.spark, f"{store.root}/landed")

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch).select(*spec.columns, E.LOAD)
        land_new_rows(landed, rows)
        replay_into(store, landed.read(), spec, load_times(rows))
    return run


def _start(stream: DataFrame, fn, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def claims_to_silver(lines: DataFrame, store: VersionedTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep silver claim history from a stream of claim lines with their ``file_path``.

    The files of a month may arrive in any order and in several micro-batches.
    """
    return _start(lines, _apply_loads(store, E.CLAIMS_SPEC, E.conform_claims), checkpoint,
                  "claims_to_silver", available_now)


def patients_to_silver(site_a: DataFrame, site_b: DataFrame, store: VersionedTable, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep silver patient history from both sites' change feeds (one stream each)."""
    both = site_a.unionByName(E.rename_columns(site_b, E.PATIENT_SITE_B_NAMES))
    return _start(both, _apply_loads(store, E.PATIENTS_SPEC, E.conform_patient_rows), checkpoint,
                  "patients_to_silver", available_now)


# Output of the latest-version stream, the key of a transaction, and the order that picks its newest row.
LATEST_COLUMNS = ("transactionid", "datasource", "modifieddate", "paidamount", "paiddate", "loaded_at")
LATEST_KEYS = ("transactionid", "datasource")
LATEST_ORDER = ("modifieddate", "loaded_at")


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest row per (transaction, site), whole: latest modified date (NULL lowest),
    then latest load, then the largest remaining values in column order.

    It is a map-side combined aggregate.
    """
    keyed = changes.filter(F.col("transactionid").isNotNull() & F.col("datasource").isNotNull())
    return latest_per_key(keyed, LATEST_KEYS, LATEST_ORDER, changes.columns)


def latest_transactions(changes: DataFrame) -> DataFrame:
    """Newest version per (transaction, site), as :func:`newest_changes` picks it."""
    return newest_changes(changes).select(*LATEST_COLUMNS)


def news(changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The newest rows in ``changes`` that are newer than what is ``stored`` of their transactions.

    Only stored rows of these transactions are compared; the others are passed over where they lie.
    """
    if stored is None:
        return newest_changes(changes)
    hashes = sent_hashes(changes, *LATEST_KEYS)
    rivals = stored if hashes is None else stored.join(hashes, F.xxhash64(*LATEST_KEYS) == F.col("_changed"), "left_semi")
    both = changes.withColumn("_stored", F.lit(False)).unionByName(rivals.select(*changes.columns, F.lit(True).alias("_stored")))
    return newest_changes(both).filter(~F.col("_stored")).drop("_stored")


def transactions_latest(changes: DataFrame, store: VersionedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain the newest version of each transaction as change rows stream in.

    Each micro-batch adds to ``store`` the rows that are newer than those it has, and :func:`read_latest` picks the newest
    of each transaction. So the stream itself keeps no state, however many transactions there are. A repeated
    micro-batch adds nothing.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        last = store.last_as_of()
        if last is None or int(last) < batch_id:
            store.commit(news(batch, store.read()).withColumn("micro_batch", F.lit(batch_id)), as_of=str(batch_id), mode="append")

    return _start(changes, add, checkpoint, "transactions_latest", available_now)


def read_latest(store: VersionedTable) -> DataFrame:
    """The newest version of each transaction that :func:`transactions_latest` has stored."""
    rows = store.read().select(*LATEST_COLUMNS, "micro_batch")
    return latest_per_key(rows, LATEST_KEYS, ["micro_batch"]).select(*LATEST_COLUMNS)
