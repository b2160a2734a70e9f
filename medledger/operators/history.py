"""Type-2 (SCD2) and type-1 history as DataFrame transforms.

Parquet has no ``MERGE``, so a merge is a function from the current rows
and a batch to new rows. Two forms compute the same history:

* :func:`scd2_replay` applies any number of loads in one job. After one
  row per key and load is kept, a version is new exactly when it differs
  from the key's previous load, so ``lag``/``lead`` over loads give every
  version and its closing time. Only hashes of the rows are shuffled for that.
* :func:`scd2_merge_parts` applies one load to the current rows with one
  full outer join. It is what an incremental run, a stream micro-batch
  or a rerun uses.

Rows with a NULL key never match anything. They all hash to one
partition, so they are routed around the key window and join and are
instead deduplicated by content.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions.exprs import row_hash


@dataclass(frozen=True)
class HistorySpec:
    """How one silver table keeps its history.

    ``columns`` are the value columns in output order (key included, audit
    columns excluded). Within a load a key keeps the row that is largest by
    ``order_by`` (NULL lowest) and then by the remaining columns in order.
    ``tracked`` are the columns whose change opens a new version (default:
    every value column but the key).
    """

    key: str
    columns: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    tracked: tuple[str, ...] | None = None
    inserted: str = "audit_insertdate"
    modified: str = "audit_modifieddate"
    current: str = "is_current"
    stamp_type: str = "timestamp"
    null_safe: bool = True
    dedupe_null_keys: bool = True
    null_key_copies: int = 1

    @property
    def tracked_columns(self) -> tuple[str, ...]:
        if self.tracked is not None:
            return self.tracked
        return tuple(c for c in self.columns if c != self.key)

    @property
    def audit_columns(self) -> tuple[str, str, str]:
        return (self.inserted, self.modified, self.current)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return self.columns + self.audit_columns

    def with_(self, **kw) -> "HistorySpec":
        return replace(self, **kw)


# --------------------------------------------------------------------------
# building blocks
# --------------------------------------------------------------------------

def latest_per_key(df: DataFrame, keys, order_by=(), columns=None) -> DataFrame:
    """One row per ``keys``: the largest by ``order_by`` then the other columns, NULL lowest.

    A ``max`` over a struct is an aggregate, so copies of a hot key are
    combined map-side before the shuffle instead of piling into one task.
    """
    keys = list(keys)
    columns = list(columns if columns is not None else df.columns)
    rest = [c for c in columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    if not ordered:
        return df.select(*keys).distinct()
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(ordered)]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    picked = [F.col(f"_best.f{i}").alias(c) for i, c in enumerate(ordered)]
    out = agg.select(*keys, *picked)
    return out.select(*[c for c in columns if c in out.columns] + [k for k in keys if k not in columns])


def differs(new_cols, old_cols, null_safe: bool = True) -> Column:
    """True when any pair of columns differs; NULLs compare as values when ``null_safe``."""
    tests = []
    for lc, rc in zip(old_cols, new_cols):
        if null_safe:
            tests.append(~lc.eqNullSafe(rc))
        else:
            tests.append(F.coalesce(lc != rc, F.lit(False)))
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def detect_changes(history: DataFrame, batch: DataFrame, key: str, tracked, null_safe: bool = True,
                   current: str = "is_current") -> DataFrame:
    """Pair each batch row with the current version of its key.

    Returns the batch rows with ``has_current`` (a current version exists)
    and ``changed`` (some tracked column differs from it). With
    ``null_safe`` false a change to or from NULL is not seen, as with ``<>``.
    ``current`` names the history's flag for current versions.
    """
    tracked = list(tracked)
    cur = history.filter(F.col(current))
    h = cur.select(F.col(key).alias("_h_key"), *[F.col(c).alias(f"_h_{c}") for c in tracked])
    j = batch.join(h, batch[key] == F.col("_h_key"), "left")
    has = F.col("_h_key").isNotNull()
    changed = has & differs([F.col(c) for c in tracked], [F.col(f"_h_{c}") for c in tracked], null_safe)
    return j.select(*[batch[c] for c in batch.columns], has.alias("has_current"), changed.alias("changed"))


def _stamp(value, stamp_type: str) -> Column:
    c = value if isinstance(value, Column) else F.lit(value)
    return c.cast(stamp_type)


# --------------------------------------------------------------------------
# many loads in one job
# --------------------------------------------------------------------------

def scd2_replay(rows: DataFrame, spec: HistorySpec, load_col: str = "as_of", null_keys: bool = True, since: str | None = None) -> DataFrame:
    """Full history after applying every load of ``rows`` in ``load_col`` order.

    ``rows`` holds the conformed value columns plus ``load_col``, the
    as-of time of the load each row belongs to. The result equals running
    :func:`scd2_merge` once per load, in load order, from an empty table.
    Needs null-safe change tests (the default); otherwise replay the loads
    with :func:`scd2_replay_loop`. Without ``null_keys`` only keyed
    versions are returned; they stay hash-partitioned by the key, so a
    later join on the key needs no new shuffle of this side.
    """
    if not spec.null_safe or not spec.dedupe_null_keys or spec.null_key_copies != 1:
        raise ValueError("scd2_replay needs null-safe tests and NULL-key dedupe; use scd2_replay_loop")
    key = spec.key
    cols = list(spec.columns)
    # within a struct a NULL load time equals another one, and so the join below finds it
    keyed = rows.filter(F.col(key).isNotNull()).withColumn(load_col, F.struct(F.col(load_col).alias("at")))
    per_load = latest_per_key(keyed, [key, load_col], spec.order_by, cols)
    marks = version_marks(per_load, spec, load_col)
    kept = per_load.join(marks, (F.col(key) == F.col("_key")) & (F.col(load_col) == F.col("_load")), "left").where(F.coalesce("_new", F.lit(True)))
    at = F.col(load_col)["at"]
    versions = kept.select(
        *cols,
        _stamp(at, spec.stamp_type).alias(spec.inserted),
        _stamp(F.coalesce("_next", at), spec.stamp_type).alias(spec.modified),
        F.col("_next").isNull().alias(spec.current),
        *([_stamp(F.coalesce("_since", at), spec.stamp_type).alias(since)] if since else []),
    )

    if not null_keys:
        return versions
    return versions.unionByName(unkeyed_versions(rows, spec, load_col))


def version_marks(per_load: DataFrame, spec: HistorySpec, load_col: str) -> DataFrame:
    """What sets a key's rows of several loads apart: is one a new version, when did the next one come, when the first.

    Hashes stand for the rows, so that whole rows are not shuffled to lie by their key. A row that is its key's only
    version gets no mark.
    """
    key, tracked = spec.key, spec.tracked_columns
    seen = per_load.select(key, F.col(load_col).alias("_load"), row_hash(tracked).alias("_row0"), row_hash(tracked, 1).alias("_row1"))
    at, of_key = F.col("_load")["at"], Window.partitionBy(key)
    in_order = of_key.orderBy("_load")
    new = F.lag(at).over(in_order).isNull() | differs([F.col(c) for c in ("_row0", "_row1")], [F.lag(c).over(in_order) for c in ("_row0", "_row1")])
    marks = seen.select(key, "_load", new.alias("_new"), F.min(at).over(of_key).alias("_since"))
    following = F.lead(at).over(Window.partitionBy(key, "_new").orderBy("_load"))
    marks = marks.select(F.col(key).alias("_key"), "_load", "_new", "_since", F.when(F.col("_new"), following).alias("_next"))
    return marks.where(~F.col("_new") | F.col("_next").isNotNull() | ~F.col("_since").eqNullSafe(at))


def unkeyed_versions(rows: DataFrame, spec: HistorySpec, load_col: str = "as_of") -> DataFrame:
    """The rows without a key, once per distinct content, as of the first load that has them."""
    first = _stamp(F.col("_first"), spec.stamp_type)
    return (rows.filter(F.col(spec.key).isNull())
            .groupBy(*spec.columns).agg(F.min(load_col).alias("_first"))
            .select(*spec.columns, first.alias(spec.inserted), first.alias(spec.modified), F.lit(True).alias(spec.current)))


def scd2_replay_loop(rows: DataFrame, spec: HistorySpec, loads, load_col: str = "as_of",
                     history: DataFrame | None = None, checkpoint: bool = True) -> DataFrame:
    """Apply loads one at a time, each to the current rows alone (for compatibility modes).

    ``loads`` is the ordered list of load values. The current rows and the versions that a load closes are
    checkpointed after it, so plans do not grow with the count and a closed version is written once.
    """
    current = None if history is None else history.filter(F.col(spec.current))
    closed = [] if history is None else [history.filter(~F.col(spec.current)).select(*spec.output_columns)]
    for value in loads:
        batch = rows.filter(F.col(load_col) == F.lit(value)).drop(load_col)
        merged = scd2_merge_parts(current, batch, spec, value)
        if checkpoint:
            merged = merged.checkpoint()
        current = merged.filter(F.col(spec.current))
        closed.append(merged.filter(~F.col(spec.current)))
    return history if current is None else reduce(DataFrame.unionByName, closed, current)


# --------------------------------------------------------------------------
# one load against the current rows
# --------------------------------------------------------------------------

def empty_history(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    return batch.select(
        *[F.col(c) for c in spec.columns],
        F.lit(None).cast(spec.stamp_type).alias(spec.inserted),
        F.lit(None).cast(spec.stamp_type).alias(spec.modified),
        F.lit(None).cast("boolean").alias(spec.current),
    ).limit(0)


def scd2_merge_parts(current: DataFrame | None, batch: DataFrame, spec: HistorySpec, as_of, carried: tuple[str, ...] = ()) -> DataFrame:
    """Apply one load to the current rows.

    Returns the new current rows (``is_current`` true) and the versions
    this load closed (false). Earlier closed versions are not touched.
    ``carried`` columns stay with a key: a new version takes them from the
    key's current one, and only a new key from the batch.
    """
    key = spec.key
    cols = list(spec.columns)
    stamp = _stamp(as_of, spec.stamp_type)
    if current is None:
        current = empty_history(batch, spec).select("*", *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in carried])
    batch = batch.select(*cols, *carried)

    cur_keyed = current.filter(F.col(key).isNotNull())
    cur_null = current.filter(F.col(key).isNull())
    new_keyed = latest_per_key(batch.filter(F.col(key).isNotNull()), [key], spec.order_by, [*cols, *carried])

    h = cur_keyed.select(*[F.col(c).alias(f"h_{c}") for c in (*spec.output_columns, *carried)])
    b = new_keyed.select(*[F.col(c).alias(f"b_{c}") for c in (*cols, *carried)])
    j = h.join(b, F.col(f"h_{key}") == F.col(f"b_{key}"), "full_outer")
    has_h = F.col(f"h_{key}").isNotNull()
    has_b = F.col(f"b_{key}").isNotNull()
    tracked = list(spec.tracked_columns)
    changed = has_h & has_b & differs(
        [F.col(f"b_{c}") for c in tracked], [F.col(f"h_{c}") for c in tracked], spec.null_safe)
    old = F.struct(
        *[F.col(f"h_{c}").alias(c) for c in cols],
        F.col(f"h_{spec.inserted}").alias(spec.inserted),
        F.when(changed, stamp).otherwise(F.col(f"h_{spec.modified}")).alias(spec.modified),
        (~changed).alias(spec.current),
        *[F.col(f"h_{c}").alias(c) for c in carried],
    )
    new = F.struct(
        *[F.col(f"b_{c}").alias(c) for c in cols],
        stamp.alias(spec.inserted),
        stamp.alias(spec.modified),
        F.lit(True).alias(spec.current),
        *[F.coalesce(F.col(f"h_{c}"), F.col(f"b_{c}")).alias(c) for c in carried],
    )
    emitted = F.array_compact(F.array(F.when(has_h, old), F.when(has_b & (~has_h | changed), new)))
    merged = j.select(F.inline(emitted))

    null_batch = batch.filter(F.col(key).isNull())
    if spec.dedupe_null_keys:
        null_batch = null_batch.distinct()
        seen = cur_null.select(*[F.col(c).alias(f"n_{c}") for c in cols])
        cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"n_{c}")) for c in cols])
        null_batch = null_batch.join(seen, cond, "left_anti")
    elif spec.null_key_copies > 1:
        null_batch = reduce(DataFrame.unionAll, [null_batch] * spec.null_key_copies)
    null_new = null_batch.select(*cols, stamp.alias(spec.inserted), stamp.alias(spec.modified),
                                 F.lit(True).alias(spec.current), *carried)
    return merged.unionByName(cur_null.select(*spec.output_columns, *carried)).unionByName(null_new)


def scd2_merge(history: DataFrame | None, batch: DataFrame, spec: HistorySpec, as_of) -> DataFrame:
    """Full history after applying one load: closed rows plus :func:`scd2_merge_parts`."""
    if history is None:
        return scd2_merge_parts(None, batch, spec, as_of)
    closed = history.filter(~F.col(spec.current))
    current = history.filter(F.col(spec.current))
    return closed.select(*spec.output_columns).unionByName(
        scd2_merge_parts(current, batch, spec, as_of))


def scd2_expire(history: DataFrame, batch: DataFrame, spec: HistorySpec, as_of) -> DataFrame:
    """Close current versions whose batch row differs; attributes are left as they were."""
    parts = scd2_merge_parts(history.filter(F.col(spec.current)), batch, spec, as_of)
    closed_now = parts.filter(~F.col(spec.current))
    gone = closed_now.select(F.col(spec.key).alias("_closed_key"))
    kept = history.filter(F.col(spec.current)).join(
        gone, F.col(spec.key) == F.col("_closed_key"), "left_anti")
    return (history.filter(~F.col(spec.current)).unionByName(closed_now)
            .unionByName(kept.select(*spec.output_columns)))


def scd2_insert(history: DataFrame, batch: DataFrame, spec: HistorySpec, as_of) -> DataFrame:
    """Insert batch rows whose key has no current version (an anti-join), stamped ``as_of``.

    Rows with a NULL key match nothing. They are inserted once per distinct content, or on every run
    (as often as ``null_key_copies`` says) if the spec doesn't dedupe them.
    """
    stamp = _stamp(as_of, spec.stamp_type)
    cur = history.filter(F.col(spec.current) & F.col(spec.key).isNotNull()).select(spec.key)
    keyed = latest_per_key(batch.filter(F.col(spec.key).isNotNull()), [spec.key], spec.order_by,
                           list(spec.columns))
    unkeyed = batch.filter(F.col(spec.key).isNull()).select(*spec.columns)
    if spec.dedupe_null_keys:
        known = history.filter(F.col(spec.key).isNull()).select(*spec.columns)
        unkeyed = unkeyed.distinct().exceptAll(known.distinct())
    else:
        unkeyed = reduce(DataFrame.unionAll, [unkeyed] * spec.null_key_copies)
    new = keyed.join(cur, spec.key, "left_anti").select(*spec.columns).unionByName(unkeyed).select(
        *spec.columns, stamp.alias(spec.inserted), stamp.alias(spec.modified),
        F.lit(True).alias(spec.current))
    return history.unionByName(new)


def scd2_expire_all(history: DataFrame, batch: DataFrame, spec: HistorySpec, as_of) -> DataFrame:
    """The restamping variant of the close step: every version of a key, closed ones
    included, that differs from the key's batch row gets ``is_current`` false and
    ``modified = as_of``, so a closed version loses its first closing time."""
    stamp = _stamp(as_of, spec.stamp_type)
    keyed = latest_per_key(batch.filter(F.col(spec.key).isNotNull()), [spec.key], spec.order_by,
                           list(spec.columns))
    b = keyed.select(*[F.col(c).alias(f"b_{c}") for c in spec.columns])
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in spec.output_columns])
    j = h.join(b, F.col(f"h_{spec.key}") == F.col(f"b_{spec.key}"), "left")
    tracked = list(spec.tracked_columns)
    changed = F.col(f"b_{spec.key}").isNotNull() & differs(
        [F.col(f"b_{c}") for c in tracked], [F.col(f"h_{c}") for c in tracked], spec.null_safe)
    return j.select(
        *[F.col(f"h_{c}").alias(c) for c in spec.columns],
        F.col(f"h_{spec.inserted}").alias(spec.inserted),
        F.when(changed, stamp).otherwise(F.col(f"h_{spec.modified}")).alias(spec.modified),
        F.when(changed, F.lit(False)).otherwise(F.col(f"h_{spec.current}")).alias(spec.current),
    )


# --------------------------------------------------------------------------
# type-1 upsert
# --------------------------------------------------------------------------

def upsert(target: DataFrame | None, batch: DataFrame, key: str, compare, update: dict,
           insert: dict | None = None) -> DataFrame:
    """Type-1 merge on ``key`` with one full outer join.

    A matched row whose ``compare`` columns differ (NULL-safe) takes the
    expressions in ``update`` (written over ``b_<col>`` for batch values and
    ``t_<col>`` for target values); other matched rows stay. Unmatched
    batch rows are inserted with ``insert`` overrides applied.
    """
    cols = batch.columns if target is None else target.columns
    insert = insert or {}
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns])
    if target is None:
        return b.select(*[insert.get(c, F.col(f"b_{c}")).alias(c) for c in cols])
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_target"))
    j = t.join(b.withColumn("_in_batch", F.lit(True)), F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    has_t = F.col("_in_target").isNotNull()
    has_b = F.col("_in_batch").isNotNull()
    changed = has_t & has_b & differs([F.col(f"b_{c}") for c in compare],
                                      [F.col(f"t_{c}") for c in compare])
    out = []
    for c in cols:
        ins = insert.get(c, F.col(f"b_{c}") if f"b_{c}" in b.columns else F.lit(None))
        upd = update.get(c, F.col(f"t_{c}"))
        out.append(F.when(~has_t, ins).when(changed, upd).otherwise(F.col(f"t_{c}")).alias(c))
    return j.select(*out)
