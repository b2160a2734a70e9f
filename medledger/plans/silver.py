"""Silver pipelines: conform, flag and keep history for each entity.

History tables are computed with :func:`scd2_replay` when all loads are
at hand (a backfill), or with :func:`replay_into` against a
:class:`VersionedTable` as loads arrive (an incremental run, a stream
micro-batch, a rerun after a failure).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.functions.exprs import row_hash, source_key
from medledger.operators.codesets import icd_leaves_all_fetches, registry_rows
from medledger.operators.conform import normalize_columns
from medledger.operators.history import (
    HistorySpec,
    latest_per_key,
    scd2_expire_all,
    scd2_insert,
    scd2_merge_parts,
    scd2_replay,
    scd2_replay_loop,
    unkeyed_versions,
)
from medledger.operators.quality import quarantine_flag
from medledger.plans import entities as E
from medledger.sources.state import VersionedTable, instant, iso

# --------------------------------------------------------------------------
# history entities
# --------------------------------------------------------------------------


def history_from_loads(rows: DataFrame, spec: HistorySpec, null_keys: bool = True) -> DataFrame:
    """Every version after replaying all loads in ``rows`` (one ``as_of`` per load)."""
    return scd2_replay(rows, spec, E.LOAD, null_keys).select(*spec.output_columns)


def current_from_loads(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """The current version of every key after all loads in ``rows``, without audit times.

    It is the key's row of its last load, so one aggregate gives it and no history is built. Rows
    without a key are left out. The result stays hash-partitioned by the key.
    """
    keyed = rows.filter(F.col(spec.key).isNotNull())
    newest = latest_per_key(keyed, [spec.key], (E.LOAD, *spec.order_by), spec.columns)
    return newest.withColumn(spec.current, F.lit(True))


# A stored history is laid out by the month in which a key was first seen. A load mostly changes keys of a few
# months, so only those are read and written again. Rows without a key have a partition of their own.
FIRST_MONTH = "_first_month"


def by_first_month(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """``history`` with the month of each key's first version; NULL for rows without a key."""
    first = F.min(spec.inserted).over(Window.partitionBy(spec.key))
    return history.withColumn(FIRST_MONTH, F.when(F.col(spec.key).isNotNull(), F.date_format(first.cast("timestamp"), "yyyy-MM")))


def history_by_month(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Every version after replaying all loads in ``rows``, with the month of its key.

    The replay knows when a key was first loaded, so the months take no shuffle.
    """
    versions = scd2_replay(rows, spec, E.LOAD, null_keys=False, since="_since")
    keyed = versions.select(*spec.output_columns, F.date_format(F.col("_since").cast("timestamp"), "yyyy-MM").alias(FIRST_MONTH))
    unkeyed = unkeyed_versions(rows, spec, E.LOAD).withColumn(FIRST_MONTH, F.lit(None).cast("string"))
    return keyed.unionByName(unkeyed.select(*spec.output_columns, FIRST_MONTH))


def in_months(months: list) -> Column:
    """Whether a stored row lies in one of ``months`` or has no key."""
    return F.col(FIRST_MONTH).isin(months) | F.col(FIRST_MONTH).isNull()


def stored_months(stored: DataFrame, keys: DataFrame, spec: HistorySpec) -> DataFrame:
    """The month under which each of ``keys`` (a column ``_changed_key``) is stored; reads no other column."""
    places = stored.where(F.col(FIRST_MONTH).isNotNull()).select(F.col(spec.key).alias("_stored_key"), F.col(FIRST_MONTH).alias("_stored_month"))
    return places.join(keys, F.col("_stored_key") == F.col("_changed_key"), "left_semi").distinct()


def months_in(rows: DataFrame, column: str) -> list:
    return [r[0] for r in rows.select(column).distinct().collect() if r[0] is not None]


def changed_keys(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    return rows.filter(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("_changed_key")).distinct()


# The hashes of at most so many keys are sent to every task (some 50 bytes each there).
KEYS_SENT = 4_000_000


def key_hashes(rows: DataFrame, spec: HistorySpec) -> DataFrame | None:
    """The keys in ``rows`` as 64-bit hashes, to be sent to every task; None if they are too many for that."""
    return sent_hashes(rows.filter(F.col(spec.key).isNotNull()), spec.key)


def sent_hashes(rows: DataFrame, *columns: str) -> DataFrame | None:
    """The distinct values of ``columns`` as 64-bit hashes ``_changed``; see :func:`key_hashes`."""
    keys = rows.select(F.xxhash64(*columns).alias("_changed")).distinct().checkpoint()
    return F.broadcast(keys) if keys.count() <= KEYS_SENT else None


def merge_into_part(part: DataFrame, batch: DataFrame, spec: HistorySpec, as_of, hashes: DataFrame | None) -> DataFrame:
    """All rows of a ``part`` of a stored history after one load.

    With the ``hashes`` of the load's keys only rows that it may concern are shuffled for the merge; all others are taken
    from where they lie. A row that merely shares a hash goes through the merge unchanged.
    """
    concerned = F.col(spec.current)
    if hashes is not None:
        part = part.join(hashes, F.xxhash64(spec.key) == F.col("_changed"), "left")
        concerned = concerned & (F.col("_changed").isNotNull() | F.col(spec.key).isNull())
    columns = [*spec.output_columns, FIRST_MONTH]
    merged = scd2_merge_parts(part.filter(concerned).select(*columns), batch, spec, as_of, carried=(FIRST_MONTH,))
    return part.filter(~concerned).select(*columns).unionByName(merged)


def commit_months(store: VersionedTable, rows: DataFrame, as_of, applied: dict | None) -> dict:
    """Write the months in ``rows``, from where the rows lie; other months stay as they are."""
    return store.commit(rows, as_of=as_of, mode="partitions", partitioned_by=FIRST_MONTH, applied=applied)


def apply_load(store: VersionedTable, batch: DataFrame, spec: HistorySpec, as_of, mark: str | None = None) -> dict | None:
    """Merge one whole load into a stored history and commit it as a new state.

    Loads come in order: one whose ``as_of`` is not after the last committed one was already
    applied, so it is skipped and None returned. Where a load may come late or in pieces, use
    :func:`replay_into`. ``mark`` is noted as the state of this load (see :func:`load_marks`).
    """
    last = store.last_as_of()
    if last is not None and instant(as_of) <= instant(last):
        return None
    month = f"{instant(as_of):%Y-%m}"  # of keys that are new
    stored, batch = store.read(layout=True), batch.select(*spec.columns).withColumn(FIRST_MONTH, F.when(F.col(spec.key).isNotNull(), F.lit(month)))
    if stored is None:
        rows = scd2_merge_parts(None, batch, spec, as_of, carried=(FIRST_MONTH,))
    else:
        hashes = key_hashes(batch, spec)
        if hashes is None:
            months = months_in(stored_months(stored, changed_keys(batch, spec), spec), "_stored_month")
        else:
            months = months_in(stored.join(hashes, F.xxhash64(spec.key) == F.col("_changed"), "left_semi"), FIRST_MONTH)
        rows = merge_into_part(stored.where(in_months([month, *months])), batch, spec, as_of, hashes)
    return commit_months(store, rows.select(*spec.output_columns, FIRST_MONTH), as_of, {iso(as_of): mark} if mark else None)


def load_times(rows: DataFrame) -> list:
    """The distinct load times of ``rows``, ascending (one small aggregate)."""
    return [r[0] for r in rows.select(E.LOAD).distinct().orderBy(E.LOAD).collect()]


def in_loads(loads: list) -> Column:
    """Whether a row belongs to one of ``loads``; None stands for rows without a load time."""
    known = F.col(E.LOAD).isin([t for t in loads if t is not None])
    return F.coalesce(known, F.lit(False)) | F.col(E.LOAD).isNull() if None in loads else known


def load_marks(rows: DataFrame, spec: HistorySpec) -> dict:
    """Row count and checksum of each load in ``rows``, whatever their order and however often a row repeats.

    They differ once a load has gained rows; rows that were copied again change nothing.
    """
    distinct = rows.select(E.LOAD, row_hash(spec.columns).alias("row")).distinct()
    found = distinct.groupBy(E.LOAD).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("row").cast("decimal(38,0)")).alias("sum"))
    return {r[0]: f"{r['n']}:{r['sum']}" for r in found.orderBy(E.LOAD).collect()}


def replay_into(store: VersionedTable, landed: DataFrame, spec: HistorySpec, loads: list | None = None) -> VersionedTable:
    """Bring a stored history up to date with all ``landed`` rows, in whatever order they arrived.

    A history that is not stored yet is built in one pass. Loads after the last applied one are merged one by one. If an earlier load is new or has gained
    rows, the keys in it are replayed over all their landed rows, and their versions swapped in.
    Either way the history equals one pass over ``landed``; the same rows again, in part or in
    whole, change nothing and write no files. ``loads`` names the only loads that can have changed, which spares a look at the others.
    """
    landed = landed.select(*spec.columns, E.LOAD)
    marks = load_marks(landed if loads is None else landed.filter(in_loads(loads)), spec)
    applied, last = store.applied(), instant(store.last_as_of())
    changed = [t for t, mark in marks.items() if applied.get(str(iso(t))) != mark]
    if store.latest() is not None and not changed:
        return store
    if last is None or None in changed or any(instant(t) <= last for t in changed):
        return replay_keys(store, landed, spec, {t: marks[t] for t in changed})
    for t in changed:
        apply_load(store, landed.filter(F.col(E.LOAD) == F.lit(t)).drop(E.LOAD), spec, t, marks[t])
    return store


def replay_keys(store: VersionedTable, landed: DataFrame, spec: HistorySpec, changed: dict) -> VersionedTable:
    """Replay every key of the ``changed`` loads (load time to mark) and swap in its versions.

    Only the months under which these keys are stored are written again. A key keeps its month even if
    an earlier version turns up. Without a stored history all keys are replayed. Rows without a key are
    few and have no versions to close, so they are always taken anew.
    """
    stored, key = store.read(layout=True), F.col(spec.key)
    times = [instant(t) for t in [*changed, store.last_as_of()] if t is not None]
    as_of, applied = max(times, default=None), {str(iso(t)): mark for t, mark in changed.items()}
    if stored is None:
        commit_months(store, history_by_month(landed, spec), as_of, applied)
        return store
    keys = changed_keys(landed.filter(in_loads(list(changed))), spec).checkpoint()
    hit = key == F.col("_changed_key")
    # the join leaves the rows of a key together, and so the replay needs no shuffle of its own
    versions = by_first_month(history_from_loads(landed.join(keys, hit, "left_semi"), spec, null_keys=False), spec)
    versions = (versions.join(stored_months(stored, keys, spec), key == F.col("_stored_key"), "left")
                .withColumn(FIRST_MONTH, F.coalesce("_stored_month", FIRST_MONTH)).drop("_stored_key", "_stored_month"))
    unkeyed = unkeyed_versions(landed, spec, E.LOAD).withColumn(FIRST_MONTH, F.lit(None).cast("string"))
    replayed = set_aside(store, versions.unionByName(unkeyed))
    touched = stored.where(in_months(months_in(replayed, FIRST_MONTH)))
    if contents(touched, spec, keys) == contents(replayed, spec):
        store.note(as_of, applied)
    else:
        commit_months(store, touched.filter(key.isNotNull()).join(keys, hit, "left_anti").unionByName(replayed), as_of, applied)
    return store


def set_aside(store: VersionedTable, rows: DataFrame) -> DataFrame:
    """``rows`` written once beside the table, to be read several times."""
    path = f"{store.root}/replayed/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return store.spark.read.schema(rows.schema).parquet(path)


def contents(history: DataFrame, spec: HistorySpec, keys: DataFrame | None = None) -> tuple:
    """How many versions and current versions a history has, and a checksum that no order changes.

    With ``keys`` (a column ``_changed_key``) only their versions and the rows without a key count.
    """
    rows = history.select(F.col(spec.key).alias("_key"), F.col(spec.current).alias("_now"), row_hash(spec.output_columns).alias("_row"))
    if keys is not None:
        rows = rows.join(keys, F.col("_key") == F.col("_changed_key"), "left_semi").unionByName(rows.filter(F.col("_key").isNull()))
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if("_now"), F.sum(F.col("_row").cast("decimal(38,0)"))).first())


def land_new_rows(landed: VersionedTable, rows: DataFrame) -> list:
    """Add the loads in ``rows`` that bring anything new to what has landed, and return them.

    Only hashes of the rows are compared. A load without a new row is not written, so rows may be delivered as often as they
    like; one with new rows is added as it came, and readers count equal rows once.
    """
    known, loads = landed.read(), load_times(rows)
    if known is not None:
        def hashes(of: DataFrame) -> DataFrame:
            return of.select(E.LOAD, row_hash(landed.schema().names).alias("a"), row_hash(landed.schema().names, 1).alias("b"))

        had = hashes(known.filter(in_loads(loads))).drop(E.LOAD)
        loads = load_times(hashes(rows).join(had, ["a", "b"], "left_anti"))
    if loads or known is None:
        landed.commit(rows.filter(in_loads(loads)), mode="append")
    return loads


def write_history(store: VersionedTable | None, rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history of all loads in ``rows``; with a ``store`` it is committed as a new state and read back."""
    if store is None:
        return history_from_loads(rows, spec)
    store.commit(history_by_month(rows, spec), partitioned_by=FIRST_MONTH)
    return store.read()


def silver_patients(site_a: DataFrame, site_b: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    return write_history(store, E.conform_patients(site_a, site_b), E.PATIENTS_SPEC)


def silver_encounters(rows: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    return write_history(store, E.conform_encounters(rows), E.ENCOUNTERS_SPEC)


def silver_transactions(rows: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    return write_history(store, E.conform_transactions(rows), E.TRANSACTIONS_SPEC)


def silver_claims(landing: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    """Claim history; a load is one month of files, loaded the next month at 02:00 UTC."""
    return write_history(store, E.conform_claims(landing), E.CLAIMS_SPEC)


def silver_cpt_codes(files: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    """Procedure code history; a load is one dated file."""
    return write_history(store, E.conform_cpt(normalize_columns(files)), E.CPT_SPEC)


def silver_npi(index: DataFrame, details: DataFrame, store: VersionedTable | None = None) -> DataFrame:
    """Registry history; a load is one fetch, stamped with its UTC date."""
    rows = registry_loads(registry_rows(index, details))
    return write_history(store, rows, E.NPI_SPEC)


def registry_loads(flattened: DataFrame) -> DataFrame:
    """Flattened registry records as rows of their fetch's load."""
    return flattened.select(*E.NPI_COLUMNS, F.col("fetched_at").alias(E.LOAD))


# --------------------------------------------------------------------------
# diagnosis codes: type-1 upsert
# --------------------------------------------------------------------------

ICD_COLUMNS = ("icd_code", "icd_code_type", "code_description", "inserted_date", "updated_date",
               "is_current_flag")


def silver_icd_codes(leaves: DataFrame, compat: bool = False) -> DataFrame:
    """Upsert of leaf codes over all fetches, in fetch order, in one pass.

    ``leaves`` has ``icd_code``, ``code_description`` and ``fetched_at``.
    Within a fetch a code keeps its largest description. The surviving
    description is the last fetch's; ``updated_date`` is the date of the
    last fetch that changed it. With ``compat`` a changed code loses its
    current flag for good (compatibility mode).
    """
    per_fetch = latest_per_key(leaves.filter(F.col("icd_code").isNotNull()),
                               ["icd_code", "fetched_at"], ("code_description",),
                               ["icd_code", "code_description", "fetched_at"])
    w = Window.partitionBy("icd_code").orderBy("fetched_at")
    prev = F.lag("code_description").over(w)
    first = F.lag("fetched_at").over(w).isNull()
    flagged = per_fetch.withColumn("_changed", first | ~F.col("code_description").eqNullSafe(prev)) \
                       .withColumn("_first", first)
    day = F.to_date("fetched_at")
    out = flagged.groupBy("icd_code").agg(
        F.max_by("code_description", "fetched_at").alias("code_description"),
        F.min(day).alias("inserted_date"),
        F.max(F.when(F.col("_changed"), day)).alias("updated_date"),
        F.max((F.col("_changed") & ~F.col("_first")).cast("int")).alias("_ever_changed"),
    )
    current = F.lit(True) if not compat else (F.col("_ever_changed") == 0)
    return out.select("icd_code", F.lit("ICD-10").alias("icd_code_type"), "code_description",
                      "inserted_date", "updated_date", current.alias("is_current_flag"))


def silver_icd_from_nodes(nodes: DataFrame, compat: bool = False) -> DataFrame:
    leaves = icd_leaves_all_fetches(nodes)
    return silver_icd_codes(leaves.select(F.col("code").alias("icd_code"),
                                          F.col("title").alias("code_description"), "fetched_at"),
                            compat=compat)


# --------------------------------------------------------------------------
# snapshots
# --------------------------------------------------------------------------


def silver_providers(rows: DataFrame) -> DataFrame:
    """Providers of all sites, snake-case names, flagged, exact repeats removed."""
    out = rows.select(
        F.col("providerid").alias("provider_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "specialization",
        F.col("deptid").alias("dept_id"),
        F.col("npi").cast("bigint").alias("npi"),
        "datasource",
    )
    out = out.withColumn("is_quarantined", quarantine_flag(["provider_id", "dept_id"]))
    return out.distinct()


def silver_departments(rows: DataFrame) -> DataFrame:
    """Departments of all sites with site-qualified keys; repeats kept."""
    return rows.select(
        source_key("deptid").alias("dept_id"),
        F.col("deptid").alias("src_dept_id"),
        "name",
        "datasource",
        quarantine_flag(["deptid", "name"]).alias("is_quarantined"),
    )


# --------------------------------------------------------------------------
# compatibility modes
# --------------------------------------------------------------------------


def compat_spec(spec: HistorySpec, **kw) -> HistorySpec:
    """Compatibility mode: ``<>`` change tests and NULL keys inserted every run."""
    return spec.with_(null_safe=False, dedupe_null_keys=False, **kw)


def silver_claims_restamp(landing: DataFrame) -> DataFrame:
    """Claim history with the two-statement, restamping merge (compatibility mode).

    Per month: every version of a key, closed ones included, that differs
    from the batch row is closed again at this run's time (so a closed
    version loses its first closing time); then batch rows whose key has
    no current version are inserted. Change tests ignore NULLs and copay.
    """
    rows = E.conform_claims(landing)
    spec = compat_spec(E.CLAIMS_SPEC,
                       tracked=tuple(c for c in E.CLAIM_COLUMNS if c not in ("claimid_key", "copay")))
    history = None
    for t in load_times(rows):
        batch = rows.filter(F.col(E.LOAD) == F.lit(t)).drop(E.LOAD)
        if history is None:
            history = scd2_merge_parts(None, batch, spec, t)
        else:
            history = scd2_expire_all(history, batch, spec, t)
            history = scd2_insert(history, batch, spec, t)
        history = history.checkpoint()
    return history.select(*spec.output_columns)


def silver_transactions_compat(rows: DataFrame) -> DataFrame:
    """Transactions in compatibility mode: integer codes, ``<>`` tests, NULL keys re-inserted."""
    conformed = E.conform_transactions(rows, integer_codes=True)
    spec = compat_spec(E.TRANSACTIONS_SPEC)
    return scd2_replay_loop(conformed, spec, load_times(conformed), E.LOAD).select(*spec.output_columns)


def silver_patients_compat(site_a: DataFrame, site_b: DataFrame) -> DataFrame:
    conformed = E.conform_patients(site_a, site_b)
    spec = compat_spec(E.PATIENTS_SPEC, null_key_copies=2)
    return scd2_replay_loop(conformed, spec, load_times(conformed), E.LOAD).select(*spec.output_columns)


def silver_encounters_compat(rows: DataFrame) -> DataFrame:
    conformed = E.conform_encounters(rows)
    spec = compat_spec(E.ENCOUNTERS_SPEC)
    return scd2_replay_loop(conformed, spec, load_times(conformed), E.LOAD).select(*spec.output_columns)


def silver_claims_compat(landing: DataFrame) -> DataFrame:
    conformed = E.conform_claims(landing)
    spec = compat_spec(E.CLAIMS_SPEC,
                       tracked=tuple(c for c in E.CLAIM_COLUMNS if c not in ("claimid_key", "copay")))
    return scd2_replay_loop(conformed, spec, load_times(conformed), E.LOAD).select(*spec.output_columns)


def silver_cpt_codes_compat(files: DataFrame) -> DataFrame:
    conformed = E.conform_cpt(normalize_columns(files))
    spec = compat_spec(E.CPT_SPEC)
    return scd2_replay_loop(conformed, spec, load_times(conformed), E.LOAD).select(*spec.output_columns)


def silver_npi_compat(index: DataFrame, details: DataFrame) -> DataFrame:
    rows = registry_loads(registry_rows(index, details))
    spec = compat_spec(E.NPI_SPEC)
    return scd2_replay_loop(rows, spec, load_times(rows), E.LOAD).select(*spec.output_columns)
