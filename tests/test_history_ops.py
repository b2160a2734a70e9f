"""Type-2 history on small hand-built batches, and the two merge forms agreeing."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec, scd2_merge, scd2_replay, scd2_replay_loop
from medledger.plans import silver
from medledger.plans.silver import apply_load
from medledger.sources.state import VersionedTable

SPEC = HistorySpec(key="k", columns=("k", "a", "b", "m"), order_by=("m",))
SCHEMA = "k string, a string, b int, m int, as_of timestamp"
T1, T2, T3 = (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1))


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def history(spark, data, spec=SPEC):
    return sorted((tuple(r) for r in scd2_replay(rows(spark, data), spec).collect()), key=repr)


def looped(spark, data, spec=SPEC):
    df = rows(spark, data)
    loads = sorted({d[-1] for d in data})
    out = scd2_replay_loop(df, spec, loads, checkpoint=False)
    return sorted((tuple(r) for r in out.collect()), key=repr)


def test_first_load_and_replay(spark):
    got = history(spark, [("x", "A", 1, 1, T1), ("x", "A", 1, 1, T2)])
    assert got == [("x", "A", 1, 1, T1, T1, True)]


def test_change_closes_and_inserts(spark):
    got = history(spark, [("x", "A", 1, 1, T1), ("x", "B", 1, 2, T2)])
    assert got == sorted([("x", "A", 1, 1, T1, T2, False), ("x", "B", 1, 2, T2, T2, True)], key=repr)


def test_change_back_gives_three_versions(spark):
    got = history(spark, [("x", "A", 1, 1, T1), ("x", "B", 1, 2, T2), ("x", "A", 1, 1, T3)])
    assert [r[-1] for r in sorted(got, key=lambda r: r[4])] == [False, False, True]
    assert len(got) == 3


def test_absent_key_stays_current(spark):
    got = history(spark, [("x", "A", 1, 1, T1), ("y", "A", 1, 1, T2)])
    assert ("x", "A", 1, 1, T1, T1, True) in got


def test_change_to_null_is_a_change_and_compat_misses_it(spark):
    data = [("x", "A", 1, 1, T1), ("x", "A", None, 1, T2)]
    assert len(history(spark, data)) == 2
    compat = SPEC.with_(null_safe=False, dedupe_null_keys=False)
    assert looped(spark, data, compat) == [("x", "A", 1, 1, T1, T1, True)]


def test_null_key_rows_kept_once_per_content(spark):
    data = [(None, "A", 1, 1, T1), (None, "A", 1, 1, T2), (None, "B", 1, 1, T2)]
    got = history(spark, data)
    assert got == sorted([(None, "A", 1, 1, T1, T1, True), (None, "B", 1, 1, T2, T2, True)], key=repr)
    compat = SPEC.with_(null_safe=False, dedupe_null_keys=False)
    assert len(looped(spark, data, compat)) == 3


def test_repeated_key_in_one_load_keeps_latest(spark):
    got = history(spark, [("x", "A", 1, 1, T1), ("x", "B", 1, 5, T1), ("x", "C", 1, 3, T1)])
    assert got == [("x", "B", 1, 5, T1, T1, True)]


def test_ties_break_on_remaining_columns_null_lowest(spark):
    got = history(spark, [("x", None, 1, 1, T1), ("x", "A", 1, 1, T1), ("x", "A", None, 1, T1)])
    assert got == [("x", "A", 1, 1, T1, T1, True)]


def test_late_older_row_becomes_current(spark):
    got = history(spark, [("x", "B", 1, 5, T1), ("x", "A", 1, 2, T2)])
    assert sorted(got, key=lambda r: r[4])[-1] == ("x", "A", 1, 2, T2, T2, True)


# Made-up batches: a key in {x, y, NULL}, two small value columns, up to four loads.
cell = st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["A", "B", None]),
                 st.sampled_from([1, 2, None]), st.sampled_from([1, 2, None]),
                 st.sampled_from([T1, T2, T3]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell, min_size=1, max_size=12))
def test_replay_equals_load_by_load_merge(spark, data):
    assert history(spark, data) == looped(spark, data)
    got = history(spark, data)
    current_keys = [r[0] for r in got if r[-1] and r[0] is not None]
    assert len(current_keys) == len(set(current_keys))


def test_merge_is_idempotent(spark):
    first = scd2_merge(None, rows(spark, [("x", "A", 1, 1, T1)]).drop("as_of"), SPEC, T1)
    again = scd2_merge(first, rows(spark, [("x", "A", 1, 1, T1)]).drop("as_of"), SPEC, T2)
    assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_load_by_load_equals_replay(spark, request, which, tmp_path):
    """Committing each load to a versioned table gives the replayed history."""
    from medledger.plans import entities as E
    from medledger.sources.tables import RawTables

    raw = RawTables(spark, request.getfixturevalue(which))
    conformed = E.conform_transactions(raw.emr_transactions)
    store = VersionedTable(spark, str(tmp_path / "transactions"))
    silver.replay_into(store, conformed, E.TRANSACTIONS_SPEC)
    want = silver.history_from_loads(conformed, E.TRANSACTIONS_SPEC)
    got = store.read().select(*E.TRANSACTIONS_SPEC.output_columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # replaying the last load again changes nothing
    last = silver.load_times(conformed)[-1]
    assert apply_load(store, conformed.filter(F.col("as_of") == last).drop("as_of"),
                      E.TRANSACTIONS_SPEC, last) is None


def test_icd_retitle_stays_current_and_compat_drops_it(spark):
    schema = "icd_code string, code_description string, fetched_at timestamp"
    # made-up diagnosis codes: one retitled in the second fetch, one added
    leaves = spark.createDataFrame([("A1", "old", T1), ("A1", "new", T2), ("B2", "b", T2)], schema)
    got = {r.icd_code: (r.code_description, r.inserted_date, r.updated_date, r.is_current_flag)
           for r in silver.silver_icd_codes(leaves).collect()}
    assert got == {"A1": ("new", T1.date(), T2.date(), True), "B2": ("b", T2.date(), T2.date(), True)}
    compat = {r.icd_code: r.is_current_flag for r in silver.silver_icd_codes(leaves, compat=True).collect()}
    assert compat == {"A1": False, "B2": True}


def test_hot_key_copies_collapse(spark):
    """One key holding a third of all rows (repeated copies) still gives one version per change."""
    hot = [("hot", "A", 1, 1, T1)] * 3000 + [("hot", "B", 1, 2, T2)] * 1000
    cold = [(f"k{i}", "A", i % 3, 1, T1 if i % 2 else T2) for i in range(8000)]
    got = history(spark, hot + cold)
    hot_rows = [r for r in got if r[0] == "hot"]
    assert hot_rows == [("hot", "A", 1, 1, T1, T2, False), ("hot", "B", 1, 2, T2, T2, True)]
    assert len(got) == 2 + 8000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_then_incremental_equals_replay(spark, request, which, tmp_path):
    """A history backfilled in one pass and then given the next load equals a full replay."""
    from medledger.plans import entities as E
    from medledger.sources.tables import RawTables

    conformed = E.conform_claims(RawTables(spark, request.getfixturevalue(which)).claim_files)
    loads = silver.load_times(conformed)
    early = conformed.filter(F.col("as_of") < loads[-1])
    store = VersionedTable(spark, str(tmp_path / "claims"))
    silver.commit_months(store, silver.by_first_month(silver.history_from_loads(early, E.CLAIMS_SPEC), E.CLAIMS_SPEC), loads[-2], None)
    silver.replay_into(store, conformed.filter(F.col("as_of") > loads[-2]), E.CLAIMS_SPEC)
    got = store.read().select(*E.CLAIMS_SPEC.output_columns)
    want = silver.history_from_loads(conformed, E.CLAIMS_SPEC)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_and_split_loads_equal_replay(spark, request, which, tmp_path):
    """Rows of a load that come after later loads, or in pieces, get their place in the history."""
    from medledger.plans import entities as E
    from medledger.sources.tables import RawTables

    raw, spec = RawTables(spark, request.getfixturevalue(which)), E.PATIENTS_SPEC
    conformed = E.conform_patients(raw.emr_patients_a, raw.emr_patients_b)
    loads = silver.load_times(conformed)
    late = F.coalesce((F.col("as_of") == loads[1]) | (F.crc32(F.col("src_patientid").cast("string").cast("binary")) % 3 == 0), F.lit(False))
    store = VersionedTable(spark, str(tmp_path / "patients"))
    silver.replay_into(store, conformed.filter(~late), spec)
    silver.replay_into(store, conformed, spec)
    want = silver.history_from_loads(conformed, spec)
    got = store.read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = store.latest()["seq"]
    silver.replay_into(store, conformed, spec)
    assert store.latest()["seq"] == before


def test_loads_applied_to_current_rows_alone_give_the_whole_history(spark):
    """With and without checkpoints, from nothing or from a stored history."""
    rows = spark.createDataFrame([("x", "A", 1), ("x", "B", 2), ("y", "A", 2), (None, "A", 1), (None, "A", 2), ("x", "A", 3)], "k string, v string, as_of int")
    spec = HistorySpec(key="k", columns=("k", "v"), order_by=("v",), stamp_type="int", null_safe=False, dedupe_null_keys=False)
    merged = None
    for load in (1, 2, 3):
        merged = scd2_merge(merged, rows.where(f"as_of = {load}").drop("as_of"), spec, load)
    want = sorted(map(str, merged.collect()))
    assert len(want) == 6
    for checkpoint in (False, True):
        assert sorted(map(str, scd2_replay_loop(rows, spec, [1, 2, 3], checkpoint=checkpoint).collect())) == want
        first = scd2_replay_loop(rows, spec, [1], checkpoint=checkpoint)
        assert sorted(map(str, scd2_replay_loop(rows, spec, [2, 3], history=first, checkpoint=checkpoint).collect())) == want
