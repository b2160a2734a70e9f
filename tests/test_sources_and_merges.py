"""Sources, sinks, the versioned table and the single-step merge operators."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from medledger.operators.history import (
    HistorySpec,
    detect_changes,
    scd2_expire,
    scd2_expire_all,
    scd2_insert,
    scd2_merge,
    upsert,
)
from medledger.sources.ingest import partitioned_write
from medledger.sources.sinks import parquet_append, parquet_overwrite, table_create, table_refresh
from medledger.sources.state import VersionedTable
from medledger.sources.tables import csv_scan, parquet_scan

SPEC = HistorySpec(key="k", columns=("k", "a"))
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def batch(spark, data):
    return spark.createDataFrame(data, "k string, a string")


def test_csv_scan_reads_text_and_rejects_other_headers(spark, tmp_path):
    # made-up claim files, one with a malformed amount and one with its columns swapped
    good = tmp_path / "good"
    good.mkdir()
    (good / "a_2024_01.csv").write_text("claimid,amount\nC1,10.5\nC2,\n")
    (good / "b_2024_02.csv").write_text("claimid,amount\nC3,$4\n")
    df = csv_scan(spark, str(good / "*.csv"))
    assert dict(df.dtypes) == {"claimid": "string", "amount": "string"}
    assert sorted((r.claimid, r.amount) for r in df.collect()) == [("C1", "10.5"), ("C2", None), ("C3", "$4")]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.csv").write_text("claimid,amount\nC1,1\n")
    (bad / "b.csv").write_text("amount,claimid\n2,C2\n")
    with pytest.raises(Exception):
        csv_scan(spark, str(bad / "*.csv")).collect()


def test_overwrite_append_and_stopped_runs(spark, tmp_path):
    path = str(tmp_path / "t")
    one = batch(spark, [("x", "1"), ("x", "1")])
    assert parquet_overwrite(one, path).count() == 2
    assert parquet_overwrite(one, path).count() == 2
    assert parquet_append(one, path).count() == 4
    assert parquet_scan(spark, path).count() == 4
    table = VersionedTable(spark, path)
    seq = table.latest()["seq"]
    one.write.parquet(f"{path}/data/{seq + 1:08d}-stopped")
    assert VersionedTable(spark, path).read().count() == 4


def test_catalog_table_refresh(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("a", T.StringType())])
    table_create(spark, "ml_test_gold.dim", schema)
    table_refresh(batch(spark, [("x", "1")]), "ml_test_gold.dim")
    table_refresh(batch(spark, [("y", "2"), ("z", "3")]), "ml_test_gold.dim")
    assert sorted(r.k for r in spark.table("ml_test_gold.dim").collect()) == ["y", "z"]
    spark.sql("DROP TABLE ml_test_gold.dim")


def test_detect_changes_null_safe_and_not(spark):
    hist = scd2_merge(None, batch(spark, [("x", "A"), ("y", None)]), SPEC, T1)
    b = batch(spark, [("x", "B"), ("y", "C"), ("z", "D")])
    safe = {r.k: (r.has_current, r.changed) for r in detect_changes(hist, b, "k", ["a"]).collect()}
    assert safe == {"x": (True, True), "y": (True, True), "z": (False, False)}
    plain = {r.k: r.changed for r in detect_changes(hist, b, "k", ["a"], null_safe=False).collect()}
    assert plain == {"x": True, "y": False, "z": False}


def test_expire_then_insert_equals_merge(spark):
    hist = scd2_merge(None, batch(spark, [("x", "A"), ("y", "A")]), SPEC, T1)
    b = batch(spark, [("x", "B"), ("y", "A"), ("z", "C")])
    two_step = scd2_insert(scd2_expire(hist, b, SPEC, T2), b, SPEC, T2)
    one_step = scd2_merge(hist, b, SPEC, T2)
    assert sorted(two_step.collect(), key=repr) == sorted(one_step.collect(), key=repr)


def test_restamping_close_moves_closed_versions(spark):
    hist = scd2_merge(None, batch(spark, [("x", "A")]), SPEC, T1)
    b2 = batch(spark, [("x", "B")])
    hist = scd2_insert(scd2_expire_all(hist, b2, SPEC, T2), b2, SPEC, T2)
    hist = scd2_insert(scd2_expire_all(hist, b2, SPEC, T3), b2, SPEC, T3)
    closed = [r for r in hist.collect() if not r.is_current]
    assert [(r.a, r.audit_modifieddate) for r in closed] == [("A", T3)]


def test_upsert_updates_changed_and_inserts_new(spark):
    target = spark.createDataFrame([("c1", "old", dt.date(2024, 1, 1), dt.date(2024, 1, 1))],
                                   "code string, d string, ins date, upd date")
    b = spark.createDataFrame([("c1", "new"), ("c2", "x")], "code string, d string")
    day = F.lit("2024-02-01").cast("date")
    out = upsert(target, b, "code", ["d"], {"d": F.col("b_d"), "upd": day}, {"ins": day, "upd": day})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("c1", "new", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
                   ("c2", "x", dt.date(2024, 2, 1), dt.date(2024, 2, 1))]


def test_full_refresh_publishes_what_the_jobs_compute(spark, sf001):
    from medledger.plans import jobs
    from medledger.sources.tables import RawTables

    report = {r.step: r for r in jobs.full_refresh_run(spark, sf001).collect()}
    assert all(r.status == "ok" for r in report.values()), [r for r in report.values() if r.status != "ok"]
    fact = VersionedTable(spark, report["gold.fact_transactions"].location).read()
    want = jobs.fact_df(RawTables(spark, sf001))
    assert fact.exceptAll(want).count() == 0 and want.exceptAll(fact).count() == 0
    assert report["gold.fact_transactions"].rows_written == want.count()


def test_late_rows_rewrite_only_the_months_of_their_keys(spark, sf001, tmp_path):
    """A late claim file swaps in the versions of its claims; files of other months stay, and are not read for it."""
    from medledger.plans import entities as E
    from medledger.plans import silver
    from medledger.sources.tables import RawTables

    rows = E.conform_claims(RawTables(spark, sf001).claim_files)
    times = silver.load_times(rows)
    late = (F.col(E.LOAD) == F.lit(times[-4])) & (F.col("datasource") == "hos-b")
    store = VersionedTable(spark, str(tmp_path / "history"))
    silver.replay_into(store, rows.filter(~late), E.CLAIMS_SPEC)
    stored = store.read(layout=True)
    touched = stored.where(silver.in_months(["2024-01"]))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\n]*_first_month#\d+ = 2024-01", touched)
    silver.replay_into(store, rows, E.CLAIMS_SPEC)
    months = {r[0] for r in stored.select(silver.FIRST_MONTH).distinct().collect()}
    written = {r[0] for r in spark.read.parquet(store.path_of(store.latest()["runs"][-1])).select(silver.FIRST_MONTH).distinct().collect()}
    assert written < months and len(written) < len(months) - 1
    want = silver.history_from_loads(rows, E.CLAIMS_SPEC)
    after = VersionedTable(spark, store.root).read()
    assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0


def test_loads_in_any_order_and_copied_overlap_give_one_history(spark, sf001, tmp_path):
    from medledger.plans import entities as E
    from medledger.plans import silver
    from medledger.sources.tables import RawTables

    rows = E.conform_transactions(RawTables(spark, sf001).emr_transactions)
    t1, t2, t3, t4 = silver.load_times(rows)
    store = VersionedTable(spark, str(tmp_path / "history"))
    for loads in ([t2], [t2, t3], [t2, t3, t1], [t1, t2, t3, t4]):
        silver.replay_into(store, rows.filter(silver.in_loads(loads)), E.TRANSACTIONS_SPEC)
        want = silver.history_from_loads(rows.filter(silver.in_loads(loads)), E.TRANSACTIONS_SPEC)
        assert store.read().exceptAll(want).count() == 0 and want.exceptAll(store.read()).count() == 0
    state = store.latest()
    silver.replay_into(store, rows.unionByName(rows.filter(F.col(E.LOAD) >= F.lit(t3))), E.TRANSACTIONS_SPEC)
    assert store.latest() == state


def test_load_log_cutoff_and_reset(spark, tmp_path):
    from medledger.sources.ingest import LoadLog

    log = LoadLog(spark, str(tmp_path / "log"))
    assert log.cutoff("hos-a", "dbo.t") is None
    log.append("hos-a", "dbo.t", 5, "ModifiedDate", "2024-03-01 02:00:00")
    log.append("hos-a", "dbo.t", 2, "ModifiedDate", "2024-04-01 02:00:00")
    log.append("hos-b", "dbo.t", 1, "ModifiedDate", "2024-05-01 02:00:00")
    assert log.cutoff("hos-a", "dbo.t") == dt.datetime(2024, 4, 1, 2)
    assert LoadLog(spark, str(tmp_path / "log")).read().count() == 3
    log.reset()
    assert log.read().count() == 0 and log.cutoff("hos-a", "dbo.t") is None


def test_unions_and_evolving_schema(spark, tmp_path):
    from medledger.sources.ingest import schema_evolve
    from medledger.sources.tables import union_by_name, union_by_position

    a = spark.createDataFrame([("1", "x")], "id string, v string")
    b = spark.createDataFrame([("y", "2")], "v string, id string")
    assert [tuple(r) for r in union_by_name([a, b]).collect()] == [("1", "x"), ("2", "y")]
    assert [tuple(r) for r in union_by_position([a, b]).collect()] == [("1", "x"), ("y", "2")]
    a.write.parquet(str(tmp_path / "b=0"))
    spark.createDataFrame([("3", "z", "new")], "id string, v string, extra string").write.parquet(
        str(tmp_path / "b=1"))
    got = sorted((r.id, r.extra) for r in schema_evolve(spark, str(tmp_path)).collect())
    assert got == [("1", None), ("3", "new")]


def test_two_refresh_runs_on_one_folder_publish_the_same_fact(spark, sf001, tmp_path):
    """The second run copies only changed rows (overlapping the first) and publishes the same fact."""
    from medledger.plans import jobs
    from medledger.plans.pipeline import full_refresh
    from medledger.sources.tables import RawTables

    raw = RawTables(spark, sf001)
    folder = str(tmp_path / "refresh")
    first = {r.step: r for r in full_refresh(spark, raw, folder, jobs.emr_reader, "2024-04-01 02:00:00").collect()}
    histories = [VersionedTable(spark, f"{folder}/silver/{name}") for name in ("patients", "encounters", "transactions", "claims")]
    states = [h.latest() for h in histories]
    codes = VersionedTable(spark, f"{folder}/bronze/icd_codes").read().count()
    second = {r.step: r for r in full_refresh(spark, raw, folder, jobs.emr_reader, "2024-04-02 02:00:00").collect()}
    # the copied overlap is known, so no history is written again; nor are code trees that were fetched before
    assert [VersionedTable(spark, h.root).latest() for h in histories] == states
    assert VersionedTable(spark, f"{folder}/bronze/icd_codes").read().count() == codes
    assert all(r.status == "ok" for r in list(first.values()) + list(second.values()))
    log = VersionedTable(spark, f"{folder}/audit/load_logs").read()
    assert log.count() == 2 * jobs.active_load_plan(spark, sf001).count()
    fact = VersionedTable(spark, second["gold.fact_transactions"].location).read().drop("refreshed_at")
    want = jobs.fact_df(raw).drop("refreshed_at")
    assert fact.exceptAll(want).count() == 0 and want.exceptAll(fact).count() == 0


def test_changes_are_sought_among_the_named_current_versions(spark):
    hist = spark.createDataFrame([("x", "A", False), ("x", "B", True), ("y", "A", False)], "k string, a string, is_current_flag boolean")
    found = detect_changes(hist, batch(spark, [("x", "B"), ("y", "A")]), "k", ["a"], current="is_current_flag").collect()
    assert sorted((r.k, r.has_current, r.changed) for r in found) == [("x", True, False), ("y", False, False)]


def test_insert_keeps_rows_without_a_key(spark):
    hist = scd2_merge(None, batch(spark, [("x", "A"), (None, "A")]), SPEC, T1)
    b = batch(spark, [("x", "A"), (None, "A"), (None, "B"), (None, "B")])
    once = scd2_insert(hist, b, SPEC, T2)
    assert sorted((r.k or "", r.a) for r in once.collect()) == [("", "A"), ("", "B"), ("x", "A")]
    each_run = scd2_insert(hist, b, SPEC.with_(dedupe_null_keys=False), T2)
    assert sorted((r.k or "", r.a) for r in each_run.collect()) == [("", "A"), ("", "A"), ("", "B"), ("", "B"), ("x", "A")]


def test_upsert_keeps_target_rows_without_a_key(spark):
    target, b = batch(spark, [(None, "keep"), ("x", "A")]), batch(spark, [(None, "new"), ("x", "B")])
    out = upsert(target, b, "k", ["a"], {"a": F.col("b_a")})
    assert sorted((r.k or "", r.a) for r in out.collect()) == [("", "keep"), ("", "new"), ("x", "B")]


def test_partitions_are_replaced_by_value(spark, tmp_path):
    """NULL and values with commas are partitions like any other."""
    table = VersionedTable(spark, str(tmp_path / "t"))
    partitioned_write(table, batch(spark, [("1", "x,y"), ("2", None), ("3", "z"), ("4", "{a}*")]), "a")
    first = table.latest()
    partitioned_write(table, batch(spark, [("5", "x,y"), ("6", None)]), "a")
    assert table.read(first).count() == 4  # an earlier state stays readable
    got = parquet_scan(spark, str(tmp_path / "t"))
    assert sorted((r.k, r.a) for r in got.collect()) == [("3", "z"), ("4", "{a}*"), ("5", "x,y"), ("6", None)]


def test_many_writes_are_read_by_one_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    for k in "abcd":
        parquet_append(batch(spark, [(k, "1")]), path)
    plan = parquet_scan(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_refresh_takes_in_a_file_that_lands_between_runs(spark, sf001, tmp_path):
    """One site's claim files are missing in the first run; after the second the history is whole."""
    from medledger.plans import entities as E
    from medledger.plans import jobs, silver
    from medledger.plans.pipeline import full_refresh
    from medledger.sources.tables import RawTables

    whole, early = RawTables(spark, sf001), RawTables(spark, sf001)
    early.claim_files = whole.claim_files.filter(~F.col("file_path").contains("hospital2"))
    assert 0 < early.claim_files.count() < whole.claim_files.count()
    for raw, as_of in ((early, "2024-04-01 02:00:00"), (whole, "2024-04-02 02:00:00")):
        full_refresh(spark, raw, str(tmp_path), jobs.emr_reader, as_of)
    got = VersionedTable(spark, str(tmp_path / "silver" / "claims")).read()
    want = silver.history_from_loads(E.conform_claims(whole.claim_files), E.CLAIMS_SPEC)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
