"""Stored summaries, closes, the catalog, the research release and runs of steps."""

from __future__ import annotations

import datetime as dt
import time
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from medledger.plans import jobs, release, silver
from medledger.plans.pipeline import RefreshFailed, full_refresh
from medledger.sources.ingest import common_type, read_batches
from medledger.sources.sinks import table_save
from medledger.sources.state import VersionedTable
from medledger.sources.tables import RawTables, sql_views


def cents(value) -> Decimal:
    return Decimal(str(value or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periods_from_monthly_summaries_equal_the_fact(spark, request, which):
    root = request.getfixturevalue(which)
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), set()])
    for r in jobs.fact_df(RawTables(spark, root)).where("servicedate is not null").collect():
        for a, b in jobs.ACTIVITY_PERIODS:
            if a <= str(r.servicedate) <= b:
                row = want[a, b, r.fk_providerid]
                row[0], row[1], row[2] = row[0] + 1, row[1] + cents(r.amount), row[2] + cents(r.paidamount)
                row[3] |= {r.fk_patientid} - {None}
    got = {(str(r.period_start), str(r.period_end), r.fk_providerid): r for r in jobs.provider_activity_any_period(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (count, billed, paid, patients) in want.items():
        assert (got[key].transaction_count, got[key].billed, got[key].paid) == (count, billed, paid)
        assert abs(got[key].approx_patients - len(patients)) <= 0.05 * len(patients)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_closes_add_up_and_equal_the_fact(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    rows = jobs.receivables_rollforward(spark, root, str(tmp_path)).orderBy("datasource", "closed_at").collect()
    last = {}
    for r in rows:
        assert r.opening_balance == last.get(r.datasource, 0)
        assert r.closing_balance == r.opening_balance + r.new_charges + r.charge_changes - r.payments - r.withdrawn
        last[r.datasource] = r.closing_balance
    want = defaultdict(Decimal)
    for r in jobs.fact_df(RawTables(spark, root)).collect():
        want[r.datasource] += cents(r.amount) - cents(r.paidamount)
    assert last == want and len(rows) == 8
    assert sorted(jobs.receivables_rollforward(spark, root, str(tmp_path)).collect()) == sorted(rows)


def test_gold_tables_are_profiled_by_name(spark, odd):
    found = {(r.table_name, r.column_name): tuple(r[2:]) for r in jobs.gold_catalog_profile(spark, odd).collect()}
    names = {name for name, _ in found}
    assert len(names) == 7
    for name in names:
        table = spark.table(f"gold.{name}")
        rows = table.collect()
        for i, column in enumerate(table.columns):
            values = [r[i] for r in rows]
            assert found[name, column] == (len(rows), values.count(None), len({v for v in values if v is not None}))
    assert dict(spark.table("gold.fact_transactions").dtypes) == dict(jobs.gold_fact_transactions(spark, odd).dtypes)


def test_a_release_names_no_patient_and_no_small_group(spark, sf001):
    raw, secret = RawTables(spark, sf001), b"made up for the test"
    fact, patients = jobs.fact_df(raw), jobs.dim_patients_df(raw)
    rows = release.release_transactions(fact, patients, secret)
    assert secret.decode() not in rows._jdf.queryExecution().toString()
    found, again = rows.collect(), release.release_transactions(fact, patients, secret).collect()
    assert sorted(found, key=repr) == sorted(again, key=repr) and 0 < len(found) < fact.count()
    groups = defaultdict(set)
    for r in found:
        groups[r.service_year, r.age_band, r.sex].add(r.research_id)
    assert min(map(len, groups.values())) >= 11
    other = release.release_transactions(fact, patients, b"another secret").select("research_id")
    assert other.intersect(rows.select("research_id")).count() == 0
    assert [r[0] for r in spark.createDataFrame([(a,) for a in (-1, 17, 18, 64, 65, 89, 90, None)], "a int").select(release.age_band(F.col("a"))).collect()] == ["0-17", "0-17", "18-44", "45-64", "65-89", "65-89", "90+", None]


def test_batches_of_any_schema_are_read_in_full(spark, tmp_path):
    frames = [("id string, code int", [("a", 7)]), ("id string, code bigint, note string", [("b", 2**40, "x")]), ("code string, id string, day date", [("007", "c", dt.date(2024, 1, 1))])]
    paths = []
    for i, (schema, rows) in enumerate(frames):
        paths.append(str(tmp_path / str(i)))
        spark.createDataFrame(rows, schema).write.parquet(paths[-1])
    want = {("a", "7", None, None), ("b", str(2**40), "x", None), ("c", "007", None, dt.date(2024, 1, 1))}
    for order in (paths, paths[::-1]):
        assert {(r.id, r.code, r.note, r.day) for r in read_batches(spark, order).collect()} == want
    assert read_batches(spark, paths[:2]).schema["code"].dataType == T.LongType()
    assert common_type([T.IntegerType(), T.DoubleType()]) == T.DoubleType() and common_type([T.LongType(), T.DoubleType()]) == T.StringType()


def test_a_refresh_with_a_failed_step_ends_with_its_report(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    raw.cpt_files = raw.cpt_files.drop("code_status")
    with pytest.raises(RefreshFailed, match="silver.cptcodes failed") as failure:
        full_refresh(spark, raw, str(tmp_path), jobs.emr_reader, "2024-04-01 02:00:00")
    status = {row[0]: row[1] for row in failure.value.report}
    assert status["gold.dim_cpt_codes"] == "skipped" and status["gold.fact_transactions"] == "ok"
    assert VersionedTable(spark, f"{tmp_path}/audit/refreshes").read().count() == len(status)


def test_saved_tables_and_views_answer_sql(spark):
    table_save(spark.range(3).toDF("k"), "ml_test_saved")
    table_save(spark.range(5).toDF("k"), "ml_test_saved")
    sql_views(spark, {"ml_test_view": spark.range(2).toDF("k")})
    assert spark.sql("SELECT count(*) AS n FROM ml_test_saved s JOIN ml_test_view v ON s.k >= v.k").first().n == 9
    spark.sql("DROP TABLE ml_test_saved")
