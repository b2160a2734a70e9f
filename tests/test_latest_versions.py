"""The newest-version pick, checked against a brute-force sort in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from medledger.operators.history import HistorySpec
from medledger.plans import silver
from medledger.sources.state import VersionedTable
from medledger.sources.tables import RawTables
from medledger.streaming.history_streams import LATEST_COLUMNS, latest_transactions, read_latest, transactions_latest


def _desc_key(v):
    # NULL lowest, then the value; used with reverse=True for "largest first"
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_matches_brute_force(spark, request, which):
    raw = RawTables(spark, request.getfixturevalue(which)).emr_transactions
    cols = raw.columns
    order = ["modifieddate", "loaded_at"] + [c for c in cols if c not in
                                             ("transactionid", "datasource", "modifieddate", "loaded_at")]
    best: dict = {}
    for r in raw.collect():
        d = r.asDict()
        if d["transactionid"] is None or d["datasource"] is None:
            continue
        k = (d["transactionid"], d["datasource"])
        rank = tuple(_desc_key(d[c]) for c in order)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, tuple(d[c] for c in LATEST_COLUMNS))
    want = sorted((v[1] for v in best.values()), key=repr)
    got = sorted((tuple(r) for r in latest_transactions(raw).collect()), key=repr)
    assert got == want


def test_a_value_in_another_column_makes_a_new_row(spark, tmp_path):
    """Rows that differ only in which column is NULL are told apart when they land and when their load is known."""
    spec = HistorySpec(key="k", columns=("k", "v", "w"))
    schema = "k string, v string, w string, as_of timestamp"
    first = spark.createDataFrame([("a", "x", None, dt.datetime(2024, 1, 1))], schema)
    second = spark.createDataFrame([("a", None, "x", dt.datetime(2024, 1, 1))], schema)
    assert silver.load_marks(first, spec) != silver.load_marks(second, spec)
    landed = VersionedTable(spark, str(tmp_path / "landed"))
    assert [len(silver.land_new_rows(landed, rows)) for rows in (first, first, second, second)] == [1, 0, 1, 0]


def test_stream_of_changes_keeps_no_state(spark, tmp_path):
    """Late copies and ties with stored rows are settled against the stored table, not by state in the checkpoint."""
    schema = "transactionid string, datasource string, modifieddate date, loaded_at timestamp, paidamount double, paiddate date, note string"
    day, load = dt.date, dt.datetime
    batches = [  # made-up changes; the last column only breaks ties
        [("T1", "hos-a", day(2024, 1, 5), load(2024, 2, 1), 10.0, None, "b"), ("T2", "hos-a", day(2024, 1, 5), load(2024, 2, 1), 1.0, None, "b"),
         ("T3", "hos-b", None, load(2024, 2, 1), 3.0, None, None), (None, "hos-a", day(2024, 1, 5), load(2024, 2, 1), 1.0, None, "x")],
        [("T1", "hos-a", day(2024, 1, 4), load(2024, 3, 1), 99.0, None, "z"), ("T2", "hos-a", day(2024, 1, 5), load(2024, 2, 1), 1.0, None, "c"),
         ("T3", "hos-b", day(2020, 1, 1), load(2024, 1, 1), 4.0, None, None)],
        [("T2", "hos-a", day(2024, 1, 5), load(2024, 2, 1), 1.0, None, "a"), ("T4", "hos-a", None, None, None, None, None)],
    ]
    store = VersionedTable(spark, str(tmp_path / "latest"))
    written = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "landing" / str(i)))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "landing" / "*" / "*.parquet"))
        transactions_latest(stream, store, str(tmp_path / "checkpoint")).awaitTermination()
        written.append(store.latest()["rows_written"])
    assert written == [3, 2, 1]
    want = latest_transactions(spark.createDataFrame([r for rows in batches for r in rows], schema))
    assert sorted(read_latest(store).collect(), key=repr) == sorted(want.collect(), key=repr)
    assert not (tmp_path / "checkpoint" / "state").exists()
