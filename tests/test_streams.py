"""Streaming claim history from CSV files landing in a folder."""

from __future__ import annotations

from medledger.plans import entities as E
from medledger.plans.silver import history_from_loads
from medledger.sources.state import VersionedTable
from medledger.streaming.history_streams import claim_files_stream, claims_to_silver

HEADER = ",".join(E.CLAIM_TEXT_COLUMNS)


def line(claimid, paid, modified, status="Pending"):
    # a made-up claim line: claim, transaction, patient, encounter, provider, dept, dates, payor, amounts
    return (f"{claimid},T{claimid},P1,E1,PRV1,D1,2024-01-05,2024-01-06,PYR1,100.00,{paid},{status},HMO,"
            f"0,0,10,2024-01-06,{modified}")


def test_claim_csv_stream_matches_batch_history(spark, tmp_path):
    landing = tmp_path / "landing" / "hospital1"
    landing.mkdir(parents=True)
    store = VersionedTable(spark, str(tmp_path / "silver"))
    files = [("claims_2024_01.csv", [line("C1", "0.00", "2024-01-06"), line("C2", "0.00", "2024-01-06")]),
             ("claims_2024_02.csv", [line("C1", "80.00", "2024-02-03", "Paid"), line("C3", "$5", "not available")])]
    for name, rows in files:
        (landing / name).write_text(HEADER + "\n" + "\n".join(rows) + "\n")
        q = claims_to_silver(claim_files_stream(spark, str(tmp_path / "landing" / "*"), 1), store,
                             str(tmp_path / "checkpoint"))
        q.awaitTermination()
    got = store.read().select(*E.CLAIMS_SPEC.output_columns)
    batch = spark.read.option("header", True).csv(str(tmp_path / "landing" / "*")) \
        .selectExpr("*", "_metadata.file_path AS file_path")
    want = history_from_loads(E.conform_claims(batch), E.CLAIMS_SPEC)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    current = {r.src_claimid: r.paidamount for r in got.filter("is_current").collect()}
    assert current == {"C1": 80.0, "C2": 0.0, "C3": None}


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    """A micro-batch run again after a failure inside it leaves the history as it was."""
    from medledger.streaming.history_streams import _apply_loads

    folder = tmp_path / "hospital2"
    folder.mkdir()
    (folder / "claims_2024_03.csv").write_text(HEADER + "\n" + line("C9", "1.00", "2024-03-02") + "\n")
    batch = spark.read.option("header", True).csv(str(folder)).selectExpr("*", "_metadata.file_path AS file_path")
    store = VersionedTable(spark, str(tmp_path / "silver"))
    apply = _apply_loads(store, E.CLAIMS_SPEC, E.conform_claims)
    apply(batch, 0)
    first = store.latest()
    apply(batch, 0)
    assert store.latest()["seq"] == first["seq"]
    assert store.read().count() == 1


def test_files_of_one_month_in_several_micro_batches(spark, tmp_path):
    """Two hospitals' files of a month arrive apart, and one of an earlier month comes last."""
    landing, store = tmp_path / "landing", VersionedTable(spark, str(tmp_path / "silver"))
    files = [("hospital1", "02", line("C1", "80.00", "2024-02-03", "Paid")), ("hospital2", "02", line("C7", "5.00", "2024-02-04")),
             ("hospital1", "01", line("C1", "0.00", "2024-01-06"))]
    for site, month, row in files:
        (landing / site).mkdir(parents=True, exist_ok=True)
        (landing / site / f"claims_2024_{month}.csv").write_text(HEADER + "\n" + row + "\n")
        claims_to_silver(claim_files_stream(spark, str(landing / "*"), 1), store, str(tmp_path / "checkpoint")).awaitTermination()
    batch = spark.read.option("header", True).csv(str(landing / "*")).selectExpr("*", "_metadata.file_path AS file_path")
    want = history_from_loads(E.conform_claims(batch), E.CLAIMS_SPEC)
    got = store.read()
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
