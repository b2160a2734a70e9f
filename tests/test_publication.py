"""Publishing load by load, landed files, configured hospitals and histories compared."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from medledger.operators.history import HistorySpec
from medledger.plans import jobs
from medledger.plans.audits import changed_histories
from medledger.plans.silver import load_times
from medledger.session import work_root
from medledger.sources.sinks import table_at
from medledger.sources.state import VersionedTable
from medledger.sources.tables import csv_scan, files_with_open_quotes


def test_publications_add_up_and_repeat_changes_nothing(spark, sf001):
    target = jobs.run_folder(spark, "publication")
    log = jobs.publish_after_each_load(spark, sf001, target).orderBy("table_name", "published_at").collect()
    for name, job in (("dim_patients", jobs.gold_dim_patients), ("fact_transactions", jobs.gold_fact_transactions)):
        rows, before = [r for r in log if r.table_name == name], 0
        for r in rows:
            assert r.row_count == before + r.added_keys - r.removed_keys
            before = r.row_count
        published = VersionedTable(spark, f"{target}/gold/{name}").read()
        assert published.exceptAll(job(spark, sf001)).count() == 0
        assert before == published.count() == job(spark, sf001).count()
    again = jobs.publish_after_each_load(spark, sf001, target)
    assert sorted(again.collect()) == sorted(log)


def test_changed_histories_sees_columns_numbers_and_nulls(spark):
    spec = HistorySpec(key="k", columns=("k", "v"), inserted="at", modified="until", current="now")
    schema = "k string, v string, at int, until int, now boolean"
    before = spark.createDataFrame([("same", None, 1, 1, True), ("filled", None, 1, 1, True), ("longer", "a", 2, 2, True), (None, "a", 1, 1, True)], schema)
    after = spark.createDataFrame([("same", None, 1, 1, True), ("filled", "b", 1, 1, True), ("longer", "z", 1, 2, False), ("longer", "a", 2, 2, True), ("new", "c", 1, 1, True)], schema)
    got = {tuple(r) for r in changed_histories(before, after, spec, {"v": "v"}).collect()}
    assert got == {("filled", 1, 1, None, "b"), ("longer", 1, 2, "a", "a"), ("new", 0, 1, None, "c")}


def test_csv_scan_keeps_text_and_names_files(spark, tmp_path):
    folder = tmp_path / "claims" / "hospital1"
    folder.mkdir(parents=True)
    # text made up for the test: quotes, line breaks, blanks and empty fields
    (folder / "claims_2024_01.csv").write_text('id,note\n1," a ""b"",\nc\\ "\n2,\n3,""\n')
    rows = csv_scan(spark, str(tmp_path / "claims"), with_path=True, multiline=True).orderBy("id").collect()
    assert [(r.id, r.note) for r in rows] == [("1", ' a "b",\nc\\ '), ("2", None), ("3", None)]
    assert all(r.file_path.endswith("/hospital1/claims_2024_01.csv") for r in rows)


def test_only_files_with_line_breaks_are_read_whole(spark, tmp_path):
    # lines made up for the test
    (tmp_path / "plain one.csv").write_text('id,note\n' + "".join(f'{i},"a ""b"", c"\n' for i in range(50)))
    (tmp_path / "broken.csv").write_text('id,note\n50,"a\n\n""b"""\n51,c\n')
    assert [p.rsplit("/", 1)[1] for p in files_with_open_quotes(spark, str(tmp_path))] == ["broken.csv"]
    rows = {r.id: (r.note, r.file_path.rsplit("/", 1)[1]) for r in csv_scan(spark, str(tmp_path), with_path=True, multiline=True).collect()}
    assert len(rows) == 52 and rows["50"] == ('a\n\n"b"', "broken.csv") and rows["51"][0] == "c"
    assert rows["7"][0] == 'a "b", c' and "plain" in rows["7"][1]


def test_jobs_reload_the_tables_of_a_lasting_folder(spark, sf001):
    """A second run replaces the rows of the first in the same place."""
    target = f"{work_root(spark)}/lasting-{uuid.uuid4().hex}"
    for job in (jobs.silver_patients, jobs.silver_departments, jobs.gold_dim_patients):
        counts = [job(spark, sf001, target=target).count() for _ in range(2)]
        table = VersionedTable(spark, f"{target}/{job.__name__}")
        assert counts[0] == counts[1] == table.read().count() and len(table.latest()["runs"]) == 1


def test_catalog_table_follows_its_table(spark):
    name = f"shown_{uuid.uuid4().hex}"
    table = VersionedTable(spark, f"{work_root(spark)}/{name}")
    for rows in (3, 5):
        table.commit(spark.range(rows).select(F.col("id")))
        table_at(name, table)
        assert spark.table(name).count() == rows
