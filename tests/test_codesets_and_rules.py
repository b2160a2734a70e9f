"""Code-set walks, registry flattening, typing rules and load rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medledger.functions.exprs import parse_amount, parse_iso_date, site_from_path, site_prefixed
from medledger.operators.codesets import TreeError, registry_flatten, tree_walk
from medledger.sources.ingest import changed_since

NODE_SCHEMA = "url string, child array<string>, code string, title struct<`@value`: string>, fetched_at timestamp"
F1 = dt.datetime(2024, 1, 1, 1, 0)
ROOT = "https://codes.test/icd/r10/root"


def nodes(spark, data):
    return spark.createDataFrame([(u, c, code, None if t is None else (t,), F1) for u, c, code, t in data],
                                 NODE_SCHEMA)


def test_tree_rules(spark):
    # a made-up code tree: a shared leaf, an untitled leaf, an empty child list, a stored-twice node
    df = nodes(spark, [
        (ROOT, ["n/a", "n/b", "n/e"], None, "root"),
        ("n/a", ["n/leaf", "n/shared"], "A", "block A"),
        ("n/b", ["n/shared", "n/untitled"], "B", "block B"),
        ("n/e", [], "E", "empty list: internal, no row"),
        ("n/leaf", None, "A1", "leaf"),
        ("n/shared", None, "S1", "two parents"),
        ("n/untitled", None, "U1", None),
        ("n/leaf", None, "A1", "leaf"),
    ])
    got = sorted((r.code, r.depth, tuple(r.ancestor_codes)) for r in
                 tree_walk(df).filter(F.col("code").isNotNull() & F.col("title").isNotNull()).collect())
    assert got == [("A1", 2, ("A",)), ("S1", 2, ("A",)), ("S1", 2, ("B",))]


def test_missing_node_and_cycle_raise(spark):
    with pytest.raises(TreeError):
        tree_walk(nodes(spark, [(ROOT, ["n/gone"], None, "root")])).count()
    with pytest.raises(TreeError):
        tree_walk(nodes(spark, [(ROOT, ["n/a"], None, "root"), ("n/a", [ROOT], "A", "a")])).count()


def test_registry_flatten(spark):
    schema = "number string, enumeration_type string, basic array<struct<key: string, value: string>>, fetched_at timestamp"
    # made-up registry records for the test
    df = spark.createDataFrame([
        ("1", "NPI-1", [("first_name", "ANA"), ("last_name", "ROE"), ("last_updated", "2020-01-01")], F1),
        ("2", "NPI-2", [("authorized_official_first_name", "BO"), ("authorized_official_last_name", None),
                        ("organization_name", "CLINIC")], F1),
    ], schema)
    got = {r.npi_id: r for r in registry_flatten(df).collect()}
    assert (got["1"].first_name, got["1"].last_name, got["1"].position) == ("ANA", "ROE", "")
    assert (got["2"].first_name, got["2"].last_name, got["2"].organisation_name) == ("BO", None, "CLINIC")
    assert got["2"].last_updated == ""


def test_typing_rules(spark):
    # made-up claim text, malformed on purpose
    df = spark.createDataFrame([("2024-01-05", "12.50"), ("03/04/2020", "$12"), ("2023-02-30", "-3"),
                                ("not available", "1."), (None, None)], "d string, a string")
    got = [(r.d, r.a) for r in df.select(parse_iso_date("d").alias("d"), parse_amount("a").alias("a")).collect()]
    assert got == [(dt.date(2024, 1, 5), 12.5), (None, None), (None, -3.0), (None, None), (None, None)]


def test_site_tags_and_prefixes(spark):
    df = spark.createDataFrame([("x/hospital1/f.csv", "hos-a"), ("x/other/f.csv", "hos-c"),
                                ("hospital2/hospital1/f.csv", None), ("x/Hospital1/f.csv", "hos-b")],
                               "p string, ds string")
    got = [(r.t, r.k) for r in df.select(site_from_path("p").alias("t"),
                                         site_prefixed(F.lit("P1"), "ds").alias("k")).collect()]
    assert got == [("hosa", "H1-P1"), (None, "H2-P1"), ("hosa", "H2-P1"), (None, "H2-P1")]


def test_watermark_cutoff(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),), (dt.date(2024, 3, 2),), (None,)],
                               "ModifiedDate date")
    kept = sorted(r[0] or dt.date(1, 1, 1) for r in changed_since(df, "modifieddate", "2024-03-01 02:00:00").collect())
    assert kept == [dt.date(1, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
