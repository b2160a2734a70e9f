"""Conforming helpers and quality rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T
from medledger.operators.quality import dedupe_latest, distinct_rows, schema_validate


def test_dedupe_latest_and_distinct(spark):
    # made-up rows: a repeated key, an exact copy and two NULL-key rows
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 3, "b"), (None, 1, "x"), (None, 1, "x"),
                                (None, 2, "y")], "k string, m int, v string")
    got = sorted((tuple(r) for r in dedupe_latest(df, "k", ["m"]).collect()), key=repr)
    assert got == sorted([("k", 3, "b"), (None, 1, "x"), (None, 2, "y")], key=repr)
    assert distinct_rows(df, ["k"]).count() == 2


def test_schema_validate_statuses(spark):
    # made-up claim text with malformed values
    df = spark.createDataFrame([(" 2024-01-01 ", "12", "x"), ("2024-13-01", "1e5", None), (None, " -3.5 ", "z")],
                               "servicedate string, amount string, extra string")
    expected = T.StructType([T.StructField("servicedate", T.DateType()), T.StructField("amount", T.DoubleType()),
                             T.StructField("claimid", T.StringType())])
    got = {r.column_name: (r.status, r.null_count, r.uncastable_count) for r in schema_validate(df, expected).collect()}
    assert got == {"servicedate": ("ok", 1, 1), "amount": ("ok", 0, 1), "claimid": ("missing", 0, 0),
                   "extra": ("extra", 1, 0)}
