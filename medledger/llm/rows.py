"""Rows kept whole while operators work beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each row as one struct ``row``, with its ``id`` and a hash of its text (``content``).

    Whatever the columns of ``df`` are called, they can't clash with those an operator adds.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(f"`{key}`").alias("id"), F.xxhash64(f"`{text}`").alias("content"))
