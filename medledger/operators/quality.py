"""Quality rules: quarantine flags, current-row filters, dedupe and schema checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medledger.functions.exprs import ISO_DATE, PLAIN_NUMBER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarantine_flag(required) -> Column:
    """True when any required column is NULL. Never NULL itself; no row is dropped."""
    tests = [_col(c).isNull() for c in required]
    return reduce(lambda a, b: a | b, tests)


def missing_columns(required) -> Column:
    """Names of the required columns that are NULL, in the given order."""
    names = [c if isinstance(c, str) else str(c) for c in required]
    flags = [F.when(_col(c).isNull(), F.lit(n)) for c, n in zip(required, names)]
    return F.array_compact(F.array(*flags))


def current_valid(df: DataFrame, current: str | None = "is_current",
                  quarantine: str | None = "is_quarantined") -> DataFrame:
    """Rows that are current and not quarantined; a table may have only one flag."""
    cond = F.lit(True)
    if current:
        cond = cond & F.col(current)
    if quarantine:
        cond = cond & ~F.col(quarantine)
    return df.filter(cond)


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Exact duplicates removed after projection (partial then final aggregate)."""
    return (df.select(*columns) if columns else df).distinct()


def dedupe_latest(df: DataFrame, key, order_by) -> DataFrame:
    """One row per non-NULL key, the latest by ``order_by`` then the remaining columns.

    Rows with a NULL key lose only exact duplicates, since a NULL key
    names no entity.
    """
    from medledger.operators.history import latest_per_key

    keys = [key] if isinstance(key, str) else list(key)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    keyed = latest_per_key(df.filter(not_null), keys, order_by, df.columns)
    return keyed.unionByName(df.filter(~not_null).distinct())


def value_fits(c: Column, dtype: T.DataType, allow_spaces: bool = True) -> Column:
    """Whether a text value can be read as ``dtype`` (NULL input gives NULL)."""
    text = F.trim(c) if allow_spaces else c
    if isinstance(dtype, T.DateType):
        return text.rlike(ISO_DATE) & text.try_cast("date").isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return text.rlike(PLAIN_NUMBER)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(dtype.simpleString()).isNotNull()
    return F.lit(True)


def schema_validate(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Compare text columns with an expected schema in one pass over the data.

    One row per name in the union of expected and actual columns: status
    ('ok', 'missing', 'extra'), the NULL count and the count of non-NULL
    values that do not fit the expected type. All counts come from one
    ``agg`` of ``count_if`` expressions, then ``inline`` turns them into rows.
    """
    actual = list(df.columns)
    want = {f.name: f.dataType for f in expected.fields}
    names = [f.name for f in expected.fields] + [c for c in actual if c not in want]
    aggs = []
    for n in names:
        if n in actual:
            aggs.append(F.count_if(F.col(n).isNull()).alias(f"n_{n}"))
            if n in want and not isinstance(want[n], T.StringType):
                bad = F.col(n).isNotNull() & ~value_fits(F.col(n), want[n])
                aggs.append(F.count_if(bad).alias(f"u_{n}"))
    counts = df.agg(*aggs)
    rows = []
    for n in names:
        status = "ok" if (n in want and n in actual) else ("missing" if n in want else "extra")
        nulls = F.col(f"n_{n}") if n in actual else F.lit(0).cast("bigint")
        bad = F.col(f"u_{n}") if f"u_{n}" in counts.columns else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(n).alias("column_name"), F.lit(status).alias("status"),
                             nulls.cast("bigint").alias("null_count"),
                             bad.cast("bigint").alias("uncastable_count")))
    return counts.select(F.inline(F.array(*rows)))
