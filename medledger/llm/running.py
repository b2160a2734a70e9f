"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(df: DataFrame, group: list[str], spread: Column, order: list[Column], sums: dict[str, Column],
                        slice_rows: int = 1_000_000) -> DataFrame:
    """``df`` with, for each entry of ``sums``, the total over the rows before this one in its group.

    Rows of a group are dealt by ``spread`` into slices, each ordered by ``order``: 256, or as many as keep a
    slice within about ``slice_rows`` rows. A slice's own running totals start at what the earlier slices of the group hold together, so a
    group with a third of all rows is shared by many tasks. Null group values form one group.
    """
    names = list(sums)
    slices = max(256, df.count() // slice_rows)
    sliced = df.withColumns({"__slice": F.pmod(spread, F.lit(slices)).cast("int"), **{f"__{n}": c.cast("long") for n, c in sums.items()}})
    totals = sliced.groupBy(*group, "__slice").agg(*[F.sum(f"__{n}").alias(f"__{n}_all") for n in names])
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(g).alias(f"__key{i}") for i, g in enumerate(group)], F.col("__slice").alias("__start_slice"),
                           *[F.coalesce(F.sum(f"__{n}_all").over(earlier), F.lit(0)).alias(f"__{n}_start") for n in names])
    within = Window.partitionBy(*group, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumns({f"__{n}": F.coalesce(F.sum(f"__{n}").over(within), F.lit(0)) for n in names})
    on = F.col("__slice") == F.col("__start_slice")
    for i, g in enumerate(group):
        on = on & F.col(g).eqNullSafe(F.col(f"__key{i}"))
    joined = local.join(starts, on)
    return joined.select(*[F.col(c) for c in df.columns if c not in names], *[(F.col(f"__{n}") + F.col(f"__{n}_start")).alias(n) for n in names])
