"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) per node of ``edges``; ``root`` is the component's smallest node.

    Alternates the large-star and small-star steps: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows, until only stars are left. Each step keeps at
    most one row per edge, and minima are combined before the shuffle, so a node with very many
    neighbours costs no more than its edges. Each round is checkpointed to the shared folder, which
    cuts the lineage and survives lost executors. An edge with a null end or two equal ends links
    nothing and is left out; an empty graph gives an empty result.
    """
    work_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    links = ends.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct().checkpoint()
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = mark
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
