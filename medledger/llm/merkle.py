"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Rows are leaves, ordered by their key within a group. An aligned block of leaves keeps each level of
its tree as one hex string: fixed-width substrings are hashed to the parents, and the substrings on both
sides of a node are its siblings. The blocks' roots are the leaves of the next round, until one node is
left per group; the groups' roots form a last tree. All of it is SQL functions over blocks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import work_root

WIDTH = 64  # hex digits of a digest
ARITY = 2  # nodes under one parent
LEVELS = 8  # levels that one block of leaves spans
BLOCK = ARITY**LEVELS


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts one after another, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof, a list of siblings ``before`` and ``after`` for each level."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, level by level."""
    return digest(F.lit(""), F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, gapless from 0 in the given order, written to the shared folder."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumns({"part": F.spark_partition_id(), "in_part": F.monotonically_increasing_id()}).checkpoint()
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("in_part").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(F.col("part").alias("of_part"), (before - F.col("first")).alias("shift"))  # a row per partition
    return placed.join(F.broadcast(starts), F.col("part") == F.col("of_part")).withColumn("position", F.col("in_part") + F.col("shift")).drop("part", "in_part", "of_part", "shift")


def _parents(level: Column) -> Column:
    """The level above: the digests of every ``ARITY`` nodes, the last of fewer."""
    width = WIDTH * ARITY
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: Column, node: Column) -> Column:
    """The other nodes under a node's parent, as strings of those before and after it."""
    run = node - node % ARITY
    before = F.substring(level, (run * WIDTH + 1).cast("int"), ((node - run) * WIDTH).cast("int"))
    after = F.substring(level, ((node + 1) * WIDTH + 1).cast("int"), ((run + ARITY - 1 - node) * WIDTH).cast("int"))
    return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))


def grow_trees(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The ``root`` and ``proof`` of every node of many trees, and a table of the trees with their roots.

    ``nodes`` has ``tree``, the tree's ``size``, the node's ``position`` in it, its digest ``node`` and
    ``row``, which is handed through. ``most`` is the size of the largest tree.
    """
    empty = F.array().cast("array<struct<before: string, after: string>>")
    if most <= 1:
        return nodes.select("tree", "position", "row", F.col("node").alias("root"), empty.alias("proof")), nodes.select("tree", F.col("node").alias("root"))
    inside = F.struct((F.col("position") % BLOCK).alias("at"), "node", "row")
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.max("size").alias("size"), F.array_sort(F.collect_list(inside)).alias("inside"))
    # a tree ends once a single node is left; larger ones go through all levels of a block
    height = F.size(F.filter(F.array(*[F.lit(ARITY**k).cast("long") for k in range(LEVELS)]), lambda nodes_above: nodes_above < F.col("size")))
    leaves = F.array_join(F.transform("inside", lambda x: x["node"]), "").cast("binary")
    levels = F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    blocks = blocks.withColumn("height", height).withColumn("levels", levels)
    tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.element_at("levels", -1).cast("string").alias("node"), F.lit(None).cast("int").alias("row")).checkpoint()
    above, roots = grow_trees(tops, -(-most // BLOCK))
    above = above.select("tree", F.col("position").alias("block"), "root", F.col("proof").alias("proof_above"))
    each = blocks.join(above, ["tree", "block"]).select("tree", "block", "height", "levels", "root", "proof_above", F.inline("inside"))
    within = F.transform(F.slice("levels", 1, F.col("height")), lambda level, k: _siblings(level, F.floor(F.col("at") / F.pow(F.lit(ARITY), k)).cast("long")))
    return each.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("position"), "row", "root", F.concat(within, "proof_above").alias("proof")), roots


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The Merkle tree over all rows: ``row``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each.

    ``leaves`` has the ``group`` of a row, its ``key``, its digest ``leaf`` and ``row``, a column or struct
    that is handed through. Leaves ascend by key within a group, null keys first, equal keys by their digest, so the
    tree does not depend on the order of the input. Groups ascend too, the null one first. Every
    ``ARITY`` nodes have a parent; a group of one row is its own subroot. ``proof`` lists the siblings from the
    leaf to the root. A repeated row is a leaf of its own; an empty table has no rows and no root.
    """
    work_root(leaves.sparkSession)
    placed = in_order(leaves.select("group", "key", "leaf", "row"), F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("leaf"))
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = in_order(groups, F.asc_nulls_first("group")).select(F.col("group").alias("of_group"), "first", "size", F.col("position").alias("tree")).checkpoint()
    count, most = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("of_group"))).select("tree", "size", (F.col("position") - F.col("first")).alias("position"), F.col("leaf").alias("node"), F.struct("leaf", "row").alias("row"))
    trees, subroots = grow_trees(nodes, most)
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("position"), F.col("root").alias("node"), F.lit(None).cast("int").alias("row"))
    top = grow_trees(subroots, count)[0].select(F.col("position").alias("of_tree"), F.col("root").alias("whole_root"), F.col("proof").alias("last_proof"))
    joined = trees.join(top, F.col("tree") == F.col("of_tree"))
    return joined.select("row.row", "row.leaf", F.col("root").alias("subroot"), F.col("whole_root").alias("root"), F.concat("proof", "last_proof").alias("proof"))
