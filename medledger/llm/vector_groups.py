"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one representative per group.

Only vectors with equal labels can be similar, so each label has cells of its own, and a label that fits into one cell
needs no centroids. In the others every vector belongs to the cell of its nearest centroid. A vector that lies so close to the border of
another cell that it could be similar to one in there visits that cell too, so no similar pair
is missed. Cells are compared in blocks of bounded size, and each block reports how many links a
vector has and a spanning tree of them, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import share_package
from medledger.llm.components import connected_components
from medledger.llm.samples import HASH_RANGE
from medledger.llm.vectors import is_usable, matrix
from medledger.session import work_root

BLOCK = 1024
CELL_ROWS = 4096
MOST_CELLS = 4096
SAMPLE_PER_CELL = 64


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors, by cosine."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares of very small or large numbers in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_cells(vectors: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Centroids for each label and vector length with more rows than a cell, fitted on the rows whose keys hash lowest.

    There is one cell for ``CELL_ROWS`` rows, or for more if there would be over ``MOST_CELLS`` in all, and the sample has
    ``SAMPLE_PER_CELL`` rows for each.
    """
    total = vectors.count()
    rows = max(CELL_ROWS, -(-2 * total // MOST_CELLS))
    sizes = vectors.groupBy("label", "length").agg(F.count("*").alias("n")).where(F.col("n") > rows)
    cells = sizes.withColumn("cells", F.ceil(F.col("n") / rows).cast("int"))
    place = F.pmod(F.xxhash64("node"), F.lit(HASH_RANGE).cast("long"))
    wanted = F.least(F.lit(1.0), (1.2 * SAMPLE_PER_CELL * F.col("cells") + 50) / F.col("n"))
    few = vectors.join(F.broadcast(cells), ["label", "length"]).where(place < wanted * HASH_RANGE)  # at most MOST_CELLS rows are broadcast
    sample = few.select("label", "length", "cells", place.alias("place"), "node", F.col("vector").cast("array<double>").alias("vector")).toArrow().sort_by([("place", "ascending"), ("node", "ascending")])
    groups: dict[tuple[str, int], list[int]] = {}
    for row, group in enumerate(zip(sample["label"].to_pylist(), sample["length"].to_pylist())):
        groups.setdefault(group, []).append(row)
    fitted = {}
    for group, members in groups.items():
        k = sample["cells"][members[0]].as_py()
        fitted[group] = spherical_kmeans(_unit(matrix(sample["vector"].take(pa.array(members[: k * SAMPLE_PER_CELL])))), k)
    return fitted


def _assigned(vectors: DataFrame, cells: dict[tuple[str, int], np.ndarray], least: float) -> DataFrame:
    """Each vector in its own cell (``home``), and as a visitor in every earlier cell that may hold a similar one."""
    shared = vectors.sparkSession.sparkContext.broadcast(cells)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-9

    def assign(batches):
        for batch in batches:
            groups: dict[tuple[str, int], list[int]] = {}
            for row, group in enumerate(zip(batch.column("label").to_pylist(), batch.column("length").to_pylist())):
                groups.setdefault(group if group in shared.value else ("", 0), []).append(row)
            for group, rows in groups.items():
                own = batch.take(pa.array(rows))
                if group not in shared.value:  # one cell holds all of its label
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.zeros(len(rows), np.int32)), pa.array(np.ones(len(rows), bool))], names=[*own.schema.names, "cell", "home"])
                    continue
                centroids = shared.value[group]
                apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
                near = _unit(matrix(own.column("vector"))) @ centroids.T
                home = near.argmax(1)
                # a similar vector across the border is at most ``reach`` away, so this one is no farther from the border
                visits = near[np.arange(len(home)), home][:, None] - near <= reach * apart[home]
                visits &= np.arange(len(centroids)) < home[:, None]
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                out = own.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)], names=[*out.schema.names, "cell", "home"])

    schema = "node long, copies long, label string, length int, vector array<double>, cell int, home boolean"
    return vectors.select("node", "copies", "label", "length", F.col("vector").cast("array<double>").alias("vector")).mapInArrow(assign, schema)


def links_in_block(rows: pa.Table, least: float) -> pa.Table:
    """For each vector of a block that has links: their number (copies counted) and one link towards its group's first."""
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    home, block = rows["home"].to_numpy(zero_copy_only=False), rows["block"].to_numpy()
    vectors = _unit(matrix(rows["vector"]))
    similar = vectors @ vectors.T >= least
    similar &= home[:, None] | home  # two visitors meet in a cell of their own
    if rows["i"][0].as_py() != rows["j"][0].as_py():
        similar &= block[:, None] != block
    np.fill_diagonal(similar, False)
    links = similar @ copies
    root, left = np.arange(len(nodes)), links > 0
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        left[start], frontier = False, [start]
        while frontier:
            found = np.flatnonzero(similar[frontier.pop()] & left)
            left[found] = False
            root[found] = start
            frontier += found.tolist()
    some = links > 0
    return pa.table({"a": nodes[some], "b": nodes[root[some]], "links": links[some].astype(np.int64)})


def group_similar_vectors(df: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their labels are equal and not null and their cosine, in double precision, is at
    least ``least``. ``n_links`` counts a row's links, those to copies included, ``component_id`` is the
    smallest key that links reach, and the row that has it is ``kept``. A null or zero vector, or one
    with parts that are null or not finite, links with nothing. Vectors link only with vectors of the
    same length. Rows that repeat a key are rows of their own. An empty table gives an empty result.
    """
    work_root(df.sparkSession)
    share_package(df.sparkSession)
    usable = F.col("label").isNotNull() & is_usable("vector")
    rows = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.withColumn("usable", usable)
    content = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.reverse("vector"), F.lit(1)).alias("h2")]
    hashed = rows.where("usable").select("id", "label", *content, "vector")
    distinct = (hashed.groupBy("label", "h1", "h2").agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                .select(F.monotonically_increasing_id().alias("node"), "*", F.size("vector").alias("length")).checkpoint())
    cells = _assigned(distinct, _fit_cells(distinct), least)
    place = ["label", "length", "cell"]
    blocks = cells.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (cells.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    found = dealt.groupBy(*place, "i", "j").applyInArrow(lambda t: links_in_block(t, least), "a long, b long, links long").checkpoint()
    roots = connected_components(found)
    degree = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = distinct.drop("vector").join(degree, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least_ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least_ids, "root").select("label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = hashed.drop("vector").join(groups, ["label", "h1", "h2"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
