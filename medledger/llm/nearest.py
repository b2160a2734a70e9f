"""Nearest neighbours of a set of query vectors by a block matrix join.

Queries and candidates are dealt into blocks, and every query block meets every candidate block once.
A pair of blocks is compared through the product of its 8-bit codes. The error of each code is known,
so the product bounds every distance from both sides. Only pairs whose lower bound can still be among
a query's nearest are computed again from the original numbers. Each pair of blocks keeps the best of
each query, and heaps merge these short sorted lists. No true neighbour is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import share_package, with_batch_columns
from medledger.llm.vectors import is_usable, matrix

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
LEVELS = 127
EXACT_DIMENSIONS = 1000  # sums of products of 8-bit codes over so many dimensions are exact in single precision


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes (in single precision, for the matrix product), their scales, and each row's distance from its code."""
    scales = np.abs(vectors).max(1) / LEVELS
    codes = np.rint(vectors / scales[:, None])
    errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    return codes.astype(np.float32), scales, errors


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """For each query, its ``k`` nearest other ids, as sorted (distance, id) pairs; rows of one id stand together."""
    q, q_scale, q_error = quantise(queries)
    c, c_scale, c_error = quantise(candidates)
    inner = np.zeros((len(q), len(c)))
    for at in range(0, q.shape[1], EXACT_DIMENSIONS):
        inner += q[:, at : at + EXACT_DIMENSIONS] @ c[:, at : at + EXACT_DIMENSIONS].T
    inner *= q_scale[:, None] * c_scale
    squares = ((q.astype(np.float64) ** 2).sum(1) * q_scale**2)[:, None] + (c.astype(np.float64) ** 2).sum(1) * c_scale**2
    coded = np.sqrt(np.maximum(squares - 2 * inner, 0))
    slack = (q_error[:, None] + c_error) + 1e-6 * np.sqrt(squares)  # rounding of the products themselves
    upper = np.where(query_ids[:, None] == ids, np.inf, coded + slack)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    repeated = len(first) < len(ids)
    if repeated:
        upper = np.minimum.reduceat(upper, first, axis=1)
    most = min(k, len(first)) - 1
    limit = np.partition(upper, most, axis=1)[:, most]
    lower = np.where(query_ids[:, None] == ids, np.inf, coded - slack)
    for row in range(len(q)):
        at = np.flatnonzero((lower[row] <= limit[row]) & (lower[row] < np.inf))
        exact = np.sqrt(((candidates[at] - queries[row]) ** 2).sum(1))
        best = np.lexsort((ids[at], exact))
        if repeated:
            best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])]
        best = best[:k]
        yield list(zip(exact[best].tolist(), ids[at][best].tolist()))


def _without_repeats(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by id and then by vector, without those that repeat both."""
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1))[: len(ids)]
    return ids[new], vectors[new]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``key``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. A query is not
    its own neighbour; with fewer than ``k`` other rows all are given. Rows without a usable vector
    (null, zero, or with parts that are null or not finite) or without an id take no part. An id
    with several vectors is as near as the nearest of them, and is given once. Vectors are compared only with vectors of the same length.
    """
    usable = vectors.where(is_usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"), F.size(vector).alias("length"))
    sizes = usable.groupBy("length").agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).collect()
    rows, asked = max((r.n for r in sizes), default=0), max((r.asked for r in sizes), default=0)
    query_blocks, blocks = -(-asked // QUERY_BLOCK) or 1, -(-rows // CANDIDATE_BLOCK) or 1
    own, zero = F.xxhash64("id"), F.lit(0).cast("long")
    share_package(vectors.sparkSession)
    queries = usable.where("asked").select("length", F.pmod(own, F.lit(query_blocks)).alias("i"), F.explode(F.sequence(zero, zero + (blocks - 1))).alias("j"), "id", "vector")
    candidates = usable.select("length", F.explode(F.sequence(zero, zero + (query_blocks - 1))).alias("i"), F.pmod(own, F.lit(blocks)).alias("j"), "id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: tuple[list, list] = ([], [])
        if len(left) and len(right):
            query_ids, asked = _without_repeats(left["id"].to_numpy(), matrix(left["vector"]))
            ids, others = _without_repeats(right["id"].to_numpy(), matrix(right["vector"]))
            for at in range(0, len(asked), 256):
                part = slice(at, at + 256)
                for query, best in zip(query_ids[part].tolist(), nearest_in_block(asked[part], query_ids[part], others, ids, k)):
                    found[0].append(query)
                    found[1].append([{"score": d, "id": i} for d, i in best])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "best": pa.array(found[1], pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))})

    lists = queries.groupBy("length", "i", "j").cogroup(candidates.groupBy("length", "i", "j")).applyInArrow(compare, "query_id long, best array<struct<score: double, id: long>>")

    def merge(runs: pa.Array) -> list:
        merged = []
        for row in runs.to_pylist():
            nearest: dict[int, float] = {}
            for d, i in heapq.merge(*[[(x["score"], x["id"]) for x in run] for run in row]):
                nearest.setdefault(i, d)
                if len(nearest) == k:
                    break
            merged.append([{"rank": n, "vec": i, "score": d} for n, (i, d) in enumerate(nearest.items(), 1)])
        return [merged]

    gathered = lists.groupBy("query_id").agg(F.collect_list("best").alias("runs"))
    best = with_batch_columns(gathered, ["runs"], "best array<struct<rank: int, vec: long, score: double>>", lambda: merge, drop_inputs=True)
    return best.select("query_id", F.explode("best").alias("b")).select("query_id", "b.rank", F.col("b.vec").alias(key), "b.score")
