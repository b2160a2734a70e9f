"""Vector search and grouping against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from medledger.llm.nearest import nearest_neighbours
from medledger.llm.vector_groups import group_similar_vectors


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_nearest_neighbours_equal_brute_force(vectors):
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()}
    known = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if usable(r.embedding)}
    want = {}
    for q, x in known.items():
        if q % 50 == 0:
            order = sorted((float(np.sqrt(((v - x) ** 2).sum())), i) for i, v in known.items() if i != q)
            want |= {(q, n): (i, d) for n, (d, i) in enumerate(order[:10], 1)}
    assert got.keys() == want.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(math.isclose(got[k][1], want[k][1], rel_tol=1e-12) for k in want)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [3.0, 2.0], 1), (2, None, 1)], "vec_id long, embedding array<float>, score int")
    rows = nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(df.where("false"), F.col("vec_id") == 0).count() == 0


def test_similar_vectors_equal_brute_force(vectors):
    rows = vectors.collect()
    got = Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in group_similar_vectors(vectors).collect())
    unit = [np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float)) if usable(r.embedding) and r.label is not None else None for r in rows]
    links = {i: [j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None and rows[i].label == rows[j].label and unit[i] @ unit[j] >= 0.98] for i in range(len(rows))}
    want = Counter()
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j].vec_id for j in seen)
        want[(row.vec_id, len(links[i]), least, row.vec_id == least)] += 1
    assert got == want
    assert max(n for _, n, _, _ in want) > 50
    assert group_similar_vectors(vectors.where("false")).count() == 0


def test_cells_and_blocks_lose_no_link(vectors, monkeypatch):
    whole = Counter(tuple(r) for r in group_similar_vectors(vectors, 0.9).collect())
    monkeypatch.setattr("medledger.llm.vector_groups.CELL_ROWS", 20)
    monkeypatch.setattr("medledger.llm.vector_groups.BLOCK", 16)
    monkeypatch.setattr("medledger.llm.vector_groups.SAMPLE_PER_CELL", 8)
    assert Counter(tuple(r) for r in group_similar_vectors(vectors, 0.9).collect()) == whole


def test_every_vector_of_an_id_is_a_candidate(spark):
    rows = [(0, [1.0, 0.0]), (0, [50.0, 0.0]), (1, [-9.0, 1.0]), (1, [1.0, 1.0]), (1, [1.0, 1.5]), (1, [1.0, 1.5]), (2, [1.0, 3.0]), (3, [50.0, 2.0]), (4, [20.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 3, 2.0), (0, 3, 2, 3.0)]
