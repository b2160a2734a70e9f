"""Whitening against a direct decomposition of the whole table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from medledger.llm import whitening


def test_whitened_vectors_equal_a_direct_decomposition(vectors):
    kept = [r for r in vectors.collect() if r.embedding and all(x is not None and math.isfinite(x) and abs(x) < 2**42 for x in r.embedding)]
    assert any(not any(r.embedding) for r in kept) and len(kept) > 400
    x = np.floor(np.array([r.embedding for r in kept], float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    rows = whitening.whiten_vectors(vectors).collect()
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    found = {}
    for r in rows:
        found.setdefault((r.vec_id, r.component, int(r.deviation)), []).append(r)
    for component in range(1, 9):
        want = centred @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([found[r.vec_id, component, sum((n * int(v) - int(s)) ** 2 for v, s in zip(own, sums))][0].whitened for r, own in zip(kept, x)])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert all(math.isclose(r.explained, values[-component] / values.sum(), rel_tol=1e-9) for r in rows if r.component == component)
    assert 0 <= rows[0].identity_error < 1e-9 and len({r.identity_error for r in rows}) == 1


@pytest.mark.parametrize("rank, size", [(1, 1), (3, 7), (12, 12), (5, 40)])
def test_components_of_matrices_of_any_rank(rank, size):
    rng = np.random.default_rng(size)
    scales = 10.0 ** rng.integers(-3, 4, rank)
    data = (rng.normal(size=(200, rank)) * scales) @ rng.normal(size=(rank, size))
    covariance = data.T @ data
    axes, variances = whitening.principal_components(covariance, size)
    assert len(variances) >= min(rank, size) - 1 and (np.diff(variances) <= 0).all()
    assert np.abs(axes.T @ axes - np.eye(len(variances))).max() < 1e-6
    assert np.abs(covariance @ axes - axes * variances).max() <= 1e-12 * variances[0] * size
    assert np.allclose(axes * variances @ axes.T, covariance, atol=1e-12 * variances[0] * size)


def test_large_deviations_stay_exact():
    x = np.array([[2**50, 3], [5, 7]])
    exact = whitening.deviations(x, 10**6, x.sum(0))
    want = [[10**6 * v - s for v, s in zip(row, [2**50 + 5, 10])] for row in x.tolist()]
    assert exact.tolist() == want
    assert whitening.squared_lengths(exact) == [sum(v * v for v in row) for row in want]
    assert whitening.squared_lengths(np.array([[2**40, 1], [3, -4]])) == [2**80 + 1, 25]


def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten_vectors(vectors.where("false")).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<double>")
    assert whitening.whiten_vectors(same).count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [4.0]), (4, [6.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whitening.whiten_vectors(mixed).collect()) == [(i, 1, 1.0) for i in (1, 2, 3, 4)]
