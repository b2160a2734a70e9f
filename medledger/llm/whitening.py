"""Whitened vectors: uncorrelated components of unit variance, ordered by the variance they explain.

Vectors are put on a grid of whole numbers first, so sums and deviations are exact. Tasks add up the
scatter of the centred vectors, which has one cell for each pair of dimensions whatever the number of vectors.
A pivoted Cholesky factorisation turns it into a triangular factor, and one-sided Jacobi rotations make
the columns of that factor orthogonal: their norms give the eigenvalues, and the columns, scaled to
unit length, are the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import share_package
from medledger.llm.vectors import matrix

GRID, OFFSET = 1024, 100_000
LARGEST = 2.0**42  # entries below it are exact on the grid


@dataclass
class Whitening:
    """What whitens the vectors of one length: their number and sums on the grid, components, variances and shares."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # a column each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components / np.sqrt(self.variances)


def on_grid(vectors: pa.Array) -> np.ndarray:
    """The vectors as whole numbers."""
    return np.floor(matrix(vectors) * GRID).astype(np.int64) + OFFSET


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each entry from its mean, exact; Python numbers where 64 bits could be too few."""
    most = float(np.abs(x).max(initial=0)) * n + float(np.abs(sums).max(initial=0))
    return n * x - sums if most < 2.0**62 else n * x.astype(object) - sums.astype(object)


def squared_lengths(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of whole numbers."""
    wide = float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 2.0**62
    return ((rows.astype(object) if wide else rows) ** 2).sum(1).tolist()


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """The pivoted Cholesky factor of a positive semidefinite matrix, its rows in the order of the matrix.

    It has a column for each pivot that is more than rounding.
    """
    size = len(scatter)
    left, columns = scatter.diagonal().copy(), np.zeros((size, size))
    least = left.max(initial=0) * size * np.finfo(float).eps
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return columns[:, :k]
        columns[:, k] = (scatter[:, pivot] - columns[:, :k] @ columns[pivot, :k]) / np.sqrt(left[pivot])
        left -= columns[:, k] ** 2
        left[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, the longest first."""
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    count = columns.shape[1]
    seats = np.arange(count)
    for _ in range(sweeps if count else 0):
        largest = 0.0
        for _ in range(count - 1):
            # every column meets every other once in a sweep
            p, q = seats[: count // 2], seats[count // 2 :][::-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            norms = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), norms, out=np.zeros_like(ab), where=norms > 0)
            largest = max(largest, cosine.max())
            turned = cosine > 1e-16
            slope = np.where(turned, (bb - aa) / np.where(turned, 2 * ab, 1), 0)
            tangent = np.where(turned, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cos = 1 / np.hypot(1, tangent)
            sin = cos * tangent
            columns[:, p], columns[:, q] = cos * a - sin * b, sin * a + cos * b
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if largest < 1e-15:
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")][:, : factor.shape[1]]


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit eigenvectors (columns) and their eigenvalues, largest first."""
    columns = orthogonal_columns(triangular_factor(covariance))[:, :most]
    norms = np.sqrt((columns**2).sum(0))
    columns, norms = columns[:, norms > 0], norms[norms > 0]
    return columns / norms, norms**2


def _summed(vectors: DataFrame, terms, kind: str) -> dict[int, dict[int, float]]:
    """For each length of vector, the sums over all vectors of the cells that ``terms`` gives for a batch of them."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                cells = terms(on_grid(batch.column("vector").filter(pa.array(lengths == length))), length)
                sums[length] = sums[length] + cells if length in sums else cells
        for length, cells in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), length, np.int32)), pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["length", "cell", "value"])

    total: dict[int, dict[int, float]] = {}
    for r in vectors.mapInArrow(add, f"length int, cell int, value {kind}").groupBy("length", "cell").agg(F.sum("value").alias("value")).collect():
        total.setdefault(r.length, {})[r.cell] = r.value
    return {length: np.array([cells[i] for i in range(len(cells))]) for length, cells in total.items()}


def fit_whitening(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """A whitening for each length of ``vector`` in a table that also has its ``length``.

    The driver holds matrices of the number of dimensions squared, however many vectors there are.
    """
    sums = _summed(vectors, lambda x, _: np.append(x.sum(0), len(x)), "long")
    centres = {length: (int(own[-1]), own[:-1]) for length, own in sums.items()}

    def scatter(x: np.ndarray, length: int) -> np.ndarray:
        centred = (deviations(x, *centres[length]) / centres[length][0]).astype(float)
        return (centred.T @ centred).ravel()

    fitted = {}
    for length, cells in _summed(vectors, scatter, "double").items():
        n, own = centres[length]
        covariance = cells.reshape(length, length) / n
        axes, variances = principal_components((covariance + covariance.T) / 2, components)
        fitted[length] = Whitening(n, own, axes, variances, variances / max(np.trace(covariance), np.finfo(float).tiny))

    def whitened_scatter(x: np.ndarray, length: int) -> np.ndarray:
        model = fitted[length]
        y = model.project((deviations(x, model.n, model.sums) / model.n).astype(float))
        return np.append((y.T @ y).ravel(), y.sum(0))

    for length, cells in _summed(vectors, whitened_scatter, "double").items():
        model, k = fitted[length], len(fitted[length].variances)
        mean = cells[k * k :] / model.n
        model.identity_error = float(np.abs(cells[: k * k].reshape(k, k) / model.n - np.outer(mean, mean) - np.eye(k)).max(initial=0))
    return fitted


def is_complete(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers (below 2**42 in size)."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) >= LARGEST)), F.lit(False))


def whiten_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """A row for each vector and each of the first ``components`` components, numbered from 1.

    Gives ``key``, ``component``, ``n`` (vectors fitted), ``deviation`` (the squared distance from the mean on the grid, times
    ``n`` squared, exact up to 38 digits and null beyond), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).

    All vectors are fitted, repeated rows and zero vectors included. Null and empty vectors and those with
    parts that are null, not finite or beyond 2**42 are left out. Vectors of another length are fitted on their own.
    Components without variance are left out, so a single vector or equal ones give no rows; nor does an empty table.
    """
    share_package(df.sparkSession)
    rows = df.where(is_complete(F.col(f"`{vector}`"))).select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), F.size(f"`{vector}`").alias("length"))
    shared = df.sparkSession.sparkContext.broadcast(fit_whitening(rows.select("vector", "length"), components))

    def whiten(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                model, own = shared.value[length], batch.filter(pa.array(lengths == length))
                apart = deviations(on_grid(own.column("vector")), model.n, model.sums)
                squares = [d if d < 10**38 else None for d in squared_lengths(apart)]
                y = model.project((apart / model.n).astype(float))
                row, component = (i.ravel() for i in np.indices(y.shape))
                yield pa.RecordBatch.from_arrays([own.column("id").take(pa.array(row)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(row), model.n)), pa.array(squares, pa.decimal128(38, 0)).take(pa.array(row)),
                                                  pa.array(y.ravel()), pa.array(model.explained[component]), pa.array(np.full(len(row), model.identity_error))], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(whiten, f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double").withColumnRenamed("id", key)
