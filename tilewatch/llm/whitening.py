"""Whitening of embeddings: their leading components, decorrelated and of unit variance.

Two passes of Spark sum up the vectors and then the products of the centred
ones.  The covariance matrix, whose size depends on the vectors' length only, is
decomposed by the driver: Householder reflections make it tridiagonal, counts of
sign changes (Sturm) enclose the leading eigenvalues, and inverse iteration
gives their vectors.  A last pass projects every vector on the components.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.vectors import longest, matrix

EPSILON = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """``total`` is the sum of the ``n`` vectors, ``trace`` their total variance.  Row ``c`` of
    ``components`` belongs to eigenvalue ``values[c]``."""

    n: int
    total: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray


def _total(vectors: DataFrame, column: str, summed, shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all vectors of what ``summed`` gives for a matrix of them: each task adds up its own first."""

    def add(batches):
        total = np.zeros(int(np.prod(shape)))
        for batch in batches:
            if batch.num_rows:
                total += summed(matrix(batch.column(0), shape[-1]).astype(float)).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "part"])

    out = np.zeros(int(np.prod(shape)))
    for row in vectors.select(column).mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).collect():
        out[row["at"]] = row["total"]
    return out.reshape(shape)


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sum and covariance matrix (divided by the number) of a column of vectors.

    Vectors are centred before they are multiplied, so a large mean costs no digits.
    """
    width, n = longest(vectors, column), vectors.count()
    total = _total(vectors, column, lambda x: x.sum(axis=0), (width,))
    mean = total / max(n, 1)
    products = _total(vectors, column, lambda x: (x - mean).T @ (x - mean), (width, width)) / max(n, 1)
    return n, total, (products + products.T) / 2


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ a @ q``, and the orthogonal ``q``, by Householder reflections."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if not size:
            continue
        v /= size
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, in falling order, by bisection.

    The number of negative pivots of the matrix minus x is the number of
    eigenvalues below x.
    """
    squares = np.concatenate([[0.0], beside ** 2])
    around = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    tiny = max(float(squares.max()), 1.0) * float(np.finfo(float).tiny)
    low = np.full(k, float((diagonal - around).min()))
    high = np.full(k, float((diagonal + around).max()))
    above = len(diagonal) - 1 - np.arange(k)  # so many eigenvalues are smaller than the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, square in zip(diagonal, squares, strict=True):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below <= above, middle, low), np.where(below > above, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; pivots under ``tiny`` count as that."""
    n = len(b)
    first, second, third, b = diagonal.copy(), np.append(beside, 0.0), np.zeros(n), b.copy()
    for i in range(n - 1):
        row = np.array([beside[i], first[i + 1], second[i + 1]])
        if abs(row[0]) > abs(first[i]):
            (first[i], second[i], third[i]), row = row, np.array([first[i], second[i], third[i]])
            b[i], b[i + 1] = b[i + 1], b[i]
        factor = row[0] / (first[i] if abs(first[i]) > tiny else tiny)
        first[i + 1], second[i + 1] = row[1] - factor * second[i], row[2] - factor * third[i]
        b[i + 1] -= factor * b[i]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (b[i] - second[i] * x[i + 1] - third[i] * x[i + 2]) / (first[i] if abs(first[i]) > tiny else tiny)
    return x[:n]


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, seed: int = 13) -> np.ndarray:
    """Unit eigenvectors, one a row, by inverse iteration from random starts.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other in every step, as the iteration alone would give nearly the same one.
    """
    random = np.random.default_rng(seed)
    spread = float(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0))
    found: list[np.ndarray] = []
    start = 0  # of the cluster
    for c, value in enumerate(values):
        if c and values[c - 1] - value > 1e-3 * spread:
            start = c
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve(diagonal - value, beside, x, EPSILON * (spread or 1.0))
            x /= np.linalg.norm(x)
            for _ in range(2):
                for other in found[start:]:
                    x -= (other @ x) * other
            x /= np.linalg.norm(x)
        found.append(x)
    return np.array(found).reshape(len(values), len(diagonal))


def fit_whitening(vectors: DataFrame, column: str = "vector", k: int = 8) -> Whitening:
    """The mean and the ``k`` leading components of a column of vectors.

    Directions without variance have no component, so there may be fewer than
    ``k``.  Components that a vector lacks are 0.  None may be null.
    """
    n, total, spread = covariance(vectors, column)
    trace = float(np.trace(spread))
    if not trace > 0:
        return Whitening(n, total, 0.0, np.zeros(0), np.zeros((0, len(total))))
    diagonal, beside, q = tridiagonal(spread)
    values = leading_eigenvalues(diagonal, beside, min(k, len(total)))
    values = values[values > 16 * len(total) * EPSILON * values.max()]
    return Whitening(n, total, trace, values, eigenvectors(diagonal, beside, values) @ q.T)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "vector", name: str = "whitened") -> DataFrame:
    """Add ``name``: each vector's coordinates on the components, each of mean 0 and variance 1."""
    names = vectors.columns
    sent = vectors.sparkSession.sparkContext.broadcast((fitted.total / max(fitted.n, 1), (fitted.components / np.sqrt(fitted.values)[:, None]).T))

    def project(batches):
        mean, scaled = sent.value
        for batch in batches:
            x = (matrix(batch.column(column), len(mean)).astype(float) - mean) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], [*names, name])

    return vectors.mapInArrow(project, vectors.withColumn(name, F.array().cast("array<double>")).schema)
