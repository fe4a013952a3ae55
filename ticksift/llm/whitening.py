"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Components become whole numbers first, so that sums over the table are exact
whatever the order of the rows. The covariance is summed in the tasks from
centred vectors. Its eigenvectors are found on Spark's driver, which holds one
matrix with as many rows and columns as a vector has components, whatever the
size of the table: the matrix is brought to tridiagonal form by Householder
reflections, its leading eigenvalues are bisected by counting signs in Sturm
sequences, and inverse iteration gives the eigenvectors, made orthogonal within
groups of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.llm.storage import written
from ticksift.llm.vectors import common_size, is_finite, matrix

COMPONENTS = 32

# A component c counts as floor(SCALE * c) + SHIFT, within LARGEST of zero.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 1 << 40

# Eigenvalues closer than this share of the largest are one group; those below FLAT of it are zero.
CLOSE, FLAT = 1e-3, 1e-12

ROWS = 4096  # how many vectors a task looks at together


def tridiagonal(full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal basis in which a symmetric matrix has that form."""
    left, basis = full.copy(), np.eye(len(full))
    for k in range(len(full) - 2):
        mirror = left[k + 1:, k].copy()
        mirror[0] += np.copysign(np.sqrt(mirror @ mirror), mirror[0])
        size = mirror @ mirror
        if size == 0:
            continue
        mirror *= np.sqrt(2 / size)
        left[k + 1:] -= np.outer(mirror, mirror @ left[k + 1:])
        left[:, k + 1:] -= np.outer(left[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(left).copy(), np.diag(left, -1).copy(), basis


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each by bisection."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(abs(low[0]), abs(high[0]))
    squares = np.append(0, beside ** 2)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above, last = np.zeros(count, np.int64), np.ones(count)
        for value, square in zip(diagonal, squares):
            last = value - middle - square / last
            last = np.where(np.abs(last) < tiny, -tiny, last)
            above += last > 0
        # The k-th largest lies above the middle if more than k eigenvalues do.
        more = above > np.arange(count)
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system less each shift, one column for each, by elimination with row exchanges."""
    n, tiny = len(diagonal), np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + 1e-300
    first, second, third = (np.zeros((n + 2, len(shifts))) for _ in range(3))
    x = np.vstack([right, np.zeros((2, len(shifts)))])
    own, next_to = diagonal[0] - shifts, np.full(len(shifts), beside[0] if n > 1 else 0.0)
    for i in range(n - 1):
        below, below_next = np.full(len(shifts), beside[i]), diagonal[i + 1] - shifts
        further = beside[i + 1] if i + 2 < n else 0.0
        swap = np.abs(below) > np.abs(own)
        pivot = np.where(swap, below, own)
        pivot = np.where(np.abs(pivot) < tiny, tiny, pivot)
        factor = np.where(swap, own, below) / pivot
        first[i], second[i], third[i] = pivot, np.where(swap, below_next, next_to), np.where(swap, further, 0)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        own = np.where(swap, next_to, below_next) - factor * second[i]
        next_to = np.where(swap, 0, further) - factor * third[i]
        x[i + 1] -= factor * x[i]
    first[n - 1] = np.where(np.abs(own) < tiny, tiny, own)
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - second[i] * x[i + 1] - third[i] * x[i + 2]) / first[i]
    return x[:n]


def leading_eigenvectors(full: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, basis = tridiagonal(full)
    values = leading_eigenvalues(diagonal, beside, count)
    near = CLOSE * max(np.abs(values).max(), np.finfo(float).tiny)
    group = np.cumsum(np.append(0, -np.diff(values) > near))
    vectors = np.random.default_rng(0).normal(size=(len(diagonal), count))
    for _ in range(4):
        vectors = _solve(diagonal, beside, values, vectors / np.abs(vectors).max(axis=0))
        for k in range(count):
            own = vectors[:, k] / np.linalg.norm(vectors[:, k])
            before = vectors[:, :k][:, group[:k] == group[k]]
            for _ in range(2):
                own = own - before @ (before.T @ own)
                own /= np.linalg.norm(own)
            vectors[:, k] = own
    return values, basis @ vectors


def _whole(column: pa.Array, size: int) -> np.ndarray:
    """The whole numbers that stand for the components."""
    return np.clip(np.floor(SCALE * matrix(column, size)), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _sums(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(_whole(batch.column("vector"), size).sum(axis=0))],
                                             ["at", "total"])
    return run


def _centred(batches: Iterator[pa.RecordBatch], size: int, count: int, sums: np.ndarray) -> Iterator[tuple]:
    """Runs of rows and their vectors less the mean; the whole part of the mean is taken off exactly."""
    whole, rest = np.divmod(sums, count)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            own = batch.slice(at, ROWS)
            yield own, _whole(own.column("vector"), size) - whole - rest / count


def _products(size: int, count: int, sums: np.ndarray, projection: np.ndarray):
    """Sums of products of the projected vectors' components, each pair once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = projection.shape[1]
        total, (i, j) = np.zeros((width, width)), np.triu_indices(width)
        for _, rows in _centred(batches, size, count, sums):
            rows = rows @ projection
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])
    return run


def covariance(vectors: DataFrame, size: int, count: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``count``, of the centred vectors times ``projection``."""
    out = np.zeros((projection.shape[1], projection.shape[1]))
    for i, j, total in (vectors.mapInArrow(_products(size, count, sums, projection), "i long, j long, total double")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        out[i, j] = out[j, i] = total / count
    return out


def _project(size: int, count: int, sums: np.ndarray, projection: np.ndarray, explained: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = projection.shape[1]
        for batch, rows in _centred(batches, size, count, sums):
            apart = count * _whole(batch.column("vector"), size) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            each = np.repeat(np.arange(len(rows)), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                 pa.array((apart ** 2).sum(axis=1)[each], mask=~fits[each]), pa.array((rows @ projection).ravel()),
                 pa.array(np.tile(explained, len(rows)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector and each of its leading principal components, numbered from 1.

    Returns ``vec_id``, ``component``, ``n`` (the number of vectors), ``deviation``
    (the vector's squared distance from the mean, both times n; null if it does
    not fit a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``: how far the covariance of all whitened
    vectors is from the identity, as measured over the table.

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are those whose number of components is not the most common one.
    Components without variance are left out too; vectors that are all equal, or
    a single one, give no rows. Rows that repeat an id, or have none, count like
    others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).filter(is_finite(F.col("vector")))
    size = common_size(rows, "vector")
    rows = written(rows.filter(F.size("vector") == size), "whole-vectors")
    count = rows.count()
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    if not count:
        return empty
    sums = np.zeros(size, np.int64)
    for at, total in rows.mapInArrow(_sums(size), "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        sums[at] = total
    spread = covariance(rows, size, count, sums, np.eye(size))
    if not spread.any():
        return empty
    values, axes = leading_eigenvectors(spread, min(components, size))
    own = values > FLAT * np.trace(spread)
    projection, explained = axes[:, own] / np.sqrt(values[own]), values[own] / np.trace(spread)
    error = np.abs(covariance(rows, size, count, sums, projection) - np.eye(own.sum())).max()
    found = rows.mapInArrow(_project(size, count, sums, projection, explained),
                            "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
