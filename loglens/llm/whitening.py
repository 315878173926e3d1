"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Spark adds up the covariance of all vectors. Its eigenvectors come from spectral divide and conquer:
the polar factor of the shifted matrix (found by dynamically weighted Halley iterations, QDWH) tells
which eigenvalues lie above the shift, and so projects on the space of their eigenvectors. Both that
space and the rest are split again until single components are left. These matrices are as large as a
vector is long, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import saved
from loglens.llm.embeddings import complete_vectors, matrix, scaled_down

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Vectors with values from here on are left out.
LIMIT = 2.0**30
#: Components with less than this share of the strongest one's variance are rounding noise.
LEAST_VARIANCE = 1e-12
LARGEST_LONG = 2**63 - 1
EPSILON = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvectors with the signs of its eigenvalues."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPSILON  # no singular value of x is taken to be smaller than this
    for _ in range(30):
        square = low * low
        root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square**2))
        weight = root + np.sqrt(8 - 4 * (root * root - 1) + 8 * (2 - square) / (square * root)) / 2
        up = (weight - 1) ** 2 / 4
        down = weight + up - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(down) * x, np.eye(size)]))
        after = up / down * x + (weight - up / down) / np.sqrt(down) * (q[:size] @ q[size:].T)
        after = (after + after.T) / 2
        change = np.linalg.norm(after - x)
        x = after
        low = min(low * (weight + up * square) / (1 + down * square), 1.0)
        if 1 - low < 10 * EPSILON and change < np.cbrt(EPSILON):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix; none if its eigenvalues are all equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= size * EPSILON * np.linalg.norm(a):
        return None
    start = np.random.default_rng(size).normal(size=(size, size))
    best, least = None, np.inf
    # The mean always has eigenvalues on both sides; the others help where a shift hits an eigenvalue.
    for shift in (np.median(np.diag(a)), middle, middle + 0.01 * spread / size, middle - 0.01 * spread / size):
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(above @ start[:, :rank])
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if left < least:
            best, least = (upper, lower), left
        if left <= 10 * size * EPSILON * np.linalg.norm(a):
            break
    return best


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    done: list[np.ndarray] = []
    todo = [np.eye(len(a))]
    while todo:
        space = todo.pop()
        inner = space.T @ a @ space
        halves = _halves((inner + inner.T) / 2) if space.shape[1] > 1 else None
        if halves is None:
            done.append(space)
        else:
            todo += [space @ half for half in halves]
    vectors, _ = np.linalg.qr(np.hstack(done))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _sums(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a matrix that ``values`` makes of each batch; as large as that matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "part"])

    added = rows.select("x").mapInArrow(partial, f"i bigint, j bigint, part {kind}").groupBy("i", "j").agg(F.sum("part").alias("total"))
    cells = added.orderBy("i", "j").toPandas()
    return cells["total"].to_numpy().reshape(cells["i"].max() + 1, -1)


def whitened_vectors(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's whitened components, one row each.

    Values c count as integers x = floor(64 c) + 1000000, and all statistics are taken over all complete
    vectors (see ``complete_vectors``; other rows are left out). Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (number of vectors), ``deviation`` (exact sum over the dimensions of
    ``(n x - sum of x)^2``; null where a long can't hold it), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (largest difference between the covariance of the
    whitened values and the identity matrix; the same in all rows).

    Components without variance can't be scaled to one and are left out, so equal vectors give no rows.
    Repeated rows count each time. Where variances tie, any orthonormal components of theirs are given.
    """
    rows = complete_vectors(embeddings.select("vec_id", "embedding"), LIMIT).select("vec_id", scaled_down("embedding", SCALE, SHIFT).alias("x"))
    rows = saved(spark, rows, "whitening")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    n = rows.count()
    if not n:
        return spark.createDataFrame([], schema)
    total = _sums(rows, lambda x: x.sum(axis=0)[None, :], "bigint")[0]
    centre = np.round(total / n).astype(np.int64)
    rest = (total - n * centre) / n  # below one, so that the products below are small and mostly exact

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype(np.float64)
        return near.T @ near

    covariance = _sums(rows, products, "double") / n - np.outer(rest, rest)
    variances, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(variances[:components] > max(variances[0], 0) * LEAST_VARIANCE)
    if not len(kept):
        return spark.createDataFrame([], schema)
    explained = variances[kept] / np.trace(covariance)
    scaled = vectors[:, kept] / np.sqrt(variances[kept])

    def whiten(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([whiten(x), np.ones((len(x), 1))])
        return white.T @ white / n

    seen = _sums(rows, moments, "double")
    error = float(np.abs(seen[:-1, :-1] - np.outer(seen[-1, :-1], seen[-1, :-1]) - np.eye(len(kept))).max())

    def deviations(x: np.ndarray) -> list[int | None]:
        away, left = x - centre, total - n * centre
        if len(centre) * (n * (float(np.abs(away).max()) + 1)) ** 2 < LARGEST_LONG:
            return ((n * away - left) ** 2).sum(axis=1).tolist()
        exact = ((n * away.astype(object) - left.astype(object)) ** 2).sum(axis=1)
        return [v if v <= LARGEST_LONG else None for v in exact]

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, each = matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), len(kept))
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(kept + 1, batch.num_rows), pa.int32()),
                pa.array(np.full(size, n)), pa.array(deviations(x), pa.int64()).take(pa.array(each)), pa.array(whiten(x).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(result, schema)
