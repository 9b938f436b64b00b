"""Whitening of embeddings, from exact sums of squares.

Vectors are first put on an integer grid, where sums are exact.  The
covariance of two dimensions then needs no products of different dimensions:
as ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, the squares of every single
dimension and of the sum of every pair of dimensions are enough.  Tasks add up
these squares, centred on each dimension's rounded mean; what the rounding
leaves is corrected exactly when the matrix is put together.  The matrix and
its eigenvectors are as small as the vectors are long.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import bounded, staged
from storelens.sources.tables import read_table

#: Grid steps in one unit, and the grid's offset.
STEPS, OFFSET = 64, 1_000_000
#: Steps beyond which an entry is moved back, so that sums of squares fit 38 digits.
FURTHEST = 1 << 52
COMPONENTS = 16
#: Eigenvalues below this share of the largest one are zero, up to rounding.
ZERO = 1e-12

_ROWS = 2048


def _gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``vec_id, x``: usable vectors as whole grid steps; those with null or non-finite entries are left out."""
    for batch in batches:
        vectors = batch.column("embedding")
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        owners = np.repeat(np.arange(len(batch)), lengths)
        usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0)
        usable[owners[~np.isfinite(entries)]] = False
        steps = np.floor(STEPS * entries[usable[owners]]).clip(-FURTHEST, FURTHEST).astype(np.int64) + OFFSET
        ends = np.concatenate([[0], np.cumsum(lengths[usable])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(usable)),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(steps))], ["vec_id", "x"])


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to ``_ROWS`` rows, each with its vectors as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(-1, dimensions)


def _exact(matrix: np.ndarray, other: int, terms: int) -> np.ndarray:
    """The matrix as 64-bit integers where ``terms`` products with ``other`` fit, else as Python's unbounded ones."""
    largest = int(np.abs(matrix).max(initial=0))
    return matrix if largest * other * terms < 2 ** 63 else matrix.astype(object)


def _squares(fit: DataFrame, centre: list[int]) -> np.ndarray:
    """Sums of squared centred values over ``fit``: of dimension i at (i, i), of dimensions i + j at (i, j)."""
    size = len(centre)

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for _, x in _matrices(batches, size):
            u = x - np.array(centre)
            u = _exact(u, 4 * int(np.abs(u).max(initial=0)), _ROWS)
            for i in range(size):
                both = u[:, i:i + 1] + u[:, i:]
                both[:, 0] = u[:, i]
                total[i, i:] += (both * both).sum(axis=0)
        rows, columns = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([
            pa.array(rows, pa.int32()), pa.array(columns, pa.int32()),
            pa.array([str(v) for v in total[rows, columns]])], ["i", "j", "squares"])

    sums = np.zeros((size, size), object)
    added = (fit.mapInArrow(squared, "i int, j int, squares string")
             .groupBy("i", "j").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")))
    for row in added.collect():  # one row per pair of dimensions
        sums[row.i, row.j] = int(row.squares)
    return sums


def covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix (divisor ``n``) of the vectors ``x``, given their number and sum per dimension."""
    size = len(sums)
    centre = [round(Fraction(s, n)) for s in sums]
    left = [s - n * c for s, c in zip(sums, centre)]
    squares = _squares(fit, centre)
    spread = [n * squares[i, i] - left[i] ** 2 for i in range(size)]
    matrix = np.empty((size, size))
    for i in range(size):
        matrix[i, i] = Fraction(spread[i], n * n)
        for j in range(i + 1, size):
            together = n * squares[i, j] - (left[i] + left[j]) ** 2
            matrix[i, j] = matrix[j, i] = Fraction(together - spread[i] - spread[j], 2 * n * n)
    return matrix


def _identity_error(fit: DataFrame, n: int, centre: np.ndarray, scale: np.ndarray, rest: np.ndarray) -> float:
    """How far the covariance of the whitened vectors of ``fit`` is from the identity, at most over all entries."""
    size, kept = scale.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept + 1))
        for _, x in _matrices(batches, size):
            w = (x - centre - rest) @ scale
            total[:, :kept] += w.T @ w
            total[:, kept] += w.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["place", "total"])

    added = fit.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    means = np.zeros(kept * (kept + 1))
    for row in added.collect():  # one row per pair of components
        means[row.place] = row.total / n
    means = means.reshape(kept, kept + 1)
    measured = means[:, :kept] - np.outer(means[:, kept], means[:, kept])
    return float(np.abs(measured - np.eye(kept)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``vectors (vec_id, embedding)`` along the strongest principal components.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``,
    one row per vector and component.  The fit counts each different vector
    once, ``n`` in all; ``deviation`` is the exact sum over dimensions of
    ``(n * x - S)^2`` with the sums S of the fit.

    Vectors that are null or empty, or hold null or non-finite entries, drop out, as do
    vectors of another length than the most frequent one among different vectors
    (the longest of equally frequent).  Entries beyond ``FURTHEST`` grid steps count as that many.  Repeated
    rows each stay.  Components without any variance have a null ``whitened``.
    Other columns are not read; no usable vector gives no rows.
    """
    gridded = staged(bounded(vectors.select("vec_id", "embedding"))
                     .mapInArrow(_gridded, "vec_id bigint, x array<bigint>"), "grid")
    distinct = staged(gridded.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    schema = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = common
    fit = distinct.where(F.size("x") == size)
    sums = [int(s) for s in fit.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)]).first()]

    matrix = covariance(fit, n, sums)
    values, columns = np.linalg.eigh(matrix)
    values, columns = values[::-1][:components], columns[:, ::-1][:, :components]
    varied = values > ZERO * max(values[0], 0)
    trace = np.trace(matrix)
    explained = values / trace if trace else np.zeros(len(values))
    # x - S/n is split into whole steps, which are exact, and a rest below one
    centre = np.array([round(Fraction(s, n)) for s in sums])
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    rest = np.array([float(Fraction(v, n)) for v in left])
    scale = columns[:, varied] / np.sqrt(values[varied])
    error = _identity_error(fit, n, centre, scale, rest) if varied.any() else 0.0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, constant = len(varied), sum(v * v for v in left)
        for batch, x in _matrices(batches, size):
            u = x - centre
            whitened = np.full((len(u), count), np.nan)
            whitened[:, varied] = (u - rest) @ scale
            v = _exact(u, int(np.abs(u).max(initial=0)), size)
            squares = (v * v).sum(axis=1).astype(object)
            crossed = (_exact(u, max(map(abs, left)), size) @ np.array(left)).astype(object)
            deviation = n * n * squares - 2 * n * crossed + constant
            rows = np.repeat(np.arange(len(u)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1), len(u)), pa.int32()),
                pa.array(np.full(len(rows), n)),
                pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(u))),
                pa.array(np.full(len(rows), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return gridded.where(F.size("x") == size).mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their first 16 whitened principal components."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))
