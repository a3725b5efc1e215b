"""Whitening of embeddings: rotate and scale them so that their leading components
have no covariance and unit variance.

The covariance is factored by a pivoted Cholesky decomposition. One-sided Jacobi
rotations then make the columns of that triangular factor orthogonal: their
squared lengths are the variances, and their directions the components. Only sums
over all vectors, as large as the covariance matrix, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.storage import stored
from martwright.llm.vector_search import integer_weights

SWEEPS = 60
# Columns count as orthogonal, and a variance as none, below this share of their size.
TINY = 1e-14


class Whitening(NamedTuple):
    count: int  # distinct vectors it was fitted to
    sums: list[int]  # of each dimension over them
    variances: np.ndarray  # of each component, falling
    directions: np.ndarray  # a unit column for each component
    total: float  # variance of all dimensions together

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, float) / self.count) @ (self.directions / np.sqrt(self.variances))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``; its columns end where nothing is left to explain.
    Rows taken in the order of their pivots make it triangular."""
    left = np.diag(matrix).astype(float)
    limit = TINY * left.max(initial=0.0)
    factor, open_rows = np.zeros(matrix.shape), np.ones(len(matrix), bool)
    for k in range(len(matrix)):
        pivot = int(np.where(open_rows, left, -1).argmax())
        if left[pivot] <= limit:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(open_rows, column, 0)
        left -= factor[:, k] ** 2
        open_rows[pivot] = False
    return factor


def _disjoint_pairs(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, as rounds in which no column occurs twice."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        left, right = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
        real = (left < size) & (right < size)
        yield left[real], right[real]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first."""
    columns = factor.copy()
    for _ in range(SWEEPS):
        worst = 0.0
        for a, b in _disjoint_pairs(columns.shape[1]):
            left, right = columns[:, a], columns[:, b]
            across, own, other = (left * right).sum(0), (left**2).sum(0), (right**2).sum(0)
            worst = max(worst, float((np.abs(across) / np.sqrt(np.maximum(own * other, 1e-300))).max(initial=0)))
            slope = (other - own) / np.where(across == 0, 1, 2 * across)
            tangent = np.where(across == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (tangent * left + right)
        if worst < TINY:
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("weights").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _scatter(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of ``centred(vector)`` times itself, each task's share added up in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = centred(_matrix(batch))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "row"])

    parts = vectors.select("weights").mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "part"))
    out = np.zeros((size, size))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        out[i, j] = value
    return out


def _even_lengths(vectors: DataFrame, size: int) -> DataFrame:
    rest = F.greatest(F.lit(size) - F.size("weights"), F.lit(0))
    return vectors.withColumn("weights", F.slice(F.concat("weights", F.array_repeat(F.lit(0).cast("bigint"), rest)), 1, max(size, 1)))


def fit(vectors: DataFrame, components: int) -> tuple[Whitening | None, float | None]:
    """Whitening of the distinct ``weights`` (integers) in ``vectors``, and how far from the
    identity the covariance of these vectors is once they are whitened.

    Null weights take no part, and a vector that ends early has zeros there. There
    are fewer components than asked for if the vectors vary in fewer directions,
    and no whitening if they don't vary at all.
    """
    size = vectors.agg(F.max(F.size("weights"))).first()[0]
    if not size or size < 1:
        return None, None
    distinct = stored(_even_lengths(vectors.where("weights is not null").select("weights"), size).distinct(), "whitening")
    each = distinct.select(F.posexplode("weights").alias("i", "x")).groupBy("i")
    totals = sorted(each.agg(F.count("*").alias("n"), F.sum("x").alias("s")).collect())
    count, sums = totals[0].n, [t.s for t in totals]
    mean = np.array(sums, float) / count
    covariance = _scatter(distinct, lambda x: x - mean, size) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    if not columns.shape[1]:
        return None, None
    variances = (columns**2).sum(0)
    fitted = Whitening(count, sums, variances, columns / np.sqrt(variances), float(np.trace(covariance)))
    after = _scatter(distinct, fitted.apply, len(variances)) / count
    return fitted, float(np.abs(after - np.eye(len(variances))).max())


def _deviation(vectors: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """Squared distance from the mean times the squared count, exact; null beyond 64 bits."""
    reach = int(np.abs(vectors).max(initial=0)) * count + max(abs(s) for s in sums)
    if reach**2 * len(sums) < 1 << 63:
        return pa.array(((vectors * count - np.array(sums)) ** 2).sum(axis=1))
    exact = [sum((int(x) * count - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in vectors]
    return pa.array([e if e < 1 << 63 else None for e in exact], pa.int64())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id, component, deviation, whitened``: one row for each vector and component, numbered from 1.

    Repeated ids keep all their rows; null weights give none. ``deviation`` is the
    exact sum over dimensions of ``(count * x - sum) ** 2``, null if beyond 64 bits.
    """
    own = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, vectors = np.repeat(np.arange(batch.num_rows), own), _matrix(batch)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, own + 1, dtype=np.int32), batch.num_rows)),
                _deviation(vectors, fitted.count, fitted.sums).take(pa.array(rows)),
                pa.array(fitted.apply(vectors).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened"])

    usable = _even_lengths(vectors.where("weights is not null").select("vec_id", "weights"), len(fitted.sums))
    return usable.mapInArrow(run, "vec_id bigint, component int, deviation bigint, whitened double")


def whitening_report(spark: SparkSession, root: str, components: int = 4, scale: int = 256) -> DataFrame:
    """The leading ``components`` of all embeddings, taken as whole multiples of ``1 / scale``,
    with the share of the variance that each explains."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", integer_weights("embedding", scale).alias("weights"))
    fitted, error = fit(vectors, components)
    if fitted is None:
        fitted, error = Whitening(1, [0], np.ones(1), np.ones((1, 1)), 1.0), 0.0
        vectors = vectors.limit(0)
    explained = F.array(*[F.lit(float(v) / fitted.total) for v in fitted.variances])
    return whiten(vectors, fitted).select(
        "vec_id",
        "component",
        F.lit(fitted.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
