"""Whitened embeddings: uncorrelated components of unit variance, from variances alone.

Half of var(a + b) - var(a) - var(b) is the covariance of a and b. So Spark adds up one exact sum of squares
for every dimension and every sum of two dimensions, and the covariance matrix follows from their
differences. Vectors are whole numbers and are centred before they are squared: n * x - S for n
vectors with the sum S. All sums are exact, so neither the order of the rows nor a common offset
changes the result. What reaches the driver grows with the square of the dimensions, not with the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.session import table_path

#: Components to return.
COMPONENTS = 32
#: Whole numbers to a unit of an embedding, and the one that stands for zero.
STEPS = 64
ZERO = 1_000_000

#: Vectors handled at a time. Sums over so many products of two 24-bit numbers fit into 64 bits.
_ROWS = 4096
_HALF = 24
_EXACT = "decimal(38, 0)"


@dataclass(frozen=True)
class Whitening:
    """What whitening learns from ``n`` vectors.

    ``totals`` has their sum in each dimension, ``components`` one unit vector a column, by falling ``variances``, and
    ``explained`` each one's share of all variance. ``identity_error`` is the largest entry by which the covariance
    of the whitened vectors differs from the identity.
    """

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, as whole numbers."""
        return _centred(vectors, self.n, self.totals)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened vectors."""
        return (self.centred(vectors) / self.n).astype(np.float64) @ self.components / np.sqrt(self.variances)


def _centred(vectors: np.ndarray, n: int, totals: np.ndarray) -> np.ndarray:
    if n * int(np.abs(vectors).max(initial=0)) >= 1 << 62:
        vectors = vectors.astype(object)
    return vectors * n - totals


def square_sums(values: np.ndarray) -> list[int]:
    """The exact sum of squares of every column of at most ``_ROWS`` rows."""
    if values.dtype == object or np.abs(values).max(initial=0) >= 1 << (2 * _HALF):
        return [int(total) for total in (values.astype(object) ** 2).sum(axis=0)]
    high, low = values >> _HALF, values & ((1 << _HALF) - 1)
    sums = [(a * b).sum(axis=0).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(hh << 2 * _HALF) + (hl << (_HALF + 1)) + ll for hh, hl, ll in zip(*sums, strict=True)]


def _squares(centred: np.ndarray) -> list[int]:
    """Sums of squares of every dimension, and then of every sum of two dimensions in the order of ``np.triu_indices``."""
    sums = square_sums(centred)
    for i in range(centred.shape[1] - 1):
        sums += square_sums(centred[:, i : i + 1] + centred[:, i + 1 :])
    return sums


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows, and their vectors as a matrix."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(first, _ROWS)
            vectors = rows.column("ints").flatten().to_numpy(zero_copy_only=False)
            yield rows, vectors.reshape(rows.num_rows, -1)


def _added_up(vectors: DataFrame, compute: Callable[[np.ndarray], list], kind: str = _EXACT) -> list:
    """The sums, over all blocks of vectors, of the numbers that ``compute`` returns for a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches):
            found = compute(matrix)
            values = pa.array(map(Decimal, found), pa.decimal128(38, 0)) if kind == _EXACT else pa.array(found, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), values], names=["place", "value"])

    parts = vectors.select("ints").mapInArrow(run, f"place int, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [row["value"] for row in sorted(rows, key=lambda row: row["place"])]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn to whiten from all rows of ``vectors(ints)``, which are of equal length; None if there are none.

    Directions in which the vectors don't vary are no components, so there may be fewer than asked for.
    """
    n, *sums = map(int, _added_up(vectors, lambda x: [len(x), *x.sum(axis=0).tolist()]) or [0])
    if not n:
        return None
    totals = np.array(sums, np.int64)
    squares = list(map(int, _added_up(vectors, lambda x: _squares(_centred(x, n, totals)))))
    size = len(totals)
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = squares[i] / n**3
    for (i, j), both in zip(zip(*np.triu_indices(size, 1), strict=True), squares[size:], strict=True):
        covariance[i, j] = covariance[j, i] = (both - squares[i] - squares[j]) / (2 * n**3)
    variances, directions = np.linalg.eigh(covariance)
    largest = np.argsort(-variances)[:components]
    largest = largest[variances[largest] > size * np.finfo(float).eps * variances.max(initial=0)]
    fit = Whitening(n, totals, directions[:, largest], variances[largest], variances[largest] / np.trace(covariance))
    return _checked(vectors, fit)


def _checked(vectors: DataFrame, fit: Whitening) -> Whitening:
    """``fit`` with the error measured on the whitened vectors. Their mean is zero, as they are centred."""
    size = len(fit.variances)

    def products(x: np.ndarray) -> list[float]:
        white = fit.apply(x)
        return (white.T @ white).ravel().tolist()

    covariance = np.array(_added_up(vectors, products, "double")).reshape(size, size) / fit.n
    error = float(np.abs(covariance - np.eye(size)).max(initial=0))
    return Whitening(fit.n, fit.totals, fit.components, fit.variances, fit.explained, error)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``id``, the exact ``deviation`` and the ``whitened`` vector of every row of ``vectors(id, ints)``.

    ``deviation`` is the squared distance from the mean times n squared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _matrices(batches):
            deviations = [Decimal(total) for total in square_sums(fit.centred(matrix).T)]
            white = fit.apply(matrix)
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(deviations, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, white.ravel())],
                names=["id", "deviation", "whitened"],
            )

    return vectors.select("id", "ints").mapInArrow(run, f"id long, deviation {_EXACT}, whitened array<double>")


def fixed_point(table: DataFrame) -> DataFrame:
    """``id`` and ``ints``, each component x as floor(64 * x) above ``ZERO``, of vectors that are complete and finite.

    Shorter vectors are filled up with zeros. Rows without an id and repeated rows stay.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = table.where(F.col("embedding").isNotNull() & finite)
    width = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long") + ZERO)
    missing = F.array_repeat(F.lit(ZERO).cast("long"), F.lit(width) - F.size("embedding"))
    return whole.select(F.col("vec_id").alias("id"), F.concat(ints, missing).alias("ints"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every row of ``embeddings``, one row each.

    ``deviation`` is null where it does not fit into 64 bits. Without vectors there are no rows.
    """
    vectors = fixed_point(spark.read.parquet(table_path(folder, "embeddings")))
    fit = fit_whitening(vectors)
    if not fit:
        fit, vectors = Whitening(0, *[np.zeros(0)] * 4), vectors.where("false")
    rows = whiten(vectors, fit).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
