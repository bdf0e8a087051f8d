"""Whitening of embedding vectors by their principal components.

Entries are read on an integer grid, so that every sum behind the covariance is exact,
however many vectors there are and however far they lie from zero.  Cross products are
never formed.  With ``y`` an entry minus the whole number nearest its mean, the squares of
all ``y[i]`` and of all sums ``y[i] + y[j]`` are added up, and

    covariance of i and j = (variance of their sum - variance of i - variance of j) / 2

Tasks send one number for each pair of dimensions; the driver holds the covariance matrix
alone, whose size depends on the dimensions and not on the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.sources.tables import read_table

# Steps of the integer grid in one unit, and the coordinate of zero on it.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# Entries this large are read as infinite: their squares would outgrow exact decimals.
LARGEST_ENTRY = 2.0 ** 40
COMPONENTS = 32
# Components with less than this share of the first one's variance have none beyond rounding.
LEAST_VARIANCE = 1e-10
# Vectors whose pair sums are squared at a time.
ROWS_AT_ONCE = 512
EXACT_FLOAT = 2.0 ** 53
WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """What a list of vectors has in common: count, sums by dimension and components."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def nearest(self) -> np.ndarray:
        """The whole number nearest each dimension's mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """Sum by dimension of the entries minus ``nearest``."""
        return [s - self.n * int(m) for s, m in zip(self.sums, self.nearest)]


def on_grid(vector: Column | str, steps: int = GRID_STEPS, origin: int = GRID_ORIGIN) -> Column:
    """Whole coordinates of a vector; null if it or an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    return F.when(usable, F.transform(
        vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + F.lit(origin).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_up(vectors: DataFrame, measure: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]], kind: str) -> dict[int, dict[int, object]]:
    """Totals by row and column of the matrices that ``measure`` finds in each batch.

    ``measure`` yields a row's number and its values.  A task sends one total for each
    place, and Spark adds up those of all tasks.
    """
    arrow_kind = WHOLE if kind == "decimal(38,0)" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in measure(batch.column(0)):
                totals[row] = totals[row] + values if row in totals else values
        for row, values in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), row)), pa.array(np.arange(len(values))),
                                              pa.array(values.tolist(), arrow_kind)], ["i", "j", "total"])

    found: dict[int, dict[int, object]] = {}
    summed = vectors.mapInArrow(run, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    for row in summed.toLocalIterator():
        found.setdefault(row.i, {})[row.j] = row.total
    return found


def _sums(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """By length of the vectors: their number, then the sum of each dimension."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = column.filter(pa.array(lengths == length))
        # Up to 2**63 / 2**47 vectors add up exactly; an Arrow batch has far fewer.
        yield length, np.array([len(rows), *_matrix(rows).sum(axis=0).tolist()], object)


def _squares(nearest: np.ndarray) -> Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]:
    """Sums of squared centred entries and of squared sums of each two of them.

    Row i holds those of dimension i alone, then of i with i + 1, i + 2 and so on.
    """
    def measure(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        centred = _matrix(column) - nearest
        for first in range(0, len(centred), ROWS_AT_ONCE):
            part = np.ascontiguousarray(centred[first:first + ROWS_AT_ONCE].T)
            largest = 2 * max(abs(int(part.min())), abs(int(part.max())))
            exact = largest * largest * part.shape[1] < EXACT_FLOAT
            part = part.astype(np.float64 if exact else object)
            for i in range(len(part)):
                pairs = part[i:] + part[i]
                pairs[0] = part[i]
                total = np.einsum("ij,ij->i", pairs, pairs) if exact else (pairs * pairs).sum(axis=1)
                yield i, np.array([int(x) for x in total], object) if not exact else total.astype(np.int64).astype(object)
    return measure


def _covariance(n: int, rest: list[int], squares: dict[int, dict[int, object]]) -> np.ndarray:
    """Covariances as the nearest doubles to their exact values."""
    d = len(rest)
    spread = {(i, i + j): n * int(total) - (rest[i] if j == 0 else rest[i] + rest[i + j]) ** 2
              for i, row in squares.items() for j, total in row.items()}
    matrix = np.empty((d, d))
    for i in range(d):
        matrix[i, i] = spread[i, i] / n ** 2
        for j in range(i + 1, d):
            matrix[i, j] = matrix[j, i] = (spread[i, j] - spread[i, i] - spread[j, j]) / (2 * n ** 2)
    return matrix


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening | None:
    """The principal components of all vectors of whole coordinates in ``vector_col``.

    Null vectors are passed over, and so are those shorter than the longest one, which
    lack entries.  Components come by falling variance; those without any are left out.
    Without a vector there is nothing to fit, and the result is None.
    """
    held = vectors.select(F.col(vector_col).alias("vector")).where("vector is not null and size(vector) > 0")
    by_length = _sum_up(held, _sums, "decimal(38,0)")
    if not by_length:
        return None
    length = max(by_length)
    n, *sums = (int(by_length[length][place]) for place in range(length + 1))
    fitted = Whitening(n, sums, np.empty((length, 0)), np.empty(0), 0.0)
    squares = _sum_up(held.where(F.size("vector") == length), _squares(fitted.nearest), "decimal(38,0)")
    covariance = _covariance(n, fitted.rest, squares)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = int((variances[:components] > max(variances[0], 0.0) * LEAST_VARIANCE).sum())
    return Whitening(n, sums, directions[:, :kept], variances[:kept], math.fsum(np.diag(covariance)))


def _project(fitted: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    nearest, rest = fitted.nearest, np.array([r / fitted.n for r in fitted.rest])
    scaled = fitted.directions / np.sqrt(fitted.variances)
    return lambda rows: (rows - nearest - rest) @ scaled


def whitened(fitted: Whitening, vector: Column | str) -> Column:
    """A vector's coordinates along the components, in standard deviations."""
    project = _project(fitted)

    def run(column: pa.Array) -> pa.Array:
        values = project(_matrix(column))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    return F.arrow_udf(run, "array<double>")(vector)


def deviation(fitted: Whitening, vector: Column | str) -> Column:
    """The exact squared distance of ``n`` times a vector from the sum of all ``n``.

    Null if it has more than 38 digits.
    """
    n, nearest, rest = fitted.n, fitted.nearest, fitted.rest

    def run(column: pa.Array) -> pa.Array:
        centred = _matrix(column) - nearest
        largest = n * int(np.abs(centred).max(initial=0)) + max(map(abs, rest))
        kind = np.int64 if largest * largest * len(rest) < 2 ** 63 else object
        scaled = centred.astype(kind) * n - np.array(rest, kind)
        return pa.array([x if x < 10 ** 38 else None for x in (scaled * scaled).sum(axis=1).tolist()], WHOLE)

    return F.arrow_udf(run, "decimal(38,0)")(vector)


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most.

    It is measured on all vectors: their whitened coordinates are centred and multiplied.
    """
    project, k = _project(fitted), len(fitted.variances)

    def products(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        values = project(_matrix(column))
        yield from enumerate(values.T @ values)
        yield k, values.sum(axis=0)

    usable = vectors.select(vector_col).where(F.size(vector_col) == len(fitted.sums))
    totals = _sum_up(usable, products, "double")
    table = np.array([[totals[i][j] for j in range(k)] for i in range(k + 1)]) / fitted.n
    return float(np.abs(table[:k] - np.outer(table[k], table[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, fitted on all of ``vectors``.

    Columns of the result: ``id_col``; ``component``, from 1 by falling variance; ``n``,
    the vectors fitted on; ``deviation``, the vector's exact squared distance from the mean
    times ``n`` squared; ``whitened``, its place along the component in standard deviations;
    ``explained``, the component's share of all variance; and ``identity_error``.

    Vectors that are null, shorter than the longest, or hold null or non-finite entries
    give no rows.  Repeated rows count and come as often as they are given.  If all vectors
    are equal, or there is none, no component has variance and the result is empty.
    """
    grid = vectors.select(F.col(id_col).alias("id"), on_grid(vector_col).alias("vector"))
    fitted = fit_whitening(grid, "vector", components)
    shape = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return grid.where("false").select(F.col("id").alias(id_col), *[
            F.lit(None).cast(kind).alias(name) for name, kind in (part.split() for part in shape.split(", "))])
    error = identity_error(grid, fitted, "vector")
    shares = F.array(*[F.lit(float(v) / fitted.total_variance) for v in fitted.variances])
    return (grid.where(F.size("vector") == len(fitted.sums))
            .select("id", deviation(fitted, "vector").alias("deviation"), F.posexplode(whitened(fitted, "vector")).alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors of the ``embeddings`` table along their 32 strongest components."""
    found = whiten(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
