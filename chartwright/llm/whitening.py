"""Whitening of embedding vectors: independent components of equal variance.

Entries are taken on a grid of 1/256, so that counts, sums and deviations are
exact whole numbers. The model is fitted on each distinct vector once: a vector
repeated a million times weighs no more than any other.

Tasks add up products of centred vectors; only that square matrix, whose size
follows from the vector's length and not from the number of rows, reaches the
driver. There it is factored by a Cholesky decomposition with pivoting, and the
columns of the factor are rotated in pairs until they are orthogonal. Their
norms then give the variances and their directions the components.

Vectors that are null or hold a null or non-finite entry are left out. Shorter
vectors count as if filled up with zeros to the length of the longest. Components
without variance do not exist: a table of equal vectors, or an empty one, has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.sources.scratch import stored

GRID = 256
COMPONENTS = 4
_SWEEPS = 60
_LONGEST = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted model; components are unit rows by falling variance."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    @property
    def projection(self) -> np.ndarray:
        """Maps a centred vector to its whitened components."""
        return self.components.T / np.sqrt(self.variances)


def grid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Per usable row its ``key`` and its vector ``x`` of whole numbers, all of one length."""
    entries = F.col("entries")
    usable = F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    good = rows.select(F.col(key).alias("key"), F.col(vector).alias("entries")).filter(entries.isNotNull() & usable)
    width = good.agg(F.max(F.size(entries))).first()[0] or 0
    whole = F.transform(entries, lambda v: F.floor(v.cast("double") * GRID))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(entries))
    return good.select("key", F.when(F.size(entries) < width, F.concat(whole, missing)).otherwise(whole).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, tuple[int, ...]]:
    """The number of vectors and their exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, [0] * width
        for batch in batches:
            x = _matrix(batch.column(0), width)
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)   # neither half can overflow
            rows += len(x)
            total = [t + (int(h) << 32) + int(v) for t, h, v in zip(total, high, low)]
        if rows:
            values = pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), values, pa.array([rows] * width, pa.int64())], ["i", "total", "n"])

    parts = vectors.mapInArrow(add, "i int, total decimal(38,0), n bigint").groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found = sorted(parts.collect())   # one row per dimension
    return (found[0].n if found else 0), tuple(int(r.total) for r in found)


def _products(vectors: DataFrame, width: int, centre: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Sum of v v' over the centred vectors v, or over their projections."""
    size = width if projection is None else projection.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((size, size)), 0
        for batch in batches:
            v = _matrix(batch.column(0), width) - centre
            v = v if projection is None else v @ projection
            total += v.T @ v
            rows += len(v)
        if rows:
            i, j = np.triu_indices(size)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    sums = vectors.mapInArrow(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    result = np.zeros((size, size))
    for i, j, value in sums.collect():   # one row per pair of dimensions
        result[i, j] = result[j, i] = value
    return result


def pivoted_cholesky(square: np.ndarray) -> np.ndarray:
    """Columns whose products with themselves add up to ``square``, the greatest remaining diagonal entry first.

    It ends when what remains is rounding error, so there are as many columns as the matrix has rank.
    """
    rest, columns = square.copy(), []
    least = len(square) * np.finfo(float).eps * max(np.diag(square).max(initial=0.0), 0.0)
    for _ in range(len(square)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(square), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate columns in pairs until all are orthogonal; half of the columns turn against the other half at once."""
    count = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, count % 2)))
    order = np.arange(columns.shape[1])
    half, close = len(order) // 2, np.finfo(float).eps * max(len(factor), 1)
    for _ in range(_SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > close * np.sqrt(aa * bb)
            turned |= bool(turn.any())
            slope = np.where(turn, bb - aa, 1.0) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.copysign(1.0, slope) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[:, p], columns[:, q] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns[:, :count]


def fit(vectors: DataFrame, components: int | None = COMPONENTS) -> Whitening | None:
    """A model of the distinct vectors of column ``x``, or None if they do not vary.

    ``components`` is the number to keep, all by default with None.
    """
    distinct = stored(vectors.select("x").distinct(), "vectors")
    first = distinct.first()
    width = len(first.x) if first else 0
    if not width:
        return None
    count, sums = _sums(distinct, width)
    centre = np.array([s / count for s in sums])
    scatter = _products(distinct, width, centre)
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((rotated * rotated).sum(axis=0))
    best = np.argsort(-norms, kind="stable")[:components]
    if not len(best):
        return None
    model = Whitening(count, sums, (rotated[:, best] / norms[best]).T, norms[best] ** 2 / count, float(np.trace(scatter)) / count)
    covariance = _products(distinct, width, centre, model.projection) / count
    return replace(model, identity_error=float(np.abs(covariance - np.eye(len(best))).max()))


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distances from the centre, times the squared count; None where one exceeds a long."""
    reach = int(np.abs(x).max(initial=0)) * model.count + max(map(abs, model.sums))
    if reach * reach * len(model.sums) <= _LONGEST:
        away = x * model.count - np.array(model.sums, dtype=np.int64)
        return (away * away).sum(axis=1).tolist()
    exact = x.astype(object) * model.count - np.array(model.sums, dtype=object)
    return [v if v <= _LONGEST else None for v in (exact * exact).sum(axis=1)]


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Per row its key, its deviation from the centre and its whitened components."""
    centre, projection = model.centre, model.projection

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(centre))
            whitened = (x - centre) @ projection
            ends = pa.array(np.arange(len(x) + 1) * projection.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_deviations(x, model), pa.int64()),
                                              pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["key", "deviation", "whitened"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.select("key", "x").mapInArrow(apply, f"key {kind}, deviation bigint, whitened array<double>")


def whitening_report(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Beside the whitened value it holds the number of vectors in the model, the
    vector's deviation (squared distance from the centre times ``n`` squared, null
    beyond the range of a long), the component's share of all variance, and how far
    the whitened vectors' covariance is from the identity.
    """
    vectors = grid_vectors(rows, key, vector)
    model = fit(vectors, components)
    if model is None:
        kind = rows.select(F.col(key)).schema[0].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")

    def by_component(values: np.ndarray) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])[F.col("pos")]

    spread = project(vectors, model).select("key", "deviation", F.posexplode("whitened").alias("pos", "whitened"))
    return spread.select(F.col("key").alias(key), (F.col("pos") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                         by_component(model.variances / model.total_variance).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
