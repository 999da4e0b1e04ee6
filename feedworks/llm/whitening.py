"""Whiten embeddings: centred rows are reduced by QR block by block, and only a small triangle is left to solve."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.spectrum import EPS, principal_axes
from feedworks.session import stored

#: Bytes of rows that are reduced at a time, and triangles that one task merges.
BLOCK_BYTES, FAN_IN = 1 << 23, 16


@dataclass(frozen=True)
class Whitening:
    """What whole-number vectors need to be whitened.

    ``count`` distinct vectors with per-dimension ``sums``; the leading ``axes`` as columns,
    the ``variances`` along them, and the ``total`` variance of all dimensions.
    """

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; the whole part is taken off exactly."""
        whole = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (rows - whole) - rest

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates along the axes in standard deviations; not a number along an axis without variance."""
        spread = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(rows) @ self.axes / spread


def whole_numbers(vector: Column, scale: float = 256.0) -> Column:
    """``vector`` times ``scale``, rounded down to an array of longs; null if it is null or an entry is null or not finite.

    Sums of whole numbers are exact, so a fit doesn't depend on the order of the rows.
    """
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda c: F.floor(c * scale)))


def blocks(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[np.ndarray]:
    """The first column of ``batches``, arrays of ``dim`` numbers, as matrices of bounded size."""
    step = max(dim, BLOCK_BYTES // (8 * dim))
    for batch in batches:
        rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        for start in range(0, len(rows), step):
            yield rows[start : start + step]


def totals(points: DataFrame, dim: int, parts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the numbers that ``parts`` gives for a block; one partial sum a task is shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [parts(block) for block in blocks(batches, dim)]
        if found:
            total = np.sum(found, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "part"])

    kind = "long" if parts(np.zeros((1, dim), np.int64)).dtype == np.int64 else "double"
    added = points.mapInArrow(add, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([row["total"] for row in added.orderBy("place").collect()])


def triangle(points: DataFrame, dim: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular factor of all centred rows.

    Every task reduces its rows to one triangle; tasks then merge ``FAN_IN`` triangles each
    until one is left, so neither rows nor triangles ever gather in one place.
    """

    def reduced(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dim))
        for matrix in matrices:
            r = np.linalg.qr(np.vstack([r, matrix]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centred(block) for block in blocks(batches, dim))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(r.as_py()).reshape(-1, dim) for batch in batches for r in batch.column(0))

    parts = stored(points.mapInArrow(first, "r binary"), "triangles")
    while (left := parts.count()) > 1:
        parts = stored(parts.repartition(-(-left // FAN_IN)).mapInArrow(merge, "r binary"), "triangles")
    r = np.frombuffer(parts.first()["r"]).reshape(-1, dim)
    return np.vstack([r, np.zeros((dim - len(r), dim))])


def fit_whitening(vectors: DataFrame, vector_col: str, k: int = 4) -> tuple[Whitening, float] | None:
    """The whitening of the distinct whole-number vectors in ``vector_col`` along their ``k`` main axes.

    The second value is the largest entry of the whitened vectors' covariance less the identity,
    measured over all of them. Null and empty vectors take no part; if lengths differ, the most
    frequent one counts (the longer one of several). None if no vector is left.

    Beyond one row and one triangle per task, only numbers per dimension leave the tasks.
    """
    points = vectors.select(F.col(vector_col).alias("x")).where("size(x) > 0").distinct()
    points = stored(points, "distinct-vectors")
    sizes = points.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if sizes is None:
        return None
    dim, count = sizes["dim"], sizes["count"]
    points = points.where(F.size("x") == dim)
    # high and low halves apart, so that no sum runs over
    high, low = totals(points, dim, lambda b: np.concatenate([(b >> 32).sum(axis=0), (b & 0xFFFFFFFF).sum(axis=0)])).reshape(2, dim)
    sums = tuple((int(h) << 32) + int(l) for h, l in zip(high, low))
    centre = Whitening(count, sums, np.zeros((dim, 0)), np.zeros(0), 0.0)
    values, axes = principal_axes(triangle(points, dim, centre.centred), k)
    variances = np.where(values > dim * EPS * values[0], values, 0)[:k] / count
    model = Whitening(count, sums, axes, variances, float(values.sum()) / count)

    def moments(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)[:, variances > 0]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    rank = int((variances > 0).sum())
    if not rank:
        return model, 0.0
    found = totals(points, dim, moments) / count
    mean, second = found[:rank], found[rank:].reshape(rank, rank)
    return model, float(np.abs(second - np.outer(mean, mean) - np.eye(rank)).max())


def whitened(model: Whitening, vector: Column) -> Column:
    """The whitened coordinates (array of double) of a whole-number vector.

    A coordinate is null where the fitted vectors have no variance along its axis. All are
    null for a vector that is null or of another length than the fitted ones.
    """
    dim, k = model.axes.shape

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        fits = rows.map(lambda x: x is not None and len(x) == dim, na_action=None).to_numpy(dtype=bool)
        found = np.full((len(rows), k), np.nan)
        if fits.any():
            found[fits] = model.apply(np.stack(rows[fits].to_list()))
        return pd.Series([[None if np.isnan(c) else c for c in row] for row in found.tolist()], dtype=object)

    return project(vector)


def squared_distance(model: Whitening, vector: Column) -> Column:
    """The squared distance (long) of a whole-number vector from the mean, in units of 1 / ``count``, exactly.

    Null for vectors of another length and where the result does not fit.
    """
    if max(map(abs, model.sums)) >= 1 << 63:
        return F.lit(None).cast("long")

    def square(x: Column, s: Column) -> Column:
        gap = F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("long")), s)
        return F.try_multiply(gap, gap)

    sums = F.lit(list(model.sums)).cast("array<long>")
    parts = F.zip_with(vector, sums, square)
    return F.when(F.size(vector) == len(model.sums), F.aggregate(parts, F.lit(0).cast("long"), F.try_add))


def whiten(
    vectors: DataFrame, vector_col: str = "embedding", k: int = 4, scale: float = 256.0, out_col: str = "whitened"
) -> DataFrame:
    """``vectors`` with ``out_col``: their coordinates along the ``k`` main axes, uncorrelated and of variance 1.

    Vectors count in steps of 1 / ``scale``, and equal ones once. Rows whose vector is null or
    holds a null or non-finite entry are kept, with null.
    """
    rounded = whole_numbers(F.col(vector_col), scale)
    fitted = fit_whitening(vectors.select(rounded.alias("x")), "x", k)
    found = F.lit(None).cast("array<double>") if fitted is None else F.when(rounded.isNotNull(), whitened(fitted[0], rounded))
    return vectors.withColumn(out_col, found)
