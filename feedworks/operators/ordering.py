"""Neighbour lookups in key order that stay balanced when one key is very busy.

A plain ``lag``/``lead`` window puts every row of a key into one task. When a
single key (a chatty feed, a hot primary key) holds a large share of the data,
that task becomes the whole job. These helpers split each key into ordered
buckets of its ordering value, compute neighbours inside each (key, bucket)
with a window, and repair the first or last row of every bucket from a small
per-bucket summary. The result is exactly the same as the plain window.

The bucket expression must be monotone in the ordering column (for example
the hour of a timestamp, or a log position divided by a width), so that
bucket order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null equals null, as it does in a window's partitions."""
    renamed = right.withColumnsRenamed({k: "_r_" + k for k in keys})
    condition = [left[k].eqNullSafe(renamed["_r_" + k]) for k in keys]
    return left.join(renamed, condition, "left").drop(*["_r_" + k for k in keys])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each ``carry`` column: the values of the
    row just before, in ``order`` within the key; null for a key's first row.

    Rows must be unique in (keys, order).
    """
    keys = list(keys)
    fields = [order, *[c for c in carry if c != order]]
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(order)
    row = F.struct(*[F.col(c) for c in fields])
    inner = staged.withColumn("_prev", F.lag(row).over(w))

    # Last row of each (key, bucket), then the last row of the bucket before it.
    tails = staged.groupBy(*keys, b).agg(F.max_by(row, F.col(order)).alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy(b)
    tails = tails.select(*keys, b, F.lag("_tail").over(wb).alias("_before"))

    joined = _join_null_safe(inner, tails, [*keys, b])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in fields],
    )
    return out


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str] = (),
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each ``carry`` column: the values of the
    row just after, in ``order`` within the key; null for a key's last row.

    Rows must be unique in (keys, order).
    """
    keys = list(keys)
    fields = [order, *[c for c in carry if c != order]]
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(order)
    row = F.struct(*[F.col(c) for c in fields])
    inner = staged.withColumn("_next", F.lead(row).over(w))

    heads = staged.groupBy(*keys, b).agg(F.min_by(row, F.col(order)).alias("_head"))
    wb = Window.partitionBy(*keys).orderBy(b)
    heads = heads.select(*keys, b, F.lead("_head").over(wb).alias("_after"))

    joined = _join_null_safe(inner, heads, [*keys, b])
    nxt = F.coalesce(F.col("_next"), F.col("_after"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[nxt.getField(c).alias(prefix + c) for c in fields],
    )


def block_starts(rows: DataFrame, group: Sequence[str], blocks: Sequence[str]) -> DataFrame:
    """Rows before each block of a group, as ``start``, with the blocks in their given order.

    A row's number within its group is its block's ``start`` plus its number within the
    block, so that no task has to see a whole group.
    """
    counts = rows.groupBy(*group, *blocks).count()
    earlier = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")


def width_bucket(order: Column, width: int) -> Column:
    """Monotone bucket of an integer ordering value: ``floor(order / width)``."""
    return F.floor(order / F.lit(width)).cast("bigint")


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Monotone bucket of a timestamp: whole periods of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")
