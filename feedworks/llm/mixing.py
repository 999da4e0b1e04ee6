"""Mix the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.words import word_count
from feedworks.session import stored


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Target size of every source, from one row (``source``, ``source_size``) each.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the corpus. A target stops at ``max_repeats`` times its
    source's size; what it leaves is shared again by weight. That is a common
    level per unit of weight: with sources sorted by limit over weight, the level
    left after serving all smaller limits in full peaks at the answer.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("budget"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    served = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("budget") - served) / waiting)
    return levels.select(
        "source",
        "source_size",
        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with struct column ``__mix``: size, source_size, target and copies.

    A document's source is to be repeated ``target / source_size`` times. Every
    document gets the whole part of that rate as copies, and one more with the
    fraction as probability, drawn from a hash of seed, id and text, so reruns
    agree. Sizes are words. Null sources form one source. Documents of a source
    without any word get no copy; rows that are equal in id and text share a draw.
    """
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    goal = targets.select(F.struct("source", "source_size", "target").alias("__goal"))
    joined = docs.join(goal, docs[source_col].eqNullSafe(F.col("__goal.source")))
    rate = F.when(F.col("__goal.source_size") > 0, F.col("__goal.target") / F.col("__goal.source_size")).otherwise(0.0)
    rate = F.least(rate, F.lit(float(max_repeats)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), 11) / float(2**53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mix = F.struct(
        word_count(docs[text_col]).alias("size"),
        F.col("__goal.source_size").alias("source_size"),
        F.col("__goal.target").alias("target"),
        copies.alias("copies"),
    )
    return joined.select(*[docs[c] for c in docs.columns ], mix.alias("__mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document of ``docs`` as often as ``with_copies`` says, same columns."""
    planned = with_copies(docs, **options).where("__mix.copies > 0")
    repeated = planned.withColumn("__mix", F.explode(F.array_repeat(F.lit(1), F.col("__mix.copies").cast("int"))))
    return repeated.drop("__mix")
