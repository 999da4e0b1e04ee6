"""Batch documents for training with the least padding."""

from __future__ import annotations

from collections import deque
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.numbering import numbered
from feedworks.llm.words import word_count
from feedworks.session import stored


def best_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that pad all documents least.

    Dynamic programming over the sorted lengths: ``best[j]`` is the padded size of the
    first ``j`` lengths in so many buckets, the last of which starts after a cut and ends at
    length ``j``. As a function of that length, the cost of each cut is a line, steeper
    for early cuts. Only cuts on the lower hull of the lines can win, each in its turn, so a bucket more
    takes one pass over the lengths.
    """
    lengths = sorted(histogram)
    below = [0, *accumulate(histogram[length] for length in lengths)]
    best = [0, *(length * count for length, count in zip(lengths, below[1:]))]
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        hull: deque[int] = deque()
        cut, new = [0], [0]
        for j, length in enumerate(lengths, 1):
            last = j - 1
            while len(hull) > 1 and _never_best(best, below, hull[-2], hull[-1], last):
                hull.pop()
            hull.append(last)
            while len(hull) > 1 and best[hull[1]] - length * below[hull[1]] <= best[hull[0]] - length * below[hull[0]]:
                hull.popleft()
            cut.append(hull[0])
            new.append(best[hull[0]] + length * (below[j] - below[hull[0]]))
        cuts.append(cut)
        best = new
    end, bounds = len(lengths), []
    while end:
        bounds.append(lengths[end - 1])
        end = cuts.pop()[end] if cuts else 0
    return bounds[::-1]


def _never_best(best: list[int], below: list[int], early: int, middle: int, late: int) -> bool:
    """Whether the ``late`` cut overtakes the ``early`` one before the ``middle`` cut does."""
    return (best[late] - best[early]) * (below[middle] - below[early]) <= (best[middle] - best[early]) * (below[late] - below[early])


def pack_batches(
    docs: DataFrame,
    buckets: int = 16,
    batch_tokens: int = 65536,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: Column | None = None,
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``padded_length``, ``batch`` and ``row_in_batch``.

    Every document is padded to its bucket's upper bound; bucket bounds minimise
    the padding over the exact histogram of all lengths. The driver sees one row for each
    different length, and those are few: their number grows with the square root of all tokens at most. A batch holds as many documents of one bucket as fit
    ``batch_tokens`` when padded; longer documents have a batch each. Batches
    are numbered from 0 in each bucket. ``length`` defaults to the number of words.
    Nothing is cut or dropped: empty and null texts are documents of length 0, and
    columns of ``docs`` named like a new one are replaced.
    """
    n_tokens = word_count(F.col(text_col)) if length is None else length
    # lengths are measured once; the histogram and the numbering then read a few narrow columns
    sized = stored(docs.withColumns({"n_tokens": n_tokens, "__tie": F.hash(text_col)}), "sized")
    bounds = best_bounds(dict(sized.groupBy("n_tokens").count().collect()), buckets) or [0]
    bound = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("n_tokens")), 1)
    placed = numbered(sized.withColumn("padded_length", bound), "padded_length", [F.col(id_col), F.col("__tie")], "__place")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.col("padded_length"), F.lit(1))))
    return placed.withColumns(
        {
            "batch": F.floor(F.col("__place") / per_batch),
            "row_in_batch": F.pmod(F.col("__place"), per_batch).cast("int"),
        }
    ).drop("__place", "__tie")
