"""Remove long word passages that occurred before, over compacted paths of word windows.

Every window of ``width`` words is an edge of a de Bruijn graph, between the passages of
one word less at its start and end. The whole graph is never built: edges in a row
that share an anchor travel as one path, and a path on which every document agrees
stays compact, one row for all its edges. Only where documents part ways are paths opened
into edges. Neighbouring paths are not joined to longer ones, as no result depends on it.
Each path and edge keeps the source coordinates of its first occurrence, which tell
the first occurrence, which stays, from the repeats, which go. Two independent hashes
stand for the words of a path or an edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.repeats import CONTENT, Runs, by_document, covered, expand, gathered, keyed, matched, repeated_runs, shared, span_lists
from feedworks.llm.rolling import RollingHash, word_spans
from feedworks.session import stored


EDGE = ["anchor", "edge", "proof"]


def edges(rows: DataFrame, opened: DataFrame, width: int) -> DataFrame:
    """Every edge of the paths in ``opened``: (``anchor``, ``edge``, ``proof``, ``at`` (id, doc, first word))."""

    def cut(text: bytes, paths: dict[str, np.ndarray], families: list[RollingHash]) -> tuple[np.ndarray, ...]:
        data, starts, ends = word_spans(text)
        owner, step = expand(paths["windows"])
        at = paths["first"][owner] + step
        found = (h.spans(h.prefix(data), starts[at], ends[at + width - 1]).view(np.int64) for h in families)
        return paths["anchor"][owner], *found, at

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families = [RollingHash(12), RollingHash(15)]
        for batch in batches:
            rows = enumerate(zip(batch.column("text"), span_lists(batch.column("spans"))))
            found = ((row, cut(text.as_py(), paths, families)) for row, (text, paths) in rows)
            yield from gathered(batch, found, fields, "id", "doc")

    fields = {name: pa.int64() for name in EDGE} | {"first": pa.int32()}
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(by_document(opened, "anchor", "first", "windows"), "doc")
    found = found.mapInArrow(compute, f"anchor long, edge long, proof long, first int, id {kind}, doc long")
    return found.select(*EDGE, F.struct("id", "doc", "first").alias("at"))


def repeated_passages(rows: DataFrame, width: int, gram: int) -> DataFrame:
    """(``doc``, ``start``, ``end``) in words of spans whose windows all occurred before."""
    runs = repeated_runs(rows, lambda: Runs(word_spans, width, gram))
    source = F.struct("id", "doc", "first", "windows")
    paths = runs.groupBy(*CONTENT).agg(F.count("*").alias("copies"), F.min(source).alias("source"))
    paths = stored(paths, "paths")
    copied = paths.where("copies > 1").select(*CONTENT, "copies", F.col("source").alias("original"))
    later = matched(runs, copied, CONTENT).where(~F.struct("id", "doc", "first").eqNullSafe(F.struct("original.id", "original.doc", "original.first")))
    whole = later.select("doc", F.col("first").alias("start"), (F.col("first") + F.col("windows") + width - 1).alias("end"))

    opened = shared(paths, "anchor").select("anchor", "source.*")
    single = stored(edges(rows, opened, width), "edges")
    firsts = single.groupBy(*EDGE).agg(F.min("at").alias("original"), F.count("*").alias("copies"))
    firsts = stored(firsts.where("copies > 1"), "first-edges")
    again = matched(single, firsts, EDGE).where(~F.col("at").eqNullSafe(F.col("original")))
    return whole.union(again.select("at.doc", "at.first", F.col("at.first") + width))


def drop_repeated_passages(
    docs: DataFrame, width: int = 20, gram: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``text``, ``n_words``, ``n_removed``) of every row, without words in passages that started earlier.

    A word goes if any window of ``width`` words over it occurred before: in a document
    with a smaller id, or earlier in its own. Windows are judged on the given
    texts, not on what is left of them. Kept words are joined by single spaces.
    Null texts have no words; null ids come first; rows that are equal in id and text count as one
    document, and rows that only share an id go by a hash of their text.
    """
    rows = keyed(docs, id_col, text_col)
    spans = by_document(stored(repeated_passages(rows, width, gram), "passages"), "start", "end")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, gone = [], [], []
            for text, found in zip(batch.column("text"), span_lists(batch.column("spans"))):
                words = (text.as_py() or b"").split()
                drop = covered(len(words), found)
                kept.append(b" ".join(compress(words, (~drop).tolist())))
                counts.append(len(words))
                gone.append(int(drop.sum()))
            columns = [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "text", "n_words", "n_removed"])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = rows.join(spans, "doc", "left").select("id", "text", "spans")
    return joined.mapInArrow(compute, f"`{id_col}` {kind}, text string, n_words long, n_removed long")
