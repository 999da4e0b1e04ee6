"""Remove long byte strings that occur anywhere else, by sorting suffixes that are compared by hashes.

Only suffixes that can matter are sorted. The anchors of ``repeats`` settle most text;
what is left are the ends of repeated passages, cut into *pieces* of a few
windows. All windows of a piece share a long core, equal windows have equal cores,
and equal pieces are counted first. A core's different pieces are sorted in one task. Where
a passage stands in very many documents beside different text they are too many for that;
then Spark counts their windows, one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedworks.llm.repeats import (
    CONTENT,
    Runs,
    by_document,
    byte_spans,
    covered,
    document_key,
    expand,
    gathered,
    keyed,
    matched,
    repeated_runs,
    shared,
    span_lists,
)
from feedworks.llm.rolling import RollingHash
from feedworks.session import stored

#: Windows in a piece: more make fewer and larger pieces, fewer make cores that differ sooner.
PIECE = 16
#: Pieces of one core that are sorted in a task; bounds its memory.
CROWD = 1 << 10
#: What tells pieces apart.
PIECE_CONTENT = ["core", "piece", "proof"]


class SuffixOrder:
    """Compares suffixes of ``text`` by their first ``depth`` bytes, from prefix hashes."""

    def __init__(self, text: np.ndarray, depth: int, hashes: RollingHash):
        self.text, self.depth, self.hashes, self.prefix = text, depth, hashes, hashes.prefix(text)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair of suffixes: binary search over hash equality."""
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.depth)
        for _ in range(self.depth.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.spans(self.prefix, a, a + middle) == self.hashes.spans(self.prefix, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix in ``a`` sorts before its partner in ``b``."""
        common = self.common(a, b)
        ends = common >= self.depth
        at = np.minimum(common, self.depth - 1)
        return np.where(ends, or_equal, self.text[a + at] < self.text[b + at])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``suffixes`` sorted within each group; groups lie together.

        Bottom-up mergesort, all merges of a level at once: a suffix's new place is its
        place in its own run plus its rank in the neighbouring run.
        """
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(starts, append=len(group))
        base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        place, order, run = np.arange(len(group)) - base, suffixes.copy(), 1
        while run < sizes.max(initial=0):
            number = place // run
            other = np.minimum((number ^ 1) * run, size)
            stop = np.minimum(other + run, size)
            rank, high, right = other.copy(), stop.copy(), (number & 1).astype(bool)
            for _ in range(run.bit_length()):
                at = np.flatnonzero(rank < high)
                middle = (rank[at] + high[at]) // 2
                # equal suffixes of the left run stay in front
                less = self.before(order[base[at] + middle], order[at], right[at])
                rank[at], high[at] = np.where(less, middle + 1, rank[at]), np.where(less, high[at], middle)
            new = base + (number & ~1) * run + place % run + rank - other
            merged = np.empty_like(order)
            merged[new] = order
            order, run = merged, 2 * run
        return order

    def repeated(self, suffixes: np.ndarray, group: np.ndarray, keep_one: bool) -> np.ndarray:
        """Those of ``suffixes`` whose first ``depth`` bytes start another suffix of their group.

        After sorting, equal ones are neighbours, in the order in which they came. Hashes only propose
        them: their bytes are compared. ``keep_one`` leaves out the first of equal ones.
        """
        order = self.sort(suffixes, group)
        near = np.flatnonzero((group[1:] == group[:-1]) & (self.common(order[:-1], order[1:]) >= self.depth))
        window = np.arange(self.depth)
        sure = [
            part[(self.text[order[part][:, None] + window] == self.text[order[part + 1][:, None] + window]).all(axis=1)]
            for part in np.array_split(near, len(near) // 4096 + 1)
        ]
        near = np.concatenate(sure)
        return np.unique(order[near + 1] if keep_one else np.concatenate([order[near], order[near + 1]]))


def pieces(rows: DataFrame, opened: DataFrame, width: int) -> DataFrame:
    """The runs in ``opened`` cut into pieces: (``core``, ``piece``, ``proof``, ``start``, ``end``, ``copies``, ``doc``).

    A piece holds the windows that start in the same ``PIECE`` places before the
    anchor. ``core`` hashes what all windows of those places share, ``piece`` and ``proof`` its whole text.
    """

    def cut(text: bytes, runs: dict[str, np.ndarray], hashes: RollingHash, check: RollingHash) -> tuple[np.ndarray, ...]:
        first, lead = runs["first"].astype(np.int64), runs["lead"].astype(np.int64)
        last = first + runs["windows"] - 1
        nearest = (first + lead - last) // PIECE
        owner, step = expand(lead // PIECE - nearest + 1)
        high = (first + lead)[owner] - PIECE * (nearest[owner] + step)
        low = high - PIECE + 1
        start, end = np.maximum(low, first[owner]), np.minimum(high, last[owner]) + width
        data = np.frombuffer(text, dtype=np.uint8)
        prefix = hashes.prefix(data)
        found = hashes.spans(prefix, high, low + width), hashes.spans(prefix, start, end), check.spans(check.prefix(data), start, end)
        return *(h.view(np.int64) for h in found), start, end, runs["copies"][owner]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families = RollingHash(12), RollingHash(15)
        for batch in batches:
            rows = enumerate(zip(batch.column("text"), span_lists(batch.column("spans"))))
            yield from gathered(batch, ((row, cut(text.as_py(), runs, *families)) for row, (text, runs) in rows), fields, "doc")

    fields = {name: pa.int64() for name in PIECE_CONTENT} | {"start": pa.int32(), "end": pa.int32(), "copies": pa.int64()}
    found = rows.join(by_document(opened, "first", "windows", "lead", "copies"), "doc")
    return found.mapInArrow(compute, "core long, piece long, proof long, start int, end int, copies long, doc long")


def piece_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``core``, ``copies``, ``doc``, ``start``, ``end``) with the ``text`` of each piece."""
    found = rows.join(by_document(wanted, "core", "copies", "start", "end"), "doc")
    each = found.select("doc", "text", F.explode("spans").alias("span")).select("doc", "text", "span.*")
    return each.withColumn("text", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")))


def sorted_repeats(texts: DataFrame, width: int, keep_one: bool) -> DataFrame:
    """(``doc``, ``start``, ``end``) of windows that also lie in another piece of their core.

    Pieces with copies go anyway, unless ``keep_one`` keeps each window's first place.
    """

    def search(rows: pa.Table) -> pa.RecordBatch:
        core, copies, doc, begin = (rows[c].to_numpy() for c in ("core", "copies", "doc", "start"))
        sizes = rows["end"].to_numpy() - begin
        text = np.frombuffer(b"".join(rows["text"].to_pylist()), dtype=np.uint8)
        offsets = np.cumsum(sizes) - sizes
        owner, step = expand(sizes - width + 1)
        group = np.cumsum(np.diff(core, prepend=core[0]) != 0)[owner]
        again = SuffixOrder(text, width, RollingHash(13)).repeated(offsets[owner] + step, group, keep_one)
        owner = np.searchsorted(offsets, again, side="right") - 1
        wanted = (copies[owner] == 1) | keep_one
        owner, again = owner[wanted], again[wanted]
        start = begin[owner] + again - offsets[owner]
        columns = [pa.array(doc[owner]), pa.array(start, pa.int32()), pa.array(start + width, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=["doc", "start", "end"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last core's pieces may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            core = rows["core"].to_numpy()
            cut = int(np.searchsorted(core, core[-1])) if len(core) else 0
            if cut:
                yield search(rows.slice(0, cut))
            waiting = rows.slice(cut)
        if waiting:
            yield search(waiting)

    return texts.repartition("core").sortWithinPartitions("core", "doc", "start").mapInArrow(compute, "doc long, start int, end int")


def counted_repeats(texts: DataFrame, width: int, keep_one: bool) -> DataFrame:
    """What ``sorted_repeats`` finds, for any number of pieces in a core: every window is a row, and equal ones are counted.

    Two independent hashes stand for the bytes of a window.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        families = RollingHash(12), RollingHash(13)
        for batch in batches:
            begin = batch.column("start").to_numpy()
            sizes = batch.column("end").to_numpy() - begin
            text = np.frombuffer(b"".join(batch.column("text").to_pylist()), dtype=np.uint8)
            owner, step = expand(sizes - width + 1)
            at = (np.cumsum(sizes) - sizes)[owner] + step
            hashes = [pa.array(h.spans(h.prefix(text), at, at + width).view(np.int64)) for h in families]
            source = [batch.column(c).take(pa.array(owner)) for c in ("copies", "doc")]
            columns = [*hashes, pa.array(begin[owner] + step, pa.int32()), *source]
            yield pa.RecordBatch.from_arrays(columns, names=["window", "proof", "start", "copies", "doc"])

    windows = stored(texts.mapInArrow(compute, "window long, proof long, start int, copies long, doc long"), "windows")
    counted = windows.groupBy("window", "proof").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start")).alias("source"))
    wanted = windows if keep_one else windows.where("copies = 1")
    again = copied(wanted, stored(counted.where("copies > 1"), "repeated-windows"), ["window", "proof"], "start", keep_one)
    return again.select("doc", "start", (F.col("start") + width).alias("end"))


def copied(rows: DataFrame, counted: DataFrame, key: list[str], at: str, keep_one: bool, times: str = "copies") -> DataFrame:
    """Those of ``rows`` that ``counted`` found more than one copy of; ``times`` names its count of ``rows``.

    With ``keep_one``, the copy in ``source`` is left out; ``at`` names the column of its place.
    """
    kept = F.struct("source.doc", f"source.{at}").alias("kept")
    again = counted.where("copies > 1").select(*key, F.col(times).alias("times"), kept)
    if not keep_one:
        return matched(rows, again.drop("kept"), key, "left_semi", "times")
    return matched(rows, again, key, times="times").where(F.struct("doc", at) != F.col("kept")).drop("kept")


def repeated_strings(rows: DataFrame, width: int, gram: int, keep_one: bool = False) -> DataFrame:
    """(``doc``, ``start``, ``end``) in bytes of spans whose windows all occur elsewhere too.

    With ``keep_one``, the first place of every window, by document hash and then by
    start, is in none of them.
    """
    runs = repeated_runs(rows, lambda: Runs(byte_spans, width, gram))
    # the first occurrence stands for its copies
    source = F.min(F.struct("doc", "first", "windows", "lead")).alias("source")
    contents = stored(runs.groupBy(*CONTENT).agg(F.count("*").alias("copies"), source), "run-contents")
    whole = copied(runs, contents, CONTENT, "first", keep_one)
    whole = whole.select("doc", F.col("first").alias("start"), (F.col("first") + F.col("windows") + width - 1).alias("end"))

    opened = shared(contents, "anchor").select("copies", "source.*")
    cut = stored(pieces(rows, opened, width), "pieces")
    source = F.min(F.struct("doc", "start", "end")).alias("source")
    distinct = stored(cut.groupBy(*PIECE_CONTENT).agg(F.sum("copies").alias("copies"), F.count("*").alias("pieces"), source), "distinct-pieces")
    alike = copied(cut, distinct, PIECE_CONTENT, "start", keep_one, "pieces").select("doc", "start", "end")

    wanted = shared(distinct, "core").select("core", "copies", "source.*")
    texts = stored(piece_texts(rows, wanted), "piece-texts")
    crowded = stored(texts.groupBy("core").count().where(F.col("count") > CROWD).select("core"), "crowded-cores")
    # one core for more than CROWD pieces: a short list
    few, many = (texts.join(F.broadcast(crowded), "core", how) for how in ("left_anti", "left_semi"))
    return whole.union(alike).union(sorted_repeats(few, width, keep_one)).union(counted_repeats(many, width, keep_one))


def cut_repeated_strings(
    docs: DataFrame,
    width: int = 200,
    gram: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    keep_one: bool = False,
) -> DataFrame:
    """``docs`` with struct ``__cut``: kept (bytes), n_bytes, n_removed and n_spans (maximal removed runs).

    A byte goes if any string of ``width`` bytes over it also starts anywhere else,
    in another row or the same one. Every occurrence goes, or all but one with ``keep_one``. Strings are judged on
    the given texts and never cross rows. Texts are UTF-8, so a cut may fall inside a
    character; with ``whole_characters``, what it leaves of one goes too. Null texts are
    empty, null ids are ids, and equal rows are copies of each other.
    """
    spans = stored(repeated_strings(keyed(docs, id_col, text_col), width, gram, keep_one), "strings")
    spans = by_document(spans, "start", "end").withColumnsRenamed({"doc": "__doc", "spans": "__spans"})
    cut = pa.struct([("kept", pa.binary()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans"))])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, repeats in zip(batch.column(text_col).cast(pa.binary()), span_lists(batch.column("__spans"))):
                data = np.frombuffer(text.as_py() or b"", dtype=np.uint8)
                drop = covered(len(data), repeats)
                kept = data[~drop].tobytes()
                kept = kept.decode(errors="ignore").encode() if whole_characters else kept
                runs = int(drop[:1].sum() + (drop[1:] > drop[:-1]).sum())
                found.append({"kept": kept, "n_bytes": len(data), "n_removed": int(drop.sum()), "n_spans": runs})
            columns = [*batch.columns[:-1], pa.array(found, cut)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "__cut"])

    joined = docs.withColumn("__doc", document_key(id_col, text_col)).join(spans, "__doc", "left").drop("__doc")
    kind = "kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.mapInArrow(compute, StructType([*docs.schema, StructField("__cut", StructType.fromDDL(kind))]))


def drop_repeated_strings(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the strings that ``cut_repeated_strings`` finds in its texts; same rows and columns."""
    cut = cut_repeated_strings(docs, text_col=text_col, whole_characters=True, **options)
    return cut.withColumn(text_col, F.col("__cut.kept").cast("string")).drop("__cut")
