"""Find spans that occur more than once in a corpus, without moving every position of every text.

A *window* is ``width`` consecutive units (bytes or words). Windows are what may
repeat; there are as many as units, far too many to shuffle. But equal windows
contain the same *anchor*: the gram of ``gram`` units with the smallest hash. Windows
in a row that share an anchor are a *run*, and only runs travel, one row each:

- an anchor that occurs once in the corpus settles its run: nothing in it repeats;
- runs with equal anchors and equal contents repeat as a whole;
- runs with equal anchors but different contents, at the ends of repeated passages,
  have to be opened. One run of each content is enough.

Contents count as equal if two independent hashes of 64 bits agree, ``run`` and ``proof``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.rolling import RollingHash
from feedworks.session import stored

#: Windows hashed at a time, which bounds memory for very long texts.
SEGMENT = 1 << 20
PLACE = np.uint64(2 * SEGMENT - 1)
#: Rows that go to Spark at a time; batches of one document each would cost more than their hashes.
BATCH = 1 << 17

#: A key in more than one row of so many is joined by broadcast.
HOT = 1000

#: What tells the contents of runs apart.
CONTENT = ["anchor", "run", "proof"]

Units = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


def byte_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of ``text`` as a unit: the bytes, where each starts and ends."""
    places = np.arange(len(text) + 1)
    return np.frombuffer(text, dtype=np.uint8), places[:-1], places[1:]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours."""
    low, span = values, 1
    while 2 * span <= size:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[: len(values) - size + 1], low[size - span :]) if span < size else low


def changes(values: np.ndarray) -> np.ndarray:
    """Where ``values`` differ from their predecessor; the first one does."""
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)


class Runs:
    """Cuts texts into runs and hashes their windows."""

    def __init__(self, units: Units, width: int, gram: int):
        self.units, self.width, self.gram = units, width, gram
        self.hash, self.check = RollingHash(11), RollingHash(14)

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """A text's runs, a segment at a time: hashes of anchor and content (two), then first window, windows
        and how far after the first window's start the anchor lies."""
        data, starts, ends = self.units(text)
        for first in range(0, len(starts) - self.width + 1, SEGMENT):
            windows = min(SEGMENT, len(starts) - self.width + 1 - first)
            here = slice(first, first + windows + self.width - 1)
            begin, end = starts[here] - starts[first], ends[here] - starts[first]
            part = data[starts[first] : starts[first] + end[-1]]
            prefix = self.hash.prefix(part)
            grams = self.hash.spans(prefix, begin[: len(begin) - self.gram + 1], end[self.gram - 1 :])
            # the hash's upper bits first, then the place: the leftmost of equal grams wins
            keys = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
            anchor = (sliding_min(keys, self.width - self.gram + 1) & PLACE).astype(np.int64)
            heads = changes(anchor)
            sizes = np.append(heads[1:], windows) - heads
            last = heads + sizes - 1 + self.width - 1
            contents = self.hash.spans(prefix, begin[heads], end[last])
            proofs = self.check.spans(self.check.prefix(part), begin[heads], end[last])
            anchor = anchor[heads]
            hashes = (grams[anchor], contents, proofs)
            yield *(h.view(np.int64) for h in hashes), heads + first, sizes, anchor - heads


def document_key(id_col: str, text_col: str) -> Column:
    """A hash of id and text; rows equal in both are alike in every result."""
    return F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``doc``, ``id``, ``text``), with ``doc`` from ``document_key`` and the text as UTF-8 bytes."""
    doc = document_key(id_col, text_col)
    return docs.select(doc.alias("doc"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def gathered(
    batch: pa.RecordBatch, found: Iterable[tuple[int, Sequence[np.ndarray]]], fields: dict[str, pa.DataType], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Record batches of ``fields`` and then ``keys``, many documents in each.

    ``found`` yields a row number of ``batch`` and that row's arrays, one per field; the
    row's ``keys`` are repeated beside them.
    """

    def joined() -> pa.RecordBatch:
        columns = [pa.array(np.concatenate(parts), kind) for parts, kind in zip(zip(*waiting), fields.values())]
        source = pa.array(np.repeat(owners, [len(arrays[0]) for arrays in waiting]))
        return pa.RecordBatch.from_arrays([*columns, *(batch.column(k).take(source) for k in keys)], names=[*fields, *keys])

    owners, waiting, size = [], [], 0
    for row, arrays in found:
        owners.append(row)
        waiting.append(arrays)
        size += len(arrays[0])
        if size >= BATCH:
            yield joined()
            owners, waiting, size = [], [], 0
    if waiting:
        yield joined()


def repeated_runs(rows: DataFrame, cutter: Callable[[], Runs]) -> DataFrame:
    """(``anchor``, ``run``, ``proof``, ``first``, ``windows``, ``lead``, ``id``, ``doc``) of all runs whose anchor occurs again."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = cutter()
        for batch in batches:
            texts = enumerate(batch.column("text"))
            found = ((row, part) for row, text in texts for part in runs.runs(text.as_py() or b""))
            yield from gathered(batch, found, fields, "id", "doc")

    fields = {name: pa.int64() for name in CONTENT} | {name: pa.int32() for name in ("first", "windows", "lead")}
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"anchor long, run long, proof long, first int, windows int, lead int, id {kind}, doc long"
    return stored(shared(stored(rows.mapInArrow(compute, schema), "runs"), "anchor"), "repeated-runs")


def matched(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner", times: str = "copies") -> DataFrame:
    """``rows`` joined with ``keys``, which has one row per key and tells in ``times`` how many rows have it.

    One key may hold a third of all rows. Keys that hold more than one row in ``HOT`` are
    fewer than ``HOT``, so they are broadcast and their rows stay where they are. Only the
    other rows are shuffled, and those spread evenly. Both sides should be stored: they are read twice.
    """
    total, most = keys.agg(F.sum(times), F.max(times)).first()
    if not total or most * HOT <= total:
        return rows.join(keys.drop(times).hint("shuffle_hash"), on, how)
    hot = F.col(times) * HOT > total
    common, others = keys.where(hot).drop(times), keys.where(~hot).drop(times)
    rest = rows.join(F.broadcast(common.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(common), on, how).union(rest.join(others.hint("shuffle_hash"), on, how))


def shared(rows: DataFrame, key: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` occurs in more than one row."""
    keys = rows.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    return matched(rows, stored(keys, f"shared-{key}"), [key], "left_semi")


def by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """(``doc``, ``spans``): the distinct spans of each document in one list, which its length bounds.

    Hinted as the side to hash in joins, so that texts on the other side are not sorted.
    """
    return spans.groupBy("doc").agg(F.collect_set(F.struct(*columns)).alias("spans")).hint("shuffle_hash")


def span_lists(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """The spans of every row as one array per field; none for null."""
    kind, values, ends = column.type.value_type, column.values, column.offsets.to_numpy()
    fields = {kind.field(i).name: values.field(i).to_numpy(zero_copy_only=False) for i in range(kind.num_fields)}
    for start, end in zip(ends[:-1], ends[1:]):
        yield {name: values[start:end] for name, values in fields.items()}


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of every ``i``: the ``i`` of each item and its number there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def covered(length: int, spans: dict[str, np.ndarray]) -> np.ndarray:
    """Which of ``length`` units lie in a span from ``start`` to ``end``."""
    steps = np.zeros(length + 1, dtype=np.int64)
    np.add.at(steps, spans["start"], 1)
    np.add.at(steps, spans["end"], -1)
    return np.cumsum(steps[:-1]) > 0
