"""Threshold-scaled sketches: a text's rarest-by-hash shingles, comparable across very unequal lengths."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.rolling import RollingHash, word_spans


class Sketcher:
    """Sketches texts by keeping every word-shingle hash below a fixed fraction of all values.

    Whether a shingle is kept depends on the shingle alone, so the share of one sketch found in
    another estimates how much of the text is contained there. A text whose
    shingles all lie above the threshold keeps its smallest one, so that only texts
    without a word have an empty sketch. Texts shorter than a shingle are one shingle.
    ``merged`` gives the sketch of all shingles of two texts from their sketches.
    """

    def __init__(self, shingle: int = 5, keep_one_in: int = 8, seed: int = 5):
        self.shingle, self.limit, self.hash = shingle, np.uint64(2**64 // keep_one_in), RollingHash(seed)

    def sketch(self, text: bytes) -> np.ndarray:
        joined, starts, ends = word_spans(text)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        size = min(self.shingle, len(starts))
        hashes = self.hash.spans(self.hash.prefix(joined), starts[: len(starts) - size + 1], ends[size - 1 :])
        kept = hashes[hashes < self.limit]
        return np.unique(kept) if len(kept) else hashes.min(keepdims=True)

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The sketch of the shingles of both texts; a smallest one above the threshold stays only if nothing lies below."""
        both = np.union1d(a, b)
        return both[: max(1, int((both < self.limit).sum()))]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the smaller sketch that the other contains; two empty sketches are alike, one is not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def as_text(sketch: np.ndarray) -> str:
    """A sketch's hashes in ascending order, 16 hex digits each."""
    return sketch.astype(">u8").tobytes().hex()


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, ``fingerprint``) of every row; see ``Sketcher`` for options, ``as_text`` for the format. Null texts are empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(**options)
        for batch in batches:
            prints = [as_text(sketcher.sketch((t.as_py() or "").encode())) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints, pa.string())], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"`{id_col}` {kind}, fingerprint string")


def place_among(value: Column, bounds: list, kind: str) -> Column:
    """A number that grows with how many of the sorted ``bounds`` lie below ``value``.

    Looks through the last bounds of about as many groups as each has members, then through one group.
    """
    size = int(len(bounds) ** 0.5) + 1
    groups = [bounds[i : i + size] for i in range(0, len(bounds), size)]
    group = F.size(F.filter(F.lit([g[-1] for g in groups]).cast(f"array<{kind}>"), lambda b: b < value))
    inside = F.filter(F.get(F.lit(groups).cast(f"array<array<{kind}>>"), group), lambda b: b < value)
    return group * size + F.coalesce(F.array_size(inside), F.lit(0))


def in_runs(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    """(``run``, ``extra``, ``id``, ``tag``, ``text``): rows dealt to runs of neighbouring ids.

    Read by run, then ``extra``, then descending id and tag, every row that is not
    extra is followed by its successor in the whole table: the first row of the
    next run, or of all rows after the very last, is in the run once more as an
    extra. Only run bounds and first rows, a few for each run, reach the driver.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tag"), F.col(text_col).alias("text"))
    shares = [i / runs for i in range(1, runs)]
    bounds = rows.select(F.percentile_approx("id", shares, 100 * runs)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    kind = docs.schema[id_col].dataType.simpleString()
    run = place_among(F.col("id"), bounds, kind) if bounds else F.lit(0)
    rows = rows.withColumn("run", F.when(F.col("id").isNull(), -1).otherwise(run))
    heads = sorted(rows.groupBy("run").agg(F.max(F.struct("id", "tag")).alias("head")).collect())
    extras = [(heads[i + 1 - len(heads)].run, *heads[i].head) for i in range(len(heads))]
    extras = docs.sparkSession.createDataFrame(extras, f"into int, head_id {kind}, head_tag long")
    again = rows.join(F.broadcast(extras), F.col("id").eqNullSafe(F.col("head_id")) & (F.col("tag") == F.col("head_tag")), "left")
    places = F.array_compact(F.array(F.struct("run", F.lit(False).alias("extra")), F.when(F.col("into").isNotNull(), F.struct(F.col("into").alias("run"), F.lit(True).alias("extra")))))
    return again.select(F.explode(places).alias("place"), "id", "tag", "text").select("place.*", "id", "tag", "text")


def sketch_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int | None = None, **options
) -> DataFrame:
    """Sketch every text and a half-replaced edit of it, and say how alike they still are.

    In the edit, the last half of the characters (rounded down) gives way to as many
    from the start of the next document, by descending id; the first document follows the
    last. Columns: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edit and to
    the next document). Null texts are empty, null ids come last, rows that share an id
    follow a hash of their text. Texts cross the network once, sorted into runs.
    """
    runs = runs or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("run"), F.col("extra"), F.col("id").desc_nulls_last(), F.col("tag").desc()]
    sorted_rows = in_runs(docs, id_col, text_col, runs).repartition("run").sortWithinPartitions(*order)
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher, waiting = Sketcher(**options), None
        for batch in batches:
            found = []
            for run, extra, key, text in zip(*(batch.column(c).to_pylist() for c in ("run", "extra", "id", "text"))):
                text = text or ""
                sketch = sketcher.sketch(text.encode())
                if waiting and waiting[0] == run:
                    _, own_key, own, own_sketch = waiting
                    half = len(own) // 2
                    edited = (own[: len(own) - half] + text[:half]).encode()
                    edit = sketcher.sketch(edited)
                    digests = hashlib.sha256(edited).hexdigest(), as_text(own_sketch), as_text(edit)
                    found.append((own_key, len(own), *digests, likeness(own_sketch, edit), likeness(own_sketch, sketch)))
                waiting = None if extra else (run, key, text, sketch)
            columns = list(zip(*found)) or [[]] * len(names)
            kinds = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    return sorted_rows.mapInArrow(compute, schema + ", near_edited double, near_next double")
