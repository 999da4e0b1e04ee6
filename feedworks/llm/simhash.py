"""Group near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.graph import components
from feedworks.session import stored

HASH_SEED = 42
#: Shingles counted at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> bytes:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    digest = partial(xxhash.xxh64_digest, seed=HASH_SEED)
    for first in range(0, total, BLOCK):
        part = words[first : min(first + BLOCK, total) + size - 1]
        hashes = b"".join(map(digest, map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))))
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > total).tobytes()


def row_tag(id_col: str, text_col: str) -> Column:
    """A hash of id and text, to tell rows of one id apart."""
    # nulls leave a hash as it is, so it has to be told which of the two is null
    return F.xxhash64(F.lit(2), F.col(id_col), F.col(id_col).isNull(), F.col(text_col))


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``tag``, ``simhash``) of every row."""
    rows = docs.select(
        F.col(id_col), row_tag(id_col, text_col).alias("tag"), F.col(text_col).cast("binary").alias("text")
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch[2])
            longs = np.frombuffer(prints, dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(longs)], names=[id_col, "tag", "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(compute, f"`{id_col}` {kind}, tag long, simhash long")


def ball(radius: int) -> list[int]:
    """Masks of all signed 64-bit numbers with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    Each fingerprint emits every variant within half the distance. Two that are
    near meet at a variant between them, and whatever meets at a variant is near, so
    linking a variant's fingerprints to the smallest of them keeps every connection
    without pairing them all. At most as many as there are masks can meet.
    """
    if distance % 2:
        raise ValueError("distance must be even: balls of half of it have to meet")
    mask = F.explode(F.array(*map(F.lit, ball(distance // 2))))
    variants = prints.select("simhash", mask.alias("mask"))
    variants = variants.select("simhash", F.col("simhash").bitwiseXOR(F.col("mask")).alias("variant"))
    hub = F.min("simhash").over(Window.partitionBy("variant"))
    met = variants.select(F.col("simhash").alias("a"), hub.alias("b")).where("a <> b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def simhash_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``tag``, ``simhash``, ``root``, ``component_id``) of every row of ``docs``.

    ``root`` is a fingerprint that names the group, also where ids are null or repeated.
    ``component_id`` is the smallest id among all documents that a chain of
    fingerprints at most ``distance`` bits apart reaches, itself included. Texts are
    lower-cased (A-Z); shorter ones are a single shingle; null, empty and blank texts
    have fingerprint zero and are linked like any other. Copies share a fingerprint and
    are linked as one. Null ids are never smallest unless a group has no other.
    """
    rows = stored(with_fingerprints(docs, shingle, id_col, text_col), "simhash")
    prints = rows.groupBy("simhash").agg(F.min(id_col).alias("first"))
    roots = components(near_pairs(prints.select("simhash"), distance))
    rooted = prints.join(roots, prints["simhash"] == roots["node"], "left")
    rooted = rooted.select("simhash", "first", F.coalesce("root", "simhash").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("simhash", "root", "component_id")
    return rows.join(named, "simhash").select(id_col, "tag", "simhash", "root", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; same columns.

    Of a group's rows that share that id, one stays.
    """
    groups = simhash_groups(docs, id_col=id_col, text_col=text_col, **options)
    own = groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
    first = own.groupBy("root").agg(F.min("tag").alias("__tag")).select("__tag")
    tagged = docs.withColumn("__tag", row_tag(id_col, text_col))
    return tagged.join(first, "__tag", "left_semi").dropDuplicates(["__tag"]).drop("__tag")
