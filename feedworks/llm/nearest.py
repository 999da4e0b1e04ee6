"""Nearest neighbours by randomly rotated one-bit codes with error bounds, reranked exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.session import stored

#: Vectors and queries that meet at a time; bounds a task's memory.
BLOCK_BYTES, QUERY_BLOCK = 1 << 19, 512
CODES = "dim int, ids binary, vectors binary, centre binary, codes binary, norms binary, fits binary"
CODE_NAMES = [part.split()[0] for part in CODES.split(", ")]
CODE_TYPES = pa.schema([(n, pa.int32() if n == "dim" else pa.binary()) for n in CODE_NAMES])


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dim, ids, vectors) for blocks of vectors of one length, without a zero vector or a value that is not finite."""
    for batch in batches:
        column = batch.column(1)
        lengths = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(lengths) - lengths
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for dim in np.unique(lengths[lengths > 0]):
            at = np.flatnonzero(lengths == dim)
            vectors = values[starts[at][:, None] + np.arange(dim)]
            good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            at, vectors = at[good], vectors[good]
            step = rows or max(1, BLOCK_BYTES // (8 * int(dim)))
            for i in range(0, len(at), step):
                yield int(dim), ids[at[i : i + step]], vectors[i : i + step]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Centre, one-bit codes, norms and correction scalars of a block.

    A code holds the signs of the rotated offset from the centre. The scalar is the
    inner product of the unit offset with its code's unit vector: dividing by it makes
    the estimated inner products unbiased, and it sets how far they can be off.
    """
    centre = vectors.mean(axis=0)
    turned = (vectors - centre) @ turn
    norms = np.linalg.norm(turned, axis=1)
    fits = np.abs(turned).sum(axis=1) / np.maximum(norms, 1e-300) / np.sqrt(vectors.shape[1])
    return centre, words_of(turned > 0), norms, np.where(norms > 0, fits, 1.0)


def words_of(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into whole words of 64."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def inner_products(turned: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of rotated queries with the signs that ``codes`` stand for, and how far off they can be.

    A query's numbers are rounded to 16 levels, one word of bits for each binary digit, so
    that only common bits have to be counted.
    """
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / 15, 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    picked = np.zeros((len(turned), len(codes)), dtype=np.int32)
    for digit in range(4):
        plane = words_of(levels >> digit & 1)
        for word in range(codes.shape[1]):
            picked += np.bitwise_count(plane[:, word, None] & codes[:, word]).astype(np.int32) << digit
    rounded = low + step * levels
    above = low * np.bitwise_count(codes).sum(axis=1) + step * picked
    return 2 * above - rounded.sum(axis=1, keepdims=True), np.abs(turned - rounded).sum(axis=1, keepdims=True)


def search_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int, bound: float):
    """(query's place, id, distance) of each query's ``k`` nearest in the block.

    Squared distances are estimated from the packed codes, with an error of at most
    ``bound`` standard deviations and what rounding the query adds. Original vectors are
    read only for what could still be among the ``k`` nearest by its lower bound.
    """
    dim = queries.shape[1]
    ids, norms, fits = (np.frombuffer(block[c], t) for c, t in (("ids", np.int64), ("norms", float), ("fits", float)))
    vectors = np.frombuffer(block["vectors"]).reshape(-1, dim)
    turned = (queries - np.frombuffer(block["centre"])) @ turn
    inner, rounding = inner_products(turned, np.frombuffer(block["codes"], np.uint64).reshape(len(ids), -1))
    inner, rounding = inner / np.sqrt(dim) / fits, rounding / np.sqrt(dim) / fits
    reach = np.linalg.norm(turned, axis=1)[:, None]
    estimate = reach**2 + norms**2 - 2 * norms * inner
    spread = reach * bound * np.sqrt(np.maximum(1 - fits**2, 0)) / fits / np.sqrt(max(dim - 1, 1))
    slack = 2 * norms * (spread + rounding) + 1e-9
    own = ids == query_ids[:, None]
    upper = np.where(own, np.inf, estimate + slack)
    limit = np.partition(upper, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    for i, close in enumerate((estimate - slack <= limit[:, None]) & ~own):
        at = np.flatnonzero(close)
        distances = np.sqrt(((vectors[at] - queries[i]) ** 2).sum(axis=1))
        for j in np.lexsort((ids[at], distances))[:k]:
            yield i, ids[at[j]], distances[j]


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 9) -> DataFrame:
    """Blocks of coded vectors, every vector in one; ``nearest`` searches them as often as needed."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for dim, ids, block in in_blocks(batches):
            turn = turns.setdefault(dim, rotation(dim, seed))
            row = [dim, *(x.tobytes() for x in (ids, block, *encode(block, turn)))]
            yield pa.RecordBatch.from_pylist([dict(zip(CODE_NAMES, row))], schema=CODE_TYPES)

    return stored(vectors.select(id_col, vector_col).where(f"`{id_col}` is not null").mapInArrow(compute, CODES), "vector-index")


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 9,
    bound: float = 4.0,
    spread: int | None = None,
) -> DataFrame:
    """(``query_id``, ``rank``, id, ``score``): the ``k`` nearest rows of each row where ``queries`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Rows with the query's own id are no candidates. Vectors that are null, zero or
    hold a null or non-finite value take no part, nor do null ids; vectors of different
    lengths never meet. Ids are whole numbers; a repeated query id asks once for each
    different vector.

    Blocks of queries meet blocks of coded vectors. ``spread`` copies of a query
    block share the vector blocks, so work is dealt evenly whatever the data hold. By
    default there is a copy for every 16 vector blocks, and at least 32.
    """
    index = build_index(vectors, id_col, vector_col, seed)
    spread = spread or max(32, index.count() // 16)
    asked = vectors.where(queries & F.col(id_col).isNotNull()).select(id_col, vector_col)
    parts = -(-asked.count() // QUERY_BLOCK) or 1

    asked = asked.dropDuplicates([id_col, vector_col])
    kinds = {"dim": pa.int32(), "query_ids": pa.binary(), "hashes": pa.binary(), "queries": pa.binary()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, ids, block in in_blocks(batches, QUERY_BLOCK):
            hashes = b"".join(xxhash.xxh64_digest(vector.tobytes()) for vector in block)
            row = [dim, ids.tobytes(), hashes, block.tobytes()]
            yield pa.RecordBatch.from_pylist([dict(zip(kinds, row))], schema=pa.schema(kinds))

    blocks = asked.repartition(parts).mapInArrow(gather, "dim int, query_ids binary, hashes binary, queries binary")
    blocks = blocks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    lanes = index.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int"))
    meetings = lanes.join(blocks, ["dim", "lane"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                turn = turns.setdefault(row["dim"], rotation(row["dim"], seed))
                ids, hashes = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "hashes"))
                found = search_block(row, ids, np.frombuffer(row["queries"]).reshape(len(ids), -1), turn, k, bound)
                place, near, score = list(zip(*found)) or [[], [], []]
                place = np.array(place, dtype=np.int64)
                columns = [pa.array(ids[place]), pa.array(hashes[place]), pa.array(near, pa.int64()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "query", "id", "score"])

    close = meetings.mapInArrow(search, "query_id long, query long, id long, score double")
    # the hash tells different vectors under one id apart
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("score", "id"))
    ranked = close.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
