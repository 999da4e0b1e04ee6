"""Place documents in shards by a consistent-hash ring with bounded loads."""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_points(shards: int, points: int, cells: int) -> list[tuple[int, int]]:
    """The (cell, shard) of every virtual node, clockwise. Fewer shards have a subset of the nodes of more."""

    def cell(shard: int, point: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") * cells >> 64

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def fill_ring(
    counts: dict[int, int], shards: int, points: int, cells: int, headroom: float = 0.0
) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of every cell to shards: pieces (cell, first row, rows, shard, first slot).

    A cell belongs to the next virtual node clockwise. No shard takes more than
    its share of all rows times ``1 + headroom``, rounded up; what does not fit goes
    on clockwise to the next node whose shard has room. Without headroom the shares
    add up to the rows exactly, so shards end at most one row apart.
    """
    nodes = ring_points(shards, points, cells)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    if headroom:
        room = [-int(-(1 + headroom) * total // shards)] * shards
    slots = [0] * shards
    after = list(range(1, len(nodes))) + [0]  # the next node that may have room

    def open_node(at: int) -> int:
        passed = []
        while not room[nodes[at][1]]:
            passed.append(at)
            at = after[at]
        for node in passed:
            after[node] = at
        return at

    pieces = []
    for cell in sorted(counts):
        left, first = counts[cell], 0
        at = bisect.bisect_left(nodes, (cell, -1)) % len(nodes)
        while left:
            at = open_node(at)
            shard = nodes[at][1]
            rows = min(left, room[shard])
            pieces.append((cell, first, rows, shard, slots[shard]))
            room[shard] -= rows
            slots[shard] += rows
            left, first = left - rows, first + rows
    return pieces


def shard_documents(
    docs: DataFrame,
    shards: int = 40,
    headroom: float = 0.0,
    points: int = 128,
    cells: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The shard and slot of every row: (id, size, text_crc32, shard, slot).

    Size is the text's UTF-8 bytes plus 16 for the row's frame. A row's place on
    the ring comes from its id and text. The ring is cut into ``cells`` cells;
    only their row counts, at most ``cells`` numbers at any scale, reach the
    driver, which fills the shards. Slots count from 0 in each shard without gaps.
    Null and repeated ids are rows like any other, a null text counts as empty, and
    equal rows are counted before they are placed, so that many of them cost one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("__id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    key = ["__id", "size", "text_crc32"]
    alike = rows.groupBy(*key).count().withColumn("cell", F.pmod(F.xxhash64(*key), F.lit(cells)).cast("int"))
    counts = dict(alike.groupBy("cell").agg(F.sum("count")).collect())
    schema = "__of int, __first long, __rows long, shard int, __slot long"
    pieces = docs.sparkSession.createDataFrame(fill_ring(counts, shards, points, cells, headroom), schema)

    in_cell = Window.partitionBy("cell").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    placed = alike.withColumn("__before", F.coalesce(F.sum("count").over(in_cell), F.lit(0)))
    single = placed.withColumn("__nth", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
    at = F.col("__before") + F.col("__nth")
    here = (F.col("cell") == F.col("__of")) & (at >= F.col("__first")) & (at < F.col("__first") + F.col("__rows"))
    # one piece per cell and per change of shard: bounded by cells + shards * points
    found = single.join(F.broadcast(pieces), here)
    return found.select(
        F.col("__id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("__slot") + at - F.col("__first")).alias("slot"),
    )
