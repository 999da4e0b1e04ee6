"""Rewriting a whole change topic: another encoding, or another number of partitions."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.protobuf import ProtoField, encode_message
from feedworks.operators.ordering import block_starts, width_bucket
from feedworks.schemas import CHANGE_OPS, UINT32_MAX
from feedworks.session import stored

POSITION = ["topic", "partition", "offset"]

# The change message: field number, type and name; the JSON field has '.' for the first '_' after its prefix.
CHANGE_MESSAGE = [
    ProtoField(1, "uint32", "before_id"),
    ProtoField(2, "string", "before_message"),
    ProtoField(3, "uint32", "after_id"),
    ProtoField(4, "string", "after_message"),
    ProtoField(5, "string", "source_table"),
    ProtoField(6, "uint64", "ts_ms"),
    ProtoField(7, "string", "op"),
    ProtoField(8, "string", "source_schema"),
    ProtoField(9, "uint64", "source_lsn"),
    ProtoField(10, "uint64", "source_ts_ms"),
]


def _json_name(name: str) -> str:
    prefix, _, rest = name.partition("_")
    return f"{prefix}.{rest}" if prefix in ("before", "after", "source") else name


def _typed(field: ProtoField, found: Column) -> tuple[Column, Column]:
    """The field's value, and whether what was found is missing, null or of the field's type."""
    if field.kind == "string":
        value = J.string_value(found)
        good = value.isNotNull()
    else:
        value = J.int_value(found)
        good = value.between(0, UINT32_MAX) if field.kind == "uint32" else value >= 0
    return value, ~J.present(found) | F.coalesce(good, F.lit(False))


def encode_changes(messages: DataFrame) -> DataFrame:
    """Change records with their value as a Protobuf message, in ``encoded``, and ``fits``.

    One row per topic position. Tombstones fit and stay null. A record that is no JSON
    object, has an unknown op or a field of another type doesn't fit and has no
    encoding. ``value`` keeps the raw text.
    """
    v = J.parse_json_object(F.col("value"))
    found = {f.name: F.col("_" + f.name) for f in CHANGE_MESSAGE}
    raw = messages.select(
        *POSITION, "key", "value", v.isNotNull().alias("_object"),
        *[J.field(v, _json_name(f.name)).alias("_" + f.name) for f in CHANGE_MESSAGE],
    )
    typed = {f.name: _typed(f, found[f.name]) for f in CHANGE_MESSAGE}
    fits = F.col("_object") & F.coalesce(typed["op"][0].isin(CHANGE_OPS), F.lit(False))
    for _, good in typed.values():
        fits = fits & good
    fields = F.struct(*[value.alias(name) for name, (value, _) in typed.items()], fits.alias("_fits"))
    # a one-row generator keeps each field from being read again wherever it is used
    decoded = raw.select(*POSITION, "key", "value", F.inline(F.array(fields)))
    encoded = decoded.select(
        *POSITION, "key", "value",
        (F.col("value").isNull() | F.col("_fits")).alias("fits"),
        F.when(F.col("_fits"), encode_message(CHANGE_MESSAGE)).alias("encoded"),
    )
    return encoded.dropDuplicates(POSITION)


def _deal(cells: pd.DataFrame, partitions: int) -> pd.DataFrame:
    """The largest cells first, each to the partition that has least so far."""
    cells = cells.sort_values(["records", "cell"], ascending=[False, True], ignore_index=True)
    loads = [(0, p) for p in range(partitions)]
    target = []
    for records in cells["records"]:
        load, p = heapq.heappop(loads)
        target.append(p)
        heapq.heappush(loads, (load + int(records), p))
    return cells.assign(new_partition=target)[["topic", "cell", "new_partition"]]


def deal_keys(places: DataFrame, partitions: int, steps: int = 200, slices: int = 4096) -> DataFrame:
    """(``topic``, ``key``, ``new_partition``) with even record counts per topic.

    Keys with at least a ``steps``-th of a partition's fair share are dealt one by one.
    There are at most ``steps`` times ``partitions`` of them. Rarer keys are
    first gathered in cells of at most two such steps, so however many keys a topic
    has, a bounded number of cells is dealt.
    """
    keys = stored(places.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")), "key-counts")
    totals = keys.groupBy("topic").agg((F.sum("records") / (partitions * steps)).alias("step"))
    sized = keys.join(totals, "topic").withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)))
    rare = F.col("records") < F.col("step")
    before = F.sum(F.when(rare, F.col("records")).otherwise(0)).over(
        Window.partitionBy("topic", "slice").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    )
    nth = F.floor(F.coalesce(before, F.lit(0)) / F.col("step"))
    cell = F.when(rare, F.xxhash64("slice", nth)).otherwise(F.xxhash64(F.lit("own"), F.col("key")))
    placed = stored(sized.select("topic", "key", "records", cell.alias("cell")), "key-cells")
    cells = placed.groupBy("topic", "cell").agg(F.sum("records").alias("records"))
    dealt = cells.groupBy("topic").applyInPandas(
        lambda pdf: _deal(pdf, partitions), "topic string, cell bigint, new_partition int"
    )
    return stored(placed.join(dealt, ["topic", "cell"]).select("topic", "key", "new_partition"), "key-partitions")


def rebalance(messages: DataFrame, partitions: int = 8, block: int = 1 << 20) -> DataFrame:
    """Every record of a topic at a new place: even partitions, keys together and in order.

    One row per topic position, with the old place as ``old_partition`` and
    ``old_offset``. All records of a key share a partition. Within a new partition,
    records keep the order of their old partition and offset, and offsets run from 0
    without gaps. They are numbered in blocks of old offsets, never a partition at a time.
    """
    old = {"partition": "old_partition", "offset": "old_offset"}
    places = messages.select(*POSITION, "key").dropDuplicates(POSITION).withColumnsRenamed(old)
    dealt = deal_keys(places, partitions).withColumnsRenamed({"topic": "_topic", "key": "_key"})

    def moved(records: DataFrame) -> DataFrame:
        same = (records["topic"] == dealt["_topic"]) & records["key"].eqNullSafe(dealt["_key"])
        joined = records.join(dealt, same).drop("_topic", "_key")
        return joined.withColumn("_block", width_bucket(F.col("old_offset"), block))

    group = ["topic", "new_partition", "old_partition", "_block"]
    starts = stored(block_starts(moved(places), group[:2], group[2:]), "block-starts")
    records = messages.select(*POSITION, "key", "value").dropDuplicates(POSITION).withColumnsRenamed(old)
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("old_offset")) - 1
    numbered = moved(records).withColumn("_nth", nth).join(starts, group)
    return numbered.select(
        "topic", "old_partition", "old_offset", F.col("new_partition").alias("partition"),
        (F.col("start") + F.col("_nth")).alias("offset"), "key", "value",
    )
