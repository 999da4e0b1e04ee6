"""Jobs over the change topic: lost changes, hot keys, field registry, Protobuf and new partitions. All records are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.protobuf import varint
from feedworks.operators import cdc, records, topics
from feedworks.schemas import TOPIC_SCHEMA

NOON = dt.datetime(2024, 3, 1, 12)
DAY_MS = 1709251200000


def change(seq, op, key, before=None, after=None, table="t", **more):
    """A change record's value; the before and after images are messages, absent where the op has none."""
    value = {"op": op, "source.lsn": seq, "source.schema": "public", "source.table": table, "source.ts_ms": DAY_MS}
    value |= {"before.id": key if op in "ud" else None, "before.message": before}
    value |= {"after.id": None if op == "d" else key, "after.message": after}
    return json.dumps(value | more)


def topic(spark, values, keys=None, partition=0):
    rows = [("changes", partition, i, NOON, keys[i] if keys else "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@pytest.mark.parametrize(
    "text,parsed",
    [
        ('{"a":1}', '{"a":1}'), (' {"a":1}\n', '{"a":1}'), ('{"a":1,"a":2}', '{"a":2}'), ('{"a":{"b":1,"b":2}}', '{"a":{"b":2}}'),
        ('{"a":1}]', None), ('{"a":1}],[3', None), ('{"a":1} xyz', None), ('{"a":1},3', None), ('{"a":1}}', None), ('{"a":1', None), ("[1]", None),
    ],
)
def test_only_a_whole_json_object_parses_and_repeated_names_keep_the_last_value(spark, text, parsed):
    one = spark.createDataFrame([(text,)], "v string")
    assert one.select(F.to_json(J.parse_json_object(F.col("v")))).first()[0] == parsed
    wanted = None if parsed is None else json.loads(parsed) | {"s": "x"}
    written = one.select(J.set_json_field(F.col("v"), "s", F.lit("x"))).first()[0]
    assert (written and json.loads(written)) == wanted


def test_changes_that_do_not_continue_the_captured_state(spark):
    values = [
        change(1, "c", 1, after="a"), change(2, "u", 1, "a", "b"), change(4, "u", 1, "lost", "d"),
        change(5, "d", 1, "d"), change(6, "c", 1, after=None), change(7, "c", 1, after="again"),
        change(8, "u", 2, "unseen", "x"), change(9, "r", 2, after="y"), change(10, "u", 2, None, "z"),
        # the same id in another table, and one table whose name is missing, over two buckets of log positions
        change(3, "c", 1, after="other", table="s"), change(1 << 33, "d", 1, "other", table="s"),
        change(11, "c", 3, after="n", table=None), change(1 << 34, "u", 3, "n", "m", table=None),
    ]
    messages = topic(spark, [*values[::-1], values[2], None, '{"op":"u"}'])
    found = cdc.lost_changes(cdc.usable_changes(messages))
    assert {tuple(r) for r in found.select("id", "seq", "op", "previous_seq", "expected_message", "before_message").collect()} == {
        (1, 4, "u", 2, "b", "lost"), (1, 7, "c", 6, None, None), (2, 8, "u", None, None, "unseen"), (2, 10, "u", 9, "y", None),
    }


def test_hot_keys_count_each_change_once_and_stay_within_the_error(spark):
    counts = {key: 40 - key for key in range(1, 15)}
    values = [change(100 * key + i, "u", key, "a", "a") for key, n in counts.items() for i in range(n)]
    found = cdc.hot_keys(cdc.usable_changes(topic(spark, values + values[:30])), k=3)
    assert [tuple(r) for r in found.orderBy("rank").select("rank", "id", "changes", "group_changes").collect()] == [
        (i, i, 40 - i, sum(counts.values())) for i in (1, 2, 3)
    ]
    # far more keys than the sketch tracks
    many = spark.range(60_000).selectExpr(
        "'s' source_schema", "'t' source_table", f"{DAY_MS}L source_ts_ms", "id seq", "if(id % 4 = 0, id % 12, id) id"
    )
    rough = {r.id: r.changes for r in cdc.hot_keys(many, k=3, error=0.01).collect()}
    assert set(rough) == {0, 4, 8} and all(abs(n - 5000) <= 600 for n in rough.values())


def test_registry_tells_types_apart_and_counts_each_record_once(spark):
    values = [
        '{"a":1,"b.c":"x","n":null}', '{"a":1.0,"b.c":"y","n":{"a":1}}', '{"a":123456789012345678901234567890123456789012,"n":[1]}',
        '{"a":1e3,"a":true,"n":2,"A":""}', "[1]", None, '{"a":',
    ]
    messages = topic(spark, values)
    found = {tuple(r) for r in records.schema_registry(messages, messages).select("field", "type", "records", "always_present").collect()}
    assert found == {
        ("a", "integer", 2, True), ("a", "number", 1, True), ("a", "boolean", 1, True), ("b.c", "string", 2, False),
        ("n", "null", 1, True), ("n", "object", 1, True), ("n", "array", 1, True), ("n", "integer", 1, True), ("A", "string", 1, False),
    }


def read_message(data: bytes) -> dict:
    """A Protobuf message as field number to value, read byte by byte."""
    out, at = {}, 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte, at = data[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        size = number()
        if tag & 7 == 2:
            out[tag >> 3], at = data[at : at + size].decode(), at + size
        else:
            out[tag >> 3] = size
    return out


def test_numbers_are_encoded_in_their_shortest_form(spark):
    wanted = {0: "00", 1: "01", 127: "7F", 128: "8001", 300: "AC02", 16384: "808001", (1 << 63) - 1: "FFFFFFFFFFFFFFFF7F"}
    rows = spark.createDataFrame([(n,) for n in wanted], "n long")
    assert {r.n: r.h for r in rows.select("n", F.hex(varint(F.col("n"))).alias("h")).collect()} == wanted


def test_protobuf_messages_read_back(spark):
    text = "é" * 100
    values = [
        change(5, "u", 0, "", text, ts_ms=(1 << 63) - 1, extra=1), change(6, "d", 4294967295, None), None,
        change(7, "x", 1), change(-1, "c", 1), change(8, "c", 4294967296), change(9, "c", 1, after=5), change(10, "c", 1, table=None), "{bad",
    ]
    rows = topics.encode_changes(topic(spark, values).union(topic(spark, values))).orderBy("offset").collect()
    assert [r.fits for r in rows] == [True, True, True, False, False, False, False, True, False]
    assert [r.value for r in rows] == values
    same = {8: "public", 10: DAY_MS}
    assert read_message(rows[0].encoded) == {1: 0, 2: "", 3: 0, 4: text, 5: "t", 6: (1 << 63) - 1, 7: "u", 9: 5} | same
    assert read_message(rows[1].encoded) == {1: 4294967295, 5: "t", 7: "d", 9: 6} | same
    assert list(read_message(rows[0].encoded)) == sorted(read_message(rows[0].encoded))
    assert rows[2].encoded is None and read_message(rows[7].encoded) == {3: 1, 7: "c", 9: 10} | same


@pytest.mark.parametrize("keys", [["hot"] * 3000 + [f"k{i % 700}" for i in range(5000)] + [None] * 40, ["one"] * 9, []])
def test_rebalanced_topic_keeps_keys_together_in_order_and_even(spark, keys):
    half = len(keys) // 2
    messages = topic(spark, keys[:half], keys[:half]).union(topic(spark, keys[half:], keys[half:], partition=1))
    rows = topics.rebalance(messages.union(messages), partitions=4, block=256).collect()
    assert Counter(r.value for r in rows) == Counter(keys) and all(r.key == r.value for r in rows)
    places, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.partition].append((r.offset, r.old_partition, r.old_offset))
        homes[r.key].add(r.partition)
    assert all(len(home) == 1 for home in homes.values())
    for place in places.values():
        assert [p[0] for p in sorted(place)] == list(range(len(place)))
        assert [p[1:] for p in sorted(place)] == sorted(p[1:] for p in place)
    if keys:
        loads = {p: len(places[p]) for p in range(4)}
        fullest = max(loads, key=loads.get)
        rarest = min(n for key, n in Counter(keys).items() if fullest in homes[key])
        assert loads[fullest] - min(loads.values()) <= rarest + 0.01 * len(keys) / 4
