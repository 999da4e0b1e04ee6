"""Change-capture operators against brute-force replays in plain Python."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks.operators import cdc, replica
from feedworks.operators.ordering import width_bucket, with_next, with_previous
from tests.helpers import assert_same_bag

TOPIC_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def test_bucketed_neighbours_equal_plain_window(spark):
    rng = random.Random(7)
    # One hot key holding most rows, plus a few quiet keys.
    rows = [("t", 1 if rng.random() < 0.7 else rng.randint(2, 6), seq, f"m{seq}") for seq in rng.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "t string, id bigint, seq bigint, message string")
    bucket = width_bucket(F.col("seq"), 250)
    w = Window.partitionBy("t", "id").orderBy("seq")
    expected_prev = df.select("t", "id", "seq", F.lag("seq").over(w), F.lag("message").over(w)).collect()
    got_prev = with_previous(df, ["t", "id"], "seq", bucket, ["message"]).select(
        "t", "id", "seq", "prev_seq", "prev_message").collect()
    assert_same_bag(got_prev, expected_prev)
    expected_next = df.select("t", "id", "seq", F.lead("seq").over(w)).collect()
    got_next = with_next(df, ["t", "id"], "seq", bucket).select("t", "id", "seq", "next_seq").collect()
    assert_same_bag(got_next, expected_next)


def replay_events(mutations):
    """Change events by replaying writes per key in log order."""
    live, events = {}, []
    for lsn, table, key, message, is_delete in sorted(mutations):
        k = (table, key)
        before = live.get(k)
        if is_delete:
            if k in live:
                events.append((lsn, table, key, "d", (key, before), None))
                del live[k]
        else:
            op = "u" if k in live else "c"
            events.append((lsn, table, key, op, (key, before) if op == "u" else None, (key, message)))
            live[k] = message
    return events, live


mutation_logs = st.lists(
    st.tuples(
        st.sampled_from(["demo_table1", "demo_table2"]),
        st.integers(1, 4),
        st.one_of(st.none(), st.sampled_from(["a", "b", "", "B "])),
        st.booleans(),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(mutation_logs, st.randoms(use_true_random=False))
def test_change_events_and_state_match_replay(spark, writes, rng):
    lsns = rng.sample(range(1, 10**6), len(writes))
    mutations = [(lsn, t, k, None if d else m, d) for lsn, (t, k, m, d) in zip(lsns, writes)]
    df = spark.createDataFrame(
        [(lsn, t, k, m, d) for lsn, t, k, m, d in mutations] or [],
        "lsn bigint, table_name string, id bigint, message string, is_delete boolean",
    ).withColumn("committed_at", F.timestamp_seconds(F.col("lsn")))
    events, live = replay_events(mutations)
    got = cdc.change_events(df, lsn_width=1 << 16).select("seq", "table_name", "id", "op", "before", "after").collect()
    assert_same_bag(got, events)
    state = cdc.mutations_state(df).collect()
    assert_same_bag(state, [(t, k, m) for (t, k), m in live.items()])


def change_record(partition, offset, lsn, table, op, before, after, schema="public"):
    value = {
        "before.id": before[0] if before else None, "before.message": before[1] if before else None,
        "after.id": after[0] if after else None, "after.message": after[1] if after else None,
        "source.schema": schema, "source.table": table, "source.ts_ms": 1709251200000 + lsn,
        "source.lsn": lsn, "op": op, "ts_ms": 1709251200000 + lsn,
    }
    key = after[0] if after else before[0]
    return ("demo_data", partition, offset, None, f"Struct{{id={key}}}", json.dumps(value))


def sample_topic():
    """A small change topic: creates, updates, a delete with its tombstone, a key change,
    a redelivery, a republished change, junk and an out-of-range id."""
    rows = [
        change_record(0, 0, 10, "demo_table1", "r", None, (1, "one")),
        change_record(0, 1, 20, "demo_table1", "c", None, (2, "two")),
        change_record(0, 2, 30, "demo_table1", "u", (1, "one"), (1, "uno")),
        change_record(0, 3, 40, "demo_table1", "d", (2, "two"), None),
        ("demo_data", 0, 4, None, "Struct{id=2}", None),
        change_record(0, 5, 50, "demo_table2", "c", None, (1, None)),
        change_record(0, 6, 60, "demo_table2", "d", (1, None), None),
        change_record(0, 7, 70, "demo_table2", "c", None, (3, "x")),
        change_record(1, 0, 15, "demo_table1", "c", None, (7, "seven")),
        change_record(1, 1, 35, "demo_table1", "u", (7, "seven"), (8, "eight")),
        change_record(1, 1, 35, "demo_table1", "u", (7, "seven"), (8, "eight")),
        change_record(1, 2, 30, "demo_table1", "u", (1, "one"), (1, "uno")),
        change_record(1, 3, 80, "demo_table1", "c", None, (4294967296, "too big")),
        ("demo_data", 1, 4, None, "Struct{id=9}", "{bad"),
        ("demo_data", 1, 5, None, "Struct{id=9}", ""),
        change_record(1, 6, 90, "audit_log", "c", None, (5, "audit")),
    ]
    return rows


def test_current_state_honours_deletes_key_changes_and_repeats(spark):
    topic = spark.createDataFrame(sample_topic(), TOPIC_SCHEMA)
    changes = cdc.usable_changes(topic, cdc.DEMO_TABLES)
    # Key 7 changed to 8: the old key is gone only if the capture sends a delete;
    # here the update carries before.id 7, so key 8 (after.id) holds the row.
    assert_same_bag(cdc.current_state(changes).collect(), [
        ("demo_table1", 1, "uno"), ("demo_table1", 7, "seven"), ("demo_table1", 8, "eight"), ("demo_table2", 3, "x"),
    ])
    assert_same_bag(cdc.state_without_deletes(changes).collect(), [
        ("demo_table1", 1, "uno"), ("demo_table1", 2, "two"), ("demo_table1", 7, "seven"),
        ("demo_table1", 8, "eight"), ("demo_table2", 1, None), ("demo_table2", 3, "x"),
    ])
    everything = cdc.current_state(cdc.usable_changes(topic)).filter("table_name = 'audit_log'").collect()
    assert_same_bag(everything, [("audit_log", 5, "audit")])


def test_change_log_keeps_republished_changes_and_rejects_junk(spark):
    topic = spark.createDataFrame(sample_topic(), TOPIC_SCHEMA)
    log = cdc.change_log(topic)
    positions = sorted((r.partition, r.offset) for r in log.collect())
    assert (1, 1) in positions and (1, 2) in positions and (0, 2) in positions
    assert positions.count((1, 1)) == 1
    rejected = sorted((r.partition, r.offset) for r in cdc.rejected_records(cdc.sorted_records(topic)).collect())
    assert rejected == [(1, 3), (1, 4), (1, 5)]
    assert len(positions) + len(rejected) == len({(r[1], r[2]) for r in sample_topic() if r[5] is not None})


def test_row_history_intervals(spark):
    topic = spark.createDataFrame(sample_topic(), TOPIC_SCHEMA)
    history = cdc.row_history(cdc.usable_changes(topic, cdc.DEMO_TABLES), seq_width=16).collect()
    assert_same_bag(history, [
        ("demo_table1", 1, 10, 30, "one"), ("demo_table1", 1, 30, None, "uno"),
        ("demo_table1", 2, 20, 40, "two"), ("demo_table1", 7, 15, None, "seven"),
        ("demo_table1", 8, 35, None, "eight"), ("demo_table2", 1, 50, 60, None), ("demo_table2", 3, 70, None, "x"),
    ])


def test_include_list_and_routing(spark):
    topic = spark.createDataFrame(sample_topic(), TOPIC_SCHEMA)
    decoded = cdc.decode_changes(cdc.drop_tombstones(topic)).filter("is_object")
    kept = cdc.include_tables(decoded, ["public.demo_table.*"]).select("source_table").distinct().collect()
    assert sorted(r.source_table for r in kept) == ["demo_table1", "demo_table2"]
    df = spark.createDataFrame([("DockerServer.public.demo_table1",), ("Other.public.x",), ("xDockerServer.public.t",)], "t string")
    routed = [r.r for r in df.select(cdc.route_topic(F.col("t"), "DockerServer.public.(.*)", "demo_data").alias("r")).collect()]
    assert routed == ["demo_data", "Other.public.x", "xDockerServer.public.t"]
    assert [r.r for r in df.select(cdc.route_topic(F.col("t"), r"DockerServer\.([^.]*)\.(.*)", "$1_$2").alias("r")).collect()][0] == "public_demo_table1"


def test_reconcile_classes(spark):
    source = spark.createDataFrame(
        [("t", 1, "a"), ("t", 2, None), ("t", 3, "c"), ("t", 4, "d")], "table_name string, id bigint, message string")
    rep = spark.createDataFrame(
        [("t", 1, "old", "2024-03-01 00:00:00"), ("t", 1, "a", "2024-03-02 00:00:00"), ("t", 2, "", "2024-03-01 00:00:00"),
         ("t", 3, "C", "2024-03-01 00:00:00"), ("t", 0, "", "2024-03-01 00:00:00")],
        "table_name string, id bigint, message string, inserted_at string",
    ).withColumn("inserted_at", F.to_timestamp("inserted_at"))
    got = replica.reconcile(source, rep).collect()
    assert_same_bag(got, [
        ("t", 1, "match", "a", "a"), ("t", 2, "match", None, ""), ("t", 3, "mismatch", "c", "C"),
        ("t", 4, "missing", "d", None), ("t", 0, "extra", None, ""),
    ])


def test_delivery_lag_counts_and_percentiles(spark):
    from feedworks.operators.monitoring import delivery_lag

    # Status timings made up for the test: one feed, lags in seconds, one repeated id.
    lags = [5, 1, 3, 7200, -2, 4, 2]
    rows = [(f"{i}", "f", "2024-03-02 10:00:00", lag) for i, lag in enumerate(lags)] + [("0", "f", "2024-03-02 10:00:00", 5)]
    df = spark.createDataFrame(rows, "id string, feed string, created string, lag int").select(
        "id", "feed", F.to_timestamp("created").alias("created_at"),
        (F.to_timestamp("created") + F.make_interval(secs=F.col("lag"))).alias("received_at"),
    )
    row = delivery_lag(df).first()
    ordered = sorted(lag * 1000 for lag in lags)
    assert (row.statuses, row.late, row.skewed) == (7, 1, 1)
    assert row.p50_ms == ordered[3] and row.p99_ms == ordered[6]
