"""Change-data-capture operators: decoding change records, table views and collapse to state.

Every change carries its source log position (``seq``), which is unique per
change and increases with commit time. All ordering decisions use it, never the
order in which records happen to arrive, so results do not depend on message
order or repeated delivery. Collapses are keyed aggregates (``max_by`` over
``seq``): they combine partially on the map side before the shuffle, so a
very busy key costs one partial row per task, not one task holding all its
versions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.text import epoch_millis_date
from feedworks.operators.ordering import width_bucket, with_next, with_previous
from feedworks.schemas import CHANGE_OPS, UINT32_MAX
from feedworks.session import stored

# The two replicated source tables, as schema.table names.
DEMO_TABLES = ["public.demo_table1", "public.demo_table2"]

RECORD_ID = ["partition", "offset"]

# Log positions per ordering bucket: PostgreSQL log positions keep the segment
# number in their upper 32 bits, so one bucket is one log segment.
LSN_BUCKET_WIDTH = 1 << 32


# Envelope fields read from each change record, by output name.
ENVELOPE_FIELDS = {
    "before_id": "before.id",
    "before_message": "before.message",
    "after_id": "after.id",
    "after_message": "after.message",
    "source_schema": "source.schema",
    "source_table": "source.table",
    "source_ts_ms": "source.ts_ms",
    "ts_ms": "ts_ms",
    "op": "op",
    "seq": "source.lsn",
}


def _uint32_ok(x: Column) -> Column:
    """True when an extracted id is absent, JSON null, or an integer in the UInt32 range."""
    return ~J.present(x) | F.coalesce(J.int_value(x).between(0, UINT32_MAX), F.lit(False))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Parse change topic records into typed envelope columns and validity flags.

    Keeps every input row and its topic columns. Added columns: ``is_object``
    (the value is a JSON object), ``before_id``, ``before_message``,
    ``after_id``, ``after_message``, ``source_schema``, ``source_table``,
    ``source_ts_ms``, ``ts_ms``, ``op``, ``seq`` (the source log position),
    ``ids_ok`` (each present id is a UInt32) and ``usable`` (an object with a
    known op, in-range ids and an integer log position).
    """
    v = J.parse_json_object(F.col("value"))
    raw = messages.select(
        "*", v.isNotNull().alias("_obj"),
        *[J.field(v, path).alias("_" + name) for name, path in ENVELOPE_FIELDS.items()],
    )
    x = {name: F.col("_" + name) for name in ENVELOPE_FIELDS}
    ints = {"before_id", "after_id", "source_ts_ms", "ts_ms", "seq"}
    envelope = F.struct(
        F.col("_obj").alias("is_object"),
        *[(J.int_value(x[n]) if n in ints else J.string_value(x[n])).alias(n) for n in ENVELOPE_FIELDS],
        J.present(x["ts_ms"]).alias("_ts_present"),
        (_uint32_ok(x["before_id"]) & _uint32_ok(x["after_id"])).alias("ids_ok"),
    )
    # The record is parsed once and each field extracted once. The one-row
    # generator keeps later filters on the decoded fields above it, so the
    # optimizer cannot substitute field expressions into a pushed-down filter
    # and parse each value again per field; it also keeps generated code small.
    decoded = raw.select(*[F.col(c) for c in messages.columns], F.inline(F.array(envelope)))
    known_op = F.coalesce(F.col("op").isin(CHANGE_OPS), F.lit(False))
    return decoded.withColumn(
        "loadable", F.col("is_object") & known_op & F.col("ids_ok")
    ).withColumn(
        "usable", F.col("loadable") & F.col("seq").isNotNull()
    )


def distinct_records(messages: DataFrame, keys: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per topic record: a redelivery at the same position counts once."""
    return messages.dropDuplicates(list(keys))


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop records with a null value; empty or ``null`` text is not a tombstone."""
    return messages.filter(F.col("value").isNotNull())


def include_tables(changes: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Keep changes whose ``schema.table`` matches one include-list entry as a whole.

    Entries are regular expressions anchored at both ends and case sensitive.
    """
    name = F.concat_ws(".", F.col("source_schema"), F.col("source_table"))
    anchored = "|".join(f"(?:{p})" for p in patterns)
    has_parts = F.col("source_schema").isNotNull() & F.col("source_table").isNotNull()
    return changes.filter(has_parts & name.rlike(rf"\A(?:{anchored})\z"))


def parse_include_list(include_list: str) -> list[str]:
    return [p.strip() for p in include_list.split(",") if p.strip()]


def usable_changes(
    messages: DataFrame, tables: Sequence[str] | None = None, per_position: bool = False
) -> DataFrame:
    """Usable changes of a change topic, optionally restricted to ``schema.table`` names.

    A change delivered more than once keeps its log position (``seq``), so
    collapses by ``seq`` absorb repeats without a separate pass. Only jobs that
    count topic records need ``per_position=True``, which keeps one row per
    (partition, offset) at the cost of a shuffle of the whole topic.
    """
    records = drop_tombstones(messages)
    if per_position:
        records = distinct_records(records)
    changes = decode_changes(records)
    changes = changes.filter("usable")
    if tables is not None:
        changes = changes.filter(
            F.concat_ws(".", F.col("source_schema"), F.col("source_table")).isin(list(tables))
            & F.col("source_schema").isNotNull()
        )
    return changes.withColumn("id", F.coalesce(F.col("after_id"), F.col("before_id")))


CHANGE_LOG_SELECT = [
    "partition", "offset", "before_id", "before_message", "after_id", "after_message",
    "source_table", "ts_ms", "op", "seq",
]


def sorted_records(messages: DataFrame) -> DataFrame:
    """Every non-tombstone record once per topic position, decoded once and told apart by ``loaded``.

    Records that fit the change log carry its columns, ``source_schema`` and ``usable``.
    The others keep their record as they came, in ``raw``.
    """
    changes = decode_changes(distinct_records(drop_tombstones(messages)))
    ts_ok = ~F.col("_ts_present") | F.coalesce(F.col("ts_ms") >= 0, F.lit(False))
    loaded = F.col("loadable") & ts_ok
    raw = F.when(~loaded, F.struct("topic", "timestamp", "key", "value")).alias("raw")
    return changes.select(*CHANGE_LOG_SELECT, "source_schema", "usable", loaded.alias("loaded"), raw)


def loaded_records(records: DataFrame) -> DataFrame:
    """The change log's part of ``sorted_records``."""
    return records.filter("loaded").select(*CHANGE_LOG_SELECT)


def rejected_records(records: DataFrame) -> DataFrame:
    """The records of ``sorted_records`` that cannot be loaded, with their raw value."""
    return records.filter("not loaded").select(
        "raw.topic", "partition", "offset", "raw.timestamp", "raw.key", "raw.value"
    )


def change_log(messages: DataFrame) -> DataFrame:
    """The flat change log: every loadable record once per topic position.

    A change published again at a new offset stays as a second row; a
    redelivery at the same offset is one row. Every source table is kept.
    """
    return loaded_records(sorted_records(messages))


def table_view(log: DataFrame, table: str) -> DataFrame:
    """The per-table view of the change log: one source table, after-image renamed.

    Deletes stay with a null id and message, and every version stays.
    """
    return log.filter(F.col("source_table") == table).select(
        "partition", "offset",
        F.col("after_id").alias("id"),
        F.col("after_message").alias("message"),
        "seq",
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value, nulls not skipped.

    A keyed ``max_by`` aggregate, combined map-side before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    winner = F.max_by(F.struct(*values), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w").getField(c).alias(c) for c in values])


def last_change_per_key(changes: DataFrame) -> DataFrame:
    """The highest-seq change of each (table, id): op, after message and seq."""
    return (
        changes.select(
            F.col("source_table").alias("table_name"), "id", "seq", "op",
            F.col("after_message").alias("message"),
        )
        .transform(lambda d: latest_by_key(d, ["table_name", "id"], ["seq"]))
    )


def current_state(changes: DataFrame) -> DataFrame:
    """Current rows per (table, id): the last change decides, deletes leave no row."""
    return last_change_per_key(changes).filter(F.col("op") != "d").select("table_name", "id", "message")


def state_without_deletes(changes: DataFrame) -> DataFrame:
    """Latest row per (table, after id) ignoring deletes, as insert-only views leave it."""
    kept = changes.filter(F.col("op") != "d").withColumn("id", F.col("after_id"))
    return last_change_per_key(kept).select("table_name", "id", "message")


def state_as_of(changes: DataFrame, as_of: Column) -> DataFrame:
    """Table contents at a past moment: changes captured at or before it decide."""
    cutoff = F.unix_millis(as_of)
    return current_state(changes.filter(F.col("source_ts_ms") <= cutoff))


def compacted_log(changes: DataFrame) -> DataFrame:
    """The last change per key, delete markers kept so that replays cannot revive rows."""
    last = last_change_per_key(changes)
    return last.select(
        "table_name", "id", "op",
        F.when(F.col("op") != "d", F.col("message")).alias("message"),
        "seq",
    )


def row_history(changes: DataFrame, seq_width: int = LSN_BUCKET_WIDTH) -> DataFrame:
    """Validity intervals of every row version, in log order.

    Each non-delete change opens a version; the key's next change of any op
    closes it. The next change is found per (key, log-position bucket), so a
    very busy key is spread over many tasks instead of one.
    """
    one = changes.select("source_table", "id", "seq", "op", "after_message").dropDuplicates(["seq"])
    one = stored(one, "changes")  # decoded once for the versions and for the bucket borders
    nxt = with_next(one, ["source_table", "id"], "seq", width_bucket(F.col("seq"), seq_width))
    return nxt.filter(F.col("op") != "d").select(
        F.col("source_table").alias("table_name"), "id",
        F.col("seq").alias("valid_from"),
        F.col("next_seq").alias("valid_to"),
        F.col("after_message").alias("message"),
    )


def captured_rows(changes: DataFrame) -> DataFrame:
    """Changes that name a row (``id`` is not null), one per log position."""
    return changes.filter(F.col("id").isNotNull()).dropDuplicates(["seq"])


def lost_changes(changes: DataFrame, seq_width: int = LSN_BUCKET_WIDTH) -> DataFrame:
    """Changes that do not continue the last captured state of their row.

    An update or delete has to find the row with the message that its before image
    shows, and a create has to find no row; a snapshot read may find anything. The
    change before is looked up per (row, log-position bucket), so the history of a
    very busy row is spread over many tasks.
    """
    columns = ["source_schema", "source_table", "id", "seq", "op", "before_message", "after_message"]
    row = ["source_schema", "source_table", "id"]
    one = stored(captured_rows(changes.select(*columns)), "changes")
    seen = with_previous(one, row, "seq", width_bucket(F.col("seq"), seq_width), ["op", "after_message"])
    exists = F.coalesce(F.col("prev_op") != "d", F.lit(False))
    expected = F.when(exists, F.col("prev_after_message"))
    continues = exists & expected.eqNullSafe(F.col("before_message"))
    broken = (F.col("op").isin("u", "d") & ~continues) | ((F.col("op") == "c") & exists)
    return seen.filter(broken).select(
        *row, "seq", "op", F.col("prev_seq").alias("previous_seq"), expected.alias("expected_message"), "before_message"
    )


def hot_keys(changes: DataFrame, k: int = 10, error: float = 1e-4) -> DataFrame:
    """The ``k`` keys with most changes per source table and UTC capture day.

    Each task summarises its keys in a frequent-items sketch, and only sketches are
    shuffled. ``changes`` is off by at most ``error`` times the group's own count, and
    exact where a group has fewer keys than the sketch tracks; ``group_changes`` is
    always exact.
    """
    # a sketch with room for m counters, three quarters of them in use, is off by at most 3.5 / m
    tracked = math.ceil(0.75 * 3.5 / error)
    day = epoch_millis_date(F.col("source_ts_ms")).alias("day")
    group = ["source_schema", "source_table", "day"]
    one = captured_rows(changes.select("source_schema", "source_table", day, "id", "seq"))
    busiest = one.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_changes"),
        F.call_function("approx_top_k", F.col("id"), F.lit(k), F.lit(tracked)).alias("_top"),
    )
    ranked = busiest.select(*group, "group_changes", F.posexplode("_top").alias("_at", "_key"))
    return ranked.select(
        *group, (F.col("_at") + 1).alias("rank"), F.col("_key.item").alias("id"),
        F.col("_key.count").alias("changes"), "group_changes",
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per source schema, table, op and UTC capture day."""
    return (
        changes.withColumn("day", epoch_millis_date(F.col("source_ts_ms")))
        .groupBy("source_schema", "source_table", "op", "day")
        .agg(F.count_distinct("seq").alias("changes"))
    )


def replication_lag(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p99 of broker time minus capture time, per table and day."""
    lag = F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (
        changes.withColumn("day", epoch_millis_date(F.col("source_ts_ms")))
        .groupBy("source_table", "day")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select(
            "source_table", "day", "records",
            F.col("_q")[0].cast("bigint").alias("p50_ms"),
            F.col("_q")[1].cast("bigint").alias("p99_ms"),
        )
    )


def record_key(after_id: Column, before_id: Column) -> Column:
    """The message key the capture writes for a change, such as ``Struct{id=1}``."""
    key_id = F.coalesce(after_id, before_id)
    return F.concat(F.lit("Struct{id="), key_id, F.lit("}"))


def record_keys(messages: DataFrame) -> DataFrame:
    """Each change's rendered key, checked against the stored key."""
    objects = distinct_records(drop_tombstones(messages)).withColumn("_v", J.parse_json_object(F.col("value")))
    objects = objects.filter(F.col("_v").isNotNull())
    v = F.col("_v")

    def id_text(name: str) -> Column:
        return F.when(J.is_present(v, name), J.json_text(v, name))

    rendered = record_key(id_text("after.id"), id_text("before.id"))
    return objects.select(
        "partition", "offset",
        rendered.alias("rendered_key"),
        F.coalesce(rendered == F.col("key"), F.lit(False)).alias("matches"),
    )


def route_topic(topic: Column, regex: str, replacement: str) -> Column:
    """The routed topic: ``replacement`` when ``regex`` matches the whole name, else unchanged.

    ``$1`` and the like in the replacement stand for the pattern's groups.
    """
    return F.regexp_replace(topic, rf"\A(?:{regex})\z", replacement)


# ---- events from source tables -------------------------------------------------

IMAGE_TYPE = "struct<id:bigint,message:string>"


def snapshot_events(rows: DataFrame, ts_ms: int = 1709251200000, schema: str = "public") -> DataFrame:
    """Every existing row as a snapshot read event (op ``r``, no before image)."""
    return rows.select(
        "table_name", "id",
        F.lit(None).cast(IMAGE_TYPE).alias("before"),
        F.struct(F.col("id").cast("bigint").alias("id"), F.col("message").cast("string").alias("message")).alias("after"),
        F.struct(F.lit(schema).alias("schema"), F.col("table_name").alias("table")).alias("source"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit("r").alias("op"),
    )


def change_events(mutations: DataFrame, lsn_width: int = LSN_BUCKET_WIDTH) -> DataFrame:
    """Create, update and delete events with full before and after images.

    Writes are replayed per (table, id) in log order: a key is live after a
    non-delete write and absent after a delete. The before image is the
    previous write when that write left the key live. Deleting an absent key
    emits nothing. The previous write is looked up per (key, log-position
    bucket), which keeps a very busy key from landing in one task.
    """
    rows = mutations.select("lsn", "committed_at", "table_name", "id", "message", "is_delete")
    staged = with_previous(
        rows, ["table_name", "id"], "lsn", width_bucket(F.col("lsn"), lsn_width), ["message", "is_delete"]
    )
    prev_delete = F.col("prev_is_delete")
    live_before = prev_delete.isNotNull() & ~prev_delete
    image_before = F.when(live_before, F.struct(F.col("id").alias("id"), F.col("prev_message").alias("message")))
    staged = staged.select(
        "lsn", "committed_at", "table_name", "id", "message", "is_delete",
        live_before.alias("_live"), image_before.alias("before"),
    )
    events = staged.filter(~F.col("is_delete") | F.col("_live"))
    op = F.when(F.col("is_delete"), "d").when(F.col("_live"), "u").otherwise("c")
    after = F.when(~F.col("is_delete"), F.struct(F.col("id").alias("id"), F.col("message").alias("message")))
    return events.select(
        F.col("lsn").alias("seq"), "table_name", "id",
        op.alias("op"),
        F.col("before").cast(IMAGE_TYPE).alias("before"),
        after.cast(IMAGE_TYPE).alias("after"),
        F.unix_millis(F.col("committed_at")).alias("ts_ms"),
    )


def mutations_state(mutations: DataFrame) -> DataFrame:
    """Each table after all committed writes: the highest log position per key decides."""
    last = latest_by_key(mutations.select("table_name", "id", "lsn", "message", "is_delete"), ["table_name", "id"], ["lsn"])
    return last.filter(~F.col("is_delete")).select("table_name", "id", "message")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """A bag union of change feeds by column name; every event stays once per occurrence."""
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed, allowMissingColumns=True)
    return merged


def event_messages(events: DataFrame) -> DataFrame:
    """Events reduced to their key, op and the messages of both images."""
    return events.select(
        "table_name", "id", "op",
        F.col("before").getField("message").alias("before_message"),
        F.col("after").getField("message").alias("after_message"),
    )
