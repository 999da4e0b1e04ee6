"""Record-level operators for topic data: flattening, validation and load outcomes.

A loader must keep going when a record is bad, but must not lose it either:
each function here either keeps a record, returns it with a rejection flag,
or names the reason it was left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.functions import json as J
from feedworks.schemas import CHANGE_OPS, UINT32_MAX
from feedworks.session import stored

INT64_MAX = (1 << 63) - 1


def flatten_struct(df: DataFrame, delimiter: str = ".") -> DataFrame:
    """Flatten nested struct columns into top-level columns named by their path.

    A struct field becomes ``parent + delimiter + field``, recursively; a null
    struct gives null in all of its columns. Arrays and maps pass unchanged,
    with whatever structs they hold. Two paths that flatten to one name raise.
    """
    cols: list[Column] = []
    names: list[str] = []

    def walk(col: Column, name: str, dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), name + delimiter + f.name, f.dataType)
        else:
            cols.append(col.alias(name))
            names.append(name)

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.name, f.dataType)
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"flattened names collide: {sorted(dupes)}")
    return df.select(*cols)


def is_known_op(op: Column) -> Column:
    return F.coalesce(op.isin(CHANGE_OPS), F.lit(False))


def split_malformed(messages: DataFrame) -> DataFrame:
    """Non-tombstone change records with an ``accepted`` flag.

    Accepted records are JSON objects whose ``op`` is a known change
    operation. Everything else (invalid or truncated JSON, empty text, the
    JSON literal null, arrays, numbers, objects without a known op) is
    rejected but kept, with its raw value.
    """
    v = J.parse_json_object(F.col("value"))
    accepted = F.coalesce(v.isNotNull() & is_known_op(J.json_string(v, "op")), F.lit(False))
    return messages.filter(F.col("value").isNotNull()).withColumn("accepted", accepted)


def _uint32(v: Column, name: str) -> tuple[Column, Column]:
    """Typed value and fit flag of an unsigned 32-bit field; null or absent fits."""
    value = J.json_int(v, name)
    fits = ~J.is_present(v, name) | F.coalesce(value.between(0, UINT32_MAX), F.lit(False))
    return value, fits


def conform_changes(records: DataFrame) -> DataFrame:
    """Fit change records to the change-log table by field name and column type.

    Fields are matched by exact name; extra fields are dropped and missing
    ones are null. A record is rejected when an id is not an unsigned 32-bit
    integer, ``ts_ms`` is not a non-negative 64-bit integer, or ``op`` is
    missing or null. Rejected rows keep their topic position and carry null in
    every typed column.
    """
    v = F.col("_v")
    before_id, before_ok = _uint32(v, "before.id")
    after_id, after_ok = _uint32(v, "after.id")
    ts = J.json_int(v, "ts_ms")
    ts_ok = ~J.is_present(v, "ts_ms") | F.coalesce(ts.between(0, INT64_MAX), F.lit(False))
    op_ok = J.is_present(v, "op")
    accepted = F.coalesce(v.isNotNull() & before_ok & after_ok & ts_ok & op_ok, F.lit(False))
    typed = {
        "before_id": before_id,
        "before_message": J.json_text(v, "before.message"),
        "after_id": after_id,
        "after_message": J.json_text(v, "after.message"),
        "source_table": J.json_text(v, "source.table"),
        "ts_ms": ts,
        "op": J.json_text(v, "op"),
    }
    staged = records.withColumn("_v", J.parse_json_object(F.col("value"))).withColumn("accepted", accepted)
    return staged.select(
        *[c for c in records.columns],
        "accepted",
        *[F.when(F.col("accepted"), c).alias(n) for n, c in typed.items()],
    )


# Load outcomes, in the order they are tested.
CHANGE_TOPIC = "demo_data"
POST_TOPIC = "mastodon-topic"


def load_outcome(
    value: Column,
    topic: Column,
    change_topic: str = CHANGE_TOPIC,
    post_topic: str = POST_TOPIC,
    tables: Sequence[str] = ("public.demo_table1", "public.demo_table2"),
) -> Column:
    """The first reason that applies to a topic record, or ``ok``.

    ``tombstone`` (null value), ``not_object``; for the change topic
    ``bad_op``, ``out_of_range`` and ``excluded_table``; for the post topic
    ``no_text``.
    """
    v = J.parse_json_object(value)
    _, before_ok = _uint32(v, "before.id")
    _, after_ok = _uint32(v, "after.id")
    qualified = F.concat_ws(".", J.json_string(v, "source.schema"), J.json_string(v, "source.table"))
    included = F.coalesce(
        J.json_string(v, "source.schema").isNotNull()
        & J.json_string(v, "source.table").isNotNull()
        & qualified.isin(list(tables)),
        F.lit(False),
    )
    text = J.json_string(v, "mastodon_text")
    has_text = F.coalesce(F.length(text) > 0, F.lit(False))
    is_change = topic == F.lit(change_topic)
    is_post = topic == F.lit(post_topic)
    return (
        F.when(value.isNull(), "tombstone")
        .when(v.isNull(), "not_object")
        .when(is_change & ~is_known_op(J.json_string(v, "op")), "bad_op")
        .when(is_change & ~(before_ok & after_ok), "out_of_range")
        .when(is_change & ~included, "excluded_table")
        .when(is_post & ~has_text, "no_text")
        .otherwise("ok")
    )


def quarantine_report(*topics: DataFrame) -> DataFrame:
    """Records per topic and load outcome, over distinct topic positions."""
    merged = topics[0]
    for t in topics[1:]:
        merged = merged.unionByName(t)
    distinct = merged.dropDuplicates(["topic", "partition", "offset"])
    return (
        distinct.select("topic", load_outcome(F.col("value"), F.col("topic")).alias("reason"))
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def field_types(value: Column) -> Column:
    """An array of (``field``, ``type``) for the top-level fields of a JSON object; null for anything else.

    A number is an ``integer`` if it is written without fraction and exponent.
    """
    written = F.map_entries(F.from_json(value, "map<string,string>"))

    def digits_only(name: Column) -> Column:
        # numbers too large for 64 bits are told apart by how they are written
        same = F.filter(written, lambda e: e["key"] == name)
        return F.element_at(same, -1)["value"].rlike(r"^-?\d+$")

    def kind(entry: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0)
        return (
            F.when(name == "VOID", "null")
            .when(name == "BIGINT", "integer")
            .when(name.isin("DECIMAL", "DOUBLE"), F.when(digits_only(entry["key"]), "integer").otherwise("number"))
            .otherwise(F.lower(name))
        )

    entries = F.map_entries(J.object_fields(J.parse_json_object(value)))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("field"), kind(e).alias("type")))


def schema_registry(*topics: DataFrame) -> DataFrame:
    """Every top-level field and type that the JSON objects of each topic carry.

    One row per topic, field and type, with the number of records, their first and
    last timestamp, and whether every object of the topic has the field, of any type.
    Records are cut down to their field names and types before repeats are removed, so
    values are never shuffled.
    """
    shapes = [t.select("topic", "partition", "offset", "timestamp", field_types(F.col("value")).alias("shape")) for t in topics]
    merged = reduce(DataFrame.unionByName, shapes).filter(F.col("shape").isNotNull())
    distinct = merged.dropDuplicates(["topic", "partition", "offset"])
    # a nameless entry per record counts the records of the topic in the same pass
    record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    entries = distinct.select("topic", "timestamp", F.inline(F.concat(record, F.col("shape"))))
    counted = entries.groupBy("topic", "field", "type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    counted = stored(counted, "field-types")
    totals = counted.filter(F.col("field").isNull()).select("topic", F.col("records").alias("_all"))
    having = F.sum("records").over(Window.partitionBy("topic", "field"))
    fields = counted.filter(F.col("field").isNotNull()).withColumn("_having", having).join(totals, "topic")
    return fields.withColumn("always_present", F.col("_having") == F.col("_all")).drop("_having", "_all")
