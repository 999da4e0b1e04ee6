"""Loading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedworks.schemas import B, FEED_SCHEMA, I, L, RESULT_SCHEMA, S, STATUS_SCHEMA, TOPIC_SCHEMA, TS, struct

SCHEMAS: dict[str, StructType] = {
    "statuses": STATUS_SCHEMA,
    "feeds": FEED_SCHEMA,
    "post_messages": TOPIC_SCHEMA,
    "cdc_messages": TOPIC_SCHEMA,
    "sentiment_results": RESULT_SCHEMA,
    "row_mutations": struct(
        ("lsn", L), ("committed_at", TS), ("table_name", S), ("id", L), ("message", S), ("is_delete", B)
    ),
    "source_rows": struct(("table_name", S), ("id", L), ("message", S)),
    "replica_rows": struct(("table_name", S), ("id", L), ("message", S), ("inserted_at", TS)),
    "model_replies": struct(
        ("reply_id", L), ("m_id", L), ("requested_at", TS), ("latency_ms", I), ("status_code", I), ("body", S)
    ),
    "listener_posts": struct(("m_id", L), ("posted_at", TS), ("published_at", TS), ("language", S)),
    "label_calls": struct(("call_id", L), ("m_id", L), ("requested_at", TS), ("latency_ms", I), ("status_code", I)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the data folder ``root``; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream(spark: SparkSession, root: str, name: str, **options: str) -> DataFrame:
    """A table, one file or a folder of them, read as a stream of its files, with the declared schema."""
    # a stream takes a single file only by a pattern, and this one matches nothing else
    pattern = table_path(root, name)[:-1] + "[t]"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)
