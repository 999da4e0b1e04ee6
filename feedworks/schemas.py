"""Declared record schemas, table layouts and label vocabularies."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A struct of nullable fields, in order."""
    return StructType([StructField(n, t, True) for n, t in fields])


# A raw status as the feeds deliver it.
STATUS_SCHEMA = struct(
    ("id", S), ("created_at", TS), ("received_at", TS), ("feed", S), ("content", S), ("url", S),
    ("language", S), ("favourites_count", L),
    ("account", struct(("id", S), ("username", S), ("acct", S), ("display_name", S), ("bot", B))),
    ("application", struct(("name", S), ("website", S))),
    ("tags", ArrayType(struct(("name", S), ("url", S)), True)),
)

# A topic record with the metadata columns of Spark's Kafka source.
TOPIC_SCHEMA = struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("key", S), ("value", S))

FEED_SCHEMA = struct(("feed", S), ("base_url", S), ("timeline", S), ("stall_timeout_s", I))

# The flat post the listener publishes, in publishing order.
POST_FIELDS = [
    "m_id", "created_at", "app", "url", "base_url", "language", "favourites",
    "username", "bot", "tags", "characters", "words", "mastodon_text",
]

# The six-column results table.
RESULT_SCHEMA = struct(
    ("m_id", L), ("created_at", S), ("username", S), ("bot", B), ("mastodon_text", S), ("sentiment", S)
)

# The flat change log: dotted envelope fields with '.' written '_', plus the log position.
CHANGE_LOG_COLUMNS = [
    "partition", "offset", "before_id", "before_message", "after_id", "after_message",
    "source_table", "ts_ms", "op", "seq",
]

# Change operations: snapshot read, create, update, delete.
CHANGE_OPS = ["r", "c", "u", "d"]

# Largest value of the replica's unsigned 32-bit id column.
UINT32_MAX = 4294967295

# Label vocabularies of the five facets, in answer order.
SENTIMENT_LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL", "UNKNOWN"]
SARCASM_LABELS = ["HAS SARCASM", "NO SARCASM", "UNKNOWN"]
SARCASM_ALIASES = {"HASSARCASM": "HAS SARCASM", "NOSARCASM": "NO SARCASM"}
CATEGORY_LABELS = [
    "NEWS", "POLITICS", "ENTERTAINMENT", "SPORTS", "TECHNOLOGY", "HEALTH",
    "CULTURE", "TRAVEL", "FASHION", "BEAUTY", "FOOD",
]
APPROPRIATENESS_LABELS = ["APPROPRIATE", "INAPPROPRIATE"]
# A language label is an open set: two or three letters, or UNKNOWN.
LANGUAGE_LABEL_PATTERN = r"^([A-Z]{2,3}|UNKNOWN)$"

FACETS = ["sentiment", "language", "sarcasm", "category", "appropriateness"]

# Marker that ends the model's reasoning block, followed by two newlines.
REASONING_END = "</think>\n\n"

DEFAULT_MODEL = "deepseek-r1:1.5b"
