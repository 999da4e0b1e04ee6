"""Readers and writers for topics, landed statuses and append-only tables.

A topic is read either from Kafka (``transport='kafka'``) or from a folder of
Parquet files with the same columns as Spark's Kafka source, which is how
topics are archived and replayed offline. Both give
``topic, partition, offset, timestamp, key, value`` with string key and value.
Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.schemas import STATUS_SCHEMA, TOPIC_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    transport: str = "files",
    streaming: bool = False,
    start: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Topic records from their earliest offset, key and value as UTF-8 strings.

    For Kafka, ``location`` is the bootstrap server list and ``topic`` the
    subscription. For files, ``location`` is the folder and ``topic``, when
    given, selects one topic's records.
    """
    options = dict(options or {})
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("subscribe", topic)
            .option("startingOffsets", start)
            .options(**options)
            .load()
        )
        return df.select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    if transport != "files":
        raise ValueError("transport must be 'files' or 'kafka'")
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(TOPIC_SCHEMA).options(**options).parquet(location)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df.select(*TOPIC_COLUMNS)


def topic_records(values: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Records to publish: ``value`` text, an optional key column, and the topic name."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return values.select(F.lit(topic).alias("topic"), key_col.alias("key"), F.col("value").cast("string").alias("value"))


def write_topic(
    values: DataFrame,
    location: str,
    topic: str,
    key: str | None = None,
    transport: str = "files",
    partitions: int | None = None,
) -> None:
    """Publish ``value`` strings to a topic, with no key unless ``key`` names a column.

    With Kafka the broker assigns partitions and offsets. A file topic plays
    the broker's part: each write task is one partition and numbers its
    records in order, after all offsets that the topic already holds.
    """
    records = topic_records(values, topic, key)
    if transport == "kafka":
        records.select("key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", location
        ).option("topic", topic).save()
        return
    if partitions:
        records = records.repartition(partitions)
    try:
        last = records.sparkSession.read.parquet(location).agg(F.max("offset")).first()[0]
    except AnalysisException:  # the topic is new
        last = None
    stamped = records.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key", "value",
    )
    stamped.write.mode("append").parquet(location)


def publish_batch(values: DataFrame, location: str, topic: str, batch_id: int, transport: str = "files") -> None:
    """Publish one micro-batch of a stream to a topic.

    In a file topic a batch has its own folder, which a retry replaces, and its own
    range of offsets, so no position repeats. Kafka may get a retried batch twice.
    """
    if transport == "kafka":
        write_topic(values, location, topic, transport=transport)
        return
    within_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    stamped = topic_records(values, topic).select(
        "topic",
        F.spark_partition_id().alias("partition"),
        (within_task + (batch_id << 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key", "value",
    )
    stamped.write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")


def read_statuses(spark: SparkSession, location: str, streaming: bool = False, **options: str) -> DataFrame:
    """Landed statuses with the declared status schema."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(STATUS_SCHEMA).options(**options).parquet(location)


def append_table(df: DataFrame, location: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, optionally partitioned and sorted within files."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def publish_view(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Register the Parquet table at ``location`` as a named, unstored view; returns the view.

    The view holds the query, not a list of files: each use sees later appends.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)
