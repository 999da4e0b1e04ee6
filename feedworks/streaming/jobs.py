"""Structured Streaming jobs: change-log loading, fan-out, upserts and feed monitoring.

Every job checkpoints its progress under a location the caller passes (on a
cluster, a folder under the shared ``spark.checkpoint.dir``). Sinks that hold
history are written per micro-batch into ``batch_id=N`` folders with
overwrite, so a batch that is retried after a failure replaces its own
output instead of adding to it; together with the checkpoint this gives
exactly-once file output across restarts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedworks.operators.cdc import (
    CHANGE_LOG_SELECT,
    change_log,
    decode_changes,
    distinct_records,
    drop_tombstones,
    latest_by_key,
    loaded_records,
    rejected_records,
    sorted_records,
    table_view,
)
from feedworks.operators.enrich import RESULT_COLUMNS, enrich_posts, result_rows
from feedworks.operators.model import Backend
from feedworks.operators.posts import is_local
from feedworks.sources.topics import publish_batch


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders of a per-batch table, with the ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def run_stream(writer, available_now: bool = True) -> StreamingQuery:
    """Start a stream writer and, for ``availableNow``, wait until it has drained."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- change data capture --------------------------------------------------------


def write_log(log: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch of the change log in a folder per source table.

    The folders are named by a copy of the table's name, which itself stays in the files:
    names read back from folders would turn into numbers or nulls.
    """
    named = log.withColumn("log_part", F.col("source_table"))
    named.write.mode("overwrite").partitionBy("log_part").parquet(batch_path(root, batch_id))


def change_log_stream(messages: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every loadable change record to the change log, partitioned by source table.

    Each micro-batch is deduplicated by topic position and written to its own
    ``batch_id`` folder, replaced on retry; the checkpoint records which
    offsets each batch covered, so a restart neither skips nor repeats one.
    A checkpointed Kafka source never re-reads a committed offset, so no
    cross-batch state is kept.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        write_log(change_log(batch), log_root, batch_id)

    writer = messages.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_change_log(spark, log_root: str) -> DataFrame:
    """The change log written by ``change_log_stream``, one row per topic position.

    A batch removes repeats within itself; a copy of a record redelivered at
    the same position in a later batch is removed here, on read, so the stream
    keeps no state that grows with the topic.
    """
    return spark.read.parquet(log_root).select(*CHANGE_LOG_SELECT).dropDuplicates(["partition", "offset"])


def read_positions(spark, root: str) -> DataFrame:
    """A per-batch table with one row per topic position, whichever batches a record was delivered in."""
    return spark.read.parquet(root).drop("batch_id").dropDuplicates(["partition", "offset"])


def fanout_stream(
    messages: DataFrame,
    log_root: str,
    view_roots: dict[str, str],
    checkpoint: str,
    fail_hook: Callable[[int, str], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Persist each batch of the change log, then push it through every per-table view.

    The log batch is written first, then each view's target; each write
    replaces its own ``batch_id`` folder, so a batch retried after a failure
    between two target writes converges to the same output. ``fail_hook`` is
    called before each target write and may raise to simulate a crash. Read the
    targets with ``read_positions``.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        changes = decode_changes(distinct_records(drop_tombstones(batch))).filter("usable")
        write_batch(changes.select(*CHANGE_LOG_SELECT), log_root, batch_id)
        stored = batch.sparkSession.read.parquet(batch_path(log_root, batch_id))
        for table, root in view_roots.items():
            if fail_hook:
                fail_hook(batch_id, table)
            write_batch(table_view(stored, table), root, batch_id)

    writer = messages.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


UPSERT_SCHEMA = "table_name string, id long, op string, message string, seq long"
UPSERT_COLUMNS = ["table_name", "id", "op", "message", "seq"]


def upsert_stream(
    messages: DataFrame,
    target_root: str,
    checkpoint: str,
    tables: Sequence[str] = ("public.demo_table1", "public.demo_table2"),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep latest-row tables current: each batch's winners per key, delete markers kept.

    A batch writes only its own winning change per (table, id). Readers
    collapse across batches with ``read_upserted``; ``compact_upserts`` merges
    the batches written so far.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        winners = _batch_winners(decode_changes(drop_tombstones(batch)), tables)
        write_batch(winners, target_root, batch_id)

    writer = messages.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def collapse_upserts(markers: DataFrame) -> DataFrame:
    """The last change per key over all batches, delete markers kept."""
    return latest_by_key(markers.select(*UPSERT_COLUMNS), ["table_name", "id"], ["seq"])


def live_rows(markers: DataFrame) -> DataFrame:
    """What readers see: one row per live key, the highest-seq change deciding."""
    return collapse_upserts(markers).filter(F.col("op") != "d").select("table_name", "id", "message")


def numbered_folders(spark, root: str, name: str) -> dict[int, str]:
    """The folders ``name=N`` under ``root`` that were written to their end, by N."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(root, f"{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    paths = [status.getPath().getParent() for status in found or []]
    return {int(path.getName().split("=")[1]): path.toString() for path in paths}


def upsert_markers(spark, target_root: str, before: int | None = None) -> DataFrame:
    """Each key's last changes: the newest compacted table and the batches written after it.

    ``before`` leaves out what batch ``before`` and later ones compacted.
    """
    batches = numbered_folders(spark, target_root, "batch_id")
    compacted = numbered_folders(spark, compacted_path(target_root), "upto")
    upto = max((n for n in compacted if before is None or n < before), default=-1)
    paths = [path for n, path in sorted(batches.items()) if n > upto] + ([compacted[upto]] if upto >= 0 else [])
    reader = spark.read.schema(UPSERT_SCHEMA)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], UPSERT_SCHEMA)


def compacted_path(target_root: str) -> str:
    return target_root.rstrip("/") + "-compacted"


def read_upserted(spark, target_root: str) -> DataFrame:
    """The latest-row tables that the upserts under ``target_root`` make up, one row per live key."""
    return live_rows(upsert_markers(spark, target_root))


def compact_upserts(spark, target_root: str, batch_id: int | None = None) -> None:
    """Merge all upserts up to ``batch_id``, by default the newest, into one table beside them.

    Reads then take that table and newer batches only. Delete markers stay, so an older
    change that arrives later can't bring a row back. A repeated call replaces its own table.
    """
    if batch_id is None:
        batch_id = max(numbered_folders(spark, target_root, "batch_id"), default=-1)
    merged = collapse_upserts(upsert_markers(spark, target_root, before=batch_id))
    merged = merged.repartitionByRange("table_name", "id").sortWithinPartitions("table_name", "id")
    merged.write.mode("overwrite").parquet(os.path.join(compacted_path(target_root), f"upto={batch_id}"))


def _batch_winners(changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The last change per key among usable ``changes`` of ``tables``."""
    # Repeats share their log position, so the collapse by seq absorbs them.
    changes = changes.filter("usable").filter(
        F.concat_ws(".", "source_schema", "source_table").isin(list(tables)) & F.col("source_schema").isNotNull()
    )
    return latest_by_key(
        changes.select(
            F.col("source_table").alias("table_name"), F.coalesce("after_id", "before_id").alias("id"), "op",
            F.when(F.col("op") != "d", F.col("after_message")).alias("message"), "seq",
        ),
        ["table_name", "id"], ["seq"],
    )


def replicate_stream(
    messages: DataFrame,
    root: str,
    tables: Sequence[str] = ("public.demo_table1", "public.demo_table2"),
    available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    """The replication job: quarantine, change log and per-key winners for each micro-batch.

    Under ``root``: ``quarantine`` (unloadable non-tombstone records, raw),
    ``log`` (the flat change log, partitioned by source table), ``upserts``
    (each batch's last change per key, delete markers kept), ``upserts-compacted`` (the
    same merged after every ``compact_every`` batches) and the stream's
    ``_checkpoint``. Every write replaces its own batch folder, so a restart
    after a failure neither loses nor doubles a batch.
    """
    upserts = os.path.join(root, "upserts")

    def push(batch: DataFrame, batch_id: int) -> None:
        records = sorted_records(batch).persist()  # decoded once for three outputs
        try:
            write_batch(rejected_records(records), os.path.join(root, "quarantine"), batch_id)
            write_log(loaded_records(records), os.path.join(root, "log"), batch_id)
            write_batch(_batch_winners(records, tables), upserts, batch_id)
        finally:
            records.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_upserts(batch.sparkSession, upserts, batch_id)

    writer = messages.writeStream.foreachBatch(push).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return run_stream(writer, available_now)


def write_replica_tables(spark, root: str) -> DataFrame:
    """Write one latest-row table per source table from the upserts; returns them read back."""
    current = read_upserted(spark, os.path.join(root, "upserts"))
    # each call writes a new folder, so readers of an earlier one are not disturbed
    target = os.path.join(root, "tables", uuid.uuid4().hex[:12])
    # Range partitioning on (table, id) spreads every table over many writer
    # tasks and leaves each file one sorted id range, which Parquet statistics prune.
    current.repartitionByRange("table_name", "id").sortWithinPartitions("table_name", "id").write.partitionBy(
        "table_name"
    ).parquet(target)
    return spark.read.parquet(target).select("table_name", "id", "message")


# ---- posts ------------------------------------------------------------------------


def results_stream(records: DataFrame, results_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append loadable post records to the results table, one folder per micro-batch.

    No deduplication of posts: a post published twice at two offsets is
    stored twice, as the results table is append-only. ``read_positions`` removes
    what was delivered again at the same offset in a later batch.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        loaded = result_rows(batch.dropDuplicates(["topic", "partition", "offset"])).filter("loaded")
        write_batch(loaded.select("partition", "offset", *RESULT_COLUMNS), results_root, batch_id)

    writer = records.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def unanswered(batch: DataFrame, answers_root: str, batch_id: int) -> DataFrame:
    """The records of ``batch`` that no earlier batch stored an answer for."""
    if batch_id == 0:
        return batch
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    answers = batch.sparkSession.read.schema("partition int, offset long, batch_id long").parquet(answers_root)
    earlier = answers.where((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
    return batch.join(earlier.select("partition", "offset"), ["partition", "offset"], "left_anti").select(*batch.columns)


def publish_stream(values: DataFrame, location: str, topic: str, checkpoint: str, transport: str = "files", available_now: bool = True) -> StreamingQuery:
    """Publish a stream's ``value`` column to a topic as it arrives; a restart goes on where it stopped."""

    def push(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, location, topic, batch_id, transport)

    writer = values.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def enrich_stream(
    records: DataFrame,
    backend: Backend,
    answers_root: str,
    results_root: str,
    checkpoint: str,
    available_now: bool = True,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Enrich each batch of post records, store the answers, then append results.

    The batch's enriched records are written first; the results rows are
    derived from that stored copy, and both writes are replaced on retry. Records
    that an earlier batch answered are not sent again; only answers in the batch's
    own range of offsets are looked at for that. ``publish`` gets each batch's stored
    answers and its number, to pass them on.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_posts(unanswered(batch, answers_root, batch_id), backend)
        write_batch(enriched, answers_root, batch_id)
        stored = batch.sparkSession.read.parquet(batch_path(answers_root, batch_id))
        rows = result_rows(stored.select("partition", "offset", "value"))
        write_batch(rows.select("partition", "offset", *RESULT_COLUMNS), results_root, batch_id)
        if publish:
            publish(stored, batch_id)

    writer = records.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def is_complete(spark, folder: str) -> bool:
    """Whether a batch folder was written to its end, which its success marker tells."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def labelled_topic_stream(
    records: DataFrame, backend: Backend, answers_root: str, topic_root: str, topic: str, checkpoint: str,
    transport: str = "files", available_now: bool = True,
) -> StreamingQuery:
    """Label each batch of post records and publish it, once labelled, to a topic.

    Answers are stored before they are published. A batch that is retried after a
    failure publishes its stored answers, so the model is not asked again and every
    record gets the place in the topic that it had before.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not is_complete(spark, batch_path(answers_root, batch_id)):
            write_batch(enrich_posts(unanswered(batch, answers_root, batch_id), backend), answers_root, batch_id)
        if transport == "kafka" or not is_complete(spark, batch_path(topic_root, batch_id)):
            publish_batch(spark.read.parquet(batch_path(answers_root, batch_id)), topic_root, topic, batch_id, transport)

    writer = records.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def liveness_stream(statuses: DataFrame, watched: DataFrame, start: Column, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each feed's last receive time from ``start`` on, for feeds that deliver and feeds to watch.

    The stream of feeds to watch, ``watched``, gives each of them its state before it
    delivers anything. State is one row per feed; each batch stores all of it.
    """
    arrivals = statuses.filter(F.col("received_at") >= start).select("feed", "received_at", F.lit(None).cast("int").alias("timeout_s"))
    waiting = watched.select("feed", F.lit(None).cast("timestamp"), "stall_timeout_s")
    seen = arrivals.union(waiting).groupBy("feed").agg(F.max("received_at").alias("last_seen"), F.max("timeout_s").alias("timeout_s"))

    def push(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    writer = seen.writeStream.outputMode("complete").foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_liveness(spark, root: str, start: Column) -> DataFrame:
    """Each watched feed's last status and silence, as of the newest status of any feed."""
    states = spark.read.schema("feed string, last_seen timestamp, timeout_s int, batch_id long").parquet(root)
    last = states.groupBy("feed").agg(F.max_by(F.struct("last_seen", "timeout_s"), "batch_id").alias("_s")).select("feed", "_s.*")
    now = F.coalesce(F.max("last_seen").over(Window.partitionBy()), start)
    silent = (F.unix_micros(now) - F.unix_micros(F.coalesce("last_seen", start))) / 1e6
    timed = last.withColumn("silent_s", silent).filter(F.col("timeout_s").isNotNull())
    return timed.select("feed", "last_seen", "silent_s", (F.col("silent_s") > F.col("timeout_s")).alias("stalled"))


def watermarked(statuses: DataFrame, time_col: str = "created_at", delay: str = "0 seconds") -> DataFrame:
    """Declare event time with an allowed lateness; a stateless query still passes late rows."""
    return statuses.withWatermark(time_col, delay)


def status_stream(statuses: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each batch's distinct statuses, narrow; ``read_statuses_once`` removes repeats across batches.

    No watermark decides what counts as late: a first delivery is kept however
    late it comes and in whatever order files are read, and the stream holds no state.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "id", "feed", "created_at", "received_at",
            is_local(F.col("account")).alias("local"), F.col("account.bot").alias("bot"),
        )
        write_batch(rows.dropDuplicates(["id"]), root, batch_id)

    writer = statuses.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_statuses_once(spark, root: str) -> DataFrame:
    """The statuses stored by ``status_stream``, one row per id."""
    return spark.read.parquet(root).drop("batch_id").dropDuplicates(["id"])


def read_hourly_counts(spark, root: str, feeds: DataFrame) -> DataFrame:
    """Distinct statuses per configured feed and UTC hour, from what ``status_stream`` stored."""
    counted = read_statuses_once(spark, root).groupBy("feed", F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("local"), 1)).alias("local_statuses"),
        F.count(F.when(F.col("bot"), 1)).alias("bots"),
    )
    counted = counted.select("feed", F.col("w.start").alias("window_start"), "statuses", "local_statuses", "bots")
    return counted.join(feeds.select("feed"), "feed")


ALERT_SCHEMA = "feed string, last_seen timestamp, alerted_at timestamp, timeout_s int"
STALL_STATE_SCHEMA = "last_seen timestamp, timeout_s int"


def _watch_feed(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per feed: remember the last receive time; alert when no status arrives in time."""
    feed = key[0]
    if state.hasTimedOut:
        last_seen, timeout_s = state.get
        state.remove()
        yield pd.DataFrame(
            {"feed": [feed], "last_seen": pd.to_datetime([last_seen]), "alerted_at": [pd.Timestamp.now(tz="UTC")],
             "timeout_s": [timeout_s]}
        )
        return
    last_seen, timeout_s = (state.get if state.exists else (None, None))
    for pdf in pdfs:
        if len(pdf):
            newest = pdf["received_at"].max()
            last_seen = newest if pd.isna(last_seen) or newest > last_seen else last_seen
            timeout_s = int(pdf["stall_timeout_s"].iloc[0])
    state.update((None if pd.isna(last_seen) else last_seen, timeout_s))
    state.setTimeoutDuration(int(timeout_s) * 1000)
    yield pd.DataFrame({"feed": [], "last_seen": [], "alerted_at": [], "timeout_s": []})


def _newest_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feed's newest receive time within each Arrow batch."""
    for batch in batches:
        newest = pa.Table.from_batches([batch]).group_by("feed").aggregate([("received_at", "max")])
        yield from newest.select(["feed", "received_at_max"]).rename_columns(["feed", "received_at"]).to_batches()


def stall_alerts(statuses: DataFrame, feeds: DataFrame, watched: DataFrame | None = None) -> DataFrame:
    """A live alert per feed that stays silent longer than its timeout, by processing time.

    The stream is joined with the feeds configuration (a small static table)
    and grouped by feed; each feed's state is its last receive time, with a
    processing-time timeout of the feed's ``stall_timeout_s``. A stream of the feeds to
    watch, ``watched``, starts their timers, so that one that never delivers alerts too.
    Statuses are reduced to each feed's newest before the grouping, so that a busy feed
    doesn't bring all its rows to one task.
    """
    arrivals = statuses.select("feed", "received_at").mapInArrow(_newest_arrivals, "feed string, received_at timestamp")
    if watched is not None:
        arrivals = arrivals.union(watched.select("feed", F.lit(None).cast("timestamp")))
    joined = arrivals.join(feeds.select("feed", "stall_timeout_s"), "feed")
    return joined.groupBy("feed").applyInPandasWithState(
        _watch_feed, ALERT_SCHEMA, STALL_STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


__all__ = [
    "change_log_stream", "replicate_stream", "write_replica_tables", "read_change_log", "fanout_stream", "upsert_stream", "read_upserted", "compact_upserts",
    "results_stream", "publish_stream", "enrich_stream", "labelled_topic_stream", "liveness_stream", "read_liveness", "watermarked", "status_stream", "read_statuses_once", "read_positions",
    "read_hourly_counts", "stall_alerts", "CHANGE_LOG_SELECT",
]
