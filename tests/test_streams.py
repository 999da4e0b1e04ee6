"""Streams give the batch result whatever order files come in and however often records are delivered."""

from __future__ import annotations

import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedworks.operators.model import OfflineBackend
from feedworks.plans import cdc
from feedworks.plans import posts as plans
from feedworks.plans.tables import SCHEMAS
from feedworks.sources import topics
from feedworks.streaming import jobs


def landed(spark, tmp_path, name, batches):
    """Each list of rows as one file; the stream reads one file per batch."""
    folder = str(tmp_path / name)
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def status(key, hour):
    # a made-up status
    time = f"2024-03-02 {hour:02d}:10:00"
    return {"id": key, "created_at": time, "received_at": time, "feed": "f", "account": {"acct": "a", "bot": False}}


def test_late_statuses_are_kept_and_repeats_counted_once(spark, tmp_path):
    batches = [[status(str(h), h), status("9", 9)] for h in (20, 14, 9, 3)]
    kind = SCHEMAS["statuses"]
    rows = [spark.read.schema(kind).json(spark.sparkContext.parallelize(map(json.dumps, b))).collect() for b in batches]
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    jobs.status_stream(landed(spark, tmp_path, "statuses", rows), root, checkpoint)
    feeds = spark.createDataFrame([("f",)], "feed string")
    hourly = jobs.read_hourly_counts(spark, root, feeds).select(F.hour("window_start"), "statuses", "local_statuses")
    assert sorted(map(tuple, hourly.collect())) == [(3, 1, 1), (9, 1, 1), (14, 1, 1), (20, 1, 1)]


@pytest.fixture
def posts(spark, tmp_path):
    # made-up posts; the second batch delivers offset 1 again, and one post has no id
    def record(offset, **fields):
        return ("posts", 0, offset, None, None, json.dumps(fields))

    first = [record(0, m_id=1, mastodon_text="one"), record(1, m_id=2, mastodon_text="two")]
    second = [record(1, m_id=2, mastodon_text="two"), record(2, mastodon_text="three")]
    return landed(spark, tmp_path, "post_messages", [first, second])


def test_redelivered_posts_are_stored_and_labelled_once(spark, tmp_path, posts):
    paths = [str(tmp_path / name) for name in ("answers", "results", "checkpoint")]
    jobs.enrich_stream(posts, OfflineBackend(), *paths)
    assert spark.read.parquet(paths[0]).count() == 3
    rows = jobs.read_positions(spark, paths[1]).select("offset", "m_id").collect()
    assert sorted(map(tuple, rows)) == [(0, 1), (1, 2), (2, None)]


def test_fanout_keeps_records_with_a_log_position_once(spark, tmp_path):
    def change(offset, lsn, ts_ms):
        value = {"after.id": offset, "after.message": "m", "source.schema": "public", "source.table": "t", "op": "c", "ts_ms": ts_ms}
        return ("demo", 0, offset, None, f"Struct{{id={offset}}}", json.dumps(value | ({"source.lsn": lsn} if lsn else {})))

    batches = [[change(0, 10, 5), change(1, None, 5)], [change(0, 10, 5), change(2, 12, -1)]]
    stream = landed(spark, tmp_path, "cdc_messages", batches)
    view = str(tmp_path / "view")
    jobs.fanout_stream(stream, str(tmp_path / "log"), {"t": view}, str(tmp_path / "checkpoint"))
    assert sorted(r.offset for r in jobs.read_positions(spark, view).collect()) == [0, 2]


def test_appends_to_a_topic_never_repeat_a_position_and_show_in_its_view(spark, tmp_path):
    location = os.path.join(str(tmp_path), "topic")
    values = spark.createDataFrame([(str(i),) for i in range(5)], "value string")
    topics.write_topic(values, location, "t", partitions=2)
    view = topics.publish_view(spark, location, "topic_view")
    assert view.count() == 5
    topics.write_topic(values, location, "t", partitions=2)
    assert spark.sql("SELECT DISTINCT partition, offset FROM topic_view").count() == 10


def test_replication_takes_up_new_files_where_it_stopped(spark, small_dir, tmp_path):
    messages = spark.read.parquet(os.path.join(small_dir, "cdc_messages.parquet"))
    root, out = str(tmp_path), str(tmp_path / "out")
    for part in messages.randomSplit([0.5, 0.5], seed=3):
        part.repartition(3).write.mode("append").parquet(os.path.join(root, "cdc_messages.parquet"))
        parts = cdc.cdc_replicate(spark, root, out, files_per_batch=2).collect()
    assert sorted(parts) == sorted(cdc.cdc_replicate(spark, small_dir).collect())
    log, whole = jobs.read_change_log(spark, out + "/log"), cdc.cdc_log_sink(spark, small_dir)
    assert sorted(map(str, log.collect())) == sorted(map(str, whole.collect()))

    jobs.compact_upserts(spark, out + "/upserts")
    assert sorted(jobs.read_upserted(spark, out + "/upserts").collect()) == sorted(parts)


def test_replica_reads_only_the_compacted_table_and_newer_batches(spark, small_dir, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    messages = spark.read.parquet(os.path.join(small_dir, "cdc_messages.parquet"))
    messages.repartition(8).write.parquet(os.path.join(root, "cdc_messages.parquet"))
    found = cdc.cdc_replicate(spark, root, out, files_per_batch=1, compact_every=3)
    assert sorted(found.collect()) == sorted(cdc.cdc_replicate(spark, small_dir).collect())

    read = jobs.upsert_markers(spark, out + "/upserts").inputFiles()
    assert {path.split("/")[-2] for path in read} == {"upto=5", "batch_id=6", "batch_id=7"}
    # a batch that is tried again builds on the compaction before its own
    jobs.compact_upserts(spark, out + "/upserts", 5)
    assert sorted(jobs.read_upserted(spark, out + "/upserts").collect()) == sorted(found.collect())


def test_labelling_takes_up_new_statuses_where_it_stopped(spark, small_dir, tmp_path):
    root, out = str(tmp_path), str(tmp_path / "out")
    spark.read.parquet(os.path.join(small_dir, "feeds.parquet")).write.parquet(root + "/feeds.parquet")
    statuses = spark.read.schema(SCHEMAS["statuses"]).parquet(os.path.join(small_dir, "statuses.parquet"))
    for part in statuses.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(root + "/statuses.parquet")
        results = plans.status_labelling(spark, root, out=out)
    again = plans.status_labelling(spark, root, out=out)  # nothing new
    once = plans.status_labelling(spark, small_dir)
    assert sorted(map(str, again.collect())) == sorted(map(str, results.collect())) == sorted(map(str, once.collect()))

    posts = topics.read_topic(spark, out + "/post_topic")
    assert posts.count() == posts.select("partition", "offset").distinct().count() == statuses.count()
    assert topics.read_topic(spark, out + "/labelled_topic").count() == results.count()


def test_silent_feeds_alert_even_if_they_never_delivered(spark, tmp_path):
    kind = SCHEMAS["statuses"]
    rows = spark.read.schema(kind).json(spark.sparkContext.parallelize([json.dumps(status("1", 9))])).collect()
    spark.createDataFrame([("f", 2), ("g", 2)], "feed string, stall_timeout_s int").coalesce(1).write.parquet(str(tmp_path / "feeds"))
    feeds = spark.read.parquet(str(tmp_path / "feeds"))
    watched = spark.readStream.schema(feeds.schema).parquet(str(tmp_path / "feeds"))
    alerts = jobs.stall_alerts(landed(spark, tmp_path, "statuses", [rows]), feeds, watched)
    query = alerts.writeStream.format("memory").queryName("silent").trigger(processingTime="1 second").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("silent").count() < 2:
            time.sleep(1)
        found = {r.feed: r for r in spark.table("silent").collect()}
    finally:
        query.stop()
    assert (found["f"].last_seen is None, found["g"].last_seen is None) == (False, True)


def test_a_busy_feed_reaches_its_watcher_as_few_rows(spark, tmp_path, monkeypatch):
    def count_arrivals(key, pdfs, state):
        got = pd.concat(list(pdfs))
        yield pd.DataFrame({"feed": [key[0]], "last_seen": [got["received_at"].max()], "alerted_at": [None], "timeout_s": [len(got)]})

    # made-up statuses: feed f delivers one a second, feed g one without a receive time
    seconds = spark.range(5000).select(F.lit("f").alias("feed"), F.timestamp_seconds("id").alias("received_at"))
    silent = spark.range(1).select(F.lit("g").alias("feed"), F.lit(None).cast("timestamp").alias("received_at"))
    seconds.union(silent).repartition(2).write.parquet(str(tmp_path / "statuses"))
    statuses = spark.readStream.schema("feed string, received_at timestamp").parquet(str(tmp_path / "statuses"))
    feeds = spark.createDataFrame([("f", 2), ("g", 2)], "feed string, stall_timeout_s int")
    monkeypatch.setattr(jobs, "_watch_feed", count_arrivals)
    query = jobs.stall_alerts(statuses, feeds).writeStream.format("memory").queryName("busy").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and query.isActive and spark.table("busy").count() < 2:
            time.sleep(1)
        found = {r.feed: r for r in spark.table("busy").select("feed", F.unix_seconds("last_seen").alias("last"), "timeout_s").collect()}
    finally:
        query.stop()
    assert (found["f"].last, found["g"].last) == (4999, None)
    assert found["f"].timeout_s <= 2 and found["g"].timeout_s == 1
