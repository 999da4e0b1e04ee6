"""The model call operator with stand-in backends, and stream jobs across a restart."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import PythonException, StreamingQueryException

from feedworks.operators import cdc
from feedworks.operators.enrich import enrich_posts
from feedworks.operators.model import Backend, OfflineBackend, TransportError, call_model
from feedworks.schemas import TOPIC_SCHEMA
from feedworks.streaming import jobs
from tests.helpers import assert_same_bag
from tests.test_cdc_operators import TOPIC_SCHEMA as TOPIC_DDL
from tests.test_cdc_operators import sample_topic


class EchoBackend(Backend):
    """Answers every request with its own prompt, upper-cased after a reasoning block."""

    def send(self, request):
        prompt = json.loads(request)["prompt"]
        return 200, json.dumps({"response": "<think>x</think>\n\n" + prompt[-12:]})


class DownBackend(Backend):
    """A model server that cannot be reached."""

    def send(self, request):
        raise TransportError("connection refused")


def requests_frame(spark, n=50):
    rows = [(0, i, i, json.dumps({"model": "m", "prompt": f"post {i:06d}", "stream": False})) for i in range(n)]
    return spark.createDataFrame(rows, "partition int, offset bigint, m_id bigint, request string").repartition(4)


def test_one_reply_per_request(spark):
    replies = call_model(requests_frame(spark), EchoBackend()).collect()
    assert len(replies) == 50
    assert {r.m_id for r in replies} == set(range(50))
    assert all(json.loads(r.body)["response"].endswith(f"{r.m_id:06d}") for r in replies)


def test_transport_failure_fails_or_gives_null(spark):
    nulls = call_model(requests_frame(spark, 5), DownBackend(), on_error="null").collect()
    assert [(r.status_code, r.body) for r in nulls] == [(None, None)] * 5
    with pytest.raises(PythonException, match="connection refused"):
        call_model(requests_frame(spark, 5), DownBackend(), on_error="fail").collect()


def post_record(offset, value):
    return ("mastodon-topic", 0, offset, None, None, value)


def test_enrichment_drops_empty_text_and_keeps_fields(spark):
    # Posts made up for the test.
    values = [
        json.dumps({"m_id": 1, "mastodon_text": "good game", "extra": {"k": 1}}),
        json.dumps({"m_id": 2, "mastodon_text": ""}),
        json.dumps({"m_id": 3}),
        json.dumps({"m_id": 4, "mastodon_text": " "}),
        json.dumps({"m_id": 5, "mastodon_text": None}),
        "{truncated",
    ]
    topic = spark.createDataFrame([post_record(i, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    out = enrich_posts(topic, OfflineBackend()).collect()
    assert sorted(r.m_id for r in out) == [1, 4]
    first = json.loads(next(r.value for r in out if r.m_id == 1))
    assert first["extra"] == {"k": 1} and first["mastodon_text"] == "good game"
    assert first["sentiment"] == next(r.sentiment for r in out if r.m_id == 1)


def fresh_dir(spark, name):
    root = spark.conf.get("spark.checkpoint.dir")
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_upsert_stream_across_restart_equals_batch(spark):
    rows = sample_topic()
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "upserts")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "_ckpt")
    df = spark.createDataFrame(rows, TOPIC_DDL)
    df.filter("partition = 0").write.mode("append").parquet(landing)
    reader = lambda: spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.upsert_stream(reader(), target, ckpt)
    df.filter("partition = 1").write.mode("append").parquet(landing)
    jobs.upsert_stream(reader(), target, ckpt)
    expected = cdc.current_state(cdc.usable_changes(df, cdc.DEMO_TABLES)).collect()
    assert_same_bag(jobs.read_upserted(spark, target).collect(), expected)


def test_change_log_stream_across_restart_equals_batch(spark):
    rows = sample_topic()
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "log")
    log, ckpt = os.path.join(out, "log"), os.path.join(out, "_ckpt")
    df = spark.createDataFrame(rows, TOPIC_DDL)
    reader = lambda: spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    df.filter("offset < 3").write.mode("append").parquet(landing)
    jobs.change_log_stream(reader(), log, ckpt)
    df.filter("offset >= 3").write.mode("append").parquet(landing)
    jobs.change_log_stream(reader(), log, ckpt)
    assert_same_bag(jobs.read_change_log(spark, log).collect(), cdc.change_log(df).collect())
