"""Jobs over published, labelled and stored posts. All posts, calls and answers are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQueryException

from feedworks.operators import enrich, journeys, monitoring, sentiment
from feedworks.operators.model import Backend
from feedworks.plans.tables import SCHEMAS
from feedworks.schemas import TOPIC_SCHEMA
from feedworks.sources.topics import read_topic
from feedworks.streaming import jobs

GOOD = "POSITIVE;EN;NO SARCASM;SPORTS;APPROPRIATE"


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 3, 5, hour, minute, second)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_journeys_and_waiting_line(spark):
    published = table(spark, "listener_posts", [
        (1, at(8), at(9), "en"), (2, at(9), at(9, 30), "en"), (3, at(9), at(9, 45), None), (4, at(9), at(14), "en"), (5, at(9), at(10), "en"),
    ])
    calls = table(spark, "label_calls", [
        (1, 1, at(9, 1), 500, None), (2, 1, at(9, 10), 1500, 500), (3, 1, at(9, 20), 10, 200),
        (4, 2, at(11, 59), 60_000, 200), (5, 3, at(9, 50), 100, None), (6, 4, at(13), 5, 200), (7, 9, at(9), 5, 200), (8, 5, at(10), 0, 200),
    ])
    results = table(spark, "sentiment_results", [(m, "", "", False, "", None) for m in (1, 1, 9)])
    rows = {r.m_id: r for r in journeys.post_journeys(published, calls, results).collect()}
    assert len(rows) == 5
    assert (rows[1].calls, rows[1].stored_rows, rows[1].queue_s, rows[1].total_s) == (3, 2, 60.0, 4201.5)
    assert (rows[3].calls, rows[3].stored_rows, rows[3].answered_at, rows[3].total_s) == (1, 0, None, None)
    assert rows[4].queue_s == -3600.0
    backlog = journeys.labelling_backlog(published, calls).orderBy("hour").collect()
    assert [tuple(r) for r in backlog] == [
        (at(9), 3, 1, 1, 1), (at(10), 1, 0, 1, 1), (at(11), 0, 0, 1, 1), (at(14), 1, 0, 0, 0),
    ]


def status(i, acct, tags, day=5, feed="a", received=None):
    account = (str(i), "u", acct, "d", False)
    when = dt.datetime(2024, 3, day, 1)
    return (str(i), when, received or when, feed, "", None, None, 0, account, None, tags and [(t, None) for t in tags])


def test_trending_tags_count_accounts_and_share_ranks(spark):
    bot = [status(i, "bot", ["spam"]) for i in range(20)]
    rows = [status(30, "a", ["Tea", "tea", "", None]), status(31, "b", ["tea", "été"]), status(32, None, ["tea", "ete"]), status(33, "c", None)]
    found = monitoring.trending_tags(table(spark, "statuses", bot + rows + rows), k=2)
    day = dt.date(2024, 3, 5)
    assert {tuple(r) for r in found.collect()} == {(day, 1, "tea", 2, 3), (day, 2, "spam", 1, 20), (day, 2, "été", 1, 1)}


def test_language_labels_agree_with_tags_whatever_their_region(spark):
    answers = ["X;pt;x", "X;UA;x", "X; en ;x", "X;UNKNOWN;x", "X;FR;x", None]
    results = table(spark, "sentiment_results", [(i, "2024-03-05 01:00:00", "", False, "", a) for i, a in enumerate(answers)] * 2)
    tags = ["pt-BR", "uk", "de_AT", "en", "unknown"]
    published = table(spark, "listener_posts", [(i, at(1), at(1), t) for i, t in enumerate(tags)])
    assert [tuple(r) for r in monitoring.language_agreement(results, published).collect()] == [(dt.date(2024, 3, 5), 6, 3, 2, 2 / 3)]
    assert monitoring.language_agreement(results.filter("m_id = 5"), published).first().agreement is None


class Recorder(Backend):
    """Writes one line per call to a file and gives the same good answer, or a bad one for texts with 'odd'."""

    def __init__(self, path):
        self.path = str(path)

    def send(self, request):
        with open(self.path, "a") as calls:
            calls.write("call\n")
        return 200, json.dumps({"response": "no idea" if "odd one" in request else GOOD})

    def count(self):
        with open(self.path) as calls:
            return len(calls.readlines())


def test_only_failed_posts_are_sent_again_and_once(spark, tmp_path):
    stored = [(1, GOOD.lower(), "a"), (2, None, "b"), (3, "POSITIVE;EN", "c"), (4, None, ""), (5, "BAD", "odd one"), (6, None, " ")]
    results = table(spark, "sentiment_results", [(m, "t", "u", True, text, s) for m, s, text in stored] * 2)
    backend = Recorder(tmp_path / "calls")
    rows = enrich.relabel(results, backend, tasks=2).orderBy("m_id").select("m_id", "sentiment", "resent").collect()
    assert [tuple(r) for r in rows] == [
        (1, GOOD.lower(), False), (2, GOOD, True), (3, GOOD, True), (4, None, False), (5, "BAD", True), (6, GOOD, True),
    ]
    assert backend.count() == 4


def test_sentiment_is_learned_from_labelled_posts(spark):
    words = {"POSITIVE": "good great", "NEGATIVE": "bad awful", "NEUTRAL": "plain usual"}
    rows = [(i, "", "", False, f"{words[label]} w{i}", f" {label.title()} ;EN") for i, label in enumerate([*words] * 40 + ["NEUTRAL"] * 9)]
    rows += [(900, "", "", False, "GREAT good", None), (901, "", "", False, "awful", "UNKNOWN;EN"), (902, "", "", False, "", "?"), (903, "", "", False, "unseen", None)]
    known = sentiment.with_sentiment(table(spark, "sentiment_results", rows + rows))
    labelled = known.filter("label is not null")
    found = {r.m_id: r for r in sentiment.predict(sentiment.fit(labelled), known.filter("label is null")).collect()}
    assert {m: r.predicted for m, r in found.items()} == {900: "POSITIVE", 901: "NEGATIVE", 902: "NEUTRAL", 903: "NEUTRAL"}
    assert all(1 / 3 - 1e-9 <= r.confidence <= 1 for r in found.values())
    report = sentiment.held_out_accuracy(labelled).first()
    assert report.posts > 0 and report.accuracy == 1.0 and report.majority_accuracy < 0.8
    assert sentiment.held_out_accuracy(labelled.filter("false")).first().accuracy is None
    only = labelled.filter("label = 'POSITIVE'")
    assert sentiment.predict(sentiment.fit(only), only).first().confidence == 1.0


def test_feeds_are_watched_before_their_first_status(spark, tmp_path):
    feeds = [("a", "", "local", 60), ("b", "", "local", 3600), ("never", "", "local", 7200)]
    table(spark, "feeds", feeds).write.parquet(str(tmp_path / "feeds"))
    rows = [status(1, "x", None, feed="a", received=at(1)), status(2, "x", None, feed="b", received=at(1, 30)),
            status(3, "x", None, feed="other", received=at(2)), status(4, "x", None, feed="never", received=dt.datetime(2024, 1, 1))]
    start, landed = F.lit(at(0)), str(tmp_path / "statuses")

    def watch():
        streams = [spark.readStream.schema(SCHEMAS[n]).parquet(str(tmp_path / n)) for n in ("statuses", "feeds")]
        jobs.liveness_stream(*streams, start, str(tmp_path / "seen"), str(tmp_path / "progress"))
        return {r.feed: tuple(r)[1:] for r in jobs.read_liveness(spark, str(tmp_path / "seen"), start).collect()}

    table(spark, "statuses", []).write.parquet(landed)
    assert watch() == {f[0]: (None, 0.0, False) for f in feeds}
    table(spark, "statuses", rows[::-1] + rows).write.mode("append").parquet(landed)
    assert watch() == {"a": (at(1), 3600.0, True), "b": (at(1, 30), 1800.0, False), "never": (None, 7200.0, False)}


def test_labelled_topic_survives_a_failure_without_new_calls_or_repeated_places(spark, tmp_path, monkeypatch):
    values = [json.dumps({"m_id": i, "mastodon_text": f"text {i}", "x": {"y": 1}, "sentiment": "old"}) for i in range(6)]
    records = [("posts", 0, i, at(1), None, v) for i, v in enumerate([*values, '{"mastodon_text":""}', "{bad"])]
    landed, topic, backend = str(tmp_path / "posts"), str(tmp_path / "topic"), Recorder(tmp_path / "calls")

    def run():
        posts = read_topic(spark, landed, streaming=True)
        jobs.labelled_topic_stream(posts, backend, str(tmp_path / "answers"), topic, "labelled", str(tmp_path / "progress"))

    spark.createDataFrame(records[:4], TOPIC_SCHEMA).write.parquet(landed)
    publish, failures = jobs.publish_batch, iter([True])

    def fail_once(*args):
        if next(failures, False):
            raise RuntimeError("made up: the broker is away")
        publish(*args)

    monkeypatch.setattr(jobs, "publish_batch", fail_once)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert backend.count() == 4
    # later records, with some delivered again at their old places
    spark.createDataFrame(records[2:], TOPIC_SCHEMA).write.mode("append").parquet(landed)
    run()
    assert backend.count() == 6
    published = read_topic(spark, topic)
    assert published.select("partition", "offset").distinct().count() == published.count() == 6
    rows = enrich.labelled_records(published).select("m_id", "mastodon_text", "fields", "sentiment").collect()
    assert {tuple(r) for r in rows} == {(i, f"text {i}", 4, GOOD) for i in range(6)}
