"""Jobs over a small folder of hand-made tables, each row there for one rule. All posts, replies and changes are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from feedworks import session
from feedworks.plans import cdc, posts
from feedworks.plans.tables import SCHEMAS
from feedworks.streaming import jobs


def at(day, hour=0, minute=0, second=0, micro=0):
    return dt.datetime(2024, 3, day, hour, minute, second, micro)


def change(offset, op, after, before=None, table="demo_table1", value=None, partition=0, **more):
    """A change record captured at 10:00 that reached the topic ``offset`` seconds later."""
    fields = {"op": op, "source.schema": "public", "source.table": table, "source.lsn": 100 + offset, "ts_ms": 5}
    fields["source.ts_ms"] = int(at(5, 10).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    for name, image in (("after", after), ("before", before)):
        fields |= {f"{name}.id": image and image[0], f"{name}.message": image and image[1]}
    return ("demo_data", partition, offset, at(5, 10, 0, offset), "k", value if value is not None else json.dumps(fields | more))


CHANGES = [
    change(0, "c", (1, "a")),
    change(1, "u", (1, " B "), (1, "a")),
    change(2, "c", (2, "x")),
    change(3, "d", None, (2, "x")),
    ("demo_data", 0, 4, at(5), "k", None),
    change(5, "", None, value='{"op": "c"'),
    change(6, "", None, value="[]"),
    change(7, "x", (3, "y")),
    change(8, "c", (4294967296, "big")),
    change(9, "c", (9, "other"), table="audit"),
    change(10, "c", (5, None), ts_ms=-1),
    change(11, "c", (6, "z"), ts_ms="soon"),
]

POSTS = [
    {"m_id": 7, "mastodon_text": "Olá\n---\n{x}", "created_at": "2024-03-05 10:00:00", "username": "ana", "bot": False, "sentiment": "OLD"},
    {"m_id": 7, "mastodon_text": " "},
    {"m_id": 8, "mastodon_text": ""},
    {"m_id": "9", "mastodon_text": "no number", "bot": "yes"},
    {"m_id": 10},
]
POST_VALUES = [*map(json.dumps, POSTS), "{", "null", None]


def status(key, acct="ana", received=at(5, 12), feed="one", content="<p>Hi <b>there</b></p>", created=at(5, 11), **more):
    account = ("a" + key, acct and acct.split("@")[0], acct, "D", acct == "bot")
    row = {"url": None, "language": None, "favourites": 3, "application": None, "tags": None} | more
    return (key, created, received, feed, content, row["url"], row["language"], row["favourites"], account, row["application"], row["tags"])


STATUSES = [
    status("9007199254740993", received=at(5, 12, 0, 0, 999999), url="u", application=(None, "w"), tags=[("t", "u")]),
    status("2", "bob@far.test", received=at(5, 12, 1), feed="two", content=None, language="pt", application=("App", None)),
    status("3", "bot", received=at(5, 12, 2), created=at(6)),
    status("4", "bot", received=at(5, 12, 2, 1), created=at(6)),
]

ANSWER = "positive; en;NO SARCASM ;SPORTS;APPROPRIATE"
REPLIES = [
    (1, 1, at(5, 1), 10, None, None), (2, 1, at(5, 1, 30), 20, 500, "{}"), (3, 2, at(5, 1, 59), 30, 200, "<html>"),
    (4, 3, at(5, 2), 40, 200, '{"response": 5}'), (5, 4, at(5, 2), 50, 200, json.dumps({"response": "</think>\n\nPOSITIVE;EN"})),
    (6, 5, at(5, 2), 60, 200, json.dumps({"response": f"<think>a</think>\n\nb</think>\n\n{ANSWER}"})),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    post_rows = [("mastodon-topic", 0, i, at(5), None, value) for i, value in enumerate(POST_VALUES)]
    results = [(i, f"2024-03-0{d} 01:00:00", "u", b, "t", s) for i, d, b, s in [(1, 5, True, ANSWER), (2, 5, None, ANSWER), (3, 5, True, "X"), (4, 6, False, None)]]
    tables = {
        "cdc_messages": CHANGES + CHANGES[:3],
        "post_messages": post_rows + post_rows[:2],
        "statuses": STATUSES + STATUSES[:1],
        "feeds": [("one", "https://one", "local", 60), ("two", "https://two", "public", 86400 * 9), ("three", "https://three", "local", 600)],
        "source_rows": [("demo_table1", 1, "a"), ("demo_table2", 1, None)],
        "row_mutations": [(1, at(5), "demo_table1", 1, "n", False), (2, at(5), "demo_table1", 1, None, True), (3, at(5), "demo_table1", 8, None, True)],
        "model_replies": REPLIES,
        "sentiment_results": results + results[:1],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_load_outcomes_of_change_records(spark, folder):
    accepted = {offset: good for _, offset, good in rows(cdc.skip_malformed(spark, folder))}
    assert accepted == {o: o not in (5, 6, 7) for o in range(12) if o != 4}
    fitted = {r.offset: r for r in cdc.conform_to_table(spark, folder).collect()}
    assert {o for o, r in fitted.items() if r.accepted} == {0, 1, 2, 3, 7, 9}  # any op will do here
    assert set(fitted) == set(range(12)) - {4, 5, 6}
    assert tuple(fitted[1])[3:] == (1, "a", 1, " B ", "demo_table1", 5, "u")
    assert set(tuple(fitted[8])[3:]) == {None}
    assert rows(cdc.quarantine_report(spark, folder)) == sorted([
        ("demo_data", "bad_op", 1), ("demo_data", "excluded_table", 1), ("demo_data", "not_object", 2), ("demo_data", "ok", 6),
        ("demo_data", "out_of_range", 1), ("demo_data", "tombstone", 1), ("mastodon-topic", "no_text", 2),
        ("mastodon-topic", "not_object", 2), ("mastodon-topic", "ok", 3), ("mastodon-topic", "tombstone", 1),
    ], key=str)


def test_change_log_and_its_compaction(spark, folder):
    log = {r.offset: r for r in cdc.cdc_log_sink(spark, folder).collect()}
    assert set(log) == {0, 1, 2, 3, 9}
    assert rows(cdc.change_log_compaction(spark, folder)) == sorted([
        ("demo_table1", 1, "u", " B ", 101), ("demo_table1", 2, "d", None, 103), ("demo_table1", 5, "c", None, 110), ("demo_table1", 6, "c", "z", 111),
    ], key=str)
    lags = {table: tuple(rest) for table, *rest in rows(cdc.cdc_replication_lag(spark, folder))}
    day = dt.date(2024, 3, 5)
    assert lags["audit"] == (day, 1, 9000, 9000)
    assert lags["demo_table1"][:2] == (day, 6) and lags["demo_table1"][3] == 11000


def test_snapshot_and_changes_merge_into_one_feed(spark, folder):
    found = rows(cdc.cdc_snapshot(spark, folder, ts_ms=7))
    assert found[1] == ("demo_table2", 1, None, (1, None), ("public", "demo_table2"), 7, "r")
    assert rows(cdc.cdc_merge_feeds(spark, folder)) == sorted([
        ("demo_table1", 1, "r", None, "a"), ("demo_table2", 1, "r", None, None), ("demo_table1", 1, "c", None, "n"), ("demo_table1", 1, "d", "n", None),
    ], key=str)


def test_statuses_become_posts(spark, folder):
    assert [r.id for r in posts.status_source(spark, folder).orderBy("id").collect()] == ["3", "4"] + ["9007199254740993"] * 2
    assert posts.status_source(spark, folder, "public").count() == 5
    assert posts.status_dedup(spark, folder).count() == 4
    flat = {r.id: r for r in posts.flatten_struct(spark, folder).collect()}
    assert (flat["2"].account_acct, flat["2"].application_name, flat["3"].application_name) == ("bob@far.test", "App", None)
    assert flat["9007199254740993"].tags[0].name == "t"

    records = {r.m_id: tuple(r)[1:] for r in posts.post_record(spark, folder).collect()}
    assert records[9007199254740993] == ("2024-03-05 12:00:00", None, "u", "https://one", "unknown", 3, "ana", False, 1, 8, 2, "Hi there")
    assert records[2] == ("2024-03-05 12:01:00", "App", None, "https://two", "pt", 3, "bob", False, 0, 0, 0, "")
    encoded = {r.m_id: tuple(json.loads(r.value).values()) for r in posts.json_encode(spark, folder).collect()}
    assert {key: value[1:] for key, value in encoded.items()} == records
    published = rows(posts.post_ingest(spark, folder))
    assert len(published) == 5 and {row[0]: row[1:] for row in published} == records


def test_post_records_reach_the_results_table(spark, folder):
    assert posts.topic_source(spark, folder).count() == len(POST_VALUES)
    stored = {r.offset: tuple(r)[2:] for r in posts.sentiment_sink(spark, folder).collect()}
    assert stored == {
        0: (7, "2024-03-05 10:00:00", "ana", False, "Olá\n---\n{x}", "OLD"), 1: (7, None, None, None, " ", None),
        2: (8, None, None, None, "", None), 4: (10, None, None, None, None, None),
    }
    prompts = {r.offset: r for r in posts.build_prompt(spark, folder, model="m").collect()}
    assert set(prompts) == {0, 1, 3} and (prompts[3].m_id, prompts[3].model, prompts[3].stream) == (None, "m", False)
    assert prompts[0].prompt.count("Olá") == 1 and "\n---\nOlá\n---\n{x}\n---" in prompts[0].prompt
    assert all(re.search(rf"\b{label}\b", prompts[0].prompt) for label in ("NEUTRAL", "SARCASM", "BEAUTY", "INAPPROPRIATE"))


def test_model_calls_by_outcome(spark, folder):
    audit = {r.reply_id: (r.outcome, r.answer) for r in posts.model_reply_audit(spark, folder).collect()}
    assert audit == {
        1: ("timeout", None), 2: ("http_error", None), 3: ("bad_body", None), 4: ("no_answer", None),
        5: ("malformed", "POSITIVE;EN"), 6: ("ok", ANSWER.upper()),
    }
    assert rows(posts.model_reply_health(spark, folder)) == [(at(5, 1), 3, 0, 0, 0, 1, 1, 1, 20.0), (at(5, 2), 3, 1, 1, 1, 0, 0, 0, 50.0)]
    (latency,) = rows(posts.reply_latency_quantiles(spark, folder))
    assert latency == (dt.date(2024, 3, 5), 5, 40, 60, 60)


def test_dashboard_counts(spark, folder):
    five, six = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    assert rows(posts.label_distribution(spark, folder)) == sorted(
        [(five, "SPORTS", "POSITIVE", 2, 1), (five, None, None, 1, 1), (six, None, None, 1, 0)], key=str
    )
    assert rows(posts.distinct_posters_approx(spark, folder)) == [("one", five, 1, 1.0), ("one", six, 2, 1.0), ("two", five, 1, 1.0)]
    top = rows(posts.top_posters_approx(spark, folder))
    assert (six, 1, "bot", 2) in top and len(top) == 3


def test_silences_longer_than_the_timeout(spark, folder):
    start = at(5, 11, 59, 30).replace(tzinfo=dt.timezone.utc)
    first = at(5, 12, 0, 0, 999999)
    assert rows(posts.stream_stall_detect(spark, folder, start=start)) == sorted(
        [("one", first, first + dt.timedelta(seconds=60)), ("three", None, at(5, 12, 9, 30))], key=str
    )


def test_previews_and_temporary_tables(spark, folder, tmp_path):
    root = session.checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    with session.temporary_tables(spark):
        cdc.cdc_row_history(spark, folder).write.parquet(str(tmp_path / "history"))
        assert len(set(os.listdir(root)) - before) == 1
    assert set(os.listdir(root)) == before
    assert spark.read.parquet(str(tmp_path / "history")).count() == 5

    posts.post_ingest(spark, folder, quiet=False)
    (lines,) = [name for name in set(os.listdir(root)) - before if name.endswith("-preview")]
    assert spark.read.text(f"{root}/{lines}").count() == 5


def test_streams_pass_late_rows_and_store_each_position_once(spark, folder, tmp_path):
    statuses = spark.readStream.schema(SCHEMAS["statuses"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/statuses.parquet")
    sink = jobs.watermarked(statuses).select("id").writeStream.format("parquet").option("path", str(tmp_path / "rows"))
    jobs.run_stream(sink.option("checkpointLocation", str(tmp_path / "rows-checkpoint")))
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 5

    for _ in range(2):  # the second run finds nothing new
        records = spark.readStream.schema(SCHEMAS["post_messages"]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/post_messages.parquet")
        jobs.results_stream(records, str(tmp_path / "results"), str(tmp_path / "checkpoint"))
    assert rows(jobs.read_positions(spark, str(tmp_path / "results"))) == rows(posts.sentiment_sink(spark, folder))
