"""Monitoring views over the results table, the model-call log and the status feeds.

All are keyed aggregates that combine partially before their shuffle. Where
a result is approximate it uses Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), whose error bound is a
parameter and whose state per group is fixed in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.json import json_string, parse_json_object
from feedworks.functions.labels import answer_fields, clean_response, parse_labels, trimmed
from feedworks.functions.text import utc_date, utc_wall_clock
from feedworks.operators.ordering import time_bucket, with_previous
from feedworks.operators.posts import is_local
from feedworks.session import stored

OUTCOMES = ["ok", "malformed", "no_answer", "bad_body", "http_error", "timeout"]


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per post of the results table; repeated rows of a post are identical."""
    return results.dropDuplicates(["m_id"])


def labelled_results(results: DataFrame) -> DataFrame:
    """Distinct results with the parsed labels of their stored answer."""
    parsed = parse_labels(F.col("sentiment"))
    return distinct_results(results).select("*", parsed.alias("_labels")).select(
        *results.columns, "_labels.*"
    )


def label_distribution(results: DataFrame) -> DataFrame:
    """Posts per day, category and sentiment label; null labels group together."""
    day = F.to_date(F.substring(F.col("created_at"), 1, 10))
    return (
        labelled_results(results)
        .groupBy(day.alias("day"), "label_category", "label_sentiment")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("bot"), 1)).alias("bot_posts"),
        )
    )


def reply_outcome(status_code: Column, body: Column) -> Column:
    """First matching outcome of a model call, from transport failure to a good answer."""
    v = parse_json_object(body)
    answer = clean_response(body)
    return (
        F.when(status_code.isNull(), "timeout")
        .when(status_code != 200, "http_error")
        .when(v.isNull(), "bad_body")
        .when(json_string(v, "response").isNull(), "no_answer")
        .when(~parse_labels(answer).getField("well_formed"), "malformed")
        .otherwise("ok")
    )


def reply_audit(replies: DataFrame) -> DataFrame:
    """Each model call with its outcome and cleaned answer."""
    return replies.select(
        "reply_id", "m_id",
        reply_outcome(F.col("status_code"), F.col("body")).alias("outcome"),
        clean_response(F.col("body")).alias("answer"),
    )


def reply_health(replies: DataFrame) -> DataFrame:
    """Calls per UTC hour with counts per outcome and mean latency."""
    hour = F.date_trunc("hour", utc_wall_clock(F.col("requested_at")))
    audited = replies.select(
        hour.alias("_hour"), "latency_ms",
        reply_outcome(F.col("status_code"), F.col("body")).alias("outcome"),
    )
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    return (
        audited.groupBy("_hour")
        .agg(F.count(F.lit(1)).alias("calls"), *counts, F.avg("latency_ms").alias("mean_latency_ms"))
        .select(F.from_utc_timestamp(F.col("_hour"), F.current_timezone()).alias("hour"), "calls", *OUTCOMES,
                "mean_latency_ms")
    )


def latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per UTC day of calls that got a reply.

    ``percentile_approx`` keeps a fixed-size summary per group, with rank
    error at most ``1 / accuracy`` of the group's count.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        replies.filter(F.col("status_code").isNotNull())
        .groupBy(utc_date(F.col("requested_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "day", "calls",
            F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p95_ms"),
            F.col("_q")[2].cast("int").alias("p99_ms"),
        )
    )


def distinct_posters(statuses: DataFrame) -> DataFrame:
    """Per feed and UTC day: distinct statuses and distinct accounts, both exact.

    Repeated deliveries are removed by id first, then statuses are counted per
    account, so neither a busy feed nor a busy account is gathered in one task.
    """
    day = utc_date(F.col("created_at")).alias("day")
    each = statuses.dropDuplicates(["id"]).groupBy("feed", day, F.col("account.acct").alias("acct")).count()
    return each.groupBy("feed", "day").agg(
        F.sum("count").alias("statuses"), F.count("acct").cast("double").alias("accounts")
    )


def top_posters(statuses: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` accounts with most distinct statuses per UTC day.

    Counts are exact: distinct ids, then a count per (day, account) combined
    map-side, so one dominant account costs one partial row per task. The
    ranking runs in two steps: the top ``k`` of each of ``spread`` hash slices
    of a day's accounts, then the top ``k`` of those candidates, so no task
    ranks all accounts of a day. Ties at rank ``k`` are broken by name.
    """
    counts = (
        statuses.dropDuplicates(["id"])
        .groupBy(utc_date(F.col("created_at")).alias("day"), F.col("account.acct").alias("acct"))
        .agg(F.count(F.lit(1)).alias("statuses"))
    )
    order = [F.col("statuses").desc(), F.col("acct").asc_nulls_last()]
    slice_w = Window.partitionBy("day", F.pmod(F.xxhash64("acct"), F.lit(spread))).orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(slice_w)).filter(F.col("_r") <= k)
    day_w = Window.partitionBy("day").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(day_w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "acct", "statuses")
    )


def feed_stalls(
    statuses: DataFrame,
    feeds: DataFrame,
    start: Column,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Each silence longer than the feed's timeout, from ``start`` on.

    Per feed, receive times are ``start`` followed by every ``received_at``
    from ``start`` on. Each consecutive pair with a gap strictly greater than
    ``stall_timeout_s`` gives (feed, last_seen, stalled_at); ``last_seen`` is
    null when the earlier time is ``start``. A feed with no statuses has one
    stall from ``start``. The previous receive time is looked up per (feed,
    hour), so one very busy feed is spread over many tasks.
    """
    # Repeated receive times add gaps of zero and never a stall, so one copy suffices.
    times = statuses.select("feed", F.col("received_at").alias("t")).filter(F.col("t") >= start).distinct()
    times = stored(times, "receive-times").withColumn("is_start", F.lit(False))
    starts = feeds.select("feed", start.alias("t"), F.lit(True).alias("is_start"))
    points = times.unionByName(starts)
    points = points.groupBy("feed", "t").agg(F.max("is_start").alias("is_start"))
    prev = with_previous(points, ["feed"], "t", time_bucket(F.col("t"), bucket_seconds), ["is_start"])
    timeouts = feeds.select("feed", "stall_timeout_s")
    gaps = prev.filter(F.col("prev_t").isNotNull()).join(timeouts, "feed")
    limit = F.col("prev_t") + F.make_dt_interval(secs=F.col("stall_timeout_s"))
    stalls = gaps.filter(F.col("t") > limit).select(
        "feed",
        F.when(~F.col("prev_is_start"), F.col("prev_t")).alias("last_seen"),
        limit.alias("stalled_at"),
    )
    # A feed that never delivered stalls once, timed from the start.
    silent = (
        feeds.join(times.select("feed").distinct(), "feed", "left_anti")
        .select("feed", F.lit(None).cast("timestamp").alias("last_seen"),
                (start + F.make_dt_interval(secs=F.col("stall_timeout_s"))).alias("stalled_at"))
    )
    return stalls.unionByName(silent)


def feed_hour_counts(statuses: DataFrame) -> DataFrame:
    """Statuses per feed and UTC hour [h, h+1) of ``created_at``: all, local and bot."""
    distinct = statuses.dropDuplicates(["id"])
    w = F.window(F.col("created_at"), "1 hour")
    return distinct.groupBy("feed", w.alias("w")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(is_local(F.col("account")), 1)).alias("local_statuses"),
        F.count(F.when(F.col("account.bot"), 1)).alias("bots"),
    ).select("feed", F.col("w.start").alias("window_start"), "statuses", "local_statuses", "bots")


def delivery_lag(statuses: DataFrame, late_after_s: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per feed and UTC day of posting: how long statuses took to reach the listener.

    Over distinct status ids, ``lag_ms`` is the receive time minus the posting
    time. ``p50_ms`` and ``p99_ms`` are approximate percentiles (a sketch
    combined map-side, so a busy feed is not one task); ``late`` counts lags
    over ``late_after_s`` seconds and ``skewed`` counts statuses received
    before they were posted, which points at a clock problem.
    """
    lag = F.unix_millis(F.col("received_at")) - F.unix_millis(F.col("created_at"))
    q = F.percentile_approx(F.col("lag_ms"), [0.5, 0.99], accuracy)
    return (
        statuses.dropDuplicates(["id"])
        .select("feed", utc_date(F.col("created_at")).alias("day"), lag.alias("lag_ms"))
        .groupBy("feed", "day")
        .agg(
            F.count(F.lit(1)).alias("statuses"),
            q.alias("_q"),
            F.count_if(F.col("lag_ms") > late_after_s * 1000).alias("late"),
            F.count_if(F.col("lag_ms") < 0).alias("skewed"),
        )
        .select(
            "feed", "day", "statuses",
            F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"),
            "late", "skewed",
        )
    )


def trending_tags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's hashtags ranked by the number of accounts that used them; ties share a rank.

    A tag's rank is 1 plus the number of tags with more accounts that day. It is read
    from the day's histogram of account counts, which is short however many tags a day has.
    """
    names = F.transform("tags", lambda t: F.lower(t["name"]))
    named = F.array_distinct(F.filter(names, lambda n: n != ""))
    distinct = statuses.select("id", utc_date(F.col("created_at")).alias("day"), F.col("account.acct").alias("acct"), named.alias("names"))
    uses = distinct.dropDuplicates(["id"]).select("day", "acct", F.explode("names").alias("tag"))
    each = uses.groupBy("day", "tag", "acct").agg(F.count(F.lit(1)).alias("statuses"))
    tags = each.groupBy("day", "tag").agg(F.count("acct").alias("accounts"), F.sum("statuses").alias("statuses"))
    tags = stored(tags, "tag-counts")
    above = Window.partitionBy("day").orderBy(F.col("accounts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = tags.groupBy("day", "accounts").agg(F.count(F.lit(1)).alias("tags"))
    ranks = levels.withColumn("rank", (F.coalesce(F.sum("tags").over(above), F.lit(0)) + 1).cast("int"))
    top = ranks.filter(F.col("rank") <= k).select("day", "accounts", "rank")
    return tags.join(top, ["day", "accounts"]).select("day", "rank", "tag", "accounts", "statuses")


# Language codes of the labelling model that differ from the posts' own tags: model code to tag.
MODEL_LANGUAGE_TAGS = {"UA": "UK"}


def language_agreement(results: DataFrame, published: DataFrame) -> DataFrame:
    """Per day of storing: how often the model's language label agrees with the post's own tag.

    A tag counts without its region. Posts without a label or without a tag are not compared.
    """
    code = F.get(answer_fields(F.col("sentiment")), 1)
    label = F.when(code.rlike("^[A-Z]{2,3}$"), code)
    day = F.to_date(F.substring("created_at", 1, 10))
    labelled = results.select("m_id", day.alias("day"), label.alias("label")).dropDuplicates(["m_id"])
    main = F.upper(F.regexp_extract(trimmed(F.col("language")), "^[^-_]*", 0))
    tags = published.select("m_id", F.when(~main.isin("", "UNKNOWN"), main).alias("tag"))
    alike = F.col("label") == F.col("tag")
    for model_code, tag in MODEL_LANGUAGE_TAGS.items():
        alike = alike | ((F.col("label") == model_code) & (F.col("tag") == tag))
    days = labelled.join(tags, "m_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label").isNotNull() & F.col("tag").isNotNull()).alias("compared"),
        F.count_if(alike).alias("agreeing"),
    )
    return days.withColumn("agreement", F.try_divide(F.col("agreeing").cast("double"), F.col("compared")))
