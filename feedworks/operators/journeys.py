"""Posts followed through publishing, labelling and storing: delays, losses and waiting lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US, MINUTE_US = 3_600_000_000, 60_000_000


def call_summaries(calls: DataFrame) -> DataFrame:
    """Per post: number of model calls, the first request, and the earliest end of a call that got a reply.

    A call without a status timed out. Error replies count as answers, since they are stored too.
    """
    end = F.col("requested_at") + F.make_dt_interval(secs=F.col("latency_ms") / 1000)
    return calls.groupBy("m_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("requested_at").alias("first_call_at"),
        F.min(F.when(F.col("status_code").isNotNull(), end)).alias("answered_at"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def post_journeys(published: DataFrame, calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row per published post: when it was posted, published, sent and answered, and how often it is stored.

    Each log is reduced to one row per post before it is joined, so posts with very
    many calls or copies cost no more than others.
    """
    stored_rows = results.groupBy("m_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = published.join(call_summaries(calls), "m_id", "left").join(stored_rows, "m_id", "left")
    return joined.select(
        "m_id", "posted_at", "published_at", "first_call_at", "answered_at",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        seconds_between(F.col("published_at"), F.col("first_call_at")).alias("queue_s"),
        seconds_between(F.col("posted_at"), F.col("answered_at")).alias("total_s"),
    )


def labelling_backlog(published: DataFrame, calls: DataFrame) -> DataFrame:
    """How many posts wait for the model, per UTC hour with posts published or waiting.

    A post waits from its publishing until just before its first answer. Arrivals and
    answers become steps of +1 and -1, summed per instant; the line's length is their
    running sum. It is taken within each minute first, then over the minutes' totals,
    whose number depends on the time covered and not on the number of posts.
    """
    answered = call_summaries(calls).select("m_id", F.unix_micros("answered_at").alias("answered"))
    posts = published.join(answered, "m_id", "left").withColumn("arrived", F.unix_micros("published_at"))
    waits = F.coalesce(F.col("answered") > F.col("arrived"), F.lit(False))
    never = F.when(F.col("answered").isNull(), 1).otherwise(0)
    arrival = F.struct(
        F.col("arrived").alias("at"), waits.cast("int").alias("step"), F.lit(1).alias("published"), never.alias("never")
    )
    answer = F.struct(F.col("answered").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("published"), F.lit(0).alias("never"))
    steps = posts.select(F.inline(F.when(waits, F.array(arrival, answer)).otherwise(F.array(arrival))))
    instants = steps.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("step", "published", "never")])
    instants = instants.withColumn("minute", F.floor(F.col("at") / MINUTE_US))

    within = F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    minutes = instants.withColumn("line", within).groupBy("minute").agg(
        F.sum("step").alias("step"), F.max("line").alias("peak"),
        F.sum(F.when(F.col("at") % HOUR_US == 0, F.col("step"))).alias("on_the_hour"),
        F.sum("published").alias("published"), F.sum("never").alias("never"),
    )
    hour = F.floor(F.col("minute") / 60).alias("hour")
    in_hour = Window.partitionBy(hour).orderBy("minute")
    risen = minutes.select(
        hour, "step", "on_the_hour", "published", "never",
        (F.sum("step").over(in_hour) - F.col("step") + F.col("peak")).alias("peak"),
    )
    hours = risen.groupBy("hour").agg(
        F.sum("step").alias("step"), F.max("peak").alias("peak"),
        F.coalesce(F.sum("on_the_hour"), F.lit(0)).alias("on_the_hour"),
        F.sum("published").alias("published"), F.sum("never").alias("never"),
    )
    by_hour = Window.orderBy("hour")
    lines = hours.withColumn("after", F.sum("step").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour))
    before = F.col("after") - F.col("step")
    at_start = before + F.col("on_the_hour")
    # hours without any step keep the line that the last one left
    each = lines.select(
        "published", "never", "after", at_start.alias("start"), F.greatest(at_start, before + F.col("peak")).alias("peak"),
        F.posexplode(F.sequence("hour", F.coalesce(F.col("next") - 1, F.col("hour")))).alias("nth", "hour"),
    )
    first = F.col("nth") == 0
    shown = each.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.when(first, F.col("published")).otherwise(0).alias("published"),
        F.when(first, F.col("never")).otherwise(0).alias("never_answered"),
        F.when(first, F.col("start")).otherwise(F.col("after")).alias("waiting_at_start"),
        F.when(first, F.col("peak")).otherwise(F.col("after")).alias("peak_waiting"),
    )
    return shown.filter((F.col("published") > 0) | (F.col("peak_waiting") > 0))
