"""Post jobs over a data folder: statuses to posts, topics, enrichment and monitoring.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Jobs that publish or store write into a fresh folder
under the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions import labels as L
from feedworks.functions import text as T
from feedworks.operators import enrich, journeys, monitoring, posts, records, sentiment
from feedworks.operators.model import Backend, OfflineBackend, call_model
from feedworks.plans.tables import load, stream
from feedworks.schemas import DEFAULT_MODEL, POST_FIELDS
from feedworks.session import work_dir
from feedworks.sources import topics
from feedworks.streaming import jobs

log = logging.getLogger(__name__)

POST_TOPIC = "mastodon-topic"
LABELLED_TOPIC = "mastodon_sentiment"
DEFAULT_WATCH_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "statuses")


def _distinct_statuses(spark: SparkSession, root: str) -> DataFrame:
    return posts.distinct_statuses(_statuses(spark, root))


def _post_messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "post_messages")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "sentiment_results")


# ---- statuses and their measures ------------------------------------------------


def status_source(spark: SparkSession, root: str, scope: str = "local") -> DataFrame:
    """Landed statuses of one timeline scope, with the declared status schema."""
    return posts.in_scope(_statuses(spark, root), scope)


def status_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per status id."""
    return _distinct_statuses(spark, root)


def flatten_struct(spark: SparkSession, root: str, delimiter: str = "_") -> DataFrame:
    """Statuses with nested struct fields flattened into path-named columns."""
    return records.flatten_struct(_statuses(spark, root), delimiter)


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of each status body."""
    return _distinct_statuses(spark, root).select("id", T.html_to_text(F.col("content")).alias("text"))


def tag_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of server-attached tags per status."""
    return _distinct_statuses(spark, root).select("id", T.tag_count(F.col("tags")).alias("tags"))


def char_count(spark: SparkSession, root: str) -> DataFrame:
    """Code points of each status's plain text."""
    texted = posts.with_text(_distinct_statuses(spark, root))
    return texted.select("id", T.char_count(F.col("mastodon_text")).alias("characters"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """White-space-separated words of each status's plain text."""
    texted = posts.with_text(_distinct_statuses(spark, root))
    return texted.select("id", T.word_count(F.col("mastodon_text")).alias("words"))


def language_default(spark: SparkSession, root: str) -> DataFrame:
    """Each status's language, ``unknown`` when missing."""
    return _distinct_statuses(spark, root).select("id", T.language_default(F.col("language")).alias("language"))


def app_name(spark: SparkSession, root: str) -> DataFrame:
    """The posting application's name; empty without an application."""
    return _distinct_statuses(spark, root).select("id", T.app_name(F.col("application")).alias("app"))


def ingest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """The ingestion stamp of each status, with the listener clock taken from ``received_at``."""
    return _distinct_statuses(spark, root).select("id", T.ingest_timestamp(F.col("received_at")).alias("created_at"))


def post_record(spark: SparkSession, root: str) -> DataFrame:
    """The flat 13-field post of each distinct status."""
    return posts.post_records(_distinct_statuses(spark, root), load(spark, root, "feeds"), F.col("received_at"))


def post_preview(spark: SparkSession, root: str, width: int = 30) -> DataFrame:
    """The console preview line of each status."""
    return posts.preview_lines(_distinct_statuses(spark, root), width)


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each flat post serialised as one JSON object, nulls kept."""
    flat = post_record(spark, root)
    return flat.select("m_id", posts.post_json(flat).alias("value"))


def post_ingest(spark: SparkSession, root: str, quiet: bool = True) -> DataFrame:
    """The listener job: every status row flattened and published as JSON to the post topic.

    A repeated delivery is published again. Unless ``quiet``, every post's preview line is
    written as text to a folder beside the topic. Returns the topic read back, parsed.
    """
    out = work_dir(spark, "post-topic")
    flat = posts.post_records(_statuses(spark, root), load(spark, root, "feeds"), F.col("received_at"))
    if not quiet:
        lines = flat.select(T.preview_line(F.col("username"), F.col("language"), F.col("mastodon_text")).alias("line"))
        lines.write.text(out + "-preview")
    topics.write_topic(flat.select(posts.post_json(flat).alias("value")), out, POST_TOPIC)
    published = topics.read_topic(spark, out, POST_TOPIC)
    v = F.col("_v")
    parsed = published.withColumn("_v", J.parse_json_object(F.col("value")))
    typed = {
        "m_id": J.json_int(v, "m_id"), "created_at": J.json_string(v, "created_at"), "app": J.json_string(v, "app"),
        "url": J.json_string(v, "url"), "base_url": J.json_string(v, "base_url"),
        "language": J.json_string(v, "language"), "favourites": J.json_int(v, "favourites"),
        "username": J.json_string(v, "username"), "bot": J.json_bool(v, "bot"),
        "tags": J.json_int(v, "tags").cast("int"), "characters": J.json_int(v, "characters").cast("int"),
        "words": J.json_int(v, "words").cast("int"), "mastodon_text": J.json_string(v, "mastodon_text"),
    }
    return parsed.select(*[typed[n].alias(n) for n in POST_FIELDS])


# ---- post topic records --------------------------------------------------------------


def topic_source(spark: SparkSession, root: str) -> DataFrame:
    """The post topic from its earliest offset, one row per topic position."""
    return enrich.distinct_positions(topics.read_topic(spark, topics_location(root, "post_messages")))


def topics_location(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def topic_sink(spark: SparkSession, root: str, topic: str = "posts_copy") -> DataFrame:
    """Each post record copied, value unchanged and with no key, to a new topic; read back."""
    out = work_dir(spark, "topic-copy")
    source = enrich.distinct_positions(_post_messages(spark, root)).filter(F.col("value").isNotNull())
    topics.write_topic(source.select("value"), out, topic)
    return topics.read_topic(spark, out, topic).select("topic", "key", "value")


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of each distinct post record."""
    return enrich.decode_posts(enrich.distinct_positions(_post_messages(spark, root))).drop("value")


def json_set_field(spark: SparkSession, root: str, label: str = "UNLABELLED") -> DataFrame:
    """Each post record with ``sentiment`` set to ``label``, all other fields kept."""
    objects = enrich.distinct_positions(_post_messages(spark, root)).filter(
        J.parse_json_object(F.col("value")).isNotNull()
    )
    return objects.select("partition", "offset", J.set_json_field(F.col("value"), "sentiment", F.lit(label)).alias("value"))


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    """Post records that carry text, the ones worth a model call."""
    decoded = enrich.decode_posts(enrich.distinct_positions(_post_messages(spark, root)))
    return enrich.drop_empty_text(decoded).select("partition", "offset", "m_id")


def sentiment_sink(spark: SparkSession, root: str) -> DataFrame:
    """Post records appended to the results table; records that fail are stored apart.

    Both are written in one pass over the topic, in folders of their own.
    """
    out = work_dir(spark, "results")
    rows = enrich.result_rows(enrich.distinct_positions(_post_messages(spark, root)))
    rows = rows.select("partition", "offset", *enrich.RESULT_COLUMNS, F.when(~F.col("loaded"), F.col("value")).alias("value"), "loaded")
    topics.append_table(rows, out, partition_by=["loaded"])
    return spark.read.schema(rows.schema).parquet(out).filter("loaded").select("partition", "offset", *enrich.RESULT_COLUMNS)


def model_view(spark: SparkSession, root: str, name: str = "sentiment_results_v") -> DataFrame:
    """The results table published as a named, unstored view; returns a query of the view."""
    topics.publish_view(spark, topics_location(root, "sentiment_results"), name)
    return spark.sql(f"SELECT * FROM `{name}`")


# ---- enrichment -------------------------------------------------------------------------


def build_prompt(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The model request of each post record with text."""
    decoded = enrich.decode_posts(enrich.distinct_positions(_post_messages(spark, root)))
    kept = enrich.drop_empty_text(decoded).select("partition", "offset", "m_id", "mastodon_text")
    return enrich.model_requests(kept, model).select("partition", "offset", "m_id", "model", "stream", "prompt")


def llm_generate(
    spark: SparkSession, root: str, backend: Backend | None = None, on_error: str = "fail", tasks: int | None = None
) -> DataFrame:
    """One model call per request, replies stored before they are read; ``tasks`` call at the same time."""
    out = work_dir(spark, "replies")
    decoded = enrich.decode_posts(enrich.distinct_positions(_post_messages(spark, root)))
    kept = enrich.drop_empty_text(decoded).select("partition", "offset", "m_id", "mastodon_text")
    reqs = enrich.model_requests(kept)
    replies = call_model(enrich.over_tasks(reqs, tasks), backend or OfflineBackend(), on_error=on_error)
    replies.write.parquet(out)
    return spark.read.parquet(out)


def enrich_posts(spark: SparkSession, root: str, backend: Backend | None = None) -> DataFrame:
    """Each post record with text, plus the model's cleaned answer as ``sentiment``."""
    out = work_dir(spark, "enriched")
    enriched = enrich.enrich_posts(_post_messages(spark, root), backend or OfflineBackend())
    enriched.write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "m_id", "value")


def status_labelling(
    spark: SparkSession, root: str, backend: Backend | None = None, out: str | None = None, files_per_batch: int = 256
) -> DataFrame:
    """The whole enrichment job: statuses to posts, labelled, appended to the results table.

    Two checkpointed streams: one publishes flat posts to the post topic, the
    other labels that topic, stores each batch's answers, appends them to the
    results table and publishes them to the labelled topic. Called again with the
    same ``out`` folder, the job takes up only new statuses; by default each call has
    a new folder. Returns the results table.
    """
    out = out or work_dir(spark, "labelling")
    statuses = stream(spark, root, "statuses", maxFilesPerTrigger=str(files_per_batch))
    flat = posts.post_records(statuses, load(spark, root, "feeds"), F.col("received_at"))
    jobs.publish_stream(flat.select(posts.post_json(flat).alias("value")), out + "/post_topic", POST_TOPIC, out + "/_published")

    def publish(answers: DataFrame, batch_id: int) -> None:
        topics.publish_batch(answers, out + "/labelled_topic", LABELLED_TOPIC, batch_id)

    records = topics.read_topic(spark, out + "/post_topic", streaming=True, options={"maxFilesPerTrigger": str(files_per_batch)})
    jobs.enrich_stream(
        records, backend or OfflineBackend(), out + "/answers", out + "/results", out + "/_checkpoint", publish=publish
    )
    return jobs.read_positions(spark, out + "/results").select(*enrich.RESULT_COLUMNS)


def clean_response(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned model answer of every logged model call."""
    replies = load(spark, root, "model_replies")
    return replies.select("reply_id", "m_id", L.clean_response(F.col("body")).alias("answer"))


# ---- stored results ---------------------------------------------------------------------


def results_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The results table with one row per post."""
    return monitoring.distinct_results(_results(spark, root))


def parse_labels(spark: SparkSession, root: str) -> DataFrame:
    """The five validated labels and a well-formed flag per stored post."""
    labelled = monitoring.labelled_results(_results(spark, root))
    return labelled.select("m_id", *L.FACET_LABELS, "well_formed")


def _one_label(spark: SparkSession, root: str, name: str) -> DataFrame:
    fields = L.answer_fields(F.col("sentiment"))
    label = L.FACET_LABELS[name](fields)
    return monitoring.distinct_results(_results(spark, root)).select("m_id", label.alias("label"))


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment label of each stored post."""
    return _one_label(spark, root, "label_sentiment")


def label_language(spark: SparkSession, root: str) -> DataFrame:
    """Language label of each stored post, as the model read it."""
    return _one_label(spark, root, "label_language")


def label_sarcasm(spark: SparkSession, root: str) -> DataFrame:
    """Sarcasm label of each stored post."""
    return _one_label(spark, root, "label_sarcasm")


def label_category(spark: SparkSession, root: str) -> DataFrame:
    """Topic category label of each stored post."""
    return _one_label(spark, root, "label_category")


def label_appropriateness(spark: SparkSession, root: str) -> DataFrame:
    """Appropriateness label of each stored post."""
    return _one_label(spark, root, "label_appropriateness")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Daily post counts by category and sentiment label."""
    return monitoring.label_distribution(_results(spark, root))


# ---- model calls and feeds ----------------------------------------------------------------


def model_reply_audit(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every logged model call."""
    return monitoring.reply_audit(load(spark, root, "model_replies"))


def model_reply_health(spark: SparkSession, root: str) -> DataFrame:
    """Hourly volume, failure kinds and mean latency of model calls."""
    return monitoring.reply_health(load(spark, root, "model_replies"))


def reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily latency percentiles of answered model calls."""
    return monitoring.latency_quantiles(load(spark, root, "model_replies"))


def distinct_posters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting accounts per feed and day."""
    return monitoring.distinct_posters(_statuses(spark, root))


def top_posters_approx(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active accounts per day."""
    return monitoring.top_posters(_statuses(spark, root))


def delivery_lag_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Receive lag percentiles and late and clock-skewed status counts per feed and day."""
    return monitoring.delivery_lag(_statuses(spark, root))


def stream_stall_detect(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_WATCH_START) -> DataFrame:
    """Every silence of a feed longer than its timeout, from ``start`` on."""
    return monitoring.feed_stalls(_statuses(spark, root), load(spark, root, "feeds"), F.lit(start))


def feed_liveness(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_WATCH_START) -> DataFrame:
    """Which configured feeds are silent now, from the statuses read as a stream since ``start``."""
    out = work_dir(spark, "liveness")
    jobs.liveness_stream(
        stream(spark, root, "statuses"), stream(spark, root, "feeds"), F.lit(start), out + "/feeds", out + "/_checkpoint"
    )
    return jobs.read_liveness(spark, out + "/feeds", F.lit(start))


def post_journey(spark: SparkSession, root: str) -> DataFrame:
    """Each published post followed through its model calls to the results table."""
    return journeys.post_journeys(load(spark, root, "listener_posts"), load(spark, root, "label_calls"), _results(spark, root))


def labelling_backlog(spark: SparkSession, root: str) -> DataFrame:
    """How many published posts wait for the model, hour by hour."""
    return journeys.labelling_backlog(load(spark, root, "listener_posts"), load(spark, root, "label_calls"))


def trending_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's hashtags by the number of accounts that used them."""
    return monitoring.trending_tags(_statuses(spark, root), k)


def label_language_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of posts whose model language label agrees with their own tag."""
    return monitoring.language_agreement(_results(spark, root), load(spark, root, "listener_posts"))


def relabel_failed_posts(spark: SparkSession, root: str, backend: Backend | None = None) -> DataFrame:
    """The results table written again with new answers where the stored ones are unusable."""
    out = work_dir(spark, "relabelled")
    enrich.relabel(_results(spark, root), backend or OfflineBackend()).write.parquet(out)
    return spark.read.parquet(out)


def learned_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment of the posts that the model failed to label.

    The accuracy on labelled posts held out from learning is logged, and stored beside
    the labelled posts together with that of always giving the most frequent label.
    """
    out = work_dir(spark, "learned-sentiment")
    sentiment.with_sentiment(_results(spark, root)).write.parquet(out + "/posts")
    known = spark.read.parquet(out + "/posts")
    labelled, unlabelled = known.filter("label is not null"), known.filter("label is null").drop("label")
    sentiment.held_out_accuracy(labelled).coalesce(1).write.json(out + "/accuracy")
    log.info("learned sentiment on held-out posts: %s", spark.read.json(out + "/accuracy").first())
    if labelled.isEmpty():
        return unlabelled.select("m_id", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("confidence"))
    return sentiment.predict(sentiment.fit(labelled), unlabelled).select("m_id", "predicted", "confidence")


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------

# One row per status id with its tag count, language default and application name.
TAG_COUNT_SQL = "SELECT DISTINCT id, CAST(coalesce(len(tags), 0) AS INTEGER) AS tags FROM statuses"
LANGUAGE_DEFAULT_SQL = "SELECT DISTINCT id, coalesce(language, 'unknown') AS language FROM statuses"
APP_NAME_SQL = "SELECT DISTINCT id, CASE WHEN application IS NULL THEN '' ELSE application.name END AS app FROM statuses"

# One row per stored post.
RESULTS_DEDUP_SQL = "SELECT DISTINCT m_id, created_at, username, bot, mastodon_text, sentiment FROM sentiment_results"

# The stored answer split on ';', each field trimmed of Unicode white space and
# upper-cased ('ß' is written 'SS' first, as full Unicode upper-casing does),
# then checked against each facet's vocabulary.
PARSED_LABELS_SQL = r"""
WITH results AS (SELECT DISTINCT m_id, sentiment FROM sentiment_results),
split AS (
    SELECT m_id, list_transform(
        string_split(sentiment, ';'),
        lambda f: upper(replace(regexp_replace(f, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), 'ß', 'SS'))
    ) AS f
    FROM results
),
labelled AS (
    SELECT m_id, len(f) AS n,
        CASE WHEN f[1] IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'UNKNOWN') THEN f[1] END AS label_sentiment,
        CASE WHEN regexp_full_match(f[2], '[A-Z]{2,3}|UNKNOWN') THEN f[2] END AS label_language,
        CASE WHEN f[3] IN ('HAS SARCASM', 'NO SARCASM', 'UNKNOWN') THEN f[3]
             WHEN f[3] = 'HASSARCASM' THEN 'HAS SARCASM'
             WHEN f[3] = 'NOSARCASM' THEN 'NO SARCASM' END AS label_sarcasm,
        CASE WHEN f[4] IN ('NEWS', 'POLITICS', 'ENTERTAINMENT', 'SPORTS', 'TECHNOLOGY', 'HEALTH', 'CULTURE',
                           'TRAVEL', 'FASHION', 'BEAUTY', 'FOOD') THEN f[4] END AS label_category,
        CASE WHEN f[5] IN ('APPROPRIATE', 'INAPPROPRIATE') THEN f[5] END AS label_appropriateness
    FROM split
)
SELECT m_id, label_sentiment, label_language, label_sarcasm, label_category, label_appropriateness,
    coalesce(n = 5 AND label_sentiment IS NOT NULL AND label_language IS NOT NULL AND label_sarcasm IS NOT NULL
             AND label_category IS NOT NULL AND label_appropriateness IS NOT NULL, false) AS well_formed
FROM labelled
"""

SENTIMENT_LABEL_SQL = f"SELECT m_id, label_sentiment AS label FROM ({PARSED_LABELS_SQL})"
LANGUAGE_LABEL_SQL = f"SELECT m_id, label_language AS label FROM ({PARSED_LABELS_SQL})"
SARCASM_LABEL_SQL = f"SELECT m_id, label_sarcasm AS label FROM ({PARSED_LABELS_SQL})"
CATEGORY_LABEL_SQL = f"SELECT m_id, label_category AS label FROM ({PARSED_LABELS_SQL})"
APPROPRIATENESS_LABEL_SQL = f"SELECT m_id, label_appropriateness AS label FROM ({PARSED_LABELS_SQL})"

# Each published post with its calls, its first answer and its stored rows.
POST_JOURNEY_SQL = """
WITH calls AS (
    SELECT m_id, count(*) AS calls, min(requested_at) AS first_call_at,
           min(requested_at + to_milliseconds(latency_ms)) FILTER (WHERE status_code IS NOT NULL) AS answered_at
    FROM label_calls GROUP BY m_id
),
stored AS (SELECT m_id, count(*) AS stored_rows FROM sentiment_results GROUP BY m_id)
SELECT m_id, posted_at, published_at, first_call_at, answered_at,
       coalesce(calls, 0) AS calls, coalesce(stored_rows, 0) AS stored_rows,
       (epoch_us(first_call_at) - epoch_us(published_at)) / 1e6 AS queue_s,
       (epoch_us(answered_at) - epoch_us(posted_at)) / 1e6 AS total_s
FROM listener_posts LEFT JOIN calls USING (m_id) LEFT JOIN stored USING (m_id)
"""

# Posts waiting for their first answer: the line only grows when a post arrives, so
# each hour's peak is at its start or at an arrival.
LABELLING_BACKLOG_SQL = """
WITH answers AS (
    SELECT m_id, min(requested_at + to_milliseconds(latency_ms)) AS answered_at
    FROM label_calls WHERE status_code IS NOT NULL GROUP BY m_id
),
posts AS (SELECT published_at, answered_at FROM listener_posts LEFT JOIN answers USING (m_id)),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(published_at)),
                                  greatest(max(published_at), max(answered_at)), INTERVAL 1 HOUR)) AS hour
    FROM posts
),
moments AS (
    SELECT hour, hour AS moment FROM hours
    UNION SELECT date_trunc('hour', published_at), published_at FROM posts
),
lines AS (
    SELECT hour, moment, count(posts.published_at) AS waiting
    FROM moments LEFT JOIN posts ON published_at <= moment AND answered_at > moment GROUP BY hour, moment
),
peaks AS (
    SELECT hour, max(waiting) FILTER (WHERE moment = hour) AS waiting_at_start, max(waiting) AS peak_waiting
    FROM lines GROUP BY hour
),
published AS (
    SELECT date_trunc('hour', published_at) AS hour, count(*) AS published,
           count(*) FILTER (WHERE answered_at IS NULL) AS never_answered
    FROM posts GROUP BY ALL
)
SELECT hour, coalesce(published, 0) AS published, coalesce(never_answered, 0) AS never_answered, waiting_at_start, peak_waiting
FROM peaks LEFT JOIN published USING (hour) WHERE published > 0 OR peak_waiting > 0
"""

# Each day's tags ranked by distinct accounts, ties sharing a rank.
TRENDING_HASHTAGS_SQL = """
WITH once AS (SELECT DISTINCT ON (id) id, CAST(created_at AS DATE) AS day, account.acct AS acct, tags FROM statuses),
uses AS (SELECT DISTINCT id, day, acct, lower(tag.name) AS tag FROM (SELECT id, day, acct, unnest(tags) AS tag FROM once)),
counted AS (
    SELECT day, tag, count(DISTINCT acct) AS accounts, count(*) AS statuses
    FROM uses WHERE tag <> '' GROUP BY day, tag
),
ranked AS (SELECT day, rank() OVER (PARTITION BY day ORDER BY accounts DESC) AS rank, tag, accounts, statuses FROM counted)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, accounts, statuses FROM ranked WHERE rank <= 10
"""

# Daily agreement of the model's language label with the post's own tag.
LANGUAGE_AGREEMENT_SQL = """
WITH results AS (SELECT DISTINCT m_id, created_at, sentiment FROM sentiment_results),
codes AS (
    SELECT m_id, CAST(created_at[1:10] AS DATE) AS day, upper(trim(string_split(sentiment, ';')[2])) AS code,
           upper(string_split(replace(trim(language), '_', '-'), '-')[1]) AS own
    FROM results LEFT JOIN listener_posts USING (m_id)
),
compared AS (
    SELECT day, CASE WHEN regexp_full_match(code, '[A-Z]{2,3}') THEN code END AS label,
           CASE WHEN own NOT IN ('', 'UNKNOWN') THEN own END AS tag
    FROM codes
),
days AS (
    SELECT day, count(*) AS posts, count(*) FILTER (WHERE label IS NOT NULL AND tag IS NOT NULL) AS compared,
           count(*) FILTER (WHERE label = tag OR (label = 'UA' AND tag = 'UK')) AS agreeing
    FROM compared GROUP BY day
)
SELECT day, posts, compared, agreeing, CASE WHEN compared > 0 THEN agreeing / compared END AS agreement FROM days
"""

# Each configured feed's last status since 2024-03-01 and its silence at the newest status of any feed.
FEED_LIVENESS_SQL = """
WITH seen AS (SELECT feed, received_at FROM statuses WHERE received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'),
now AS (SELECT coalesce(max(received_at), TIMESTAMPTZ '2024-03-01 00:00:00+00') AS now FROM seen),
last AS (SELECT feed, max(received_at) AS last_seen FROM seen GROUP BY feed),
silent AS (
    SELECT feeds.feed, last_seen, stall_timeout_s,
           (epoch_us(now) - epoch_us(coalesce(last_seen, TIMESTAMPTZ '2024-03-01 00:00:00+00'))) / 1e6 AS silent_s
    FROM feeds LEFT JOIN last USING (feed), now
)
SELECT feed, last_seen, silent_s, silent_s > stall_timeout_s AS stalled FROM silent
"""
