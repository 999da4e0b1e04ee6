"""The enrichment map over post topic records, and the results-table loader.

Stages: decode the JSON post, drop records without text before any model
call, build the request, call the model once per record, clean the reply and
write the answer into the record as ``sentiment``. The raw answer is stored
unchecked, as the results table expects; parsed labels are read from it
later (``feedworks.functions.labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.labels import clean_response, is_well_formed
from feedworks.functions.prompt import build_prompt, request_body
from feedworks.operators.model import Backend, call_model
from feedworks.schemas import DEFAULT_MODEL, RESULT_SCHEMA
from feedworks.session import stored

POSITION = ["partition", "offset"]


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per topic position: a consumer replay of an offset counts once."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def decode_posts(records: DataFrame) -> DataFrame:
    """Typed fields of post records whose value is a JSON object.

    ``mastodon_text`` is '' when the field is absent and null when it is JSON
    null or not a string; other fields are null unless of their JSON type.
    """
    v = F.col("_v")
    staged = records.withColumn("_v", J.parse_json_object(F.col("value"))).filter(v.isNotNull())
    text = F.when(J.is_absent(v, "mastodon_text"), F.lit("")).otherwise(J.json_string(v, "mastodon_text"))
    return staged.select(
        *POSITION,
        J.json_int(v, "m_id").alias("m_id"),
        J.json_string(v, "username").alias("username"),
        J.json_string(v, "language").alias("language"),
        J.json_bool(v, "bot").alias("bot"),
        text.alias("mastodon_text"),
        "value",
    )


def drop_empty_text(decoded: DataFrame, text_col: str = "mastodon_text") -> DataFrame:
    """Keep records whose text is a string of at least one code point; no trimming."""
    return decoded.filter(F.coalesce(F.length(F.col(text_col)) > 0, F.lit(False)))


def with_text_field(records: DataFrame) -> DataFrame:
    """Post records whose JSON value holds a non-empty ``mastodon_text`` string."""
    v = J.parse_json_object(F.col("value"))
    text = J.json_string(v, "mastodon_text")
    return records.withColumn("mastodon_text", text).transform(drop_empty_text)


def model_requests(posts: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """The prompt and request body of each non-empty post."""
    prompt = build_prompt(F.col("mastodon_text"))
    return posts.select(
        "*",
        F.lit(model).alias("model"),
        F.lit(False).alias("stream"),
        prompt.alias("prompt"),
    ).withColumn("request", request_body(F.col("prompt"), model))


def over_tasks(requests: DataFrame, tasks: int | None = None) -> DataFrame:
    """``requests`` dealt evenly over ``tasks``, by default two for each core of the cluster.

    Calls are slow and rows small, so the number of tasks can't follow the bytes.
    """
    return requests.repartition(tasks or 2 * requests.sparkSession.sparkContext.defaultParallelism)


def enrich_records(replies: DataFrame) -> DataFrame:
    """Records with the cleaned answer set as ``sentiment`` in their JSON value.

    ``replies`` carries the record's ``value`` and the reply ``body``.
    """
    answer = clean_response(F.col("body"))
    return replies.select(
        "*", answer.alias("sentiment_answer"),
    ).withColumn("value", J.set_json_field(F.col("value"), "sentiment", F.col("sentiment_answer")))


def enrich_posts(
    records: DataFrame,
    backend: Backend,
    model: str = DEFAULT_MODEL,
    on_error: str = "fail",
    concurrency: int = 4,
    tasks: int | None = None,
) -> DataFrame:
    """Distinct post records with text, enriched: (partition, offset, m_id, value, sentiment).

    Records without text are dropped before the call. The reply is joined back
    by topic position; callers should store this result before reading it
    more than once, so no post is sent to the model twice.
    """
    kept = with_text_field(distinct_positions(records))
    kept = kept.withColumn("m_id", J.json_int(J.parse_json_object(F.col("value")), "m_id"))
    reqs = over_tasks(model_requests(kept.select(*POSITION, "m_id", "value", "mastodon_text"), model), tasks)
    replies = call_model(reqs, backend, keep=("partition", "offset", "m_id", "value"), on_error=on_error,
                         concurrency=concurrency)
    return enrich_records(replies).select(*POSITION, "m_id", "value", F.col("sentiment_answer").alias("sentiment"))


def failed_results(results: DataFrame) -> DataFrame:
    """Stored posts that have text but no usable answer, one row per post."""
    usable = is_well_formed(F.col("sentiment"))
    return drop_empty_text(results.filter(~usable)).dropDuplicates(["m_id"])


def relabel(
    results: DataFrame, backend: Backend, model: str = DEFAULT_MODEL, concurrency: int = 4, tasks: int | None = None
) -> DataFrame:
    """One row per stored post, answers that failed replaced by new ones, with ``resent``.

    Only failed posts are sent, once each; their answers are stored before they are used.
    A new answer that is no better leaves the stored one.
    """
    failed = failed_results(results).select("m_id", "mastodon_text")
    requests = over_tasks(model_requests(failed, model), tasks)
    replies = call_model(requests, backend, keep=("m_id",), on_error="null", concurrency=concurrency)
    answers = stored(replies.select("m_id", clean_response(F.col("body")).alias("_new"), F.lit(True).alias("_sent")), "new-answers")
    joined = results.dropDuplicates(["m_id"]).join(answers, "m_id", "left")
    better = F.when(is_well_formed(F.col("_new")), F.col("_new"))
    return joined.select(
        *[c for c in results.columns if c != "sentiment"],
        F.coalesce(better, F.col("sentiment")).alias("sentiment"),
        F.coalesce("_sent", F.lit(False)).alias("resent"),
    )


def labelled_records(records: DataFrame) -> DataFrame:
    """Typed fields of labelled topic records, with the number of fields each value has."""
    v = J.parse_json_object(F.col("value"))
    rows = result_rows(records).select(*RESULT_COLUMNS, F.size(J.object_fields(v)).alias("fields"))
    return rows.select(*[c for c in RESULT_COLUMNS if c != "sentiment"], "fields", "sentiment")


def result_rows(records: DataFrame) -> DataFrame:
    """Records fitted to the six-column results table, with a ``loaded`` flag.

    A record loads when its value is a JSON object whose ``m_id`` is an
    integer. Fields match by name; absent ones are null and others dropped.
    """
    v = F.col("_v")
    staged = records.withColumn("_v", J.parse_json_object(F.col("value")))
    m_id = J.json_int(v, "m_id")
    return staged.select(
        *POSITION,
        F.coalesce(v.isNotNull() & m_id.isNotNull(), F.lit(False)).alias("loaded"),
        m_id.alias("m_id"),
        J.json_string(v, "created_at").alias("created_at"),
        J.json_string(v, "username").alias("username"),
        J.json_bool(v, "bot").alias("bot"),
        J.json_string(v, "mastodon_text").alias("mastodon_text"),
        J.json_string(v, "sentiment").alias("sentiment"),
        "value",
    )


RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]
