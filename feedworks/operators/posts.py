"""Operators that turn raw statuses into the flat posts the listener publishes.

Every measure is a built-in expression except markup removal, which runs as
an Arrow-batched pandas UDF on executors. The text is computed once per row
and the measures read the computed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions.text import (
    app_name,
    char_count,
    html_to_text,
    ingest_timestamp,
    language_default,
    preview_line,
    tag_count,
    word_count,
)
from feedworks.schemas import POST_FIELDS

SCOPES = ("local", "public")


def is_local(account: Column) -> Column:
    """The account lives on the receiving server: its ``acct`` has no ``@``."""
    return ~F.coalesce(account.getField("acct").contains("@"), F.lit(False))


def in_scope(statuses: DataFrame, scope: str = "local") -> DataFrame:
    """Statuses of one timeline scope: ``public`` keeps all, ``local`` keeps local accounts."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    if scope == "public":
        return statuses
    return statuses.filter(is_local(F.col("account")))


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id; repeated deliveries of an id are identical copies."""
    return statuses.dropDuplicates(["id"])


def with_text(statuses: DataFrame) -> DataFrame:
    """Add ``mastodon_text``, the plain text of the HTML body ('' for null content)."""
    return statuses.withColumn("mastodon_text", html_to_text(F.col("content")))


def post_records(statuses: DataFrame, feeds: DataFrame, clock: Column | None = None) -> DataFrame:
    """The flat 13-field post of each status row, in publishing order.

    ``base_url`` comes from the status's feed. ``created_at`` is the ingestion
    clock: ``clock`` when given (a column such as ``received_at``), else the
    query's current time. The feeds table is a small configuration table; the
    planner broadcasts it when its statistics show it is small and uses a
    shuffle join otherwise.
    """
    texted = with_text(statuses)
    joined = texted.join(feeds.select("feed", "base_url"), "feed", "left")
    text = F.col("mastodon_text")
    fields = {
        "m_id": F.col("id").try_cast("bigint"),
        "created_at": ingest_timestamp(clock),
        "app": app_name(F.col("application")),
        "url": F.col("url"),
        "base_url": F.col("base_url"),
        "language": language_default(F.col("language")),
        "favourites": F.col("favourites_count"),
        "username": F.col("account.username"),
        "bot": F.col("account.bot"),
        "tags": tag_count(F.col("tags")),
        "characters": char_count(text),
        "words": word_count(text),
        "mastodon_text": text,
    }
    return joined.select(*[fields[n].alias(n) for n in POST_FIELDS])


def post_json(posts: DataFrame) -> Column:
    """The post as JSON text with every field, nulls written as JSON null."""
    return J.encode_json(*[F.col(n) for n in POST_FIELDS if n in posts.columns])


def preview_lines(statuses: DataFrame, width: int = 30) -> DataFrame:
    """The console preview line of each status: user, language, start of the text."""
    texted = with_text(statuses)
    return texted.select(
        "id",
        preview_line(F.col("account.username"), F.col("language"), F.col("mastodon_text"), width).alias("line"),
    )
