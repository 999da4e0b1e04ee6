"""Column functions for post text: markup removal and the listener's measures.

Only ``html_to_text`` needs Python (an Arrow-batched pandas UDF over the
standard library's HTML tokenizer, run on executors). Every measure of the
resulting text is a built-in expression and stays inside generated code.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Elements whose content is not part of the text.
HIDDEN_ELEMENTS = {"script", "style", "template"}

# A word is a maximal run of code points that Python's str.split does not treat
# as white space: Java's Unicode white space plus the separators U+001C..U+001F.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


class _TextCollector(HTMLParser):
    """Collects text nodes, skipping comments, declarations and hidden elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN_ELEMENTS:
            self.hidden_depth += 1

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag in HIDDEN_ELEMENTS and self.hidden_depth > 0:
            self.hidden_depth -= 1

    def handle_data(self, data):
        if self.hidden_depth == 0:
            self.parts.append(data)


def markup_to_text(markup: str | None) -> str:
    """Plain text of an HTML fragment: text nodes joined with nothing between.

    Character references are decoded once; white space is kept as written.
    Null or empty input gives the empty string.
    """
    if not markup:
        return ""
    collector = _TextCollector()
    collector.feed(markup)
    collector.close()
    return "".join(collector.parts)


@pandas_udf(StringType())
def _html_to_text_udf(content: pd.Series) -> pd.Series:
    return content.map(markup_to_text, na_action=None).astype(object)


def html_to_text(content: Column | str) -> Column:
    """The text content of an HTML body, as the listener measures and sends it."""
    return _html_to_text_udf(F.col(content) if isinstance(content, str) else content)


def char_count(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(text).cast("int")


def word_count(text: Column) -> Column:
    """Number of white-space-separated runs, by Python's str.split rules."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("int")


def tag_count(tags: Column) -> Column:
    """Number of entries in the server's tag list; 0 when the list is null."""
    return F.coalesce(F.array_size(tags), F.lit(0)).cast("int")


def language_default(language: Column) -> Column:
    """A null language becomes ``unknown``; an empty string stays."""
    return F.coalesce(language, F.lit("unknown"))


def app_name(application: Column) -> Column:
    """Empty without an application, else its name (which may be null)."""
    return F.when(application.isNull(), F.lit("")).otherwise(application.getField("name"))


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def ingest_timestamp(clock: Column | None = None) -> Column:
    """The ingestion clock as ``yyyy-MM-dd HH:mm:ss`` text in UTC, truncated to seconds.

    Without an injected clock the query's current time is used; Spark fixes it
    once per query or micro-batch.
    """
    ts = clock if clock is not None else F.current_timestamp()
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def epoch_millis_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return utc_date(F.timestamp_millis(ms))


def preview_line(username: Column, language: Column, text: Column, width: int = 30) -> Column:
    """The console preview: user, language and the first ``width`` code points.

    A null user prints as ``None``, as Python's string formatting would.
    """
    return F.concat_ws(
        " ",
        F.coalesce(username, F.lit("None")),
        language_default(language),
        F.substring(text, 1, width),
    )
