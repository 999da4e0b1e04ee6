"""Post text measures against Python's own definitions, and markup removal."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.functions import text as T

# Strings mixing words with every kind of separator that Python's split knows.
ODD_TEXTS = [
    "", " ", "one", "two words", "tab\tand\nnewline", "no break", "zero​width",
    "ideo　space", "unit\x1fsep", "file\x1csep", "line sep", "para sep", "nel\x85x",
    "  padded  ", "emoji 😀 here", "Straße café", "\x0bvt\x0c", "mixed em thin",
]


def measured(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", T.char_count(F.col("t")).alias("c"), T.word_count(F.col("t")).alias("w")).collect()
    return {r.i: (r.c, r.w) for r in rows}


def test_counts_match_python_on_odd_text(spark):
    got = measured(spark, ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert got[i] == (len(text), len(text.split())), repr(text)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=20))
def test_counts_match_python_on_random_text(spark, texts):
    got = measured(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == (len(text), len(text.split())), repr(text)


def test_markup_to_text_joins_nodes_without_separator():
    assert T.markup_to_text("<p>a</p><p>b</p>") == "ab"
    assert T.markup_to_text('<p>Hi <a href="x">@bob</a> &amp; you</p>') == "Hi @bob & you"
    assert T.markup_to_text("<p>x<script>var y = 1;</script>z</p>") == "xz"
    assert T.markup_to_text("<!-- note --><p>t&#39;s</p>") == "t's"
    assert T.markup_to_text("<p></p>") == ""
    assert T.markup_to_text(None) == ""
    assert T.markup_to_text("plain &lt;b&gt;") == "plain <b>"


def test_html_to_text_column_matches_python(spark):
    bodies = ["<p>a</p><p>b</p>", None, "", "<p>x<br>y</p>", "<style>p{}</style><p> k</p>"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    got = {r.i: r.t for r in df.select("i", T.html_to_text(F.col("b")).alias("t")).collect()}
    assert got == {i: T.markup_to_text(b) for i, b in enumerate(bodies)}


def test_status_field_defaults(spark):
    df = spark.createDataFrame(
        [(None, None, None), ("", {"name": None, "website": None}, []), ("de", {"name": "App", "website": None}, [{"name": "x", "url": "u"}] * 2)],
        "language string, application struct<name:string,website:string>, tags array<struct<name:string,url:string>>",
    )
    rows = df.select(
        T.language_default(F.col("language")).alias("l"),
        T.app_name(F.col("application")).alias("a"),
        T.tag_count(F.col("tags")).alias("n"),
    ).collect()
    assert [tuple(r) for r in rows] == [("unknown", "", 0), ("", None, 0), ("de", "App", 2)]


def test_ingest_timestamp_uses_the_given_clock(spark):
    df = spark.createDataFrame([(1,)], "x int")
    clock = F.lit("2024-03-05 07:08:09.987654").cast("timestamp")
    assert df.select(T.ingest_timestamp(clock).alias("t")).first().t == "2024-03-05 07:08:09"


def test_preview_line(spark):
    df = spark.createDataFrame([("ann", "en", "x" * 40), ("bo", None, "short")], "u string, l string, t string")
    rows = [r.p for r in df.select(T.preview_line(F.col("u"), F.col("l"), F.col("t")).alias("p")).collect()]
    assert rows[0] == "ann en " + "x" * 30
