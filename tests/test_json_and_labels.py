"""Reply cleaning, label parsing, JSON field rewriting and base64 decimals."""

from __future__ import annotations

import base64
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.functions import json as J
from feedworks.functions import labels as L
from feedworks.functions.decimal import decode_base64_decimal


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_response_keeps_text_after_the_last_marker(spark):
    # Model replies made up for the test.
    bodies = [
        json.dumps({"response": "<think>\nhm\n</think>\n\nPositive;en;No Sarcasm;sports;appropriate"}),
        json.dumps({"response": "<think>a</think>\n\n<think>b</think>\n\nneutral;EN;x;y;z"}),
        json.dumps({"response": "no reasoning here"}),
        json.dumps({"response": "<think>a</think>\nONE NEWLINE"}),
        json.dumps({"done": True}),
        json.dumps({"response": None}),
        json.dumps({"response": 5}),
        json.dumps({"error": "model not found"}),
        "<html><body>502</body></html>",
        "",
        None,
    ]
    assert one_column(spark, bodies, L.clean_response) == [
        "POSITIVE;EN;NO SARCASM;SPORTS;APPROPRIATE",
        "NEUTRAL;EN;X;Y;Z",
        "NO REASONING HERE",
        "<THINK>A</THINK>\nONE NEWLINE",
        None, None, None, None, None, None, None,
    ]


def test_parse_labels_validates_each_facet(spark):
    answers = [
        "POSITIVE;EN;NO SARCASM;SPORTS;APPROPRIATE",
        " negative ; ua ;nosarcasm; politics ;Inappropriate\n",
        "The answer is POSITIVE;EN;HAS SARCASM;NEWS;APPROPRIATE",
        "NEUTRAL;EN;UNKNOWN;FOOD",
        "NEUTRAL;ENGLISH;UNKNOWN;FOOD;APPROPRIATE;EXTRA",
        None,
    ]
    rows = one_column(spark, answers, L.parse_labels)
    assert tuple(rows[0]) == ("POSITIVE", "EN", "NO SARCASM", "SPORTS", "APPROPRIATE", True)
    assert tuple(rows[1]) == ("NEGATIVE", "UA", "NO SARCASM", "POLITICS", "INAPPROPRIATE", True)
    assert tuple(rows[2]) == (None, "EN", "HAS SARCASM", "NEWS", "APPROPRIATE", False)
    assert tuple(rows[3]) == ("NEUTRAL", "EN", "UNKNOWN", "FOOD", None, False)
    assert tuple(rows[4]) == ("NEUTRAL", None, "UNKNOWN", "FOOD", "APPROPRIATE", False)
    assert tuple(rows[5]) == (None, None, None, None, None, False)


def test_set_json_field_keeps_unknown_fields(spark):
    values = [
        json.dumps({"m_id": 1, "mastodon_text": "hi", "extra": {"a": [1, 2]}, "sentiment": "OLD"}),
        json.dumps({"m_id": 2, "nested": None}),
    ]
    out = one_column(spark, values, lambda v: J.set_json_field(v, "sentiment", F.lit("NEW")))
    assert json.loads(out[0]) == {"m_id": 1, "mastodon_text": "hi", "extra": {"a": [1, 2]}, "sentiment": "NEW"}
    assert json.loads(out[1]) == {"m_id": 2, "nested": None, "sentiment": "NEW"}
    nulls = one_column(spark, values[1:], lambda v: J.set_json_field(v, "sentiment", F.lit(None).cast("string")))
    assert json.loads(nulls[0]) == {"m_id": 2, "nested": None, "sentiment": None}


def test_typed_field_reads(spark):
    values = ['{"a.b": 5}', '{"a.b": "5"}', '{"a.b": null}', "{}", '{"a.b": 1.5}', "[1]", "{bad", "null", None]
    assert one_column(spark, values, lambda v: J.json_int(J.parse_json_object(v), "a.b")) == [
        5, None, None, None, None, None, None, None, None
    ]
    assert one_column(spark, values, lambda v: J.is_present(J.parse_json_object(v), "a.b")) == [
        True, True, False, False, True, False, False, False, False
    ]


def encode(unscaled: int) -> str:
    """Base64 of the shortest big-endian two's-complement bytes of ``unscaled``."""
    length = max(1, (unscaled + (unscaled < 0)).bit_length() // 8 + 1)
    return base64.b64encode(unscaled.to_bytes(length, "big", signed=True)).decode()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=30))
def test_decimal_decode_round_trips(spark, values):
    encoded = [encode(v) for v in values]
    got = one_column(spark, encoded, lambda v: decode_base64_decimal(v, 38, 2))
    assert got == [Decimal(v).scaleb(-2) for v in values]


def test_decimal_decode_edges(spark):
    assert one_column(spark, [encode(-1), encode(0), encode(255), None, encode(2**70)],
                      lambda v: decode_base64_decimal(v, 38, 0)) == [Decimal(-1), Decimal(0), Decimal(255), None, Decimal(2**70)]


def test_long_decimals_keep_every_digit(spark):
    values = [10**37 + 7, -(10**37) - 7, -5, 2**63, 10**38]
    assert one_column(spark, [encode(v) for v in values], lambda v: decode_base64_decimal(v, 38, 2)) == [
        Decimal("1" + "0" * 35 + ".07"), Decimal("-1" + "0" * 35 + ".07"), Decimal("-0.05"), Decimal("92233720368547758.08"), None
    ]


def test_text_after_a_json_object_is_rejected(spark):
    from feedworks.functions.json import parse_json_object

    values = ['{"a":1}', ' {"a":1} \n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "", None]
    assert one_column(spark, values, lambda v: parse_json_object(v).isNotNull()) == [True, True] + [False] * 6
