"""Near words against a comparison of all pairs, over made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedworks.llm import queries, spelling
from feedworks.llm.fm_index import WordIndex, one_edit_apart


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:]


def made_up_counts() -> dict[str, int]:
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))): draw.choice([5, 6, 30, 200, 5000]) for _ in range(400)}
    return words | {"x" * 300: 9, "x" * 301: 99, "ÿ÷×àbc": 5}


def test_index_finds_edits_after_the_exact_part():
    words = sorted(made_up_counts())
    asked = [*words[:100], "zzzzzz", "abéabé"]
    exact = np.array([len(w) // 2 for w in asked])
    places, found = one_edit_apart(WordIndex(words), asked, exact)
    want = {(a, w) for a, e in zip(asked, exact) for w in words if a[:e] == w[:e] and one_edit(a[e:], w[e:])}
    assert {(asked[i], words[j]) for i, j in zip(places, found)} == want


@pytest.mark.parametrize("index_words", [1 << 14, 20])
def test_near_words_match_all_pairs(spark, index_words):
    counts = made_up_counts()
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(row) for row in spelling.near_words(frame, index_words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, counts[b]) for a in counts for b in counts if one_edit(a, b)}


def test_forms_lead_to_roots(spark):
    rows = [("abcdef", 5), ("abcdeg", 25), ("abcdex", 25), ("abcdgg", 125), ("abddgg", 625), ("abddggh", 3124), ("qqqqqq", 7)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {row["word"]: tuple(row)[1:] for row in found.collect()} == {
        "abcdef": ("abcdeg", "abddgg", 5, 2, 25),  # the first of two equally frequent forms
        "abcdeg": ("abcdgg", "abddgg", 25, 3, 125),
        "abcdex": (None, "abcdex", 25, 2, None),
        "abcdgg": ("abddgg", "abddgg", 125, 2, 625),
        "abddgg": (None, "abddgg", 625, 2, None),  # 3124 is less than five times as many
        "abddggh": (None, "abddggh", 3124, 1, None),
        "qqqqqq": (None, "qqqqqq", 7, 0, None),
    }


def test_counts_and_empty_tables(spark):
    texts = [(1, "Wörter wörter WöRTER É-Wörter"), (2, "wörter kurz"), (3, None), (4, "")]
    words = queries.with_typing_errors(spark.createDataFrame(texts, "doc_id long, text string"), every=1 << 40)
    assert [tuple(row) for row in spelling.count_words(words).collect()] == [("wörter", 5)]
    assert spelling.group_variants(spelling.count_words(words.limit(0))).collect() == []
