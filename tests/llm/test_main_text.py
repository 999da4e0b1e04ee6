"""Main text of made-up pages: exact text of known ones, and accuracy on layouts kept from learning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedworks.llm import main_text
from feedworks.llm.layouts import Layout
from feedworks.llm.outline import MARK, Outline

PROSE = "The committee met on Tuesday to discuss the new budget, which had been delayed twice. Nobody was surprised."
PAGE = f"""<!DOCTYPE html><html><head><title>Budget</title><style>p{{}}</style><script>var a = "</p>";</script></head><body>
<header class="site-header"><a href="/">Daily</a></header><nav><ul><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site.</p><button>OK</button></div>
<article><h1>Fish &amp; chips&nbsp;rise</h1><p><b>{PROSE}<br>Then&#33;<p>{PROSE}</p><div class="advert">Buy a car today.</div>
<p>In.</p><div class="comments"><p>I liked this very much, thank you. {PROSE}</p></div></article>
<aside class="sidebar"><p>{PROSE}</p></aside><form><p>Search here</p><input></form><footer>&copy; Daily 2024"""


@pytest.fixture(scope="module")
def model(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("",)], "html string")
    return main_text.fit_main_text(pages)


def test_pages(spark, model):
    rows = [PAGE, None, "", "<html></html>", f"<p>{PROSE}</p><p>{PROSE}</p>", "<nav><a>Home</a></nav><footer>1999</footer>", "<div>" * 3000]
    found = spark.createDataFrame(list(enumerate(rows)), "id int, html string").select("id", main_text.main_text(model, F.col("html")))
    texts = dict(tuple(row) for row in found.collect())
    assert texts[0] == f"Fish & chips rise {PROSE} Then! {PROSE} In."
    assert texts[4] == f"{PROSE} {PROSE}"
    assert [texts[i] for i in (1, 2, 3, 5, 6)] == [""] * 5


def test_accuracy_on_layouts_not_learned_from(model):
    wrong = total = 0
    for key in range(200):
        page = Outline(Layout(random.Random(-1 - key), PROSE.split() * 5).page())
        main = [MARK in text for text in page.texts]
        page.texts = [text.replace(MARK, "") for text in page.texts]
        scores = model.scores(main_text.describe([page], model.weights)).tolist()
        for text, good, kept in zip(page.texts, main, main_text.kept_blocks(page, scores)):
            total += len(text)
            wrong += len(text) * (good != kept)
    assert wrong / total < 0.04


def test_outline_closes_what_pages_leave_open():
    page = Outline("<ul><li>a<li>b<p>c<p>d</ul>e</div><table><tr><td>f<td>g<tr><td>h</table>")
    where = {text: page.names[page.parent[i]][0] for i, text in enumerate(page.texts) if text}
    assert where == {"a": "<li>", "b": "<li>", "c": "<p>", "d": "<p>", "e": "<page>", "f": "<td>", "g": "<td>", "h": "<td>"}
    assert page.depth[page.texts.index("h")] == page.depth[page.texts.index("f")]
