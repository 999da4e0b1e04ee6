"""Extract the main text of web pages: boosted trees judge every block, and a decoding over the page's tree keeps them consistent."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.layouts import Layout
from feedworks.llm.outline import MARK, Outline, describe
from feedworks.session import stored, work_dir

#: Characters of HTML that are read before their blocks are judged together.
PAGES_SIZE = 1 << 21


@dataclass(frozen=True)
class MainTextModel:
    """Weights of names, and trees as flat arrays: feature, threshold, left, right, value; a leaf leads to itself."""

    weights: dict[str, float]
    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log odds that each block holds main text."""
        feature, left, right = (self.nodes[:, c].astype(np.int64) for c in (0, 2, 3))
        total = np.zeros(len(features))
        row = np.arange(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(self.depth):
                at = np.where(features[row, feature[at]] <= self.nodes[at, 1], left[at], right[at])
            total += self.nodes[at, 4]
        return 2 * total


def kept_blocks(page: Outline, scores: list[float]) -> list[bool]:
    """The likeliest choice of blocks that does not contradict itself.

    A block stays only inside one that stays, and only if some text inside it does. So a menu
    takes its links along when it goes, and a paragraph and its only text are judged as one.
    """
    nothing = -float("inf")
    worth, best = list(scores), [-1] * len(scores)
    gain = [nothing] * len(scores)  # what the blocks inside add
    for i in range(len(worth) - 1, -1, -1):
        worth[i] = scores[i] + (0.0 if page.texts[i] else gain[i])
        around = page.parent[i]
        if around < 0 or worth[i] == nothing:
            continue
        if gain[around] <= 0 or worth[i] <= 0:
            if worth[i] > gain[around]:
                gain[around], best[around] = worth[i], i
        else:
            gain[around] += worth[i]
    keep = [worth[0] > 0] * len(worth)
    for i in range(1, len(worth)):
        keep[i] = keep[page.parent[i]] and (worth[i] > 0 or best[page.parent[i]] == i)
    return keep


def sample_words(html: DataFrame, html_col: str, pages: int) -> list[str]:
    """Up to 200 words of each of about ``pages`` pages, drawn at random."""

    @F.pandas_udf("string")
    def words(rows: pd.Series) -> pd.Series:
        return rows.map(lambda h: " ".join(" ".join(Outline(h).texts).split()[-300:-100]))

    filled = html.where(F.length(html_col) > 0)
    drawn = filled.sample(min(1.0, pages / max(filled.count(), 1)), seed=1)
    picked = drawn.select(words(F.substring(html_col, 1, 100_000)).alias("words"))
    return " ".join(sorted(row["words"] for row in picked.collect())).split() or ["text"]


def fit_main_text(
    html: DataFrame, html_col: str = "html", sample: int = 200, layouts: int = 2000, trees: int = 25, depth: int = 5, seed: int = 5
) -> MainTextModel:
    """Learn to tell main text from the rest of a page.

    Pages carry no labels, so the model learns from ``layouts`` made-up pages whose parts are known.
    They are filled with words of ``sample`` pages of ``html``, and so fit their languages.
    """
    words = sample_words(html, html_col, sample)

    def outlines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Outline, np.ndarray]]:
        for batch in batches:
            for key in batch["id"]:
                page = Outline(Layout(random.Random(seed * 1_000_003 + key), words).page())
                marks = np.cumsum([0, *(MARK in text for text in page.texts)])
                page.texts = [text.replace(MARK, "") for text in page.texts]
                yield page, marks[page.end] > marks[:-1]

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page, main in outlines(batches):
            rows = [(name, int(good)) for found, good in zip(page.names, main) for name in found]
            yield pd.DataFrame(rows, columns=["name", "good"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page, main in outlines(batches):
            yield pd.DataFrame({"label": main.astype(int), "x": describe([page], weights).tolist()})

    spark = html.sparkSession
    keys = spark.range(0, layouts, 1, 8)
    # in steps of 1/64, so that sums of weights are exact, whatever pages stand beside each other
    odds = F.round(64 * F.log((F.sum("good") + 0.5) / (F.count("*") - F.sum("good") + 0.5))) / 64
    counted = keys.mapInPandas(names, "name string, good int").groupBy("name").agg(odds.alias("odds"))
    weights = dict(sorted(tuple(row) for row in counted.collect()))

    rows = stored(keys.mapInPandas(blocks, "label int, x array<double>"), "page-blocks")
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=10, seed=seed)
    fitted = booster.fit(rows.select("label", array_to_vector("x").alias("features")))
    path = work_dir(spark, "page-trees")
    fitted.write().save(path)
    found = spark.read.parquet(f"{path}/data").orderBy("treeID", "nodeData.id").select("treeID", "nodeData.*").collect()
    roots = [i for i, row in enumerate(found) if row["id"] == 0]
    nodes = []
    for i, row in enumerate(found):
        start, value = roots[row["treeID"]], row["prediction"] * fitted.treeWeights[row["treeID"]]
        if row["leftChild"] < 0:
            nodes.append((0, 0.0, i, i, value))
        else:
            split = row["split"]
            nodes.append((split["featureIndex"], split["leftCategoriesOrThreshold"][0], start + row["leftChild"], start + row["rightChild"], value))
    return MainTextModel(weights, np.array(nodes), np.array(roots), depth)


def page_texts(model: MainTextModel, pages: list[Outline]) -> Iterator[str]:
    """The main text of each page: its kept blocks in page order, joined by one space."""
    scores = model.scores(describe(pages, model.weights)).tolist()
    start = 0
    for page in pages:
        keep = kept_blocks(page, scores[start : start + len(page.end)])
        start += len(page.end)
        yield " ".join(text for text, kept in zip(page.texts, keep) if kept and text)


def main_text(model: MainTextModel, html: Column) -> Column:
    """The main text of whole pages, without markup, menus, notices, adverts, forms and readers' comments.

    Character references are decoded and white space inside a block becomes one space. Null,
    empty and text-free pages give the empty string.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts: list[str] = []
            waiting, size = [], 0
            for page in batch:
                waiting.append(Outline(page or ""))
                size += len(page or "")
                if size > PAGES_SIZE:
                    texts.extend(page_texts(model, waiting))
                    waiting, size = [], 0
            if waiting:
                texts.extend(page_texts(model, waiting))
            yield pd.Series(texts, dtype=object)

    return extract(html)
