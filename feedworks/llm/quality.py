"""Judge text quality by which of two dictionaries, of good or of bad text, compresses it better."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.session import stored

#: Bytes of text compressed at a time, so that the dictionaries matter from start to end of long texts.
PIECE = 2048
LEVEL = 6
#: Bytes at which the evidence of a text weighs half.
HALF_WEIGHT = 100


@dataclass(frozen=True)
class QualityModel:
    """Text of both labels and the weights that turn their difference into a probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self) -> Callable[[bytes | None], tuple[float, float, float]]:
        """A function from a text to (difference, length weight, 1)."""

        def coder(words: bytes) -> zstandard.ZstdCompressor:
            # the padding keeps dictionaries of missing labels valid
            content = zstandard.ZstdCompressionDict(b"\n" * 8 + words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)

        bad, good = coder(self.bad), coder(self.good)

        def measure(text: bytes | None) -> tuple[float, float, float]:
            text = bytes(text or b"")
            saved = 0
            for start in range(0, len(text), PIECE):
                piece = text[start : start + PIECE]
                saved += len(bad.compress(piece)) - len(good.compress(piece))
            weight = len(text) / (len(text) + HALF_WEIGHT)
            return weight * saved / max(len(text), 1), weight, 1.0

        return measure


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, lightly held towards zero."""
    scale = np.maximum(np.abs(features).max(axis=0, initial=0), 1e-9)
    x, w = features / scale, np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * w
        w = w + np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w / scale


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn from at most ``per_label`` documents of label 0 and of label 1, picked by a hash of their ids.

    One half gives its whole texts to the dictionaries. The other half is compressed with
    them and calibrates the score; its rows weigh as much as their label is frequent among
    all labels. Null labels are ignored, and a missing label leaves a valid model.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    known = known.where("__id is not null and __label in (0, 1)")
    shares = dict(known.groupBy("__label").count().collect())
    picks = [known.where(F.col("__label") == q).orderBy(F.xxhash64("__id")).limit(per_label) for q in (0, 1)]
    picked = stored(picks[0].union(picks[1]), "quality-sample")
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(picked, "__id")
    rows = stored(rows.withColumn("__half", F.pmod(F.xxhash64(F.lit(1), "__id"), F.lit(2))), "quality-rows")

    found = sorted((r["__label"], r["__id"], r["__text"] or "") for r in rows.where("__half = 0").collect())
    bad, good = ("\n".join(t for label, _, t in found if label == q).encode() for q in (0, 1))
    model = QualityModel(bad, good)

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = model.evidence()
        for texts in batches:
            yield texts.map(lambda t: list(measure(t)), na_action=None)

    rest = rows.where("__half = 1").select("__label", measured(F.col("__text").cast("binary")).alias("x")).collect()
    y = np.array([r["__label"] for r in rest], dtype=float)
    x = np.array([r["x"] for r in rest], dtype=float).reshape(-1, 3)
    weigh = np.array([shares[int(q)] / max((y == q).sum(), 1) for q in y])
    return QualityModel(bad, good, tuple(fit_logistic(x, y, weigh * len(y) / max(weigh.sum(), 1))))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that a whole text is good. Null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure, weights = model.evidence(), np.array(model.weights)
        for texts in batches:
            x = np.array([measure(t) for t in texts], dtype=float).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return score(text.cast("binary"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more; same columns."""
    return docs.where(quality_score(model, F.col(text_col)) >= threshold)
