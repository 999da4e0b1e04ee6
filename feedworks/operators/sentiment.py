"""Sentiment learned from the posts that the language model has labelled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.labels import answer_fields

LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def with_sentiment(results: DataFrame) -> DataFrame:
    """(``m_id``, ``text``, ``label``) of each distinct post; no label if the answer starts with none of ``LABELS``."""
    first = F.get(answer_fields(F.col("sentiment")), 0)
    text = F.coalesce("mastodon_text", F.lit("")).alias("text")
    return results.select("m_id", text, F.when(first.isin(LABELS), first).alias("label")).dropDuplicates(["m_id"])


def fit(labelled: DataFrame, features: int = 1 << 18) -> PipelineModel:
    """A naive Bayes model over hashed words.

    One pass counts words per label. The model holds ``features`` numbers per label,
    however many posts it learns from.
    """
    steps = [
        StringIndexer(inputCol="label", outputCol="index", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\s+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(labelCol="index", featuresCol="features"),
    ]
    return Pipeline(stages=steps).fit(labelled)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``posts`` with ``predicted`` and its probability, ``confidence``.

    Words never seen in learning change nothing, so a post without any known word gets
    the label that is most frequent.
    """
    labels = F.array(*[F.lit(label) for label in model.stages[0].labels])
    scored = PipelineModel(model.stages[1:]).transform(posts)
    found = scored.select(*posts.columns, F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"),
                          F.array_max(vector_to_array("probability")).alias("confidence"))
    return found


def held_out_accuracy(labelled: DataFrame, share: int = 10) -> DataFrame:
    """One row: accuracy on a ``share``-th of the labelled posts, kept from learning, beside the majority's.

    Posts are kept back by their text, so no text is on both sides. ``majority_accuracy`` is
    reached by always giving the label that is most frequent among the others. Both are
    null if either side is empty.
    """
    kept_back = F.pmod(F.xxhash64("text"), F.lit(share)) == 0
    seen, unseen = labelled.filter(~kept_back), labelled.filter(kept_back)
    if seen.isEmpty():
        empty = F.lit(None).cast("double")
        return unseen.agg(F.count(F.lit(1)).alias("posts"), empty.alias("accuracy"), empty.alias("majority_accuracy"))
    model = fit(seen)
    majority = model.stages[0].labels[0]
    return predict(model, unseen).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.col("label") == majority).cast("int")).alias("majority_accuracy"),
    )
