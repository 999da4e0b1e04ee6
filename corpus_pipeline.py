"""From raw documents to training batches: judge, dedup, cut, mix and pack.

Run ``run(spark, folder)`` over a folder with ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import mixing, packing, quality, simhash, suffixes
from feedworks.session import temporary_tables, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, does not reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, distance=2)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each long string in one place only; those that lose all their text go."""
    cut = suffixes.drop_repeated_strings(docs, width=200, keep_one=True).where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their training batch."""
    return packing.pack_batches(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("mix", mix_sources),
    ("batches", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it.

    What a stage stored on its way is removed as soon as its result is written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
