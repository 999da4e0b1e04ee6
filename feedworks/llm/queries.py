"""Every operator of this package applied to a folder of Parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import language, main_text, mixing, nearest, packing, passages, quality, sharding, simhash, sketches, spelling, suffixes, whitening


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    mixed = mixing.with_copies(documents(spark, folder))
    taken = F.col("__mix.size") * F.col("__mix.copies")
    return mixed.select("doc_id", "source", "__mix.size", "__mix.source_size", "__mix.target", taken.alias("taken"))


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur anywhere else."""
    cut = suffixes.cut_repeated_strings(documents(spark, folder).select("doc_id", "text"), width=200)
    digest = F.sha2("__cut.kept", 256).alias("kept_sha256")
    return cut.select("doc_id", "__cut.n_bytes", "__cut.n_removed", "__cut.n_spans", digest)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out fold."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("score"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def detect_languages(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """The language of every document, learned outside the held-out fold.

    ``pieces`` is a tokenizer's rank file; by default the multilingual one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    docs = documents(spark, folder)
    path = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out), language.read_pieces(path))
    found = docs.select("doc_id", language.detect_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(documents(spark, folder), shingle=3, distance=2)
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


def sketch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sketch of every document and of a half-replaced edit, with their likeness."""
    return sketches.sketch_edits(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in 40 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(documents(spark, folder), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training batch for every document, with the padding that its length bucket costs."""
    packed = packing.pack_batches(documents(spark, folder))
    return packed.select("doc_id", "n_tokens", "padded_length", "batch", "row_in_batch")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occurred before."""
    kept = passages.drop_repeated_passages(documents(spark, folder), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Whitened coordinates of every usable embedding, one row per main axis, with how well the whitening holds."""
    rounded = whitening.whole_numbers(F.col("embedding")).alias("x")
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", rounded).where("x is not null")
    fitted = whitening.fit_whitening(vectors, "x", k)
    if fitted is None:
        return vectors.selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        ).where("false")
    model, error = fitted
    shares = [float(v / model.total) if model.total else None for v in model.variances]
    axes = vectors.select(
        "vec_id",
        whitening.squared_distance(model, F.col("x")).alias("deviation"),
        F.posexplode(whitening.whitened(model, F.col("x"))).alias("place", "whitened"),
    )
    return axes.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def with_typing_errors(docs: DataFrame, every: int = 199) -> DataFrame:
    """(``word``) for every run of letters in ``docs``; about one in ``every`` loses a letter, as if mistyped.

    A checksum of document and word picks which ones and the letter. Only A-Z are lower-cased.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit("([a-z\u00C0-\u00FF]+)"), F.lit(1))
    words = docs.select(F.col("doc_id").cast("string").alias("doc"), F.explode(runs).alias("run"))
    code = F.crc32(F.concat(F.coalesce("doc", F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    words = words.withColumn("code", code)
    place = (F.col("code") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    return words.select(F.when(F.col("code") % every == 0, shorter).otherwise(F.col("run")).alias("word"))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents, with the near word and the root that each may be a misspelling of."""
    return spelling.group_variants(spelling.count_words(with_typing_errors(documents(spark, folder))))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    text = main_text.main_text(main_text.fit_main_text(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text"))
