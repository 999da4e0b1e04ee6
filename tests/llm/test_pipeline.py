"""The pipeline's stages over a small made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from feedworks import session

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, root, rows):
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in rows], DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int("zq" not in (t or ""))) for i, t in rows if i % 3 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")


def test_every_stage_does_its_part(spark, tmp_path):
    draw = random.Random(1)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8))) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    shared = prose(60)
    good = [(i, prose(80)) for i in range(60)]
    bad = [(100 + i, " ".join(draw.choice(["zq", "$$", "zq!", "x1"]) for _ in range(120))) for i in range(60)]
    copies = [(200 + i, good[0][1]) for i in range(5)]
    passages = [(300 + i, f"{prose(70)} {shared} {prose(70)}") for i in range(4)]
    rows = [*good, *bad, *copies, *passages, (400, None), (401, "")]
    corpus(spark, tmp_path, rows)
    folder, docs, kept = str(tmp_path), spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = session.stored(stage(spark, docs, folder), "stage")
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
        assert docs.columns == before or name == "batches"
    assert not set(kept["quality"]) & {i for i, _ in bad} and {i for i, _ in good + passages} <= set(kept["quality"])
    assert len(set(kept["near copies"]) & {0, *range(200, 205)}) == 1
    cut = kept["repeated strings"]
    assert sum(shared[20:-20] in text for text in cut.values()) == 1 and all(text.strip() for text in cut.values())
    assert {i for i, _ in good[1:] + passages} <= set(cut)
    assert set(kept["batches"]) == set(kept["mix"]) <= set(cut)

    root = session.checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
    assert len(set(os.listdir(root)) - before) == len(corpus_pipeline.STAGES)  # only what the stages return


def test_empty_corpus(spark, tmp_path):
    corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
