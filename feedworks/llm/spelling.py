"""Group spelling variants: words one edit apart, each led to its most frequent form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.fm_index import WordIndex, one_edit_apart
from feedworks.session import stored

#: Words of one index; halves that more words share are split over several.
INDEX_WORDS = 1 << 14
FOUND = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def count_words(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(``word``, ``n``) of every word of at least ``min_length`` code points that occurs ``min_count`` times or more."""
    long = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def halves(word: Column) -> Column:
    """Under which halves a word is looked up, one struct each: ``way``, ``half``, ``text``, ``asks``.

    One edit leaves the first or the last half of a word as it is. So each word asks by
    both, and is found by the halves of words one letter shorter or longer too. Way 1 reads
    words backwards, which turns last halves into first ones.
    """
    entries = []
    for way, text, extra in ((0, word, 0), (1, F.reverse(word), 1)):
        sizes = [F.floor((F.length(word) + extra + more) / 2).cast("int") for more in (0, -1, 1)]
        own = F.struct(F.lit(way).alias("way"), F.substring(text, F.lit(1), sizes[0]).alias("half"), text.alias("text"), F.lit(True).alias("asks"))
        other = F.when(sizes[1] < sizes[0], sizes[1]).otherwise(sizes[2])
        half = F.substring(text, F.lit(1), other).alias("half")
        entries += [own, F.struct(F.lit(way).alias("way"), half, text.alias("text"), F.lit(False).alias("asks"))]
    return F.explode(F.array(*entries))


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within groups of (``way``, ``half``, ``part``), which arrive in order; small groups share an index."""

    def near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for way in (0, 1):
            mine = rows.filter(pa.compute.equal(rows["way"], way)).to_pandas()
            known = mine[mine["known"]].drop_duplicates("text")
            asking = mine[mine["asks"]].drop_duplicates("text")
            if known.empty or asking.empty:
                continue
            index, counts = WordIndex(known["text"].tolist()), known["n"].to_numpy()
            texts = known["text"].to_numpy()
            for start in range(0, len(asking), INDEX_WORDS):
                words = asking["text"].iloc[start : start + INDEX_WORDS].tolist()
                exact = np.array([(len(w) + way) // 2 for w in words])
                pairs = np.unique(np.stack(one_edit_apart(index, words, exact)), axis=1)
                turned = slice(None, None, -1 if way else 1)
                columns = [[words[i][turned] for i in pairs[0]], [t[turned] for t in texts[pairs[1]]], counts[pairs[1]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows]).combine_chunks()
        if len(rows) < 2 * INDEX_WORDS:
            waiting = rows
            continue
        last = {c: rows[c][len(rows) - 1].as_py() for c in ("way", "half", "part")}
        open_group = pa.compute.and_(
            pa.compute.equal(rows["half"], last["half"]),
            pa.compute.and_(pa.compute.equal(rows["way"], last["way"]), pa.compute.equal(rows["part"], last["part"])),
        )
        yield from near(rows.filter(pa.compute.invert(open_group)))
        waiting = rows.filter(open_group)
    if waiting is not None:
        yield from near(waiting)


#: Every part of a group's words asks every part's index: those of one part are known in a row
#: of places, and ask in a column of them.
PLACES = """
concat(
  transform(sequence(0, parts - 1), i -> struct(mine * parts + i as part, true as known, asks and i = mine as asks)),
  transform(
    filter(sequence(0, parts - 1), i -> asks and i <> mine),
    i -> struct(i * parts + mine as part, false as known, true as asks)
  )
)
"""


def near_words(counts: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(``word``, ``near``, ``near_n``): every ordered pair of words in ``counts`` that one edit turns into each other.

    An index holds about ``index_words`` words. A half that more words share is split into
    parts, so no task depends on how many share it.
    """
    entries = counts.select(halves(F.col("word")).alias("entry"), "n").select("entry.*", "n")
    parts = F.ceil(F.count("*") / index_words).cast("int")
    crowded = entries.groupBy("way", "half").agg(parts.alias("parts")).where("parts > 1")
    entries = entries.join(crowded, ["way", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    entries = entries.withColumn("mine", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int"))
    dealt = entries.select("way", "half", "text", "n", F.explode(F.expr(PLACES)).alias("place"))
    dealt = dealt.select("way", "half", "place.*", "text", "n")
    # searching costs far more than its few bytes suggest, so the number of tasks follows the words
    tasks = -(-counts.count() // index_words) or 1
    dealt = dealt.repartition(tasks, "way", "half", "part").sortWithinPartitions("way", "half", "part")
    return dealt.mapInArrow(search, "word string, near string, near_n long").distinct()


def group_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Each row of ``counts`` (``word``, ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's ``form`` is its near word with most occurrences (of several, the first in
    code-point order), if it has at least ``ratio`` times as many as the word. ``root`` is the
    last one reached by going from form to form, or the word itself. Counts grow on every
    step, so the way there is short.
    """
    counts = stored(counts, "word-counts")
    best = F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best, F.max("near_n").alias("form_n"))
    words = counts.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long")))
    led = F.col("form_n") >= ratio * F.col("n")
    words = words.withColumn("form", F.when(led, F.col("form"))).withColumn("form_n", F.when(led, F.col("form_n")))
    words = stored(words, "word-forms")

    # after each turn a link skips twice as many forms
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left")
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    found = words.join(links.select("word", "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
