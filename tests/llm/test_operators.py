"""Each corpus operator against a brute-force model or the law it promises, over small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedworks.llm import language, mixing, nearest, packing, passages, quality, repeats, sharding, simhash, sketches, suffixes
from feedworks.llm.graph import components

SCHEMA = "doc_id long, text string, source string, copies int, size string"


def made_up_texts() -> list[tuple]:
    """Nulls, blanks, periodic and shared passages, copies, a null id and columns named like new ones."""
    draw = random.Random(3)
    base = " ".join(draw.choice(["ab", "c", "dé", "x", "Of"]) for _ in range(400))
    texts = ["a " * 300, "a " * 150 + "b " + "a " * 150, base, base[:300] + "ZZ" + base[310:], base[7:], None, "", " \n"]
    texts += ["x" * n for n in (199, 200, 201)] + [base, base.upper()]
    texts += [f"{draw.random()} {base[200 : 350 + i]} {draw.random()}" for i in range(20)]
    rows = [(i, text, [None, "a", "b", "é"][i % 4], 7, "s") for i, text in enumerate(texts)]
    return [*rows, (None, base[50:600], "a", 7, "s")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select("doc_id", *columns).collect()}


def words(text):
    return (text or "").encode().split()


def test_repeated_strings_match_brute_force(docs, nothing):
    texts = {row[0]: (row[1] or "").encode() for row in made_up_texts()}
    counts = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    want = {}
    for key, text in texts.items():
        drop = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                drop[i : i + 200] = True
        spans = int((np.diff(drop, prepend=False) & drop).sum())
        want[key] = bytes(np.frombuffer(text, np.uint8)[~drop]), len(text), int(drop.sum()), spans
    assert by_id(suffixes.cut_repeated_strings(docs), "__cut.*") == want
    assert suffixes.drop_repeated_strings(docs).columns == docs.columns
    assert suffixes.cut_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 0])
def test_one_place_of_each_repeated_string_can_stay(docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    keyed = docs.select("doc_id", "text", suffixes.document_key("doc_id", "text").alias("doc")).orderBy("doc").collect()
    seen, want = set(), {}
    for row in keyed:
        text = (row.text or "").encode()
        drop = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            drop[i : i + 200] |= text[i : i + 200] in seen
            seen.add(text[i : i + 200])
        want[row.doc_id] = (bytes(np.frombuffer(text, np.uint8)[~drop]),)
    assert by_id(suffixes.cut_repeated_strings(docs, keep_one=True), "__cut.kept") == want


def test_equal_hashes_of_different_text_remove_nothing(spark, monkeypatch):
    draw = random.Random(9)
    texts = [(i, " ".join(str(draw.random()) for _ in range(40)), "a", 7, "s") for i in range(30)]
    docs = spark.createDataFrame(texts, SCHEMA)
    honest = repeats.Runs.runs

    def colliding(self, text):
        for anchor, run, *rest in honest(self, text):
            yield anchor * 0, run * 0, *rest

    monkeypatch.setattr(repeats.Runs, "runs", colliding)  # every anchor and first hash the same
    assert all(row.n_removed == 0 for row in passages.drop_repeated_passages(docs).collect())
    assert repeats.repeated_runs(repeats.keyed(docs, "doc_id", "text"), lambda: repeats.Runs(repeats.byte_spans, 200, 50)).count() > 0
    runs = suffixes.repeated_strings(repeats.keyed(docs, "doc_id", "text"), 200, 50)
    assert runs.count() == 0



def test_repeated_passages_match_brute_force(docs, nothing):
    seen, want = set(), {}
    for key, text in sorted((r[:2] for r in made_up_texts()), key=lambda r: (r[0] is not None, r[0])):
        tokens, drop = words(text), set()
        for i in range(len(tokens) - 19):
            window = tuple(tokens[i : i + 20])
            drop.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        want[key] = b" ".join(w for i, w in enumerate(tokens) if i not in drop).decode(), len(tokens), len(drop)
    assert by_id(passages.drop_repeated_passages(docs), "text", "n_words", "n_removed") == want
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_simhash_groups_match_brute_force(docs, nothing):
    prints = {}
    for key, text, *_ in made_up_texts():
        tokens = words((text or "").encode().lower().decode())
        shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    groups = {key: {key} for key in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for key in groups[b]:
                    groups[key] = groups[a]
    want = {k: (prints[k], min((x for x in groups[k] if x is not None), default=None)) for k in prints}
    got = by_id(simhash.simhash_groups(docs), "simhash", "component_id")
    assert {k: (v[0] % 2**64, v[1]) for k, v in got.items()} == want
    kept = simhash.drop_near_copies(docs)
    assert kept.count() == len({v[1] for v in want.values()}) and kept.columns == docs.columns
    assert simhash.simhash_groups(nothing).count() == 0


def test_mix_reaches_targets_within_the_cap(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else f"s{i % 5}", 1, "s") for i in range(6000)] + [(None, None, None, 1, "s")]
    mixed = mixing.with_copies(spark.createDataFrame(rows, SCHEMA)).select("source", "__mix.*").collect()
    taken, total = defaultdict(int), sum(r["size"] for r in mixed)
    for r in mixed:
        taken[r["source"]] += r["size"] * r["copies"]
        assert r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] + 1e-6
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 0.1 * t + 1 for s, t in targets.items())
    assert mixing.mix_sources(nothing).columns == nothing.columns and mixing.mix_sources(nothing).count() == 0


def test_shards_are_full_gapless_and_move_little(spark, docs, nothing):
    rows = spark.createDataFrame([(i % 900, f"t{i % 900}", "a", 1, "s") for i in range(1003)], SCHEMA).union(docs)
    placed = sharding.shard_documents(rows, shards=7).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == rows.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["text_crc32"] for r in placed} == {zlib.crc32((r[0] or "").encode()) for r in rows.select("text").collect()}
    assert sharding.shard_documents(nothing).count() == 0
    cells = {c: 5 for c in range(4096)}
    before, after = ({(p[0], p[3]) for p in sharding.fill_ring(cells, n, 128, 4096, 0.25)} for n in (20, 21))
    assert len(before & after) > 0.7 * len(before)


def test_length_buckets_are_optimal_and_batches_fit(docs, nothing):
    histogram = {1: 9, 2: 1, 5: 4, 6: 4, 20: 1}
    lengths = sorted(histogram)

    def cost(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in histogram.items())

    best = min(cost((a, b, 20)) for a in lengths for b in lengths)
    assert cost(packing.best_bounds(histogram, 3)) == best
    packed = packing.pack_batches(docs, buckets=3, batch_tokens=1000).collect()
    batches = Counter((r["padded_length"], r["batch"]) for r in packed)
    assert len(packed) == docs.count() and all(r["n_tokens"] == len(words(r["text"])) <= r["padded_length"] for r in packed)
    assert all(n == 1 or n * size <= 1000 for (size, _), n in batches.items() if size)
    assert packing.pack_batches(nothing).count() == 0


def test_bounds_of_long_documents_are_exact():
    draw = np.random.default_rng(4)
    for _ in range(50):
        histogram = {int(x): int(n) for x, n in zip(draw.integers(0, 20_000, 9), draw.integers(1, 99, 9))}
        *inner, longest = sorted(histogram)

        def cost(bounds):
            return sum(n * min(b for b in bounds if b >= x) for x, n in histogram.items())

        bounds = packing.best_bounds(histogram, 4)
        assert len(bounds) <= 4 and cost(bounds) == min(cost((*some, longest)) for some in combinations(inner, 3))


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    ring = [(i, 300 + (i + 1) % 9) for i in range(300, 309)]
    links = spark.createDataFrame(chain + star + ring + [(5, 5)], "a long, b long")
    found = {(r["node"], r["root"]) for r in components(links).collect()}
    assert found == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in (7, *range(200, 230))} | {(i, 300) for i in range(300, 309)}


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_hot_keys_join_like_others(spark, monkeypatch, how):
    monkeypatch.setattr(repeats, "HOT", 4)
    rows = repeats.stored(spark.range(300).select(F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 30).alias("key"), "id"), "rows")
    keys = rows.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("least")).where("key % 2 = 0")
    found = repeats.matched(rows, keys, ["key"], how)
    assert Counter(found.collect()) == Counter(rows.join(keys.drop("copies"), "key", how).collect())
    assert "BroadcastHashJoin" in found._jdf.queryExecution().toString()


def test_sketches_follow_the_next_document(docs, nothing):
    rows = sorted((r[:2] for r in made_up_texts()), key=lambda r: (r[0] is not None, r[0]), reverse=True)
    got = by_id(sketches.sketch_edits(docs, runs=4), "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next")
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        assert got[key][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert all(0 <= x <= 1 for x in got[key][3:]) and bool(got[key][2]) == bool(words(text))
    assert got[2][2] == got[11][2] != got[12][2]
    assert sketches.sketch_edits(nothing).count() == 0 and sketches.sketch_documents(docs).count() == docs.count()


def test_nearest_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.standard_normal(16).tolist() for i in range(400)} | {i: [1.0] * 16 for i in range(400, 460)}
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") % 100 == 0, k=5)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    exact = {k: np.array(v, dtype=np.float32).astype(float) for k, v in vectors.items()}
    for query in (0, 100, 200, 300, 400):
        ranked = sorted((float(np.linalg.norm(exact[k] - exact[query])), k) for k in exact if k != query)
        assert [got[query, i + 1] for i in range(5)] == [(k, pytest.approx(d)) for d, k in ranked[:5]]
    assert len(got) == 25


def sentences(lexicon: str, seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choice(lexicon.split()) for _ in range(60)) for _ in range(n)]


def test_quality_and_language_hold_up_on_unseen_texts(spark, docs, nothing):
    english, german = "the of and house water sings under morning light", "der und nicht Haus Wasser singt unter Morgen Licht"
    good, bad = sentences(english, 1, 60) + sentences(german, 2, 60), [t.replace(" ", "!!$ ").upper() for t in sentences(english, 3, 60)]
    rows = [(i, t, None, 1, "s") for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    kept = {r["doc_id"] for r in quality.keep_good(table, model).collect()}
    assert kept == set(range(120))
    scores = docs.select(quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    assert quality.keep_good(nothing, quality.fit_quality(nothing, labels)).count() == 0

    pieces = [bytes([b]) for b in range(256)] + [b" the", b" und", b"er", b"ing", b"ight"]
    known = table.where("doc_id < 120").withColumn("lang", F.when(F.col("doc_id") < 60, "en").otherwise("de"))
    tongue = language.fit_languages(known.where("doc_id % 2 = 0"), pieces)
    told = known.select("lang", language.detect_language(tongue, F.col("text")).alias("found"))
    assert told.where("lang <> found.lang_pred").count() == 0
    odd = by_id(docs.select("doc_id", language.detect_language(tongue, F.col("text")).alias("found")), "found.*")
    assert odd[5] == odd[6] == odd[7] == ("und", 0.0)
    empty = language.fit_languages(known.limit(0), pieces)
    assert known.select(language.detect_language(empty, F.col("text")).alias("x")).where("x.lang_pred <> 'und'").count() == 0


def test_segmentations_are_summed():
    lattice = language.Lattice([b"a", b"b", b"ab"])
    odds = np.array([[0.5], [0.3], [0.2], [0.0]])
    sizes, found = lattice.find([b"ab", b"aab", b"c"])
    total = lattice.forward(found, odds)[np.arange(3), sizes, 0]
    assert total == pytest.approx([0.5 * 0.3 + 0.2, 0.5 * (0.5 * 0.3 + 0.2), 0])
    assert lattice.backward(sizes, found, odds)[:, 0, 0] == pytest.approx(total)


def test_long_pieces_and_words_count_whole():
    pieces = [b" ", b"a", b"b", b" " + b"ab" * 20]
    model = language.LanguageModel(pieces, ["x", "y"], np.array([[0.1, 0.1], [0.2, 0.2], [0.2, 0.2], [0.5, 1e-9]]))
    scores = language.Scores(model)
    long = "ab" * 20
    logs = scores.rows([long, long + "a", "a" * 3000, "c"])
    assert logs[0] == pytest.approx(np.log([0.5 + 0.1 * 0.2**40, 1e-9 + 0.1 * 0.2**40]))
    assert logs[1] == pytest.approx(logs[0] + np.log(0.2))
    assert logs[2] == pytest.approx(np.log(0.1) + 3000 * np.log(0.2))
    assert logs[3] == pytest.approx(0)


def test_blocks_of_text_cut_no_word(monkeypatch):
    monkeypatch.setattr(language, "TEXT_BLOCK", 5)
    text = "one longerword, another 7 end"
    assert [w for block in language.text_blocks(text) for w in language.LETTERS.findall(block)] == language.LETTERS.findall(text)


def test_crowded_cores_are_counted_instead_of_sorted(spark, monkeypatch):
    draw = random.Random(5)
    passage = "".join(draw.choice("abcdefgh ") for _ in range(260))
    # made-up texts: one passage between different neighbours, some of which share their first letters
    texts = ["".join(draw.choice("xy") for _ in range(40)) + passage + "".join(draw.choice("xy") for _ in range(40)) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "a", 1, "s") for i, t in enumerate(texts)], SCHEMA)
    want = by_id(suffixes.cut_repeated_strings(table), "__cut.*")
    largest, sort = [], suffixes.sorted_repeats

    def watched(pieces, *options):
        largest.append(max((r["count"] for r in pieces.groupBy("core").count().collect()), default=0))
        return sort(pieces, *options)

    monkeypatch.setattr(suffixes, "sorted_repeats", watched)
    monkeypatch.setattr(suffixes, "CROWD", 8, raising=False)
    assert by_id(suffixes.cut_repeated_strings(table), "__cut.*") == want
    assert all(removed >= 260 for _, _, removed, _ in want.values())
    assert largest[0] <= 8


def test_unlike_documents_with_null_or_equal_ids_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey")]
    rows = [(key, text, "a", 1, "s") for key in (None, 1) for text in texts[2 * (key or 0) :][:2]]
    kept = simhash.drop_near_copies(spark.createDataFrame([*rows, *rows, (7, texts[0], "a", 1, "s")], SCHEMA)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_repeated_queries_get_all_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.standard_normal(8).tolist()) for i in range(1, 60)]
    one, other = draw.standard_normal(8).tolist(), draw.standard_normal(8).tolist()
    table = spark.createDataFrame([*vectors, (0, one), (0, one), (0, one), (0, other)], "vec_id long, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") == 0, k=5).collect()
    want = []
    for query in (one, other):
        ranked = sorted((float(np.linalg.norm(np.subtract(v, query))), i) for i, v in vectors)[:5]
        want += [(rank, i) for rank, (_, i) in enumerate(ranked, 1)]
    assert sorted((r["rank"], r["vec_id"]) for r in found) == sorted(want)


def test_merged_sketches_equal_the_sketch_of_all_shingles():
    draw = random.Random(6)
    sketcher = sketches.Sketcher(shingle=1)
    for _ in range(300):
        a, b = (" ".join(str(draw.randrange(60)) for _ in range(draw.choice([0, 1, 2, 5, 40]))) for _ in range(2))
        found = sketcher.merged(*(sketcher.sketch(text.encode()) for text in (a, b)))
        assert found.tolist() == sketcher.sketch(f"{a} {b}".encode()).tolist()


@pytest.mark.parametrize("dim", [1, 7, 64, 100])
def test_estimates_from_packed_bits_stay_within_their_error(dim):
    draw = np.random.default_rng(dim)
    queries, vectors = draw.standard_normal((20, dim)), draw.standard_normal((30, dim))
    estimate, error = nearest.inner_products(queries, nearest.words_of(vectors > 0))
    assert (np.abs(estimate - queries @ np.where(vectors > 0, 1, -1).T) <= error + 1e-9).all()


@pytest.mark.parametrize("count", [1, 2, 10, 57])
def test_places_grow_with_the_bounds_below(spark, count):
    bounds = sorted(random.Random(count).sample(range(100), count))
    places = spark.range(101).select("id", sketches.place_among(F.col("id"), bounds, "bigint").alias("place")).orderBy("id").collect()
    below = [sum(b < row.id for b in bounds) for row in places]
    assert all((a.place < b.place) == (x < y) and a.place <= b.place for a, b, x, y in zip(places, places[1:], below, below[1:]))
