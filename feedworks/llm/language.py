"""Tell a text's language by piece probabilities, summed over every way to cut its words into pieces."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.rolling import RollingHash

LETTERS, BREAK = re.compile(r"[^\W\d_]+"), re.compile(r"[\W\d_]")
#: Characters of text, and words remembered, at a time; a block goes on to the end of its last word.
TEXT_BLOCK, MEMORY = 1 << 21, 1 << 19
#: Bytes of words in a lattice at a time; a longer word has a lattice to itself.
BATCH = 1 << 17
#: How to multiply and add, nothing and one: for probabilities, and for their logarithms, which never underflow.
PLAIN, LOGS = (np.multiply, np.add, 0.0, 1.0), (np.add, np.logaddexp, -np.inf, 0.0)


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a tokenizer's rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Found(NamedTuple):
    """The pieces in ``words`` words of at most ``longest`` bytes, in steps of equal start and length.

    A step holds the places where its pieces start, where they end, and the pieces. The
    place before byte ``i`` of word ``w`` is ``i * words + w``. Steps are in order of start.
    """

    words: int
    longest: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class Lattice:
    """All pieces of a fixed vocabulary in a set of words, and sums over the paths through them."""

    def __init__(self, pieces: list[bytes]):
        self.hash, self.tables = RollingHash(3), []
        # beginnings of pieces are kept too: where none is found, no longer piece can be
        known = {p[:size]: -1 for p in pieces for size in range(1, len(p))}
        known |= {p: i for i, p in reversed(list(enumerate(pieces)))}
        sized: dict[int, list[bytes]] = {}
        for piece in known:
            sized.setdefault(len(piece), []).append(piece)
        for size in range(1, max(sized, default=0) + 1):
            text = np.frombuffer(b"".join(sized[size]), dtype=np.uint8)
            starts = np.arange(len(sized[size])) * size
            hashes = self.hash.spans(self.hash.prefix(text), starts, starts + size)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], np.array([known[p] for p in sized[size]], dtype=np.int64)[order]))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, Found]:
        """Word lengths, and every piece at every place of the words."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        longest = int(sizes.max(initial=0))
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        prefix, first = self.hash.prefix(text), np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(text)) - first[word]
        place, rest = start * len(words) + word, sizes[word] - start
        at = np.argsort(start.astype(np.min_scalar_type(longest)), kind="stable")
        steps = []
        for size, (hashes, ids) in enumerate(self.tables, 1):
            at = at[rest[at] >= size]
            spans = self.hash.spans(prefix, at, at + size)
            near = np.searchsorted(hashes, spans).clip(max=len(hashes) - 1)
            same = hashes[near] == spans
            at, piece = at[same], ids[near[same]]
            if not len(at):
                break
            begin, piece = place[at[piece >= 0]], piece[piece >= 0]
            heads = np.flatnonzero(np.diff(begin // len(words), prepend=-1))
            for low, high in zip(heads, np.append(heads[1:], len(begin))):
                steps.append((begin[low:high], begin[low:high] + size * len(words), piece[low:high]))
        return sizes, Found(len(words), longest, sorted(steps, key=lambda step: step[0][0] // len(words)))

    @staticmethod
    def forward(found: Found, odds: np.ndarray, rule: tuple = PLAIN) -> np.ndarray:
        """Probability of every word's first bytes: sums over all segmentations, one column per language.

        ``odds`` has a row per piece. With the rule ``LOGS`` it holds logarithms, and so does the result.
        """
        times, plus, nothing, one = rule
        sums = np.full(((found.longest + 1) * found.words, odds.shape[1]), nothing)
        sums[: found.words] = one
        for begin, end, piece in found.steps:
            sums[end] = plus(sums[end], times(sums[begin], odds[piece]))
        return sums.reshape(found.longest + 1, found.words, -1).swapaxes(0, 1)

    @staticmethod
    def backward(sizes: np.ndarray, found: Found, odds: np.ndarray, rule: tuple = PLAIN) -> np.ndarray:
        """Probability of every word's rest from each byte on."""
        times, plus, nothing, one = rule
        sums = np.full(((found.longest + 1) * found.words, odds.shape[1]), nothing)
        sums[sizes * found.words + np.arange(found.words)] = one
        for begin, end, piece in reversed(found.steps):
            sums[begin] = plus(sums[begin], times(sums[end], odds[piece]))
        return sums.reshape(found.longest + 1, found.words, -1).swapaxes(0, 1)


def cut(word: str) -> bytes:
    """A word as the vocabulary writes it: UTF-8 after a space."""
    return b" " + word.encode()


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, in the same order, the columns of their piece probabilities."""

    pieces: list[bytes]
    languages: list[str] = field(default_factory=list)
    odds: np.ndarray | None = None


def batches_of(words: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Places of ``words`` in batches for a lattice: words of like length together, so that short ones don't wait for long ones."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(sizes, kind="stable")
    number = np.cumsum(sizes[order]) // BATCH
    yield from np.split(order, np.flatnonzero(np.diff(number)) + 1) if len(order) else ()


def text_blocks(text: str) -> Iterator[str]:
    """``text`` in blocks of about ``TEXT_BLOCK`` characters that cut no word."""
    start = 0
    while start < len(text):
        gap = BREAK.search(text, start + TEXT_BLOCK)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def fit_languages(
    docs: DataFrame,
    pieces: list[bytes],
    per_language: int = 1000,
    rounds: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn piece probabilities from the words of at most ``per_language`` whole texts of each language.

    Texts are picked by their hash; copies count once. Expectation maximisation: each
    round counts the pieces that all segmentations of the words expect, then makes
    the counts the new probabilities. Null languages and texts are ignored.
    """

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [word for block in text_blocks(text) for word in LETTERS.findall(block.lower())])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = dict(rows.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(pieces)
    # a fixed share of each language's hash range holds the sample; the limit settles the rest
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, 2 * per_language / sizes[lang]))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    near = rows.where(draw < share[F.col("lang")]).groupBy("lang", draw.alias("draw")).agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    picked = near.withColumn("place", place).where(F.col("place") <= per_language)
    counted = picked.select("lang", F.explode(words_of("text")).alias("word")).groupBy("word", "lang").count().collect()
    if not counted:
        return LanguageModel(pieces)
    spelled = sorted({row["word"] for row in counted})
    number = {word: i for i, word in enumerate(spelled)}
    words, times = [cut(word) for word in spelled], np.zeros((len(spelled), len(languages)))
    for word, lang, count in counted:
        times[number[word], languages.index(lang)] = count
    lattice = Lattice(pieces)
    odds = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        expected, logs = np.zeros_like(odds), np.log(odds)
        for batch in batches_of(words):
            lengths, found = lattice.find([words[i] for i in batch])
            if not found.steps:
                continue
            ahead, behind = lattice.forward(found, logs, LOGS), lattice.backward(lengths, found, logs, LOGS)
            begin, end, piece = map(np.concatenate, zip(*found.steps))
            word = begin % found.words
            total = np.where(np.isfinite(behind[:, 0]), behind[:, 0], 0)
            flow = ahead[word, begin // found.words] + logs[piece] + behind[word, end // found.words] - total[word]
            flow = np.exp(flow) * times[batch[word]]
            for column in range(len(languages)):
                expected[:, column] += np.bincount(piece, flow[:, column], len(odds))
        # every piece that any language uses stays possible in the others
        expected += 0.5 * expected.sum(axis=1, keepdims=True) / expected.sum() + 1e-3
        odds = expected / expected.sum(axis=0)
    return LanguageModel(pieces, languages, odds)


class Scores(dict):
    """Word to row of ``table``, its log probability in each language; new words wait in ``fresh``."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice, self.fresh = model, Lattice(model.pieces), []
        self.table = np.zeros((0, len(model.languages)))
        self.logs = None if model.odds is None else np.log(model.odds)

    def __missing__(self, word: str) -> int:
        self.fresh.append(cut(word))
        self[word] = place = len(self)
        return place

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of every word in each language; 0 for words that no pieces make up."""
        lengths, found = self.lattice.find(words)
        # logarithms cost more, and only long words need them: no path is less likely than its rarest piece at every byte
        if found.longest * self.logs.min() > np.log(1e-300):
            total = self.lattice.forward(found, self.model.odds)[np.arange(len(words)), lengths]
            return np.log(total, out=np.zeros_like(total), where=total > 0)
        total = self.lattice.forward(found, self.logs, LOGS)[np.arange(len(words)), lengths]
        return np.where(np.isfinite(total), total, 0)

    def rows(self, words: list[str]) -> np.ndarray:
        """The table rows of ``words``."""
        places = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        known = len(self.table)
        self.table = np.append(self.table, np.zeros((len(self.fresh), self.table.shape[1])), axis=0)
        for batch in batches_of(self.fresh):
            self.table[known + batch] = self.score([self.fresh[i] for i in batch])
        self.fresh = []
        found = self.table[places]
        if len(self) > MEMORY:
            self.clear()
            self.table = self.table[:0]
        return found

    def totals(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every text in each language, and its number of words; texts are scored together."""
        total, counts = np.zeros((len(texts), len(self.model.languages))), np.zeros(len(texts), dtype=np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []

        def flush() -> None:
            owner = np.repeat(*np.array(owners, dtype=np.int64).reshape(-1, 2).T)
            for column, logs in enumerate(self.rows(words).T):
                total[:, column] += np.bincount(owner, logs, len(texts))
            counts[:] += np.bincount(owner, minlength=len(texts))
            words.clear()
            owners.clear()

        size = 0
        for i, text in enumerate(texts):
            for block in text_blocks(text or ""):
                found = LETTERS.findall(block.lower())
                words.extend(found)
                owners.append((i, len(found)))
                size += len(block)
                if size >= TEXT_BLOCK:
                    flush()
                    size = 0
        flush()
        return total, counts


def detect_language(model: LanguageModel, text: Column, unknown: str = "und") -> Column:
    """Struct (``lang_pred``, ``score``) of a whole text: its likeliest language and that one's probability.

    ``unknown`` with score 0 where the text is null or has no letter, and for a model
    without languages. Ties go to the first language in order.
    """

    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = Scores(model)
        for texts in batches:
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [unknown] * len(texts), "score": 0.0})
                continue
            total, counts = scores.totals(texts.tolist())
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.where(counts > 0, np.array(model.languages, dtype=object)[best], unknown)
            yield pd.DataFrame({"lang_pred": names, "score": np.where(counts > 0, score, 0.0)})

    return detect(text)
