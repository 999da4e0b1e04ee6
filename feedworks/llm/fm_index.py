"""Find words one edit apart with a full-text index: half of a word matches exactly, the rest with one error."""

from __future__ import annotations

import numpy as np

#: Interval borders that are followed at a time; bounds the memory of a search.
STATES = 1 << 20


def letters(words: list[str]) -> np.ndarray:
    """The code points of all words, one after another."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of ``text`` in order, by doubling the compared length; no two suffixes are equal."""
    order = np.argsort(text, kind="stable")
    rank, step = np.empty(len(text), np.int64), 1
    while True:
        values = text[order]
        rank[order] = np.cumsum(np.r_[0, values[1:] != values[:-1]])
        if rank[order[-1]] == len(text) - 1:
            return order
        after = np.r_[rank[step:] + 1, np.zeros(min(step, len(text)), np.int64)]
        text = rank * (len(text) + 1) + after[: len(text)]
        order, step = np.argsort(text, kind="stable"), step * 2


class WordIndex:
    """An index over distinct words, each ended by a delimiter, that extends matches to the right.

    The text holds the words backwards, so each step of the search puts the next letter
    before what has matched. ``border(c, i)`` ranks suffixes that start with letter ``c``:
    applied to both ends of an interval of suffixes it gives the interval extended by ``c``.
    """

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        codes = letters(words)
        self.alphabet, codes = np.unique(codes, return_inverse=True)
        # word i, reversed, then a delimiter; every delimiter is a letter of its own and sorts before the others
        ends = np.cumsum(lengths + 1) - 1
        text = np.empty(len(codes) + len(words), np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        places = np.flatnonzero(inside)
        owner = np.repeat(np.arange(len(words)), lengths)
        starts = ends - lengths
        text[starts[owner] + ends[owner] - 1 - places] = codes + len(words)
        text[ends] = np.arange(len(words))
        self.words, self.size = len(words), len(text)
        order = suffix_ranks(text)
        before = np.maximum(text[order - 1] - len(words) + 1, 0)
        self.keys = np.sort(before * self.size + np.arange(self.size))
        self.whole = np.searchsorted(ends, order)

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Letters as the index numbers them, from 1; letters it lacks get a number without matches."""
        found = np.searchsorted(self.alphabet, points)
        known = found < len(self.alphabet)
        known[known] = self.alphabet[found[known]] == points[known]
        return np.where(known, found + 1, len(self.alphabet) + 1)

    def border(self, code: np.ndarray, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, code * self.size + place)

    def complete(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each interval's match makes up in full, or -1."""
        first, last = np.searchsorted(self.keys, low), np.searchsorted(self.keys, high)
        return np.where(last > first, self.whole[self.keys[np.minimum(first, self.size - 1)] % self.size], -1)


def one_edit_apart(index: WordIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``words``, indexed word) that share the first ``exact`` letters and differ by one edit after them.

    The edit is one letter inserted, deleted or replaced. Pairs may repeat.
    """
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    pattern = np.r_[index.codes(letters(words)), 0]
    asked, found = [], []
    every = np.arange(1, len(index.alphabet) + 1)

    def extend(state: tuple[np.ndarray, ...], code: np.ndarray) -> tuple[np.ndarray, ...]:
        word, at, low, high = state
        return word, at + 1, index.border(code, low), index.border(code, high)

    def pick(state: tuple[np.ndarray, ...], mask: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(part[mask] for part in state)

    def finish(state: tuple[np.ndarray, ...]) -> None:
        """Follow matches that have their error already to the ends of their words."""
        while len(state[0]):
            ended = state[1] == lengths[state[0]]
            if ended.any():
                near = index.complete(*pick(state, ended)[2:])
                asked.append(state[0][ended][near >= 0])
                found.append(near[near >= 0])
                state = pick(state, ~ended)
            state = extend(state, pattern[starts[state[0]] + state[1]])
            state = pick(state, state[3] > state[2])

    n = len(words)
    state = (np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, index.words))
    while len(state[0]):
        word, at, low, high = state
        free = at >= exact[word]
        step = max(1, STATES // max(len(every), 1))
        for start in range(0, len(word), step):
            word, at, low, high = pick(state, slice(start, start + step))
            ready, ended = free[start : start + step], at == lengths[word]
            here = np.where(ended, 0, pattern[starts[word] + at * ~ended])
            skip = ready & ~ended
            finish((word[skip], at[skip] + 1, low[skip], high[skip]))
            owner = np.repeat(np.flatnonzero(ready), len(every))
            code = np.tile(every, int(ready.sum()))
            other = code != here[owner]
            owner, code = owner[other], code[other]
            below, above = index.border(code, low[owner]), index.border(code, high[owner])
            some = above > below
            owner, below, above = owner[some], below[some], above[some]
            finish((word[owner], at[owner], below, above))
            more = ~ended[owner]
            owner = owner[more]
            finish((word[owner], at[owner] + 1, below[more], above[more]))
        state = pick(state, state[1] < lengths[state[0]])
        state = extend(state, pattern[starts[state[0]] + state[1]])
        state = pick(state, state[3] > state[2])
    return np.concatenate([*asked, np.zeros(0, np.int64)]), np.concatenate([*found, np.zeros(0, np.int64)])
