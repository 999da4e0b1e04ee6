"""Polynomial hashes of any span of a text, from one pass over its bytes."""

from __future__ import annotations

import numpy as np

WIDE = np.uint64


class RollingHash:
    """Prefix polynomials modulo 2**64; two spans with equal bytes get equal hashes.

    Bytes stand for random 64-bit numbers and results are mixed, so that every bit
    of a hash depends on every byte of its span. ``seed`` picks a family: hashes of
    two seeds are independent of each other.
    """

    def __init__(self, seed: int):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.letters = draw.integers(0, 2**64, 256, dtype=WIDE)
        self.base = int(draw.integers(0, 2**61)) * 8 + 5
        self.powers = self.inverses = np.ones(1, dtype=WIDE)

    def prefix(self, text: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of ``text`` (uint8), the empty one first."""
        if len(self.powers) <= len(text):
            size = 2 * len(text) + 1024
            for name, factor in (("powers", self.base), ("inverses", pow(self.base, -1, 2**64))):
                row = np.full(size, factor, dtype=WIDE)
                row[0] = 1
                setattr(self, name, np.multiply.accumulate(row))
        sums = np.zeros(len(text) + 1, dtype=WIDE)
        np.cumsum(self.letters[text] * self.powers[: len(text)], out=sums[1:])
        return sums

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``text[starts[i]:ends[i]]``."""
        x = (prefix.take(ends) - prefix.take(starts)) * self.inverses.take(starts)
        x ^= x >> WIDE(32)
        x *= WIDE(0xD6E8FEB86659FD93)
        x ^= x >> WIDE(32)
        x *= WIDE(0xD6E8FEB86659FD93)
        x ^= x >> WIDE(32)
        return x


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``text`` joined by single spaces, as bytes, and where each starts and ends."""
    words = text.split()
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    return np.frombuffer(b" ".join(words), dtype=np.uint8), ends - sizes, ends
