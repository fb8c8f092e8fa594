"""Hashed words and character n-grams of many texts at once, without a loop.

With P an odd number, S(i) the sum of c(j) * P**j over the characters before i,
and all arithmetic modulo 2**64, (S(e) - S(b)) * P**-b depends on the characters
from b to e only.  Every stretch is thus hashed from two prefix sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.full((2, size), (_FACTOR, _INVERSE)[0], np.uint64)
    both[1] = _INVERSE
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


class Characters:
    """The characters of texts laid end to end, each text between two spaces."""

    def __init__(self, texts: list[str], word_character):
        # The last spaces leave room for an n-gram after the last character.
        joined = " " + " ".join(texts) + " " * 8
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) + 1 for t in texts])
        self.begin = np.cumsum(lengths) - lengths
        self.in_word = word_character(self.points)
        size = 1 << max(16, (len(self.points) + 1).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(self.points) + 1, np.uint64)
        # All characters outside words count as the same one.
        values = np.where(self.in_word, self.points, 32).astype(np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:], dtype=np.uint64)

    def hashed(self, begin: np.ndarray, end: np.ndarray, bits: int) -> np.ndarray:
        """Bucket of each stretch, among 2**bits."""
        mixed = (self.sums[end] - self.sums[begin]) * self.inverse[begin]
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MIX
        return (mixed >> np.uint64(64 - bits)).astype(np.int32)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends."""
        edge = np.flatnonzero(np.diff(self.in_word, prepend=False, append=False))
        return edge[::2], edge[1::2]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All stretches of ``size`` characters that lie in a word and its edges."""
        inner = np.ones(len(self.points) - size + 1, bool)
        for k in range(1, size - 1):
            inner &= self.in_word[k:k + len(inner)]
        begin = np.flatnonzero(inner)
        return begin, begin + size

    def text_of(self, begin: np.ndarray) -> np.ndarray:
        """The text that each stretch belongs to."""
        return np.maximum(np.searchsorted(self.begin, begin, side="right") - 1, 0)


def visible(points: np.ndarray) -> np.ndarray:
    """Characters other than ASCII white space make words."""
    return (points != 32) & ((points < 9) | (points > 13))


def alphanumeric(points: np.ndarray) -> np.ndarray:
    """ASCII letters and digits and all characters beyond ASCII make words."""
    lower = points | 32
    return (points > 127) | ((lower >= 97) & (lower <= 122)) | ((points >= 48) & (points <= 57))
