"""Words as numbers, for operators that compare texts by runs of words.

A word is a run of characters without white space, in lower case and without
punctuation.  Runs of punctuation alone are no words.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash

PUNCTUATION = re.compile(r"[\W_]+")
#: Spellings that a task remembers the numbers of; beyond this it starts anew.
MOST_CACHED = 1_000_000
NO_WORD = -1


def word_hash(word: str) -> int:
    """A hash from 0 to 2**63 - 1."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1


class WordNumbers(dict):
    """The number of each spelling met so far, as ``number`` gives it for the plain word."""

    def __init__(self, number: Callable[[str], int] = word_hash):
        self.number = number

    def __missing__(self, spelling: str) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        word = spelling.lower()
        if not word.isalnum():
            word = PUNCTUATION.sub("", word)
        self[spelling] = value = self.number(word) if word else NO_WORD
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words, in order."""
        spellings = (text or "").split()
        numbers = np.fromiter(map(self.__getitem__, spellings), np.int64, len(spellings))
        return numbers[numbers != NO_WORD]


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words; one for all words if there are fewer, none without words."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    words, out = words.astype(np.uint64), np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
