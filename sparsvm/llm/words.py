"""Words as numbers, and hashes of word sequences, for operators that slide over texts."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

from sparsvm.llm.pieces import Numbers

FACTOR = np.uint64(0xD6E8FEB86659FD93)  # odd, with its bits well spread


class Vocabulary:
    """Numbers the words that come up and hashes each of them once.

    It starts anew when it holds max_words, which bounds its memory. Word numbers are
    good until the next call, hashes always.
    """

    def __init__(self, max_words: int = 500_000):
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.index, self.words, self.hashes = Numbers(), [], np.zeros(0, np.uint64)

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all words of all texts, one text after the other."""
        if len(self.words) > self.max_words:
            self._clear()
        found = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if new := self.index.fresh:
            self.words += new
            self.hashes = np.concatenate([self.hashes, np.array([xxhash.xxh3_64_intdigest(w) for w in new], np.uint64)])
            self.index.fresh = []
        return found

    def hashes_of(self, words: list[bytes]) -> np.ndarray:
        numbers = self.numbers([words])
        return self.hashes[numbers]


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` neighbouring values."""
    joined = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for j in range(length):
        joined = (joined ^ hashes[j : j + len(joined)]) * FACTOR
        joined ^= joined >> np.uint64(32)
    return joined


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` neighbouring values, the position of its first smallest one."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at
