"""Encode texts piece by piece, each distinct piece once per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], column: str, max_chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut record batches into runs of rows whose texts add up to about max_chars."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        begin = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= max_chars:
                yield batch.slice(begin, i + 1 - begin), texts[begin : i + 1]
                begin, size = i + 1, 0
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated index ranges start, start + 1, ... of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Numbers(dict):
    """Numbers keys in the order of their first lookup; fresh lists the keys numbered since it was emptied."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self.fresh.append(key)
        self[key] = number = len(self)
        return number


class PieceTable:
    """Token ids of pieces (words) seen so far.

    encode turns a list of new pieces into all their ids, one piece after the other,
    and the number of ids of each. The table starts anew when it holds max_pieces,
    which bounds its memory; results don't change.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_pieces: int = 600_000):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.numbers = Numbers()
        self.lengths = self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def lookup(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of pieces: all piece numbers, and each text's piece count."""
        if len(self.numbers) > self.max_pieces:
            self._clear()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        pieces = map(self.numbers.__getitem__, chain.from_iterable(texts))
        numbers = np.fromiter(pieces, np.int64, int(counts.sum()))
        if new := self.numbers.fresh:
            ids, lengths = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.numbers.fresh = []
        return numbers, counts

    def tokens_per_text(self, texts: list[list[str]]) -> np.ndarray:
        numbers, counts = self.lookup(texts)
        return per_text_sums(self.lengths[numbers], counts)

    def token_ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, one text after the other, and each text's token count."""
        numbers, counts = self.lookup(texts)
        lengths = self.lengths[numbers]
        return self.ids[ranges(self.starts[numbers], lengths)], per_text_sums(lengths, counts)


def per_text_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
