"""Byte-level BPE by guessing and checking.

Merging a word's bytes step by step is exact but slow. Instead, greedy longest match
proposes the tokens of a word. A proposal is what merging would give if and only if
every two neighbours, joined and merged on their own, come apart at the same place.
These pair checks are looked up for all new words at once; only words that fail one
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import read_table
from sparsvm.llm.pieces import PieceTable, slices

# How byte-level vocabularies split text: contractions, words, numbers and other
# signs, each with one leading space, and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE_RUN = re.compile(r"\s ")
# What an encoder remembers at most: encoded words and checked pairs of tokens.
MAX_PIECES, MAX_PAIRS = 300_000, 2_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Decoder:
    """The vocabulary of one tokenizer file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._read(json.load(file))

    def _read(self, spec: dict) -> None:
        letters = byte_letters()
        tokens = {t: i for t, i in spec["model"]["vocab"].items() if set(t) <= letters.keys()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*spec["model"]["vocab"].values(), *self.special.values()]))
        for token, i in tokens.items():
            self.bytes[i] = bytes(map(letters.__getitem__, token))
        self.vocab = {self.bytes[i]: i for i in tokens.values()}
        for text, i in self.special.items():
            self.bytes[i] = text.encode()

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


class BytePairEncoder(Decoder):
    """Encoder for byte-level BPE; words that it has met are looked up."""

    def _read(self, spec: dict) -> None:
        super()._read(spec)
        self.lengths: dict[bytes, list[int]] = {}  # of the tokens that start with two given bytes, longest first
        for length, begin in sorted({(len(t), t[:2]) for t in self.vocab}, reverse=True):
            self.lengths.setdefault(begin, []).append(length)
        letters = byte_letters()

        def token(part: str) -> int:
            return self.vocab[bytes(map(letters.__getitem__, part))]

        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(token(a), token(b)): (rank, token(a + b)) for rank, (a, b) in enumerate(merges)}
        self.size = len(self.bytes)
        self.checked = np.zeros(0, np.int64)  # pair codes in ascending order
        self.fits = np.zeros(0, bool)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.table = PieceTable(self.encode_pieces, MAX_PIECES)

    def merged(self, word: bytes) -> list[int]:
        """Merge a word's bytes exactly: always the pair of lowest rank, the leftmost first."""
        ids = [self.vocab[word[i : i + 1]] for i in range(len(word))]
        if len(ids) > 40:
            return self._merged_long(ids)
        find = self.merges.get
        found = [find(pair) for pair in zip(ids, ids[1:])]
        while best := min(filter(None, found), default=None):
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]))
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]))
        return ids

    def _merged_long(self, ids: list[int | None]) -> list[int]:
        """The same with a queue, for words whose pairs are too many to search each time."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(m[0], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (m := self.merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = self.merges[left, right][1], None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (m := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (m[0], a, ids[a], ids[b]))
        return [i for i in ids if i is not None]

    def proposed(self, word: bytes) -> list[int]:
        """The longest token that fits, again and again."""
        ids, begin, vocab = [], 0, self.vocab
        while begin < len(word):
            for length in self.lengths.get(word[begin : begin + 2], (1,)):
                if length <= len(word) - begin and (token := vocab.get(word[begin : begin + length])) is not None:
                    break
            else:
                length, token = 1, vocab[word[begin : begin + 1]]
            ids.append(token)
            begin += length
        return ids

    def pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens, joined and merged, gives the same two tokens."""
        if len(self.checked) > MAX_PAIRS:
            self.checked, self.fits = self.checked[:0], self.fits[:0]
        codes = left.astype(np.int64) * self.size + right
        new = np.setdiff1d(codes, self.checked)
        if len(new):
            fits = [self.merged(self.bytes[a] + self.bytes[b]) == [a, b] for a, b in zip(*map(np.ndarray.tolist, divmod(new, self.size)))]
            codes_now = np.concatenate([self.checked, new])
            order = np.argsort(codes_now, kind="stable")
            self.checked, self.fits = codes_now[order], np.concatenate([self.fits, fits])[order]
        return self.fits[np.searchsorted(self.checked, codes)]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the pieces that split gives, and the number of ids of each piece."""
        parts = [[p] if p in self.special else SPLIT.findall(p) for p in pieces]
        number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        raw = [w.encode() for w in number]
        found = [[self.special[w]] if w in self.special else self.proposed(b) for w, b in zip(number, raw)]
        owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
        ids = np.fromiter(chain.from_iterable(found), np.int64, len(owner))
        inside = owner[1:] == owner[:-1]
        wrong = inside.copy()
        wrong[inside] = ~self.pairs_fit(ids[:-1][inside], ids[1:][inside])
        for i in np.unique(owner[1:][wrong]).tolist():
            found[i] = self.merged(raw[i])
        encoded = [[t for w in p for t in found[number[w]]] for p in parts]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum())), lengths

    def split(self, text: str) -> list[str]:
        """Cut a text at places where a word is sure to end.

        A single space belongs to the word behind it, so the text can be cut before
        it. Texts with a space behind other white space, and those with special
        tokens, are cut by the full pattern.
        """
        if self.special_split is not None and any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return [w for p in parts for w in ([p] if p in self.special else SPLIT.findall(p))]
        if "\0" in text or SPACE_RUN.search(text):
            return SPLIT.findall(text)
        return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=1)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


@lru_cache(maxsize=1)
def load_decoder(path: str) -> Decoder:
    return Decoder(path)


def _encoded(encoder: BytePairEncoder, texts: list[str | None]) -> pa.ListArray:
    ids, counts = encoder.table.token_ids([encoder.split(t or "") for t in texts])
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def _decoded(decoder: Decoder, lists: pa.ListArray) -> pa.StringArray:
    ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    return pa.array([decoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string())


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Encode every text: doc_id and ids (array of int), one row per row of docs.

    tokenizer is the path of a byte-level BPE file that every executor can open. No
    special tokens are added; those that stand in a text get their own ids. A null
    or empty text has no ids. With decode, the column text holds what decode_ids makes
    of the ids; both are then done by the same Python workers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch, texts in slices(batches, "text", 1_000_000):
            columns = {"doc_id": batch.column("doc_id"), "ids": _encoded(encoder, texts)}
            if decode:
                columns["text"] = _decoded(encoder, columns["ids"])
            yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()  # workers outlive their tasks

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(encode, "doc_id long, ids array<int>" + ", text string" * decode)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode every id list: doc_id, ids and text. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = load_decoder(tokenizer)
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, _decoded(decoder, lists)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def round_trip_report(spark: SparkSession, sf_dir: str, tokenizer: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = encode_texts(read_table(spark, sf_dir, "documents"), tokenizer, decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
