"""Score text quality without labels.

Simple labellers each vote good, bad or nothing on a document. Expectation-maximisation
over the counts of all vote patterns estimates how often each labeller is right and how
likely a document with a given pattern is good. These posteriors then train a linear
scorer on hashed features, which judges every document, also where labellers are silent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import read_table, stored
from sparsvm.llm.pieces import Numbers, per_text_sums, slices

BUCKETS = 1 << 16
REPEATED = 0  # bucket of a word that follows itself
PIECE = 40  # characters; longer words, such as texts without white space, are judged piece by piece
PIECE_FEATURES = 4
# The labellers' limits are wide, so that good texts rarely get a bad vote. The
# estimates may not go above this rate, or else a common fault could pass for good.
MOST_FALSE_ALARMS = 0.001
# What labellers count, by kind: signs of markup or code, capitals, marks, digits and stops.
COUNTED = ["#$%&*|<>{}[]=_~^\\@+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!?", "0123456789", ".,"]


def _kinds_of_bytes() -> np.ndarray:
    """For each UTF-8 byte: whether it begins a character, then whether it is of each counted kind."""
    kinds = np.zeros((256, 1 + len(COUNTED)), np.int64)
    kinds[:, 0] = [not 0x80 <= b < 0xC0 for b in range(256)]
    for k, characters in enumerate(COUNTED, 1):
        kinds[list(characters.encode()), k] = 1
    return kinds


def _measures(texts: list[str | None], kinds: np.ndarray) -> np.ndarray:
    """Words, distinct words, characters and characters of each counted kind, one row per text."""
    found = np.zeros((len(texts), 2 + kinds.shape[1]), np.int64)
    for i, text in enumerate(texts):
        if text:
            words = text.split()
            found[i, :2] = len(words), len(set(words))
            found[i, 2:] = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256) @ kinds
    return found


def _votes(measures: np.ndarray) -> np.ndarray:
    """The labellers' votes, one row per text."""
    n, distinct, size = measures[:, :3].T
    signs, capitals, marks, digits, stops = (measures[:, 3:] / np.maximum(size, 1)[:, None]).T
    mean = size / np.maximum(n, 1)
    rules = [  # good, bad
        (signs < 0.005, signs > 0.03),
        ((capitals >= 0.005) & (capitals <= 0.06), capitals > 0.25),
        (marks < 0.01, marks > 0.04),
        (digits < 0.03, digits > 0.15),
        ((mean >= 3.5) & (mean <= 9), (mean > 12) | (mean < 2.5)),
        (distinct > 0.4 * n, distinct < 0.2 * np.minimum(n, 1000)),
        ((stops >= 0.008) & (stops <= 0.05), (stops < 0.002) | (stops > 0.15)),
    ]
    return np.column_stack([np.where(n < 5, 0, np.where(bad, -1, good)) for good, bad in rules]).astype(np.int32)


def votes(docs: DataFrame) -> DataFrame:
    """One vote of each labeller on each row: 1 good, -1 bad, 0 none; doc_id, text_hash and votes.

    The labellers look at signs, capitals, digits, the length of words, the variety of
    words, and sentence ends. Most of them see only the first kind of fault, so their
    votes overlap but differ. A text of fewer than 5 words, null included, gets no vote.
    """

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _kinds_of_bytes()
        for batch, texts in slices(batches, "text"):
            found = _votes(_measures(texts, kinds))
            offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), lists], ["doc_id", "text_hash", "votes"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(vote, "doc_id long, text_hash long, votes array<int>")


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Accuracies of the labellers and the probability of good for each vote pattern.

    Given a document's kind, votes are taken as independent. accuracies[k, v, j] is how
    often labeller j gives the vote (-1, 0, 1)[v] on bad (k = 0) and good (k = 1) texts.
    """
    total = counts.sum()
    good = 1 / (1 + np.exp(-2.0 * (patterns.mean(1) * patterns.shape[1] - 0.5)))
    good[(patterns < 0).any(1)] *= 0.1
    hits = np.stack([patterns == v for v in (-1, 0, 1)]).astype(float)
    for _ in range(rounds):
        kinds = np.stack([1 - good, good]) * counts
        share = (kinds.sum(1) + 1) / (total + 2)
        accuracies = (np.einsum("kp,vpj->kvj", kinds, hits) + 0.5) / (kinds.sum(1)[:, None, None] + 1.5)
        accuracies[1, 0] = np.minimum(accuracies[1, 0], MOST_FALSE_ALARMS)
        logs = np.log(share)[:, None] + np.einsum("vpj,kvj->kp", hits, np.log(accuracies))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return accuracies, good


class _LetterKinds(dict):
    """For str.translate: capitals become A, other letters a, digits 0; signs stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return kind


LETTER_KINDS = _LetterKinds()


def _bucket(feature: str) -> int:
    return 1 + zlib.crc32(feature.encode()) % (BUCKETS - 1)


@lru_cache(maxsize=100_000)
def _shape_features(shape: str) -> tuple[int, int, int]:
    """Buckets of a shape without repeats, of its end and of its length."""
    short = "".join(c for i, c in enumerate(shape) if i == 0 or c != shape[i - 1])
    return _bucket(f"s{short}"), _bucket(f"e{shape[-2:]}"), _bucket(f"n{min(len(shape), 20)}")


def _features(word: str) -> list[int]:
    """For each piece of a word, buckets of its shape, its last signs, its length and the piece itself."""
    pieces = [word] if len(word) <= PIECE else [word[i : i + PIECE] for i in range(0, len(word), PIECE)]
    return [b for p in pieces for b in (*_shape_features(p.translate(LETTER_KINDS)), _bucket(f"w{p.lower()}"))]


class LinearScorer:
    """Logistic regression on the mean of hashed word features."""

    def __init__(self) -> None:
        self.weights, self.offset = np.zeros(BUCKETS), 0.0

    def fit(self, texts: list[str], good: np.ndarray, epochs: int = 10, rate: float = 0.5) -> None:
        known: dict[str, list[int]] = {}
        rows = []
        for text in texts:
            words = text.split()
            buckets = [b for w in words for b in (known.get(w) or known.setdefault(w, _features(w)))]
            size = max(1, len(buckets))
            buckets += [REPEATED] * sum(map(str.__eq__, words, words[1:]))
            places, counts = np.unique(np.array(buckets, np.int64), return_counts=True)
            rows.append((places, counts / size))
        seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *(r[0] for r in rows)]), minlength=BUCKETS)
        rows = [(p[seen[p] >= 3], c[seen[p] >= 3]) for p, c in rows]  # rarer ones only tell single texts apart
        squares, square = np.full(BUCKETS, 1e-4), 1e-2
        share = np.clip(good.mean() if len(good) else 0.5, 0.02, 0.98)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                places, counts = rows[i]
                score = 1 / (1 + np.exp(-np.clip(self.weights[places] @ counts + self.offset, -30, 30)))
                slope = (score - good[i]) * (good[i] * 0.5 / share + (1 - good[i]) * 0.5 / (1 - share))
                squares[places] += (slope * counts) ** 2
                self.weights[places] -= rate * slope * counts / np.sqrt(squares[places])
                square += slope**2
                self.offset -= 0.1 * slope / np.sqrt(square)


def learn(docs: DataFrame, voted: DataFrame, max_texts: int = 4000) -> LinearScorer:
    """Fit the scorer to the posteriors of at most max_texts documents, picked by hash.

    Accuracies are estimated from the votes on all documents. Their patterns are few
    (three votes for each of seven labellers), so the counts are collected.
    """
    found = voted.groupBy("votes").count().collect()
    scorer = LinearScorer()
    if not found:
        return scorer
    found.sort(key=lambda r: r.votes)
    patterns, counts = np.array([r.votes for r in found]), np.array([r["count"] for r in found], float)
    good = {tuple(p): g for p, g in zip(patterns.tolist(), estimate(patterns, counts)[1])}
    picked = voted.orderBy(F.xxhash64("doc_id", "text_hash"), "doc_id", "text_hash").limit(max_texts).distinct()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = texts.join(F.broadcast(picked), ["doc_id", "text_hash"]).select("text", "votes").collect()
    rows.sort(key=lambda r: r.text)
    scorer.fit([r.text for r in rows], np.array([good[tuple(r.votes)] for r in rows]))
    return scorer


def score_quality(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Score every text: doc_id, score (0 to 1, higher is better) and kept (score >= 0.5).

    docs needs doc_id and text; further columns are ignored. A null text counts as
    empty; texts without words get the score of the offset alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    held: dict[str, tuple[Numbers, np.ndarray, np.ndarray]] = {}

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers, sums, pieces = held.pop("words", (Numbers(), np.zeros(0), np.zeros(0, np.int64)))
        for batch, texts in slices(batches, "text"):
            if len(numbers) > 500_000:
                numbers, sums, pieces = Numbers(), np.zeros(0), np.zeros(0, np.int64)
            lists = [(t or "").split() for t in texts]
            words = np.array([numbers[w] for x in lists for w in x], np.int64)
            if numbers.fresh:
                features = [_features(w) for w in numbers.fresh]
                sizes = np.fromiter(map(len, features), np.int64, len(features))
                weights = model.weights[np.fromiter(chain.from_iterable(features), np.int64, int(sizes.sum()))]
                sums = np.concatenate([sums, per_text_sums(weights, sizes) / PIECE_FEATURES])
                pieces, numbers.fresh = np.concatenate([pieces, sizes // PIECE_FEATURES]), []
            counts = np.array([len(x) for x in lists])
            again = np.diff(words, prepend=-1) == 0
            again[(np.cumsum(counts) - counts)[counts > 0]] = False
            values = sums[words] + again * model.weights[REPEATED] / PIECE_FEATURES
            odds = per_text_sums(values, counts) / np.maximum(per_text_sums(pieces[words], counts), 1) + model.offset
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
        held["words"] = numbers, sums, pieces

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double").withColumn("kept", F.col("score") >= 0.5)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document of the corpus, learnt from the corpus alone."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, learn(docs, stored(votes(docs), "quality-votes")))
