"""Score texts for toxicity with a small convolutional network.

A word's vector is the mean of hashed embeddings of the word and its beginnings, so
that inflected forms share most of it. Filters over one, two and three neighbouring
words are each reduced to their maximum over the text, and a logistic unit weighs the
maxima.

All labelled documents train the network. They are dealt to groups of limited size; in
each round every group trains its own copy of the network, and the copies are averaged.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import Scratch, read_table
from sparsvm.llm.pieces import Numbers, slices
from sparsvm.session import broadcast_if_small

BUCKETS, DIM, FILTERS = 1 << 16, 8, 8
WIDTHS = (1, 2, 3)
# For each filter block: the width it belongs to and the word it looks at.
BLOCKS = [(k, j) for k, width in enumerate(WIDTHS) for j in range(width)]
# Checksums are begun with what tells whole words and beginnings of each length apart.
WHOLE = zlib.crc32(b"=")
BEGINNINGS = [(n, zlib.crc32(b"%d" % n)) for n in (3, 4, 5)]
BLOCK_WIDTHS, BLOCK_PLACES = np.array(BLOCKS).T
# Stand behind each text, so that every filter fits at least once.
PADDING = [""] * max(WIDTHS)
# Most texts, and about most bytes of text, that one group trains on.
GROUP_TEXTS, GROUP_BYTES = 10_000, 64_000_000
# Scores are counted in steps of 1 / GRID to find thresholds.
GRID = 10_000


def _buckets(words: Iterable[str]) -> np.ndarray:
    """Embedding rows of each word and its beginnings, letters only; row 0 is the empty word's."""
    crc32, found = zlib.crc32, []
    for word in words:
        letters = word.lower()
        if not letters.isalpha():
            letters = "".join(filter(str.isalpha, letters))
        if letters:
            found.append(1 + crc32(letters.encode(), WHOLE) % (BUCKETS - 1))
            found += [1 + crc32(letters[:n].encode(), start) % (BUCKETS - 1) for n, start in BEGINNINGS]
        else:
            found += [0] * (1 + len(BEGINNINGS))
    return np.array(found, np.int64).reshape(-1, 1 + len(BEGINNINGS))


def _vectors(embedding: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The vectors of words whose embedding rows are the columns of rows."""
    return embedding.take(rows, 0).sum(0) / len(rows)


def _words(text: str | None) -> list[str]:
    return (text or "").split() + PADDING


class ToxicityModel:
    """The network's weights, and the score from which a language's texts count as toxic."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = rng.normal(0, 0.4, (len(BLOCKS), DIM, FILTERS)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = rng.choice([-0.5, 0.5], len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.thresholds: dict[str, float] = {}
        self.constant: float | None = None  # the score of all texts when labels teach nothing

    def step(self, squares: list[np.ndarray], rows: np.ndarray, toxic: int, weight: float, rate: float) -> None:
        """One gradient step on a text, scaled by the sum of squared gradients (Adagrad).

        The columns of rows are the embedding rows of the text's words. squares holds these
        sums, for the embedding first and then as in dense(). A text that is scored right
        almost surely changes nothing.
        """
        vectors = _vectors(self.embedding, rows)
        blocks = (self.filters.transpose(0, 2, 1).reshape(-1, DIM) @ vectors.T).reshape(len(BLOCKS), FILTERS, -1)
        n = rows.shape[1] - max(WIDTHS) + 1
        sums = np.zeros((len(WIDTHS), FILTERS, n), np.float32)
        for b, (k, j) in enumerate(BLOCKS):
            sums[k] += blocks[b, :, j : j + n]
        at = sums.argmax(2)
        hidden = np.maximum(np.take_along_axis(sums, at[:, :, None], 2).ravel() + self.bias, 0)
        score = 1 / (1 + np.exp(-min(30.0, max(-30.0, float(hidden @ self.output + self.offset[0])))))
        if abs(score - toxic) < 0.01:
            return
        slope = np.float32((score - toxic) * weight)
        active = slope * self.output * (hidden > 0)
        back = active.reshape(len(WIDTHS), FILTERS)[BLOCK_WIDTHS]
        used = at[BLOCK_WIDTHS] + BLOCK_PLACES[:, None]
        towards = back[:, :, None] * self.filters.transpose(0, 2, 1)
        slopes = [(back[:, :, None] * vectors[used]).transpose(0, 2, 1), active, slope * hidden, slope]
        for own, square, step in zip(self.dense(), squares[1:], slopes):
            square += np.square(step)
            own -= rate * step / np.sqrt(square)
        moved = (back != 0).ravel()
        buckets = rows[:, used.ravel()[moved]]
        # An embedding that several filters use moves by all of their slopes.
        buckets, place = np.unique(buckets, return_inverse=True)
        step = np.tile(towards.reshape(-1, DIM)[moved] / len(rows), (len(rows), 1))
        total = np.zeros((len(buckets), DIM), np.float32)
        np.add.at(total, place.ravel(), step)
        squares[0][buckets] += np.square(total)
        self.embedding[buckets] -= rate * total / np.sqrt(squares[0][buckets])
        self.embedding[0] = 0

    def dense(self) -> list[np.ndarray]:
        """The weights that every text uses."""
        return [self.filters, self.bias, self.output, self.offset]

    def calibrate(self, counts: list[tuple[str | None, float, int, int]], least: int = 10) -> None:
        """Shift scores so that 0.5 separates best, then set a threshold for each language.

        counts lists language, score, and the numbers of toxic and of other texts with it. A
        language with fewer than `least` toxic or other texts keeps 0.5.
        """
        langs = np.array([c[0] for c in counts], object)
        scores, toxic, others = np.array([c[1:] for c in counts], float).reshape(-1, 3).T
        cut = float(np.clip(best_cut(scores, toxic, others), 0.02, 0.98))
        self.offset -= np.log(cut / (1 - cut))
        odds = scores / np.maximum(1 - scores, 1e-9) * (1 - cut) / cut
        scores = odds / (1 + odds)
        for lang in set(langs) - {None}:
            own = langs == lang
            if min(toxic[own].sum(), others[own].sum()) >= least:
                self.thresholds[lang] = float(np.clip(best_cut(scores[own], toxic[own], others[own]), 0.3, 0.7))

    def scorer(self, max_words: int = 200_000) -> "TextScorer":
        return TextScorer(self, max_words)


def best_cut(scores: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The score between the two neighbours that separates with the highest F1; 0.5 if it is among the best.

    toxic and others are the numbers of texts with each score.
    """
    ranked, place = np.unique(-scores, return_inverse=True)
    ranked, hits = -ranked, np.cumsum(np.bincount(place, toxic))
    f1 = 2 * hits / (hits + np.cumsum(np.bincount(place, others)) + max(1, toxic.sum()))
    best = np.flatnonzero(f1 >= f1.max(initial=0) - 1e-12)
    if not len(best):
        return 0.5
    low = np.append(ranked, 0.0)[best + 1]
    if np.any((low < 0.5) & (ranked[best] >= 0.5)):
        return 0.5
    return float((low[0] + ranked[best[0]]) / 2)


class TextScorer:
    """Scores many texts at once; each distinct word meets the filters once."""

    def __init__(self, model: ToxicityModel, max_words: int):
        self.model, self.max_words = model, max_words
        self._clear()

    def _clear(self) -> None:
        self.numbers = Numbers()
        self.blocks = np.zeros((0, len(BLOCKS), FILTERS), np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        model = self.model
        if model.constant is not None:
            return np.full(len(texts), model.constant)
        if len(self.numbers) > self.max_words:
            self._clear()
        lists = [_words(t) for t in texts]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(lists)), np.int64, int(sizes.sum()))
        if self.numbers.fresh:
            vectors = _vectors(model.embedding, _buckets(self.numbers.fresh).T.copy())
            self.blocks = np.concatenate([self.blocks, np.einsum("nd,bdf->nbf", vectors, model.filters)])
            self.numbers.fresh = []
        ends = np.cumsum(sizes)
        begins = ends - sizes
        found = self.blocks[words]
        sums = np.zeros((len(words), len(WIDTHS), FILTERS), np.float32)
        for b, (k, j) in enumerate(BLOCKS):
            sums[: len(words) - j, k] += found[j:, b]
        for back in range(1, max(WIDTHS)):
            sums[ends - back] = -np.inf
        hidden = np.maximum(np.maximum.reduceat(sums, begins).reshape(len(texts), -1) + model.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.offset[0], -30, 30).astype(float)))


def held_out(doc_id) -> F.Column:
    """Rows whose labels are kept for measuring, never for learning: a fifth of all doc_ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class Round:
    """What every group needs to train its copy of the network."""

    model: ToxicityModel
    squares: list[np.ndarray]
    rare: np.ndarray  # whether too few texts have an embedding: it could only tell single texts apart
    weights: tuple[float, float]  # of texts that are not toxic and of toxic ones
    passes: int
    number: int = 0


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of a group, numbered by `at`: embedding rows of their distinct words, each text's words, and its label.

    Pieces are small, as a whole group's value would be copied several times on its way.
    """
    numbered = count()
    for batch, texts in slices(batches, "text", 2_000_000):
        numbers = Numbers()
        lists = [np.fromiter(map(numbers.__getitem__, _words(t)), np.int32) for t in texts]
        rows = _buckets(numbers.fresh).T.astype(np.uint16)
        block = pickle.dumps((rows, lists, batch.column("toxic").to_numpy()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("part")[:1], pa.array([next(numbered)], pa.int32()), pa.array([block], pa.binary())], ["part", "at", "block"])


def _texts_by_row(pieces: Iterable[Row]) -> Iterator[tuple[int, np.ndarray]]:
    """In how many texts each embedding is used."""
    seen = np.zeros(BUCKETS, np.int64)
    for piece in pieces:
        rows, lists, _ = pickle.loads(piece.block)
        for words in lists:
            seen[np.unique(rows[:, words])] += 1
    yield 0, seen


def _train_group(pieces: Iterable[Row], start: Round, rate: float = 0.1) -> Iterator[tuple[int, np.ndarray]]:
    """Train a copy of the network on a group: its weights and squares, to be added to those of other groups.

    An embedding counts only where the group moved it; the last column tells.
    """
    texts, order, group = [], [], 0
    for piece in pieces:
        rows, lists, toxic = pickle.loads(piece.block)
        rows = np.where(start.rare[rows], np.uint16(0), rows)
        texts += [(rows, words, int(label)) for words, label in zip(lists, toxic)]
        order += [piece.at] * len(lists)
        group = piece.part
    if not texts:
        return
    order = np.argsort(order, kind="stable")  # pieces arrive in any order
    model, squares = pickle.loads(pickle.dumps((start.model, start.squares)))
    rng = np.random.default_rng(start.number * 1_000_003 + group)
    for _ in range(start.passes):
        for d in rng.permutation(len(texts)):
            rows, words, label = texts[order[d]]
            model.step(squares, rows.take(words, 1).astype(np.int64), label, start.weights[label], rate)
    moved = (squares[0] != start.squares[0]).any(1, keepdims=True)
    embedding = np.concatenate([model.embedding, squares[0], np.ones_like(moved)], 1) * moved.astype(float)
    yield from enumerate(np.split(embedding, 8))
    yield -1, np.concatenate([*(x.ravel() for x in [*model.dense(), *squares[1:]]), [1.0]]).astype(float)


def _sums(blocks: RDD, of, keys: int) -> dict[int, np.ndarray]:
    return blocks.mapPartitions(of).reduceByKey(np.add, keys).collectAsMap()


def _train_round(blocks: RDD, start: Round) -> None:
    """Replace the network and its squares by the mean of the groups' copies."""
    shared = blocks.context.broadcast(start)
    found = _sums(blocks, lambda own: _train_group(own, shared.value), 9)
    shared.destroy()
    embedding = np.concatenate([found[i] for i in range(8)])
    moved = embedding[:, -1] > 0
    mean = embedding[moved] / embedding[moved, -1:]
    start.model.embedding[moved], start.squares[0][moved] = mean[:, :DIM], mean[:, DIM : 2 * DIM]
    dense, at = found[-1] / found[-1][-1], 0
    for own in [*start.model.dense(), *start.squares[1:]]:
        own[...] = dense[at : at + own.size].reshape(own.shape)
        at += own.size
    start.number += 1


def train(docs: DataFrame, labels: DataFrame, steps: int = 20_000, least: int = 3, group_texts: int = GROUP_TEXTS) -> ToxicityModel:
    """Fit a model to all labelled documents that are not held out.

    Three quarters train the network and the rest calibrate it; with fewer than 100 toxic
    texts all train it, and thresholds are 0.5. Every group of at most about group_texts texts
    takes about `steps` steps, 2 to 20 a text. Null labels are ignored. Without labels of both
    kinds all texts get the same score: the share of toxic labels, or 0 without any.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", (F.col("toxic") != 0).cast("int").alias("toxic"))
    usable = broadcast_if_small(usable, usable.count(), 64)
    rows = docs.select("doc_id", "text", "lang").join(usable, "doc_id")
    spare = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    # Lengths are taken before the join, which then moves no text.
    lengths = docs.select("doc_id", F.octet_length("text").alias("bytes")).join(usable, "doc_id")
    sizes = {r["spare"]: r for r in lengths.groupBy(spare.alias("spare")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.sum("bytes").alias("bytes")).collect()}
    n, toxic = (sum(r[c] for r in sizes.values()) for c in ("n", "toxic"))
    model = ToxicityModel()
    if toxic in (0, n):
        model.constant = toxic / max(1, n)
        return model
    calibrated = toxic >= 100 and len(sizes) == 2 and 0 < sizes[False]["toxic"] < sizes[False]["n"]
    used = [sizes[False]] if calibrated else list(sizes.values())
    n, toxic = (sum(r[c] for r in used) for c in ("n", "toxic"))
    groups = max(-(-n // group_texts), -(-sum(r["bytes"] or 0 for r in used) // GROUP_BYTES))
    passes = min(20, max(2, round(steps * groups / n)))
    share = min(0.98, max(0.02, toxic / n))

    scratch = Scratch(docs.sparkSession, "toxicity")
    part = F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).cast("int")
    learnt = (rows.where(~spare) if calibrated else rows).select(part.alias("part"), "doc_id", "toxic", "text")
    # Each group gets a task of its own.
    learnt = learnt.repartitionById(groups, "part").sortWithinPartitions("doc_id", "toxic", F.asc_nulls_last("text"))
    packed = scratch.stored(learnt.mapInArrow(_packed, "part int, at int, block binary"), "examples")
    blocks = packed.repartitionById(groups, "part").rdd
    seen = _sums(blocks, _texts_by_row, 1)[0]
    model.embedding[seen < least] = 0
    squares = [np.full_like(x, 1e-2) for x in [model.embedding, *model.dense()]]
    # A single group needs no other's steps between its passes.
    start = Round(model, squares, seen < least, (0.5 / (1 - share), 0.5 / share), passes if groups == 1 else 1)
    for _ in range(passes // start.passes):
        _train_round(blocks, start)
    scratch.remove("examples")
    if calibrated:
        scored = _with_scores(rows.where(spare), model, "lang", "toxic")
        counts = scored.groupBy("lang", F.round(F.col("score") * GRID).alias("at")).agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others"))
        model.calibrate([(r["lang"], r["at"] / GRID, r["toxic"], r["others"]) for r in counts.collect()])
    return model


def _with_scores(rows: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """The columns keep, and the score of each row's text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch, texts in slices(batches, "text", 2_000_000):
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(scorer.score(texts))], [*keep, "score"])

    kept = rows.select(*keep, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("text").schema)
    return kept.mapInArrow(score, f"{schema}, score double")


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: doc_id, lang, score (0 to 1) and toxic, one row per row of docs.

    docs needs doc_id, text and lang; further columns are ignored. A null text counts
    as empty. The score depends on the text alone; toxic compares it with the
    threshold of the document's language.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    limits = F.lit(0.5)
    for lang, limit in model.thresholds.items():
        limits = F.when(F.col("lang") == lang, limit).otherwise(limits)
    return _with_scores(rows, model, "doc_id", "lang").withColumn("toxic", F.col("score") >= limits)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out rows marked."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_texts(docs, train(docs, read_table(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("toxic").alias("toxic_for_language"),
    )
