"""Remove passages that stand earlier in the corpus, word by word.

Texts are compared through suffix automata, each holding a small part of the corpus:

1. Each window of words has an anchor: of the shorter word runs inside it, the one with
   the smallest hash. Equal windows have equal anchors, so windows can only be equal
   where an anchor is. Neighbouring windows with one anchor form a passage.
2. Passages whose anchor comes up once are new. The others are cut out of their texts;
   of equal passages only the earliest goes on.
3. The passages of one anchor are the reference of one automaton. They stream through it
   in corpus order: the length of the match that ends at each word tells which windows
   came up before. What is new enters the automaton.
4. Every document drops the words that a window seen before covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import Scratch, read_table, stored
from sparsvm.llm.pieces import ranges, slices
from sparsvm.llm.words import Vocabulary, first_smallest, sequence_hashes

WINDOW = 20  # words that must be equal
ANCHOR = 9  # words of an anchor
# Most different passages of one automaton. Where an anchor has more, as around a phrase
# that countless texts contain, its passages are cut into single windows.
CROWDED = 4096
# A document: rows that share a doc_id but not the text are told apart.
DOCUMENT = ["doc_id", "text_hash"]


class SuffixAutomaton:
    """All word runs of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.length, self.link = [0], [-1]

    def _state(self, moves: dict, length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for the run `state` + word, parted from the longer runs of target."""
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        part = self._state(dict(self.next[target]), length, self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state({}, self.length[last] + 1, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append(length)
        return found


def _split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _anchored(window: int):
    """Find the passages of every text: their anchors, first windows and numbers of windows."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        length = min(ANCHOR, window)
        for batch, texts in slices(batches, "text", 2_000_000):
            lists = [_split_words(t) for t in texts]
            numbers = vocabulary.numbers(lists)
            runs = sequence_hashes(vocabulary.hashes[numbers], length)
            counts = np.array([len(x) for x in lists])
            begins = np.cumsum(counts) - counts
            windows = np.maximum(counts - window + 1, 0)
            starts, owners = ranges(begins, windows), np.repeat(np.arange(len(lists)), windows)
            anchors = first_smallest(runs, window - length + 1)[starts] if len(starts) else starts
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            columns = {name: batch.column(name).take(pa.array(owners[first])) for name in DOCUMENT}
            columns["start"] = pa.array((starts - begins[owners])[first].astype(np.int32))
            columns["n"] = pa.array(np.diff(first, append=len(starts)).astype(np.int32))
            columns["anchor"] = pa.array(runs[anchors[first]].view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    return find


def _cut_out(window: int):
    """The words of the passages listed for every text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 1_000_000):
            lists = batch.column("passages")
            listed, passages = lists.flatten(), []
            spans = zip(*(listed.field(n).to_pylist() for n in ("start", "n")))
            for text, n in zip(texts, lists.value_lengths().to_pylist()):
                words = _split_words(text)
                passages += [b" ".join(words[s : s + n + window - 1]) for s, n in (next(spans) for _ in range(n))]
            owners = pa.array(np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy()))
            columns = {name: batch.column(name).take(owners) for name in DOCUMENT}
            columns |= {"start": listed.field("start"), "anchor": listed.field("anchor")}
            yield pa.RecordBatch.from_pydict(columns | {"passage": pa.array(passages, pa.binary()).cast(pa.string())})

    return cut


def _earliest(passages: DataFrame) -> DataFrame:
    """Each passage of an anchor once, with the place where it comes first."""
    place = F.min(F.struct(*DOCUMENT, "start")).alias("place")
    return passages.groupBy("anchor", "passage").agg(place).select("anchor", "passage", "place.*")


def _uncrowded(passages: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Cut the passages of crowded anchors into single windows, which need no neighbours."""
    crowded = passages.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)
    crowded = scratch.stored(crowded.select("anchor"), "crowded-anchors")
    words = F.split("passage", " ")
    each = F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.struct((F.col("start") + i).alias("start"), F.array_join(F.slice(words, i + 1, window), " ").alias("passage")),
    )
    single = passages.join(crowded, "anchor", "left_semi").select(*DOCUMENT, F.inline(each))
    single = _earliest(single.withColumn("anchor", F.xxhash64("passage")))
    return passages.join(crowded, "anchor", "left_anti").unionByName(single)


def _spans(found: list[tuple]) -> pa.RecordBatch:
    columns = np.array(found, np.int64).reshape(-1, 4).T
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], [*DOCUMENT, "start", "n"])


def _new_windows(window: int):
    """Stream passages, sorted by anchor and place, and return the windows that come first there."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("anchor", "passage", *DOCUMENT, "start")))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, group in groupby(rows(batches), key=lambda row: row[0]):
            known, waiting = SuffixAutomaton(), []
            for i, (_, passage, doc_id, text_hash, start) in enumerate(group):
                words = passage.split(" ")
                if i:
                    known.add(waiting)  # only now, as most anchors have a single passage
                    old = np.array(known.matches(words)[window - 1 :]) >= window
                    new = np.flatnonzero(np.diff(~old, prepend=False, append=False)).reshape(-1, 2).tolist()
                else:
                    new = [(0, len(words) - window + 1)]
                waiting = words[new[0][0] : new[-1][1] + window - 1] if new else []
                found += [(doc_id, text_hash, start + begin, end - begin) for begin, end in new]
            if len(found) > 50_000:
                yield _spans(found)
                found = []
        yield _spans(found)

    return stream


def _covered(n_words: int, suspects: list[dict], new: list[dict], window: int) -> list[bool]:
    """Which words a repeated window covers: one of a suspected passage that isn't new."""
    repeated = np.zeros(n_words + window, np.int64)
    for value, spans in ((1, suspects), (0, new)):
        for span in spans:
            repeated[span["start"] : span["start"] + span["n"]] = value
    total = np.cumsum(repeated)
    total[window:] -= total[:-window].copy()
    return (total[:n_words] > 0).tolist()


def _without_repeats(window: int):
    """Drop the covered words of every text; the others are joined by one space."""

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 2_000_000):
            counts, kept = [], []
            for text, suspects, new in zip(texts, *(batch.column(n).to_pylist() for n in ("passages", "new"))):
                words = left = _split_words(text)
                if suspects:
                    left = [w for w, gone in zip(words, _covered(len(words), suspects, new or [], window)) if not gone]
                counts.append((len(words), len(words) - len(left)))
                kept.append(b" ".join(left))
            n_words, n_removed = np.array(counts, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return drop


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word of a run of `window` words that also starts earlier in the corpus.

    Earlier means in a smaller doc_id, or before in the same document. Words are parted
    by ASCII white space and compared as they are; runs are judged on the texts as
    given, not on what is left of them. docs needs doc_id and text; further columns are
    ignored. Returns doc_id, n_words (before), n_removed and text (the words left, joined
    by one space), one row per row of docs.

    A null text has no words. Rows that share doc_id and text count as one document, rows
    that share only the doc_id as two, in any order. A row without doc_id keeps all its
    words and takes none from others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    scratch = Scratch(docs.sparkSession, "repeats")
    span = "doc_id long, text_hash long, start int, n int"
    found = docs.where(F.col("doc_id").isNotNull()).mapInArrow(_anchored(window), f"{span}, anchor long")
    found = scratch.stored(found, "anchors")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("anchor")
    repeated = scratch.stored(repeated, "repeated-anchors")
    listed = found.join(repeated, "anchor", "left_semi").groupBy(*DOCUMENT)
    suspects = scratch.stored(listed.agg(F.collect_set(F.struct("start", "n", "anchor")).alias("passages")), "suspects")
    scratch.remove("anchors", "repeated-anchors")

    passages = docs.join(suspects, DOCUMENT).mapInArrow(
        _cut_out(window), "doc_id long, text_hash long, start int, anchor long, passage string"
    )
    passages = _uncrowded(scratch.stored(_earliest(passages), "passages"), window, scratch)
    in_order = passages.repartition("anchor").sortWithinPartitions("anchor", *DOCUMENT, "start")
    new = scratch.stored(in_order.mapInArrow(_new_windows(window), span), "new-windows")
    scratch.remove("passages", "crowded-anchors")

    new = new.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n")).alias("new"))
    spans = stored(suspects.join(new, DOCUMENT, "left"), "repeated-spans")
    scratch.remove("suspects", "new-windows")
    return docs.join(spans, DOCUMENT, "left").mapInArrow(
        _without_repeats(window), "doc_id long, n_words long, n_removed long, text string"
    )


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of its text without repeated passages."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
