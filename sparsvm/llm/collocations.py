"""Find the words of a language that stand together far more often than by chance.

Phrases are counted level by level, from one word up. A phrase can only be frequent where
the phrase without its last word and the one without its first word are frequent, so each
level counts only such places. A table of bits tells them; where it errs, a few more
phrases are counted, and results don't change.

The frequent phrases are then kept in two orders: by their first words and by their last
words. Merging the sorted streams gives each phrase the counts of its parts on either side
of every cut, and those of its extensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsvm.llm.common import read_table, stored
from sparsvm.llm.pieces import slices
from sparsvm.llm.words import Vocabulary, sequence_hashes

# Signs that part pieces of text; phrases don't cross them. The first one stands for all.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TO_FIRST = bytes.maketrans(SEPARATORS, SEPARATORS[:1] * len(SEPARATORS))
BORDER = SEPARATORS[:1]
BITS = 26  # the table that sorts out phrases has 2**26 bits (8 MB)
UNKNOWN = "und"  # language of texts without one


def _tokens(text: str | None) -> list[bytes]:
    """The words of a text, with a border behind each piece."""
    marked = (text or "").encode().lower().translate(TO_FIRST)
    return [*marked.replace(BORDER, b" " + BORDER + b" ").split(), BORDER]


def _cells(hashes: np.ndarray, lang: str) -> np.ndarray:
    """The places of phrases in the bit table."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    return sequence_hashes(hashes ^ seed, 1) >> np.uint64(64 - BITS)


def _places(numbers: np.ndarray, border: int, n: int) -> np.ndarray:
    """Where n words without a border between them start."""
    borders = np.concatenate([[0], np.cumsum(numbers == border)])
    return np.flatnonzero(borders[n:] == borders[:-n]) if len(numbers) >= n else np.zeros(0, np.int64)


def _distinct(numbers: np.ndarray, starts: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of every different phrase, and how often the phrase comes up."""
    codes = numbers[starts]
    for j in range(1, n):
        codes = codes * size + numbers[starts + j]
        if j < n - 1:
            codes = np.unique(codes, return_inverse=True)[1]
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    return starts[first], counts


def _counter(n: int, table):
    """Count the phrases of n words in every run of rows; table holds the frequent ones of n - 1 words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for batch, texts in slices(batches, "text", 8_000_000):
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                by_lang.setdefault(lang, []).append(_tokens(text))
            for lang, lists in by_lang.items():
                numbers = vocabulary.numbers(lists)
                starts = _places(numbers, vocabulary.index[BORDER], n)
                if n > 1:
                    cells = _cells(sequence_hashes(vocabulary.hashes[numbers], n - 1), lang)
                    frequent = (table.value[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) > 0
                    starts = starts[frequent[starts] & frequent[starts + 1]]
                found, counts = _distinct(numbers, starts, n, len(vocabulary.words))
                words = pa.array(vocabulary.words, pa.binary())
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(numbers[found + j])) for j in range(n)), b" ")
                if n == 1:  # the empty phrase counts all words
                    phrases, counts = pa.concat_arrays([phrases, pa.array([b""], pa.binary())]), np.append(counts, len(starts))
                langs = pa.array([lang]).take(pa.array(np.zeros(len(phrases), np.int64)))
                yield pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "f"])

    return count


def _phrase_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of given phrases, found word by word as in the texts."""
    vocabulary = Vocabulary()
    for batch in batches:
        cells = []
        for lang, phrase in zip(*(batch.column(n).to_pylist() for n in ("lang", "phrase"))):
            hashes = vocabulary.hashes_of(phrase.encode().split())
            cells += _cells(sequence_hashes(hashes, len(hashes)), lang).tolist() if len(hashes) else []
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64())], ["cell"])


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of the phrases' cells. However many phrases there are, the table has 2**BITS bits."""
    cells = phrases.select("lang", "phrase").mapInArrow(_phrase_cells, "cell long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("cell") % 64).cast("int"))
    words = cells.groupBy(F.shiftright("cell", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(2 ** (BITS - 6), np.int64)
    table[words["place"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """Count the phrases of up to max_words words that a language has at least min_count times.

    Returns lang, n_words, phrase and f. A row with 0 words and an empty phrase gives the
    number of all words of the language.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    levels, table = [], None
    for n in range(1, max_words + 1):
        counts = docs.mapInArrow(_counter(n, table), "lang string, phrase string, f long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
        level = stored(counts, f"phrases-{n}")
        if n < max_words:
            table = context.broadcast(_bit_table(level))
        n_words = F.when(F.col("phrase") == "", 0).otherwise(n)
        levels.append(level.select("lang", n_words.alias("n_words"), "phrase", "f"))
    union = levels[0]
    for level in levels[1:]:
        union = union.unionByName(level)
    return union


def _first_words(phrase: Column, n: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), n)


def _last_words(phrase: Column, n: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), -n)


def _score(a: Column, n: Column, l: Column, r: Column) -> Column:
    """floor(1000 a n / (l r)) in whole numbers of up to 38 digits."""
    thousand = F.lit(1000).cast("decimal(4,0)")
    above = thousand * a.cast("decimal(14,0)") * n.cast("decimal(18,0)")
    return F.call_function("div", above, l.cast("decimal(14,0)") * r.cast("decimal(14,0)"))


def _first_by_lang(phrases: DataFrame, most: int) -> DataFrame:
    """Rank the first `most` phrases of each language; parts of a language are cut to that many first."""
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        phrases = phrases.withColumn("rank", rank).where(F.col("rank") <= most)
    return phrases


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends; words are
    parted by spaces and tabs. A phrase has 2 to max_words words and comes up a times, at
    least min_count. Cut in two, with parts that come up l and r times in a language of n
    words, it scores floor(1000 a n / (l r)); the cut with the lowest score counts, the
    earliest of equal ones. A phrase inside a longer one that comes up as often is left out.

    docs needs lang and text; further columns are ignored. A null text counts as empty,
    a null lang as "und". Returns the first `most` phrases by score, a and phrase: lang, rank,
    phrase, a, l, r, n and score. An empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, max_words, min_count), "frequent-phrases")
    size = F.col("n_words")
    phrases = counts.where(size > 1)
    shorter = F.array(_first_words(F.col("phrase"), size - 1), _last_words(F.col("phrase"), size - 1))
    extended = phrases.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "f")
    extended = extended.groupBy("lang", "phrase").agg(F.max("f").alias("longest_f"))
    whole = phrases.join(extended.hint("merge"), ["lang", "phrase"], "left")
    whole = whole.where(F.col("longest_f").isNull() | (F.col("longest_f") < F.col("f")))

    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), size, F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _first_words(F.col("phrase"), F.col("k")), "right": _last_words(F.col("phrase"), size - F.col("k"))})
    for part, count in (("left", "l"), ("right", "r")):
        stream = counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
        cuts = cuts.join(stream.hint("merge"), ["lang", part])
    totals = counts.where(size == 0).select("lang", F.col("f").alias("n"))
    scored = cuts.join(totals, "lang").withColumn("score", _score(*map(F.col, ("a", "n", "l", "r"))))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "n", "cut.*")
    ranked = _first_by_lang(stored(scored, "scored-phrases"), most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return collocations(read_table(spark, sf_dir, "documents"))
