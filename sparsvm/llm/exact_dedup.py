"""Find documents with equal text; only possible copies are shuffled.

A bit filter is filled twice. Texts hash to the cells of 64-bit words; a word that
took more rows than it has set cells holds a possible copy. The rows of such words
are hashed once more, independently, into a second filter. A row that both filters
report is a possible copy; every other row is unique for certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import ascii_lower, read_table, stored

# Words of each filter, 64 cells each. This bounds the broadcast table of reported
# words (8 bytes each). A corpus of many more texts than words is still handled
# right, but more of its rows are shuffled.
FILTER_WORDS = 1 << 22


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _place(digest: Column, turn: int, words: int) -> tuple[Column, Column]:
    """The word that a digest falls in at a turn, and its cell as a bit of that word."""
    h = F.xxhash64(F.lit(turn), digest)
    bit = F.lit(1).cast("long")
    return F.pmod(h, F.lit(words)), F.call_function("shiftleft", bit, F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int"))


def _reported(digests: DataFrame, turn: int, words: int) -> DataFrame:
    """The filter words in which two rows met in one cell."""
    word, cell = _place(F.col("_digest"), turn, words)
    filled = digests.groupBy(word.alias(f"_word{turn}")).agg(F.bit_or(cell).alias("cells"), F.count("*").alias("n"))
    return filled.where(F.col("n") > F.bit_count("cells")).select(f"_word{turn}")


def _mark_possible(rows: DataFrame, reported: list[DataFrame], words: int) -> DataFrame:
    """Add _possible: whether every filter reports the row's digest."""
    possible = F.lit(True)
    for turn, found in enumerate(reported):
        word = f"_word{turn}"
        rows = rows.withColumn(word, _place(F.col("_digest"), turn, words)[0])
        rows = rows.join(F.broadcast(found.withColumn(f"_hit{turn}", F.lit(True))), word, "left").drop(word)
        possible = possible & F.col(f"_hit{turn}").isNotNull()
    return rows.withColumn("_possible", possible).drop(*[f"_hit{t}" for t in range(len(reported))])


def _fill_filters(digests: DataFrame, words: int) -> list[DataFrame]:
    first = stored(_reported(digests, 0, words), "copies-filter")
    again = _mark_possible(digests, [first], words).where("_possible")
    return [first, stored(_reported(again, 1, words), "copies-filter")]


def _groups(possible: DataFrame) -> DataFrame:
    """Texts that do occur more than once: digest, the row that stays and the group's size."""
    groups = possible.groupBy("_digest").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
    return stored(groups.where(F.col("_size") > 1), "copies")


def _digests(docs: DataFrame) -> DataFrame:
    text = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("_text"))
    return text.select("_id", _digest(ascii_lower(F.col("_text"))).alias("_digest"))


def label_copies(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Tell for every document which copy of its text stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the row with the largest doc_id stays; rows that repeat that
    doc_id stay too, and a null doc_id is the smallest. docs needs doc_id and text;
    further columns are ignored. Returns doc_id, keep_id, group_size, kept and
    text_sha256, one row per row of docs.
    """
    digests = stored(_digests(docs), "text-digests")
    marked = _mark_possible(digests, _fill_filters(digests, filter_words), filter_words)
    possible = marked.where("_possible").select("_id", "_digest")
    unique = marked.where(~F.col("_possible")).select("_id", "_digest")
    copies = possible.join(_groups(possible), "_digest", "left")
    rows = unique.withColumns({"_keep": F.col("_id"), "_size": F.lit(1).cast("long")}).unionByName(copies)
    keep = F.when(F.col("_size") > 1, F.col("_keep")).otherwise(F.col("_id"))
    return rows.select(
        F.col("_id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """The rows of docs that label_copies keeps, with all their columns, whatever their names.

    Unique texts pass straight through; only possible copies are shuffled.
    """
    digests = stored(_digests(docs), "text-digests")
    filters = _fill_filters(digests, filter_words)
    groups = _groups(_mark_possible(digests, filters, filter_words).where("_possible"))
    text = F.coalesce("text", F.lit(""))
    packed = docs.select(F.struct("*").alias("_doc"), _digest(ascii_lower(text)).alias("_digest"))
    marked = _mark_possible(packed, filters, filter_words)
    copies = marked.where("_possible").join(groups, "_digest", "left")
    stay = F.col("_size").isNull() | F.col("_doc.doc_id").eqNullSafe(F.col("_keep"))
    return marked.where(~F.col("_possible")).select("_doc.*").unionByName(copies.where(stay).select("_doc.*"))


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which copy of every document's text stays, over the whole corpus."""
    return label_copies(read_table(spark, sf_dir, "documents"))
