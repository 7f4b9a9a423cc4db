"""Remove lines that many documents share, such as menus, licences and slogans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import SPACES, ascii_lower, read_table, stored


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least min_chars: doc_id, text_hash, pos and a 128-bit key."""
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    trimmed = lines.where(F.char_length("line") >= min_chars).withColumn("line", F.btrim("line", F.lit(SPACES)))
    keyed = trimmed.where(F.char_length("line") >= min_chars).withColumn("line", ascii_lower(F.col("line")))
    return keyed.select(
        "doc_id", "text_hash", "pos",
        F.xxhash64("line").alias("key1"), F.xxhash64(F.lit(1), "line").alias("key2"),
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The array lines without the ascending positions dropped: the slices between them."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(0), F.size(dropped)),
        lambda i: F.slice(lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1),
    )
    return F.flatten(between)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop long lines found in many documents from all but one of them.

    Lines are compared without surrounding white space and with A-Z lower-cased. A
    line of at least min_chars characters found in at least min_docs documents stays
    only in the largest doc_id that holds it, there with all its repeats. The other
    lines keep their order and their own white space.

    docs needs doc_id and text; further columns are ignored. Returns doc_id, n_lines
    (before dropping), n_dropped and text (after dropping), one row per row of docs.
    A null text counts as empty, which is one empty line. Rows with the same doc_id
    count as one document. A row without doc_id counts for no document and keeps all
    its lines.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    lines = _long_lines(docs, min_chars)
    shared = (
        lines.groupBy("key1", "key2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_id"))
        .where(F.col("n_docs") >= min_docs)
    )
    shared = stored(shared.select("key1", "key2", "last_id"), "shared-lines")
    dropped = (
        lines.join(shared, ["key1", "key2"])
        .where(F.col("doc_id") < F.col("last_id"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )
    split = F.split("text", "\n")
    return docs.join(dropped, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(_without(split, F.col("dropped")), "\n"))
        .alias("text"),
    )


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line counts and the SHA-256 of its text without shared lines."""
    kept = drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
