"""Filter a text corpus and encode it for training, one stage after the other.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the documents
table and sf_dir holds the other tables, and returns the rows that stay. run() writes
every stage's result as Parquet and gives it to the next one, so a lost executor never
sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.bpe import encode_texts
from sparsvm.llm.common import read_table, stored
from sparsvm.llm.decontaminate import find_passages
from sparsvm.llm.exact_dedup import drop_copies
from sparsvm.llm.jobs import tokenizer_path
from sparsvm.llm.near_dedup import near_duplicates
from sparsvm.llm.toxicity import score_texts, train
from sparsvm.session import broadcast_if_small


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """docs without the doc_ids of dropped; rows without doc_id stay."""
    ids = stored(dropped.select("doc_id").where(F.col("doc_id").isNotNull()).distinct(), name)
    return docs.join(broadcast_if_small(ids, ids.count(), 64), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by their language's threshold."""
    scored = score_texts(docs, train(docs, read_table(spark, sf_dir, "labels")))
    return _without(docs, scored.where("toxic"), "toxic-ids")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")), "near-copy-ids")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated-ids")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    decoded = encode_texts(docs, tokenizer_path("byte_bpe_50k.json"), decode=True)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
