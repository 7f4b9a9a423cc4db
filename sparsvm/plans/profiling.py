"""Load checks over the parsed corpus and its topic rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def corpus_shard_profile(parsed: DataFrame) -> DataFrame:
    """Per shard: lines, valid, quarantined, distinct stories, stored entries, sizes.

    `parsed` is every line with its parse outcome (reason null when valid). One
    pass: lines are first reduced per (shard, doc_id), which also yields the
    distinct stories, then per shard; both steps are partial aggregates, so a story
    stored very often is collapsed before any shuffle.
    """
    valid = F.col("reason").isNull()
    size = F.when(valid, F.size("features"))
    per_story = parsed.groupBy("shard", "doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.sum(size).alias("entries"),
        F.max(size).alias("max_size"),
    )
    counts = per_story.groupBy("shard").agg(
        F.sum("lines").alias("lines"),
        F.sum("valid").alias("valid"),
        F.count_if(F.col("doc_id").isNotNull() & (F.col("valid") > 0)).alias("stories"),
        F.sum("entries").alias("entries"),
        F.max("max_size").alias("max_size"),
    )
    return counts.select(
        "shard",
        F.col("lines").cast("long").alias("lines"),
        F.col("valid").cast("long").alias("valid"),
        (F.col("lines") - F.col("valid")).cast("long").alias("quarantined"),
        F.col("stories").cast("long").alias("stories"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        F.when(F.col("valid") > 0, F.col("entries") / F.col("valid")).alias("avg_size"),
        F.col("max_size").cast("int").alias("max_size"),
    )


def canonical_digest(features):
    """A digest of a map's entries in key order, equal for maps with equal entries."""
    return F.sha2(F.to_json(F.array_sort(F.map_entries(features))), 256)


def duplicate_document_ids(examples: DataFrame) -> DataFrame:
    """Stories stored in two or more valid lines; identical when all copies match.

    Copies are compared through a digest of their sorted entries, so only short
    strings are shuffled, and min = max of the digest means all copies are equal.
    """
    d = examples.select("doc_id", "shard", canonical_digest(F.col("features")).alias("digest"))
    return (
        d.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("examples"),
            F.array_sort(F.collect_set("shard")).alias("shards"),
            (F.min("digest") == F.max("digest")).alias("identical"),
        )
        .where("examples >= 2")
    )


def train_test_overlap(examples: DataFrame) -> DataFrame:
    is_train = F.col("shard") == "train"
    return (
        examples.groupBy("doc_id")
        .agg(F.count_if(is_train).alias("train_lines"), F.count_if(~is_train).alias("test_lines"))
        .where("train_lines > 0 AND test_lines > 0")
    )


def unlabelled_documents(examples: DataFrame, topics: DataFrame) -> DataFrame:
    """Examples whose doc_id no valid topic row names (any code counts)."""
    return examples.join(topics.select("doc_id"), "doc_id", "left_anti").select("line_id", "doc_id", "shard")


def orphan_topic_assignments(topics: DataFrame, examples: DataFrame) -> DataFrame:
    orphans = topics.join(examples.select("doc_id"), "doc_id", "left_anti")
    return orphans.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("stories")
    )


def topic_prevalence(topics: DataFrame, examples: DataFrame) -> DataFrame:
    """Per topic: distinct stories, labelled examples carrying it, and their share.

    Examples are first counted per doc_id, so the join with (topic, doc_id) pairs
    carries one row per story instead of one per example.
    """
    pairs = topics.select("topic", "doc_id").distinct()
    per_doc = examples.groupBy("doc_id").agg(F.count(F.lit(1)).alias("ex"))
    labelled_docs = topics.select("doc_id").distinct().join(per_doc, "doc_id")
    total = labelled_docs.agg(F.sum("ex")).scalar()
    per_topic = pairs.join(per_doc, "doc_id", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("stories"), F.coalesce(F.sum("ex"), F.lit(0)).cast("long").alias("examples")
    )
    return per_topic.select("topic", "stories", "examples", (F.col("examples") / total).alias("share"))
