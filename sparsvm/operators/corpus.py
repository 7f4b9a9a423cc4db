"""Labelled corpus: one-versus-rest labels, the labelled join, splits and mini-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.functions.draws import uniform
from sparsvm.functions.parsing import with_bias


def add_bias(parsed: DataFrame) -> DataFrame:
    """Set key 0 of every parsed vector to 1.0: line_id, features."""
    return parsed.select("line_id", with_bias(F.col("features")).alias("features"))


def topic_labels(topics: DataFrame, topic: str = config.TOPIC) -> DataFrame:
    """One label per doc_id: true when any of its topic rows equals `topic` exactly.

    The aggregate is partial on the map side, so a story with many topic rows
    adds at most one row per task to the shuffle.
    """
    return topics.groupBy("doc_id").agg(F.bool_or(F.col("topic") == F.lit(topic)).alias("label"))


def attach_labels(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on doc_id: examples without a topic row are dropped, not labelled false."""
    return examples.join(labels, "doc_id", "inner")


def labelled_corpus(examples: DataFrame, topics: DataFrame, topic: str = config.TOPIC) -> DataFrame:
    """Labelled examples: line_id, doc_id, shard, part ('train' or 'test'), features, label."""
    joined = attach_labels(examples, topic_labels(topics, topic))
    return joined.select(
        "line_id",
        "doc_id",
        "shard",
        F.when(F.col("shard") == "train", F.lit("train")).otherwise(F.lit("test")).alias("part"),
        "features",
        "label",
    )


def split_column(share=config.VALIDATION_SHARE, seed: int = config.SEED, key: str = "line_id", *salt):
    """'validation' with probability `share` (a number or a column), else 'train'."""
    share_col = share if not isinstance(share, (int, float)) else F.lit(float(share))
    return F.when(uniform("split", seed, *salt, F.col(key)) < share_col, F.lit("validation")).otherwise(F.lit("train"))


def train_validation_split(train: DataFrame, share: float = config.VALIDATION_SHARE, seed: int = config.SEED) -> DataFrame:
    """Each row independently lands in 'validation' with probability `share`.

    The draw is a hash of (seed, line_id), so the split is the same on every run and
    under any partitioning, and needs no shuffle.
    """
    return train.withColumn("split", split_column(share, seed))


def batch_draw(epoch, seed: int = config.SEED, key: str = "line_id", *salt):
    """The per-epoch uniform draw of a training row."""
    return uniform("batch", seed, *salt, epoch, F.col(key))


def minibatch_sample(train: DataFrame, fraction: float, epochs: list[int], seed: int = config.SEED) -> DataFrame:
    """Bernoulli mini-batches: one row per (epoch, drawn row), drawn afresh per epoch.

    Epochs are generated per row (no join), and each draw is a hash of
    (seed, epoch, line_id), so epochs are independent and reruns are identical.
    """
    ep = train.select("line_id", F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch"))
    return ep.where(batch_draw(F.col("epoch"), seed) < F.lit(float(fraction))).select("epoch", "line_id")
