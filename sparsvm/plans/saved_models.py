"""Saved topic models, and tagging stories with all of them in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.operators import model
from sparsvm.session import broadcast_if_small

SCHEMA = "topic string, weights array<double>, threshold double"
# Margins no further apart than this count as equal.
TOLERANCE = 1e-9


def save_models(weights: DataFrame, folder: str, thresholds: DataFrame | None = None) -> None:
    """Write one row per model to folder: topic, its weights, the bias first, and its threshold.

    weights holds run_id (the topic), idx and weight for every index from 0 on;
    thresholds holds topic and threshold. Models without one tag at margins above 0.
    """
    ordered = F.array_sort(F.collect_list(F.struct("idx", "weight")))
    models = weights.groupBy(F.col("run_id").alias("topic")).agg(ordered.getField("weight").alias("weights"))
    if thresholds is None:
        models = models.withColumn("threshold", F.lit(None).cast("double"))
    else:
        models = models.join(thresholds.select("topic", "threshold"), "topic", "left")
    models.write.parquet(folder)


def reaches(margin: Column, threshold: Column) -> Column:
    """Whether a margin is at or above the threshold; NaN never is."""
    return (margin >= threshold - TOLERANCE) & ~F.isnan(margin)


def topic_margins(examples: DataFrame, weights: DataFrame, topics: list[str], length: int, *keys: str) -> DataFrame:
    """line_id, keys and, for the i-th topic, its margin m{i}: one row per example.

    weights holds topic, idx and weight, length is the longest model's. Each index carries
    the weights of all models side by side, so entries are read once. Fails when an
    example stores an index beyond a model's length.
    """
    by_idx = weights.groupBy("idx").agg(
        *(F.max(F.when(F.col("topic") == t, F.col("weight"))).alias(f"w{i}") for i, t in enumerate(topics)))
    joined = model.entries(examples, keys).join(broadcast_if_small(by_idx, length, 16 + 8 * len(topics)), "idx", "left")
    sums = []
    for i in range(len(topics)):
        weight = F.coalesce(f"w{i}", F.raise_error(F.lit(model.OUT_OF_RANGE)).cast("double"))
        sums.append(F.sum(F.col("value") * weight).alias(f"m{i}"))
    return joined.groupBy("line_id", *keys).agg(*sums)


def tag_examples(spark: SparkSession, examples: DataFrame, folder: str) -> DataFrame:
    """Score every example with every model saved in folder.

    Returns line_id, doc_id, topic, margin and prediction, one row for each example and
    topic. Fails when an example stores an index beyond a model's length.
    """
    models = spark.read.schema(SCHEMA).parquet(folder)
    saved = {r["topic"]: r for r in models.select("topic", "threshold", F.size("weights").alias("length")).collect()}
    topics = sorted(saved)
    if not topics:
        return examples.select("line_id", "doc_id", F.lit("").alias("topic"), F.lit(0.0).alias("margin"), F.lit(False).alias("prediction")).limit(0)
    weights = models.select("topic", F.posexplode("weights").alias("idx", "weight"))
    margins = topic_margins(examples, weights, topics, max(r["length"] for r in saved.values()), "doc_id")

    def tag(i: int, topic: str) -> Column:
        margin, threshold = F.col(f"m{i}"), saved[topic]["threshold"]
        tagged = model.prediction(margin) if threshold is None else reaches(margin, F.lit(threshold))
        return F.struct(F.lit(topic).alias("topic"), margin.alias("margin"), tagged.alias("prediction"))

    return margins.select("line_id", "doc_id", F.inline(F.array(*(tag(i, t) for i, t in enumerate(topics)))))
