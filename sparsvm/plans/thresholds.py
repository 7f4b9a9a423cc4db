"""Choosing, for every topic's model, the margin from which stories are tagged.

A topic that few stories have gets a model whose margins hardly ever exceed 0. The
margin that gives the best F1 on validation stories finds many more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsvm import config
from sparsvm.operators import model
from sparsvm.operators.ranking import range_index, score_counts
from sparsvm.plans.experiments import full_batch_runs, top_level_codes
from sparsvm.plans.saved_models import TOLERANCE, reaches, save_models, topic_margins
from sparsvm.session import cut_lineage

RESULT = ("topic string, threshold double, val_f1 double, tp bigint, fp bigint, fn bigint, f1 double, "
          "default_f1 double")


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """2 tp / (2 tp + fp + fn); null when nothing is tagged and nothing should be."""
    return F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double"))


def best_thresholds(scored: DataFrame, work_path: str) -> DataFrame:
    """topic, threshold and val_f1 from rows of topic, margin and label.

    The threshold is the margin with the largest F1 when all rows at or above it are
    tagged, the larger margin among equals. Topics without positive rows are left out.
    The counts per distinct margin are written to work_path. Their running sums are taken
    within ranges of margins and offset by the totals of the higher ranges, so no task
    gets a topic's whole list.
    """
    counts = cut_lineage(score_counts(scored, "topic", "margin", "label"), work_path)
    positives = counts.groupBy("topic").agg(F.sum("pos").alias("positives")).where("positives > 0")
    ranged = range_index(counts.where(~F.isnan("margin")), "topic", "margin")
    higher = Window.partitionBy("topic").orderBy(F.desc("rng")).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("topic", "rng").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("margin").alias("top"))
    offsets = totals.select(
        "topic", "rng",
        *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_higher") for c in ("pos", "neg")),
        F.lag("top").over(Window.partitionBy("topic").orderBy("rng")).alias("top_below"),
    )
    down = Window.partitionBy("topic", "rng").orderBy(F.desc("margin"))
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.join(offsets, ["topic", "rng"]).join(F.broadcast(positives), "topic").select(
        "topic", "margin", "positives",
        (F.col("pos_higher") + F.sum("pos").over(so_far)).alias("tp"),
        (F.col("neg_higher") + F.sum("neg").over(so_far)).alias("fp"),
        F.coalesce(F.lead("margin").over(down), "top_below").alias("below"),
    )
    # Of margins that count as equal, the lowest has all of their rows at or above it.
    lowest = F.col("below").isNull() | (F.col("margin") - F.col("below") > TOLERANCE)
    candidates = rows.where(lowest).select(
        "topic", F.struct(f1(F.col("tp"), F.col("fp"), F.col("positives") - F.col("tp")).alias("f1"), "margin").alias("found"))
    best = candidates.groupBy("topic").agg(F.max("found").alias("best"))
    return best.select("topic", F.col("best.margin").alias("threshold"), F.col("best.f1").alias("val_f1"))


def tagging_quality(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per row of thresholds: tp, fp, fn and F1 at its threshold, and F1 when tagging above 0.

    scored holds topic, margin and label. The first four are null where threshold is.
    """
    label = F.col("label")
    tagged, default = reaches(F.col("margin"), F.col("threshold")), model.prediction(F.col("margin"))

    def counts(tag: Column, prefix: str) -> list[Column]:
        cells = {"tp": tag & label, "fp": tag & ~label, "fn": ~tag & label}
        return [F.count_if(cell).alias(f"{prefix}{name}") for name, cell in cells.items()]

    counted = scored.join(F.broadcast(thresholds.select("topic", "threshold")), "topic").groupBy("topic").agg(
        *counts(tagged, ""), *counts(default, "default_"))

    def known(value: Column) -> Column:
        return F.when(F.col("threshold").isNotNull(), value)

    tp, fp, fn = (F.coalesce(c, F.lit(0)) for c in ("tp", "fp", "fn"))
    return thresholds.join(counted, "topic", "left").select(
        "topic", "threshold", "val_f1", known(tp).alias("tp"), known(fp).alias("fp"), known(fn).alias("fn"),
        known(f1(tp, fp, fn)).alias("f1"), f1(*(F.col(f"default_{c}") for c in ("tp", "fp", "fn"))).alias("default_f1"))


def tune_thresholds(examples: DataFrame, topics: DataFrame, out_dir: str, validation_shard: str = "test_pt0", **training) -> DataFrame:
    """Train one model per top-level topic, choose its threshold on one test shard, and judge it on the others.

    The models are saved with their thresholds in out_dir/models, where tag_examples reads them.
    """
    spark = examples.sparkSession
    codes = top_level_codes(topics)
    if not codes:
        return spark.createDataFrame([], RESULT)
    result = full_batch_runs(examples, topics, codes, out_dir, validation_shard=validation_shard, **training)
    weights = result.final_weights(spark).withColumnRenamed("run_id", "topic")
    labels = topics.groupBy("doc_id").agg(*(F.bool_or(F.col("topic") == t).alias(f"label{i}") for i, t in enumerate(codes)))
    tests = examples.where(~F.col("shard").eqNullSafe("train"))
    margins = topic_margins(tests, weights, codes, config.MODEL_LENGTH, "doc_id", "shard")
    held_out = ~F.col("shard").eqNullSafe(validation_shard)
    wide = cut_lineage(margins.join(labels, "doc_id").withColumn("held_out", held_out), f"{out_dir}/margins")
    judged = F.array(*(F.struct(F.lit(t).alias("topic"), F.col(f"m{i}").alias("margin"), F.col(f"label{i}").alias("label"))
                       for i, t in enumerate(codes)))
    scored = wide.select("held_out", F.inline(judged))
    found = best_thresholds(scored.where("NOT held_out").drop("held_out"), f"{out_dir}/margin-counts")
    thresholds = spark.createDataFrame([(t,) for t in codes], "topic string").join(found, "topic", "left")
    thresholds = cut_lineage(thresholds, f"{out_dir}/thresholds")
    save_models(result.final_weights(spark), f"{out_dir}/models", thresholds)
    return tagging_quality(scored.where("held_out").drop("held_out"), thresholds)
