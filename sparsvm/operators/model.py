"""The linear SVM over tables of sparse examples.

Examples are exploded into Entries (example key, idx, value) and joined to a Weights
table (weight-set key, idx, weight). The Weights table is bounded by the model size
times the number of weight sets, so it is broadcast when that bound is small and
shuffled otherwise. Per-example sums are aggregates keyed by the example; per-
coordinate means are aggregates keyed by idx, combined on the map side.

Semantics of the model:
- the margin is m = sum over stored keys of value * weight; prediction is m > 0;
- the penalty of an example is lambda * mean over its stored keys of weight^2;
- the regularizer term of the gradient is one scalar r = 2 lambda * mean of weights
  over the example's keys, subtracted from every coordinate;
- the update adds eta times the per-coordinate mean of the directions, each
  coordinate divided by the number of sampled examples that store it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsvm import config
from sparsvm.session import broadcast_if_small

OUT_OF_RANGE = "sparse index at or beyond the length of the weight vector"


def signed_label(label: Column) -> Column:
    return F.when(label, F.lit(1.0)).otherwise(F.lit(-1.0))


def default_snapshot(snapshots: DataFrame, length: int = config.MODEL_LENGTH) -> DataFrame:
    """The snapshot with the smallest id among those holding `length` weights."""
    chosen = snapshots.where(F.size("weights") == length).agg(F.min("snapshot_id").alias("snapshot_id"))
    return snapshots.join(F.broadcast(chosen), "snapshot_id", "left_semi")


def select_snapshot(snapshots: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    if snapshot_id is None:
        return default_snapshot(snapshots)
    return snapshots.where(F.col("snapshot_id") == F.lit(int(snapshot_id)))


def snapshot_weights(snapshots: DataFrame, keys: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Weights table of snapshots: (*keys, idx, weight, length)."""
    return snapshots.select(
        *keys,
        F.size("weights").alias("length"),
        F.posexplode("weights").alias("idx", "weight"),
    ).withColumn("idx", F.col("idx").cast("int"))


def entries(examples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode examples into (line_id, *keep, idx, value)."""
    return examples.select("line_id", *keep, F.explode("features").alias("idx", "value"))


def example_terms(
    ents: DataFrame,
    weights: DataFrame,
    example_keys: tuple[str, ...] = ("line_id",),
    weight_keys: tuple[str, ...] = (),
    weight_sets: int = 1,
    on_missing: str = "raise",
) -> DataFrame:
    """Per example and weight set: margin m, key count n_keys, sum_w, sum_w2, missing.

    `ents` carries example_keys, idx, value (and weight_keys when the examples are
    already fanned out per weight set). With on_missing='raise' a key without a
    weight fails the job; with 'null' it is counted in `missing`.
    """
    w = broadcast_if_small(
        weights.select(*weight_keys, "idx", "weight"),
        rows=weight_sets * config.MODEL_LENGTH,
        row_bytes=32 + 16 * len(weight_keys),
    )
    joined = ents.join(w, [*weight_keys, "idx"], "left")
    weight = F.col("weight")
    if on_missing == "raise":
        weight = F.when(weight.isNull(), F.raise_error(F.lit(OUT_OF_RANGE)).cast("double")).otherwise(weight)
    keys = list(dict.fromkeys([*weight_keys, *example_keys]))
    return joined.groupBy(*keys).agg(
        F.sum(F.col("value") * weight).alias("margin"),
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(weight).alias("sum_w"),
        F.sum(weight * weight).alias("sum_w2"),
        F.count_if(F.col("weight").isNull()).alias("missing"),
    )


def prediction(margin: Column) -> Column:
    """Strict threshold: a margin of exactly 0 (or NaN) predicts false."""
    return (margin > 0) & ~F.isnan(margin)


def example_losses(terms: DataFrame, label: Column, lam: float | Column) -> DataFrame:
    """Adds hinge, penalty, prediction and correct to per-example terms."""
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    y = signed_label(label)
    return (
        terms.withColumn("hinge", F.greatest(F.lit(0.0), F.lit(1.0) - y * F.col("margin")))
        .withColumn("penalty", lam * F.col("sum_w2") / F.col("n_keys"))
        .withColumn("prediction", prediction(F.col("margin")))
        .withColumn("correct", (F.col("prediction") == label).cast("long"))
    )


def objective_by(losses: DataFrame, *group: str, flag: str | None = None) -> DataFrame:
    """One pass: n, hinge, penalty, loss = (hinge + penalty) / n, correct, accuracy.

    flag names a boolean column; the result then has it too, true if any row's is.
    """
    agg = losses.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("hinge").alias("hinge"),
        F.sum("penalty").alias("penalty"),
        F.sum("correct").alias("correct"),
        *([F.bool_or(flag).alias(flag)] if flag else []),
    )
    return agg.withColumn("loss", (F.col("hinge") + F.col("penalty")) / F.col("n")).withColumn(
        "accuracy", F.col("correct") / F.col("n")
    )


def regularizer_gradient(terms: DataFrame, lam: float) -> Column:
    """r = 2 * lambda * mean over the example's keys of the weights."""
    return F.lit(2.0 * lam) * F.col("sum_w") / F.col("n_keys")


def example_gradients(
    labelled_entries: DataFrame,
    weights: DataFrame,
    lam: float | Column,
    example_keys: tuple[str, ...] = ("line_id",),
    weight_keys: tuple[str, ...] = (),
    weight_sets: int = 1,
) -> DataFrame:
    """Descent direction per (example, idx): y * value - r when y * m < 1, else -r.

    `labelled_entries` has example_keys, idx, value and label. Margins and r are
    window aggregates over each example, so entries are not joined back to a
    per-example table; with entries partitioned by the example key the window
    needs no shuffle.
    """
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    w = broadcast_if_small(
        weights.select(*weight_keys, "idx", "weight"),
        rows=weight_sets * config.MODEL_LENGTH,
        row_bytes=32 + 16 * len(weight_keys),
    )
    joined = labelled_entries.join(w, [*weight_keys, "idx"], "left")
    weight = F.when(F.col("weight").isNull(), F.raise_error(F.lit(OUT_OF_RANGE)).cast("double")).otherwise(F.col("weight"))
    by_example = Window.partitionBy(*dict.fromkeys([*weight_keys, *example_keys]))
    y = signed_label(F.col("label"))
    m = F.sum(F.col("value") * weight).over(by_example)
    r = F.lit(2.0) * lam * F.avg(weight).over(by_example)
    g = F.when(y * m < 1, y * F.col("value")).otherwise(F.lit(0.0)) - r
    return joined.select(*dict.fromkeys([*weight_keys, *example_keys]), "idx", g.alias("g"))


def apply_step(weights: DataFrame, grads: DataFrame, eta, weight_keys: tuple[str, ...] = ()) -> DataFrame:
    """w' = w + eta * (mean direction at idx); positions no sampled example stores keep w.

    Weights and directions are stacked and reduced by (weight set, idx) in one
    aggregate: one shuffle, partial on the map side, and no join. `eta` may be a
    column expression over the weight keys.
    """
    eta = eta if isinstance(eta, Column) else F.lit(float(eta))
    keys = [*weight_keys, "idx"]
    stacked = grads.select(*keys, F.lit(None).cast("double").alias("weight"), F.col("g")).unionByName(
        weights.select(*keys, F.col("weight"), F.lit(None).cast("double").alias("g"))
    )
    reduced = stacked.groupBy(*keys).agg(F.max("weight").alias("weight"), F.avg("g").alias("step"))
    return reduced.where(F.col("weight").isNotNull()).select(
        *keys, (F.col("weight") + F.coalesce(eta * F.col("step"), F.lit(0.0))).alias("weight")
    )


def sgd_step(
    labelled_entries: DataFrame,
    weights: DataFrame,
    eta,
    lam,
    weight_keys: tuple[str, ...] = (),
    weight_sets: int = 1,
) -> DataFrame:
    """One update of every weight set from the (already sampled) labelled entries."""
    grads = example_gradients(labelled_entries, weights, lam, weight_keys=weight_keys, weight_sets=weight_sets)
    return apply_step(weights, grads, eta, weight_keys)
