"""Analyses of finished runs from their run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def elapsed_seconds(t, start):
    return (F.unix_millis(t) - F.unix_millis(start)) / F.lit(1000.0)


def convergence_curves(runs: DataFrame) -> DataFrame:
    """One row per logged loss: 1-based epoch and seconds since the run started."""
    e = runs.select(
        "log_id", "running_mode", "n_workers", "subset_size", "start_time",
        F.posexplode("losses_val").alias("pos", "entry"),
    )
    return e.select(
        "log_id", "running_mode", "n_workers", "subset_size",
        (F.col("pos") + 1).cast("int").alias("epoch"),
        elapsed_seconds(F.col("entry.time"), F.col("start_time")).alias("elapsed_s"),
        F.col("entry.loss_val").alias("loss_val"),
    )


def losses_at_equal_times(curves: DataFrame, step: int = 10) -> DataFrame:
    """Compare configurations by their runs' losses every `step` seconds of training.

    curves as convergence_curves returns them; entries without a loss or time are left
    out. At each time a run has the loss of its latest entry (of equal times the larger
    epoch), and after its last entry it keeps that one. Returns, per configuration
    (running_mode, n_workers, subset_size) and elapsed_s: the number of runs with a loss, and
    its mean, min and max. Times go up to the first at or after the configuration's last entry.

    Each entry names the times for which it is the latest, so no run meets another's rows.
    """
    keys = ["running_mode", "n_workers", "subset_size"]
    known = curves.where(F.col("loss_val").isNotNull() & F.col("elapsed_s").isNotNull())
    first = F.greatest(F.ceil(F.col("elapsed_s") / step), F.lit(0)).cast("int")
    following = F.lead("first").over(Window.partitionBy("log_id").orderBy("elapsed_s", "epoch"))
    known = known.withColumn("first", first).withColumn("next", following)
    last = known.groupBy(*(F.col(k).alias(f"{k}_") for k in keys)).agg(F.max("first").alias("last"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    until = F.coalesce(F.col("next") - 1, F.col("last"))
    held = known.join(last, same).where(until >= F.col("first"))
    held = held.select(*keys, "loss_val", F.explode(F.sequence("first", until)).alias("at"))
    return held.groupBy(*keys, (F.col("at") * step).alias("elapsed_s")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("loss_val").alias("mean_loss"),
        F.min("loss_val").alias("min_loss"), F.max("loss_val").alias("max_loss"),
    )


def first_reach(runs: DataFrame, target: float = 0.25) -> DataFrame:
    """Per run: first epoch whose loss is <= target and its elapsed seconds, else nulls.

    Evaluated within each run's row, with no explode and no shuffle.
    """
    indexed = F.transform(
        "losses_val", lambda e, i: F.struct((i + 1).alias("epoch"), e["time"].alias("time"), e["loss_val"].alias("loss_val"))
    )
    hit = F.get(F.filter(indexed, lambda x: x["loss_val"] <= F.lit(float(target))), 0)
    return runs.select(
        "log_id", "running_mode", "n_workers", "subset_size",
        hit["epoch"].cast("int").alias("epoch"),
        elapsed_seconds(hit["time"], F.col("start_time")).alias("elapsed_s"),
        "accuracy_val",
    )


def best_configuration(runs: DataFrame, metric: str = "accuracy_val", target: float = 0.25) -> DataFrame:
    """Per running mode, the best eligible run; ties to the smaller log_id.

    The best row is the minimum of a struct ordered by (key, log_id), a partial
    aggregate, so no mode is sorted as a whole.
    """
    reach = first_reach(runs, target)
    if metric == "accuracy_val":
        value, key = F.col("accuracy_val"), -F.col("accuracy_val")
    elif metric == "time_to_target":
        value, key = F.col("elapsed_s"), F.col("elapsed_s")
    else:
        raise ValueError(f"unknown metric {metric!r}")
    eligible = reach.where(value.isNotNull() & ~F.isnan(value))
    best = eligible.groupBy("running_mode").agg(
        F.min(F.struct(key.alias("k"), "log_id", "n_workers", "subset_size", value.alias("value"))).alias("b")
    )
    return best.select("running_mode", "b.log_id", "b.n_workers", "b.subset_size", "b.value")


def accuracy_table(runs: DataFrame) -> DataFrame:
    return runs.groupBy("running_mode", "n_workers", "subset_size").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("accuracy_train").alias("avg_accuracy_train"),
        F.avg("accuracy_val").alias("avg_accuracy_val"),
        F.avg("accuracy_test").alias("avg_accuracy_test"),
    )


def scaling_speedup(runs: DataFrame, target: float = 0.25) -> DataFrame:
    """Best time to target per (mode, subset, workers) and speed-up over the fewest workers."""
    reach = first_reach(runs, target)
    cells = reach.groupBy("running_mode", "subset_size", "n_workers").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("elapsed_s").alias("reached"),
        F.min("elapsed_s").alias("best_time_s"),
    )
    base = (
        cells.where(F.col("best_time_s").isNotNull())
        .groupBy("running_mode", "subset_size")
        .agg(F.min(F.struct("n_workers", "best_time_s")).alias("b"))
        .select("running_mode", "subset_size", F.col("b.best_time_s").alias("base"))
    )
    return cells.join(base, ["running_mode", "subset_size"], "left").select(
        "running_mode", "subset_size", "n_workers", "runs", "reached", "best_time_s",
        F.try_divide("base", "best_time_s").alias("speedup"),
    )


def registry_rows(runs: DataFrame) -> DataFrame:
    return runs.select(
        "file_path", "start_time", "log_id", "running_mode", "n_workers", "subset_size",
        F.size("losses_val").alias("epochs_run"), "accuracy_val",
    )


def merge_registry(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Registry keyed by (file_path, start_time); the row with the largest log_id wins.

    Taking the maximum is order-free and idempotent, so merging the same rows again,
    or in other batches, leaves the registry unchanged.
    """
    rows = registry_rows(updates) if "losses_val" in updates.columns else updates
    both = rows if current is None else current.unionByName(rows)
    cols = ["log_id", "running_mode", "n_workers", "subset_size", "epochs_run", "accuracy_val"]
    best = both.groupBy("file_path", "start_time").agg(F.max(F.struct(*cols)).alias("b"))
    return best.select("file_path", "start_time", *[F.col(f"b.{c}").alias(c) for c in cols])
