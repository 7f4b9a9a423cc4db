"""Streaming jobs over the validation-loss event stream.

The stream is at-least-once and out of order. A stateful aggregation keeps, per
(run_id, epoch), the winning event (latest loss_time, then largest event_id); in
update mode each micro-batch emits only the keys it changed. Those rows are
upserted into the current-loss table, and every per-run result (stop epoch, loss
history, time to target, windowed losses) is recomputed for the runs touched by
the batch from the current-loss table and replaces those runs' rows. A late or
re-sent event therefore changes exactly the results it should, and the final
tables equal the batch definitions whatever the arrival order, repetition or
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.operators import losses as L
from sparsvm.sources.tables import read_stream
from sparsvm.streaming.sinks import UpsertTable, run_to_end

CURRENT_SCHEMA = ("run_id string, epoch int, event_id bigint, n_workers int, subset_size int, "
                  "loss_time timestamp, loss_val double")


def current_loss_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregate: the winning event per (run_id, epoch), emitted when it changes."""
    return L.current_losses(events)


def windowed_losses(current: DataFrame, minutes: int = 10) -> DataFrame:
    """Per (run_id, tumbling window of loss_time): events, finite losses, avg and min."""
    finite = F.col("loss_val").isNotNull() & ~F.isnan("loss_val")
    w = F.window("loss_time", f"{minutes} minutes")
    return current.groupBy("run_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(finite).alias("losses"),
        F.avg(F.when(finite, F.col("loss_val"))).alias("avg_loss"),
        F.min(F.when(finite, F.col("loss_val"))).alias("min_loss"),
    ).select("run_id", F.col("w.start").alias("window_start"), "events", "losses", "avg_loss", "min_loss")


def time_to_target(current: DataFrame, target: float = 0.25) -> DataFrame:
    """Per run with a loss: first epoch with loss <= target and seconds since its first finite loss.

    Both are null when no loss reaches the target, as in a run with only NaN losses.
    """
    known = current.where(F.col("loss_val").isNotNull())
    hit = F.col("loss_val") <= F.lit(float(target))  # NaN counts as larger than any number
    agg = known.groupBy("run_id").agg(
        F.min(F.when(~F.isnan("loss_val"), F.col("loss_time"))).alias("first_time"),
        F.min(F.when(hit, F.struct("epoch", "loss_time"))).alias("h"),
    )
    return agg.select(
        "run_id",
        F.col("h.epoch").alias("epoch"),
        ((F.unix_micros("h.loss_time") - F.unix_micros("first_time")) / F.lit(1e6)).alias("elapsed_s"),
    )


def history_with_epochs(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("loss_val").isNotNull())
    agg = rows.groupBy("run_id").agg(
        F.max(F.struct("epoch", "n_workers", "subset_size")).alias("c"),
        F.array_sort(F.collect_list(F.struct("epoch", F.col("loss_time").alias("time"), "loss_val"))).alias("losses"),
    )
    return agg.select("run_id", "c.n_workers", "c.subset_size", "losses")


DERIVED = {
    "stops": (lambda cur, p: L.stop_positions(cur, p.get("window", config.WINDOW), p.get("eps", config.EPSILON)),
              "run_id string, n_losses bigint, last_epoch int, stop_epoch int"),
    "history": (lambda cur, p: history_with_epochs(cur),
                "run_id string, n_workers int, subset_size int, "
                "losses array<struct<epoch:int,time:timestamp,loss_val:double>>"),
    "time_to_target": (lambda cur, p: time_to_target(cur, p.get("target", 0.25)),
                       "run_id string, epoch int, elapsed_s double"),
    "windows": (lambda cur, p: windowed_losses(cur, p.get("minutes", 10)),
                "run_id string, window_start timestamp, events bigint, losses bigint, avg_loss double, min_loss double"),
}


class LossStreamJob:
    """One streaming pass over the loss events maintaining the chosen result tables."""

    def __init__(self, spark: SparkSession, out_dir: str, derived: list[str], compact_every: int = 50, **params):
        self.spark = spark
        self.out_dir = out_dir
        self.current = UpsertTable(f"{out_dir}/current", ["run_id", "epoch"], compact_every=compact_every)
        self.derived = {name: UpsertTable(f"{out_dir}/{name}", ["run_id"], compact_every=compact_every)
                        for name in derived}
        self.params = params

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*[c.split()[0] for c in CURRENT_SCHEMA.split(", ")])
        self.current.write(changed, batch_id)
        if not self.derived:
            return
        # Read from the batch as written, so the stream's state is computed only once.
        touched = self.current.batch(self.spark, batch_id).select("run_id").distinct()
        current = self.current.read(self.spark, CURRENT_SCHEMA, keys=touched)
        for name, table in self.derived.items():
            fn, _ = DERIVED[name]
            # A run's rows are replaced as a whole, so a window emptied by a re-sent
            # epoch disappears, and so does a run that is left without any result.
            table.write(fn(current, self.params), batch_id, touched)

    def run(self, data_dir: str, files_per_batch: int | None = None) -> None:
        events = read_stream(self.spark, data_dir, "epoch_losses", files_per_batch)
        run_to_end(current_loss_updates(events), self.handle, f"{self.out_dir}/checkpoint", "update")

    def result(self, name: str) -> DataFrame:
        if name == "current":
            return self.current.read(self.spark, CURRENT_SCHEMA)
        return self.derived[name].read(self.spark, DERIVED[name][1])
