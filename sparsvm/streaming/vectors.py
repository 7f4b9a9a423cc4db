"""Streaming jobs over arriving sparse-vector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.operators import model, stats
from sparsvm.sources import vectors as S
from sparsvm.sources.tables import read_stream
from sparsvm.streaming.sinks import AppendTable, UpsertTable, run_to_end

PREDICTION_SCHEMA = "line_id bigint, doc_id bigint, shard string, margin double, prediction boolean"
QUARANTINE_SCHEMA = "line_id bigint, shard string, reason string"
STATS_SCHEMA = "idx int, total double, n bigint"


class ScoringStream:
    """Score every arriving line once with a fixed weight vector.

    Invalid lines, and lines storing an index the weights do not cover, go to the
    quarantine instead of stopping the stream. Predictions and quarantine rows are
    written per micro-batch folder, so a replayed batch replaces its own output.
    """

    def __init__(self, spark: SparkSession, out_dir: str, weights: DataFrame, length: int):
        self.spark = spark
        self.out_dir = out_dir
        self.weights = weights.select("idx", "weight")
        self.length = length
        self.predictions = AppendTable(f"{out_dir}/predictions")
        self.quarantine = AppendTable(f"{out_dir}/quarantine")

    def handle(self, lines: DataFrame, batch_id: int) -> None:
        parsed = S.parse_vector_lines(lines).persist()
        try:
            too_long = F.exists(F.map_keys("features"), lambda k: k >= F.lit(self.length))
            state = parsed.withColumn(
                "reason", F.when(F.col("reason").isNull() & too_long, F.lit("index out of range")).otherwise(F.col("reason"))
            )
            examples = S.examples_of(state)
            terms = model.example_terms(model.entries(examples), self.weights)
            scored = examples.select("line_id", "doc_id", "shard").join(terms, "line_id").select(
                "line_id", "doc_id", "shard", "margin", model.prediction(F.col("margin")).alias("prediction"))
            self.predictions.write(scored, batch_id)
            self.quarantine.write(S.quarantine_of(state), batch_id)
        finally:
            parsed.unpersist()

    def run(self, data_dir: str, files_per_batch: int | None = None) -> None:
        lines = read_stream(self.spark, data_dir, "vector_lines", files_per_batch)
        run_to_end(lines, self.handle, f"{self.out_dir}/checkpoint", "append")

    def result(self) -> DataFrame:
        return self.predictions.read(self.spark, PREDICTION_SCHEMA)


class CoordinateStatsStream:
    """Running per-index sum and count of stored values over arriving valid lines.

    The running totals are Structured Streaming aggregation state (checkpointed);
    each micro-batch emits the indexes it changed, which are upserted by idx.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.table = UpsertTable(f"{out_dir}/stats", ["idx"])

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        self.table.write(changed.select("idx", "total", "n"), batch_id)

    def run(self, data_dir: str, files_per_batch: int | None = None) -> None:
        lines = read_stream(self.spark, data_dir, "vector_lines", files_per_batch)
        running = stats.coordinate_sum_count(S.vector_examples(lines, config.DIMENSION))
        run_to_end(running, self.handle, f"{self.out_dir}/checkpoint", "update")

    def result(self) -> DataFrame:
        return self.table.read(self.spark, STATS_SCHEMA)
