"""Keeping a model up to date as labelled shards arrive.

Each new shard first tests the current model, which has never seen it, and then trains it
further. The folder of a model holds its weights after every shard and a table of the
shards done. A shard counts as done once its row is in that table, which is written last,
so after a failure the next call repeats only the unfinished shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.operators.corpus import attach_labels
from sparsvm.plans.blocks import TEST, TRAIN, VALIDATION, role
from sparsvm.plans.training import RunParams, evaluate_examples, train_examples
from sparsvm.session import cut_lineage, path_exists, remove_own_folder
from sparsvm.sources.vectors import vector_examples

RUN = "model"
COLUMNS = ("step int, shard string, examples bigint, loss_before double, accuracy_before double, epochs_run int, "
           "loss_after double, accuracy_after double")
SCHEMA = f"{COLUMNS}, weights_path string"


def shards_done(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard that the model in folder has learnt from."""
    if not path_exists(spark, f"{folder}/steps"):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{folder}/steps")


def learn_new_shards(
    lines: DataFrame,
    labels: DataFrame,
    folder: str,
    eta: float = 0.9,
    lam: float = config.LAMBDA,
    max_epochs: int = 60,
    window: int = config.WINDOW,
    eps: float = config.EPSILON,
    length: int = config.MODEL_LENGTH,
) -> DataFrame:
    """Test and train the model in folder on every shard of lines that it has not had yet.

    lines holds the raw vector lines, labels one row (doc_id, label) per story. The shard
    'train' comes first, the others by name; those without labelled lines are passed over.
    Stories whose id ends in 9 validate the training. Only lines of new shards are read.
    Returns one row per shard done so far, earlier calls included.
    """
    spark = lines.sparkSession
    done = shards_done(spark, folder).select("step", "shard", "weights_path").orderBy("step").collect()
    shards = {r["shard"] for r in lines.select("shard").distinct().collect()} - {r["shard"] for r in done} - {None}
    params = RunParams(RUN, eta, lam, max_epochs=max_epochs)
    zero = spark.createDataFrame([], "run_id string, idx int, weight double")
    step = len(done)
    weights_path = done[-1]["weights_path"] if done else None
    for shard in sorted(shards, key=lambda s: (s != "train", s)):
        out = f"{folder}/models/{uuid.uuid4().hex[:12]}"
        rows = attach_labels(vector_examples(lines.where(F.col("shard") == shard)), labels)
        rows = cut_lineage(rows.select("line_id", "doc_id", "label", "features"), f"{out}/examples")
        if not rows.isEmpty():
            weights = spark.read.parquet(weights_path) if weights_path else None
            # For measuring, all rows are one part.
            whole = [role(F.lit(TEST), F.col("label"))]
            ((_, _, before),) = evaluate_examples(rows, whole, zero if weights is None else weights, [params], length)
            part = F.when(F.pmod("doc_id", F.lit(10)) == 9, VALIDATION).otherwise(TRAIN)
            result = train_examples(rows, [role(part, F.col("label"))], [params], out, window, eps, weights, length=length)
            ((_, _, after),) = evaluate_examples(rows, whole, result.final_weights(spark), [params], length)
            step, weights_path = step + 1, result.weights_path
            row = (step, shard, int(before["n"]), before["loss"], before["accuracy"], result.epochs_run[RUN], after["loss"],
                   after["accuracy"], weights_path)
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/steps")
        remove_own_folder(spark, f"{out}/examples")
    return shards_done(spark, folder).drop("weights_path")
