"""Finding stories whose topic codes are probably wrong or missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.operators import model
from sparsvm.plans.blocks import MODELS_TOGETHER, TRAIN, VALIDATION, example_margins, model_matrix, role
from sparsvm.plans.experiments import top_level_codes, with_topic_labels
from sparsvm.plans.training import RunParams, train_examples
from sparsvm.session import cut_lineage

RESULT = "topic string, line_id bigint, doc_id bigint, shard string, label boolean, margin double"


def find_mislabelled(
    examples: DataFrame,
    topics: DataFrame,
    out_dir: str,
    n_folds: int = 5,
    eta: float = 0.9,
    max_epochs: int = 60,
    window: int = config.WINDOW,
    eps: float = config.EPSILON,
) -> DataFrame:
    """Classify every labelled example by models that were not trained on its story.

    A story's fold is doc_id mod n_folds, so all its lines share one. For each top-level
    topic and each fold, one model is trained on the other folds; all models are trained
    together over examples stored once. Returns topic, line_id, doc_id, shard, label and
    margin of the examples whose prediction differs from their label.
    """
    spark = examples.sparkSession
    codes = top_level_codes(topics)
    if not codes:
        return spark.createDataFrame([], RESULT)
    fold = F.pmod("doc_id", F.lit(n_folds)).cast("int").alias("fold")
    rows = with_topic_labels(examples, topics, codes).select("line_id", "doc_id", "shard", "features", fold, "labels")
    rows = cut_lineage(rows, f"{out_dir}/examples")
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if not folds:
        return spark.createDataFrame([], RESULT)
    runs = {(i, f): RunParams(f"{code}-{f}", eta, max_epochs=max_epochs) for i, code in enumerate(codes) for f in folds}
    roles = [role(F.when(F.col("fold") == f, VALIDATION).otherwise(TRAIN), F.col("labels")[i]) for i, f in runs]
    trained = train_examples(rows, roles, list(runs.values()), out_dir, window, eps).final_weights(spark)
    found, together = [], max(1, MODELS_TOGETHER // len(folds))
    for first in range(0, len(codes), together):
        own = range(first, min(first + together, len(codes)))
        weights = model_matrix(trained, [runs[i, f].run_id for i in own for f in folds], config.MODEL_LENGTH)
        place = F.array_position(F.array(*map(F.lit, folds)), F.col("fold")).cast("int") - 1
        models = F.array(*(place + k * len(folds) for k in range(len(own))))
        scored = example_margins(rows, weights, models, "line_id", "doc_id", "shard", "labels")
        judged = F.array(*(F.struct(F.lit(codes[i]).alias("topic"), F.col("labels")[i].alias("label"),
                                    F.col("margins")[k].alias("margin")) for k, i in enumerate(own)))
        found.append(scored.select("line_id", "doc_id", "shard", F.inline(judged)))
    return reduce(DataFrame.unionByName, found).where(model.prediction(F.col("margin")) != F.col("label")).select(
        "topic", "line_id", "doc_id", "shard", "label", "margin")
