"""Choosing training settings by cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.plans.blocks import TRAIN, VALIDATION, role
from sparsvm.plans.training import RunParams, train_examples

RESULT = "config_id bigint, learning_rate double, lambda double, folds int, val_loss double, accuracy double, chosen boolean"


def cross_validate(
    examples: DataFrame,
    candidates: list[tuple[int, float, float]],
    out_dir: str,
    n_folds: int = 5,
    max_epochs: int = 60,
    window: int = config.WINDOW,
    eps: float = config.EPSILON,
) -> DataFrame:
    """Compare step sizes and regularization strengths on held-out folds.

    examples holds line_id, doc_id, label and features; a story's fold is doc_id mod
    n_folds, so all its lines share one. candidates are (config_id, step size, lambda).
    For each of them and each fold with examples, a full-batch run is trained on the other
    folds; all runs advance together. Returns one row per candidate: folds, val_loss (the
    mean of the runs' last losses), accuracy over all examples, each judged by the run that
    held it out, and chosen: the lowest val_loss, of equal ones the smallest config_id.
    Without examples no candidate is chosen.
    """
    spark = examples.sparkSession
    rows = examples.select("line_id", "label", "features", F.pmod("doc_id", F.lit(n_folds)).cast("int").alias("fold"))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    runs = {(c[0], fold): RunParams(f"{c[0]}-{fold}", c[1], c[2], max_epochs=max_epochs) for c in candidates for fold in sorted(sizes)}
    found = []
    if runs:
        roles = [role(F.when(F.col("fold") == fold, VALIDATION).otherwise(TRAIN), F.col("label")) for _, fold in runs]
        trained = train_examples(rows, roles, list(runs.values()), out_dir, window, eps)
        last = {h["run_id"]: h for h in trained.history}  # in order of epochs
        for config_id, eta, lam in candidates:
            own = [runs[config_id, fold].run_id for fold in sizes]
            loss = sum(last[r]["loss_val"] for r in own) / len(own)
            found.append((config_id, eta, lam, len(own), loss, sum(last[r]["correct"] for r in own) / sum(sizes.values())))
        best = min(found, key=lambda r: (r[4], r[0]))
        return spark.createDataFrame([(*r, r is best) for r in found], RESULT)
    return spark.createDataFrame([(*c, 0, None, None, False) for c in candidates], RESULT)
