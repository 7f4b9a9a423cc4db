"""Scoring and evaluating one weight snapshot over the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.functions.parsing import evaluate_once
from sparsvm.operators import model
from sparsvm.operators.ranking import area_from_counts, score_counts
from sparsvm.session import cut_lineage


def score_examples(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Margin and prediction per example: line_id, doc_id, shard, margin, prediction.

    Fails when an example stores a key without a weight (at or beyond the length).
    """
    keys = ("line_id", "doc_id", "shard")
    terms = model.example_terms(model.entries(examples, keep=keys[1:]), weights, example_keys=keys)
    return terms.select(*keys, "margin", model.prediction(F.col("margin")).alias("prediction"))


def labelled_terms(examples: DataFrame, labels: DataFrame, weights: DataFrame, lam: float = config.LAMBDA) -> DataFrame:
    """Per labelled example: shard, label, margin, hinge, penalty, prediction, correct.

    labels holds one row per doc_id. Vectors are reduced to their sums before the labels
    are joined, so no vector is shuffled. Fails when a labelled example stores a key
    without a weight; examples without a label may.
    """
    keys = ("line_id", "doc_id", "shard")
    terms = model.example_terms(model.entries(examples, keep=keys[1:]), weights, example_keys=keys, on_missing="null")
    terms = terms.join(labels, "doc_id").withColumns({c: _in_range(c, F.col("missing") > 0) for c in ("margin", "sum_w2")})
    return model.example_losses(terms, F.col("label"), lam)


def _in_range(column: str, missing: Column) -> Column:
    return F.when(missing, F.raise_error(F.lit(model.OUT_OF_RANGE)).cast("double")).otherwise(F.col(column))


def evaluate_by_shard(terms: DataFrame) -> DataFrame:
    """shard, n, hinge, penalty, loss, correct, accuracy in one aggregation pass."""
    return model.objective_by(terms, "shard")


def confusion_matrix(terms: DataFrame) -> DataFrame:
    """Counts per (shard, label, prediction), all four cells of every shard, zeros included."""
    cells = [
        F.struct(
            F.lit(label).alias("label"), F.lit(predicted).alias("prediction"),
            F.count_if((F.col("label") == label) & (F.col("prediction") == predicted)).alias("n"),
        )
        for label in (False, True) for predicted in (False, True)
    ]
    return terms.groupBy("shard").agg(F.array(*cells).alias("cells")).select("shard", F.inline("cells"))


def explain_misclassified(examples: DataFrame, labels: DataFrame, snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k features that pushed each wrongly classified example furthest to the wrong side.

    snapshot is one row with the array weights. A feature's push is value * weight where
    the label is false and its negative where it is true; ties go to the smaller index.
    Returns line_id, rank, doc_id, shard, label, margin, idx and push. Fails when a
    labelled example stores a key without a weight.

    Each example is reduced in place to its margin and its k features at either end, as
    the label, joined to these short rows, decides which end is wrong.
    """
    keys = ["line_id", "doc_id", "shard"]
    rows = examples.select(*keys, "features").crossJoin(F.broadcast(snapshot.select("weights").limit(1)))
    product = F.transform(
        F.map_entries("features"),
        lambda e: F.struct((e.value * F.get(F.col("weights"), e.key)).alias("product"), e.key.alias("idx")),
    )
    rows = evaluate_once(rows, keys, product.alias("products"))

    def furthest(sign: float) -> Column:
        pushes = F.transform("products", lambda p: F.struct((0.0 - sign * p["product"]).alias("order"), p.idx.alias("idx")))
        return F.slice(F.array_sort(pushes), 1, k)

    margin = F.aggregate("products", F.lit(0.0), lambda total, p: total + p["product"])
    ends = evaluate_once(rows, keys, margin.alias("margin"), furthest(1.0).alias("up"), furthest(-1.0).alias("down"))
    found = ends.join(labels, "doc_id").withColumn("margin", _in_range("margin", F.col("margin").isNull()))
    wrong = found.where(model.prediction(F.col("margin")) != F.col("label"))
    pushed = F.posexplode(F.when(F.col("label"), F.col("down")).otherwise(F.col("up"))).alias("pos", "feature")
    return wrong.select(*keys, "label", "margin", pushed).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("rank"), "doc_id", "shard", "label", "margin",
        F.col("feature.idx").alias("idx"), (0.0 - F.col("feature.order")).alias("push"),
    )


def margin_histogram(terms: DataFrame, width: float = 0.5) -> DataFrame:
    bin_low = (F.floor(F.col("margin") / F.lit(width)) * F.lit(width)).cast("double")
    return terms.groupBy("shard", "label", bin_low.alias("bin_low")).agg(F.count(F.lit(1)).alias("n"))


def roc_auc(terms: DataFrame, work_path: str | None = None) -> DataFrame:
    """ROC AUC of the margins per shard.

    With work_path, the per-score counts (at most one row per distinct margin) are
    written there once, so the quantile pass and the running-sum pass read that
    small table instead of each recomputing the margins from the raw lines.
    """
    counts = score_counts(terms, "shard", "margin", "label")
    if work_path is not None:
        counts = cut_lineage(counts, work_path)
    return area_from_counts(counts, "shard", "margin")


def margin_quantiles(examples: DataFrame, weights: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate margin quantiles per shard; rank error at most 1 / accuracy."""
    scored = score_examples(examples, weights)
    return scored.groupBy("shard").agg(
        F.percentile_approx("margin", list(qs), accuracy).alias("values")
    ).select("shard", F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("values").alias("value"))).alias("z")).select(
        "shard", F.col("z.q").alias("q"), F.col("z.value").alias("value"))
