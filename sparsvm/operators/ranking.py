"""Rank statistics without funnelling a whole group through one task.

The area under the ROC curve needs, for every score, the number of negatives with a
smaller score: a running sum in score order. A window over a whole group would put
the group (for example one shard holding a third of the corpus) into one task. Here
the rows are first pre-aggregated per distinct score, then split into score ranges
from approximate quantiles; running sums are taken within each range and offset by
the totals of the lower ranges, which form a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Number of score ranges per group.
RANGES = 256


def range_index(df: DataFrame, group: str, score: str, ranges: int = RANGES) -> DataFrame:
    """Adds `rng`: the index of the approximate-quantile range holding `score` in its group."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(group).agg(F.percentile_approx(score, probs, 10 * ranges).alias("bounds"))
    # One row of at most `ranges` values per group: bounded by the number of groups.
    with_bounds = df.join(F.broadcast(bounds), group)
    return with_bounds.withColumn(
        "rng", F.size(F.filter("bounds", lambda b: b < F.col(score)))
    ).drop("bounds")


def running_sum_below(df: DataFrame, group: str, score: str, value: str, out: str) -> DataFrame:
    """Adds `out` = sum of `value` over rows of the same group with a smaller score.

    `df` must hold one row per (group, score).
    """
    ranged = range_index(df, group, score)
    totals = ranged.groupBy(group, "rng").agg(F.sum(value).alias("_t"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(F.sum("_t").over(Window.partitionBy(group).orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_t")
    inner = Window.partitionBy(group, "rng").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, [group, "rng"]).withColumn(
        out, F.col("_off") + F.coalesce(F.sum(value).over(inner), F.lit(0))
    ).drop("_off", "rng")


def score_counts(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Positives and negatives per (group, score): at most one row per distinct score."""
    return df.groupBy(group, score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    )


def area_from_counts(per_score: DataFrame, group: str, score: str) -> DataFrame:
    """Per group: positives, negatives and ROC AUC from score_counts rows."""
    ranked = running_sum_below(per_score, group, score, "neg", "neg_below")
    contrib = F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    agg = ranked.groupBy(group).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("_wins")
    )
    return agg.select(
        group,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )
