"""Approximate quantiles and distinct counts stay within their stated errors."""

import math

from pyspark.sql import functions as F

from sparsvm import jobs


def within_rank(values, q, v):
    n = len(values)
    at_most = sum(x <= v for x in values)
    return math.floor((q - 0.01) * n) <= at_most <= math.ceil((q + 0.01) * n)


def test_nnz_quantiles(spark, sf001):
    sizes = {}
    for r in jobs.vector_size(spark, sf001).join(jobs._examples(spark, sf001).select("line_id", "shard"), "line_id").collect():
        sizes.setdefault(r.shard, []).append(r.size)
    for r in jobs.approx_nnz_quantiles(spark, sf001).collect():
        assert r.value in sizes[r.shard] and within_rank(sizes[r.shard], r.q, r.value)


def test_margin_quantiles(spark, sf001):
    margins = {}
    scored = jobs.score_shards_with_snapshot(spark, sf001).collect()
    for r in scored:
        margins.setdefault(r.shard, []).append(r.margin)
    for r in jobs.approx_margin_quantiles(spark, sf001).collect():
        assert within_rank(margins[r.shard], r.q, r.value)


def test_distinct_features(spark, sf001):
    exact = {r.shard: r.n for r in jobs._examples(spark, sf001).select("shard", F.explode(F.map_keys("features")).alias("i"))
             .where("i != 0").groupBy("shard").agg(F.count_distinct("i").alias("n")).collect()}
    for r in jobs.approx_distinct_features_per_shard(spark, sf001).collect():
        assert abs(r.distinct_features - exact[r.shard]) <= 0.05 * exact[r.shard]
