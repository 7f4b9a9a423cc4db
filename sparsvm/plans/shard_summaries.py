"""Corpus profiles from small saved summaries, one for each shard.

A summary holds a shard's number of examples, sketches of its distinct stories and
features, and a short list of example sizes. Its own size has a fixed bound (about
50 KB), however large the shard is. Summaries merge in any order, so a new shard needs
no rereading of old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsvm.session import cut_lineage, path_exists
from sparsvm.sources.vectors import vector_examples

# 2**14 registers: distinct counts have a standard error of 0.8 %.
SKETCH_BITS = 14
# Ranks read from the listed sizes are off by less than 1 / SIZES_LISTED of the examples.
SIZES_LISTED = 1000
SCHEMA = "shard string, examples long, stories binary, features binary, sizes array<struct<size:int,n:long>>"


def listed_sizes(sizes: DataFrame) -> DataFrame:
    """Reduce each shard's example sizes to at most SIZES_LISTED: shard, examples, sizes.

    sizes holds shard and size, one row per example. Sizes are put in order and dealt
    to ranges of equally many examples; a range is listed under its largest size. So the
    number of examples up to a listed size is exact.
    """
    counts = sizes.groupBy("shard", "size").agg(F.count(F.lit(1)).alias("n"))
    shard = Window.partitionBy("shard")
    upto, examples = F.sum("n").over(shard.orderBy("size")), F.sum("n").over(shard)
    place = F.ceil(upto * F.lit(SIZES_LISTED) / examples).alias("place")
    ranges = counts.select("shard", "size", "n", place).groupBy("shard", "place").agg(F.max("size").alias("size"), F.sum("n").alias("n"))
    return ranges.groupBy("shard").agg(
        F.sum("n").alias("examples"), F.array_sort(F.collect_list(F.struct("size", "n"))).alias("sizes")
    )


def summarize(examples: DataFrame, path: str) -> DataFrame:
    """One summary for each shard of examples; `path` is a new folder for the parsed keys."""
    keys = examples.select("shard", "doc_id", F.map_keys("features").alias("keys"))
    keys = cut_lineage(keys, path)
    stories = keys.groupBy("shard").agg(F.hll_sketch_agg("doc_id", F.lit(SKETCH_BITS)).alias("stories"))
    features = keys.select("shard", F.explode("keys").alias("idx")).groupBy("shard")
    features = features.agg(F.hll_sketch_agg("idx", F.lit(SKETCH_BITS)).alias("features"))
    sizes = listed_sizes(keys.select("shard", F.size("keys").alias("size")))
    return sizes.join(stories, "shard").join(features, "shard").select("shard", "examples", "stories", "features", "sizes")


def add_shards(spark: SparkSession, lines: DataFrame, folder: str, path: str) -> None:
    """Save summaries of the shards in lines that folder has none of yet.

    Shards with a summary are left out before their lines are parsed.
    """
    if path_exists(spark, folder):
        lines = lines.join(spark.read.schema(SCHEMA).parquet(folder).select("shard"), "shard", "left_anti")
    summarize(vector_examples(lines), path).write.mode("append").parquet(folder)


def profile(summaries: DataFrame) -> DataFrame:
    """Profile the train shard, the test shards together, and all.

    Returns part, examples, stories, features, size_p50 and size_p99, for parts with
    examples. Stories and features that shards share count once.
    """
    own = F.when(F.col("shard") == "train", "train").otherwise("test")
    parts = summaries.withColumn("part", F.explode(F.array(own, F.lit("all"))))
    totals = parts.groupBy("part").agg(
        F.sum("examples").alias("examples"),
        *(F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("stories", "features")),
    )
    counts = parts.select("part", F.inline("sizes")).groupBy("part", "size").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("size")).alias("upto")
    ranked = counts.select("part", "size", upto).join(totals, "part")
    reached = (F.min(F.when(F.col("upto") >= q * F.col("examples"), F.col("size"))).alias(name)
               for name, q in (("size_p50", 0.5), ("size_p99", 0.99)))
    return ranked.groupBy("part", "examples", "stories", "features").agg(*reached)
