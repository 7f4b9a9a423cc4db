"""Saved shard summaries against exact counts over a made-up corpus."""

import random

from sparsvm import jobs
from sparsvm.plans import shard_summaries


def test_listed_sizes_keep_ranks(spark):
    draw = random.Random(5)
    sizes = {shard: [int(draw.paretovariate(0.7)) for _ in range(n)] for shard, n in (("a", 9000), ("b", 3), ("c", 5000))}
    rows = [(shard, size) for shard, own in sizes.items() for size in own]
    found = {r.shard: r for r in shard_summaries.listed_sizes(spark.createDataFrame(rows, "shard string, size int")).collect()}
    for shard, own in sizes.items():
        assert found[shard].examples == len(own) and len(found[shard].sizes) <= shard_summaries.SIZES_LISTED
        upto = 0
        for size, n in found[shard].sizes:
            upto += n
            assert upto == sum(s <= size for s in own)


def write_lines(spark, folder, shards):
    rows = [(i, shard, f"{doc} " + " ".join(f"{k}:1" for k in range(1, n + 1)))
            for i, (shard, doc, n) in enumerate((shard, *x) for shard, own in shards.items() for x in own)]
    spark.createDataFrame([*rows, (len(rows), "bad", "x")], "line_id long, shard string, value string").write.parquet(f"{folder}/vector_lines.parquet")


def test_profile_grows_by_new_shards_alone(spark, tmp_path):
    """Each example is (story, number of keys besides the bias); story 7 is in several shards."""
    train = [(doc, doc % 40) for doc in range(1, 400)] + [(7, 7)]
    test = {"test_pt0": [(7, 90), (1000, 0)], "test_pt1": [(1001, 3)]}
    saved = f"{tmp_path}/saved"
    write_lines(spark, f"{tmp_path}/one", {"train": train})
    first = jobs.corpus_profile_from_shard_summaries(spark, f"{tmp_path}/one", saved).collect()
    assert {r.part for r in first} == {"train", "all"}
    # The train shard has a summary already, so its other lines here must not be read.
    write_lines(spark, f"{tmp_path}/two", {"train": [(5000, 1)], **test})
    found = {r.part: r for r in jobs.corpus_profile_from_shard_summaries(spark, f"{tmp_path}/two", saved).collect()}
    for part, rows in (("train", train), ("test", sum(test.values(), [])), ("all", train + sum(test.values(), []))):
        own, sizes = found[part], sorted(n + 1 for _, n in rows)
        assert own.examples == len(rows)
        assert abs(own.stories - len({doc for doc, _ in rows})) <= 0.05 * len(rows)
        assert abs(own.features - sizes[-1]) <= 0.05 * sizes[-1]
        for q, size in ((0.5, own.size_p50), (0.99, own.size_p99)):
            assert size in sizes
            assert sum(s <= size for s in sizes) >= (q - 0.01) * len(sizes)
            assert sum(s >= size for s in sizes) >= (0.99 - q) * len(sizes)
