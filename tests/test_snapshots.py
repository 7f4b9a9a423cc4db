"""Snapshots are evaluated alike in any number of blocks, and short ones give nulls."""

import pytest
from pyspark.sql import functions as F

from sparsvm import jobs
from sparsvm.plans import snapshots

CORPUS = "part string, line_id long, label boolean, features map<int,double>"
SNAPSHOTS = "snapshot_id long, weights array<double>"


@pytest.fixture
def corpus(spark):
    rows = [("train", 1, True, {0: 1.0, 1: 2.0}), ("train", 2, False, {0: 1.0, 2: 1.0}), ("test", 3, True, {0: 1.0, 3: 1.0})]
    return spark.createDataFrame(rows, CORPUS)


def test_values_and_short_snapshots(spark, corpus):
    snaps = spark.createDataFrame([(1, [0.5, 1.0, -2.0, 0.25]), (2, [0.5, 1.0, -2.0])], SNAPSHOTS)
    got = {(r.snapshot_id, r.part): r for r in snapshots.evaluate_snapshots(corpus, snaps, "part", lam=1.0).collect()}
    train = got[1, "train"]
    # Margins 2.5 and -1.5 are both right and beyond 1; penalties are 1.25 / 2 and 4.25 / 2.
    assert (train.n, train.hinge, train.penalty, train.accuracy) == (2, 0.0, 2.75, 1.0)
    assert got[1, "test"].hinge == 0.25
    assert got[2, "train"].loss == train.loss
    assert got[2, "test"].n is None and got[2, "test"].accuracy is None


def test_blocks_give_the_same_as_one_block(spark, corpus, monkeypatch):
    snaps = spark.createDataFrame([(i, [0.1 * i, 1.0, -2.0, 0.25]) for i in range(9)], SNAPSHOTS)
    whole = sorted(map(tuple, snapshots.evaluate_snapshots(corpus, snaps, "part").collect()))
    monkeypatch.setattr(snapshots, "BROADCAST_LIMIT_BYTES", 500)
    assert sorted(map(tuple, snapshots.evaluate_snapshots(corpus, snaps, "part").collect())) == whole
    assert len(whole) == 18


def test_examples_are_parsed_once_for_all_blocks(spark, corpus, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def count(label):
        read.add(1)
        return label

    counted = corpus.withColumn("label", F.udf(count, "boolean").asNondeterministic()("label"))
    snaps = spark.createDataFrame([(i, [0.1 * i, 1.0, -2.0, 0.25]) for i in range(9)], SNAPSHOTS)
    monkeypatch.setattr(snapshots, "BROADCAST_LIMIT_BYTES", 200)
    assert snapshots.evaluate_snapshots(counted, snaps, "part", values=["train", "test"]).count() == 18
    assert read.value == 3


def test_run_summary_has_both_accuracies_or_none(spark, sf0001, monkeypatch):
    snaps = jobs._snapshots(spark, sf0001)
    largest = 1 + max(max(r.features) for r in jobs._corpus(spark, sf0001, "CCAT").where("part = 'train'").collect())
    short = snaps.selectExpr("snapshot_id", "run_id", "epoch", f"slice(weights, 1, {largest}) weights")
    monkeypatch.setattr(jobs, "_snapshots", lambda *_: short)
    rows = jobs.run_summary(spark, sf0001).collect()
    assert rows and all((r.accuracy_train is None) == (r.accuracy_test is None) for r in rows)
