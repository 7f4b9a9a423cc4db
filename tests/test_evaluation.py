"""Evaluation of a weight snapshot: range errors, explanations and what is shuffled."""

import re

import pytest

from sparsvm.operators import model
from sparsvm.plans import evaluation

EXAMPLES = "line_id long, doc_id long, shard string, features map<int,double>"


def _inputs(spark, weights, labels):
    # Made-up stories: the third stores a key that a model of three weights lacks.
    rows = [(1, 10, "train", {0: 1.0, 1: 2.0, 2: 1.0}), (2, 20, "train", {0: 1.0, 2: 3.0}), (3, 30, "train", {0: 1.0, 5: 1.0})]
    snapshot = spark.createDataFrame([(1, weights)], "snapshot_id long, weights array<double>")
    return spark.createDataFrame(rows, EXAMPLES), spark.createDataFrame(labels, "doc_id long, label boolean"), snapshot


def test_only_labelled_examples_must_fit_the_weights(spark):
    examples, labels, snapshot = _inputs(spark, [0.5, 1.0, -1.0], [(10, True), (20, True)])
    weights = model.snapshot_weights(snapshot)
    row = evaluation.evaluate_by_shard(evaluation.labelled_terms(examples, labels, weights)).first()
    assert (row.n, row.correct, row.hinge) == (2, 1, 3.5)  # margins 1.5 and -2.5
    everything = labels.union(spark.createDataFrame([(30, False)], labels.schema))
    for job in (
        evaluation.evaluate_by_shard(evaluation.labelled_terms(examples, everything, weights)).select("penalty"),
        evaluation.explain_misclassified(examples, everything, snapshot),
    ):
        with pytest.raises(Exception, match=model.OUT_OF_RANGE):
            job.collect()


def test_explanations_rank_pushes_to_the_wrong_side(spark):
    examples, labels, snapshot = _inputs(spark, [0.5, 1.0, -1.0, 0.0, 0.0, -0.5], [(10, False), (20, True), (30, True)])
    rows = evaluation.explain_misclassified(examples, labels, snapshot, k=2).collect()
    assert sorted((r.line_id, r.rank, r.idx, r.push, r.margin) for r in rows) == [
        (1, 1, 1, 2.0, 1.5), (1, 2, 0, 0.5, 1.5), (2, 1, 2, 3.0, -2.5), (2, 2, 0, -0.5, -2.5),
        (3, 1, 5, 0.5, 0.0), (3, 2, 0, -0.5, 0.0),
    ]


def test_vectors_are_not_shuffled(spark):
    examples, labels, snapshot = _inputs(spark, [0.5, 1.0, -1.0], [(10, True)])
    terms = evaluation.labelled_terms(examples, labels, model.snapshot_weights(snapshot))
    plan = terms._jdf.queryExecution().explainString(terms.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"\(\d+\) Exchange\n(.*)", plan)
    assert exchanges and not any("features" in line for line in exchanges)
