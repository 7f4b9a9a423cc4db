"""Margins, losses, gradients and the update on small example tables."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from sparsvm.operators import model

# Small example tables made up for the tests.
FOUR = [(1, {0: 1.0, 1: 7.0, 2: 0.5}, True), (2, {0: 1.0, 1: -3.0, 2: 4.0}, True),
        (3, {0: 1.0, 1: 2.5, 2: 0.0}, False), (4, {0: 1.0, 1: -6.0, 2: -1.5}, False)]
THREE = [(1, {0: 1.0, 1: 2.0}, True), (2, {0: 1.0, 2: 1.0}, False), (3, {0: 1.0, 1: 1.0, 2: 0.0, 3: 4.0}, True)]


def entries(spark, rows):
    df = spark.createDataFrame(rows, "line_id bigint, features map<int,double>, label boolean")
    return model.entries(df, keep=("label",))


def weights(spark, ws):
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(ws)], "idx int, weight double")


def objective(spark, rows, ws, lam):
    terms = model.example_terms(entries(spark, rows), weights(spark, ws), example_keys=("line_id", "label"))
    return model.objective_by(model.example_losses(terms, F.col("label"), lam)).collect()[0]


def plain_objective(rows, ws, lam):
    """Summed hinge loss, summed penalty and accuracy, example by example."""
    hinge = penalty = right = 0
    for _, features, label in rows:
        margin = sum(v * ws[k] for k, v in features.items())
        hinge += max(0, 1 - (margin if label else -margin))
        penalty += lam * sum(ws[k] ** 2 for k in features) / len(features)
        right += (margin > 0) == label
    return hinge, penalty, right / len(rows)


def plain_step(rows, ws, eta=0.5, lam=0.5):
    """The weights after one step: every coordinate moves by the mean of its examples' directions."""
    moves = [[] for _ in ws]
    for _, features, label in rows:
        sign = 1 if label else -1
        wrong = sign * sum(v * ws[k] for k, v in features.items()) < 1
        shrink = 2 * lam * sum(ws[k] for k in features) / len(features)
        for k, v in features.items():
            moves[k].append(sign * v * wrong - shrink)
    return [w + eta * sum(m) / len(m) for w, m in zip(ws, moves)]


@pytest.mark.parametrize("ws", [[-1, 0, 1], [20, 0, 0], [0, 0, 0], [0.5, 0.25, -2]])
def test_losses_on_four_examples(spark, ws):
    r = objective(spark, FOUR, ws, 0.5)
    hinge, penalty, accuracy = plain_objective(FOUR, ws, 0.5)
    assert r.hinge == pytest.approx(hinge) and r.penalty == pytest.approx(penalty)
    assert r.loss == pytest.approx((hinge + penalty) / 4) and r.accuracy == pytest.approx(accuracy)


def step(spark, rows, ws, eta=0.5, lam=0.5):
    new = model.sgd_step(entries(spark, rows), weights(spark, ws), eta, lam)
    return [w for _, w in sorted((r.idx, r.weight) for r in new.collect())]


def test_step_on_four_examples(spark):
    for ws in ([-1, 0, 1], [20, 0, 0], [0, 0, 0], [0.5, 0.25, -2]):
        assert step(spark, FOUR, ws) == pytest.approx(plain_step(FOUR, ws))


def test_per_coordinate_mean_over_two_steps(spark):
    w1 = step(spark, THREE, [0, 0, 0, 0, 0])
    assert w1 == pytest.approx([float(x) for x in (Q(1, 6), Q(3, 4), Q(-1, 4), Q(2), Q(0))])
    w2 = step(spark, THREE, w1)
    assert w2 == pytest.approx([float(x) for x in (Q(-13, 72), Q(15, 32), Q(-21, 32), Q(5, 3), Q(0))])
    r = objective(spark, THREE, w2, 0.5)
    assert r.hinge == pytest.approx(13 / 32) and r.penalty == pytest.approx(202879 / 331776)
    assert r.loss == pytest.approx(337663 / 995328)


def test_margin_zero_predicts_false_and_key_beyond_weights_fails(spark):
    ents = entries(spark, [(1, {0: 1.0}, True), (2, {0: 1.0, 5: 1.0}, True)])
    terms = model.example_terms(ents.where("line_id = 1"), weights(spark, [0.0]))
    row = terms.select(model.prediction(F.col("margin")).alias("p")).collect()[0]
    assert row.p is False
    with pytest.raises(Exception):
        model.example_terms(ents, weights(spark, [0.0, 1.0])).collect()


def test_gradient_threshold_is_strict(spark):
    # margin exactly 1 for a positive example: inactive, direction is -r only
    ents = entries(spark, [(1, {0: 1.0}, True)])
    g = model.example_gradients(ents, weights(spark, [1.0]), 0.5).collect()[0].g
    assert g == pytest.approx(-1.0)
