"""Thresholds that give each topic its best F1, compared with a search over all margins."""

import random

import pytest

from sparsvm.plans.saved_models import save_models, tag_examples
from sparsvm.plans.thresholds import best_thresholds, tagging_quality


def plain_f1(rows, threshold):
    tp = sum(y for m, y in rows if m >= threshold)
    fp = sum(not y for m, y in rows if m >= threshold)
    fn = sum(y for m, y in rows if not m >= threshold)
    return 2 * tp / (2 * tp + fp + fn)


def test_best_thresholds_equal_a_search_over_all_margins(spark, tmp_path):
    rng = random.Random(5)
    topics = {  # margins and labels made up for the test
        "A": [(round(rng.gauss(0.3 * y, 0.5), 2), y) for y in (rng.random() < 0.2 for _ in range(900))],
        "B": [(rng.uniform(-1, 1), rng.random() < 0.5) for _ in range(400)],
        "TIE": [(3.0, True), (2.0, False), (1.0, False), (0.5, True), (0.2, False)],
        "NAN": [(float("nan"), True), (-2.0, True), (-3.0, False)],
    }
    rows = [(t, m, y) for t, pairs in topics.items() for m, y in pairs] + [("NONE", 1.0, False)]
    scored = spark.createDataFrame(rows, "topic string, margin double, label boolean")
    found = {r.topic: (r.threshold, r.val_f1) for r in best_thresholds(scored, str(tmp_path / "counts")).collect()}
    assert found.keys() == topics.keys()
    for topic, pairs in topics.items():
        want = max((plain_f1(pairs, m), m) for m, _ in pairs if m == m)
        assert found[topic] == pytest.approx(want[::-1])
    assert found["TIE"][0] == 3.0


def test_margins_that_differ_by_rounding_share_a_threshold(spark, tmp_path):
    rows = [("T", 0.3, True), ("T", 0.1 + 0.2, False), ("T", 0.1, True), ("T", 0.0, False)]
    scored = spark.createDataFrame(rows, "topic string, margin double, label boolean")
    best = best_thresholds(scored, str(tmp_path / "counts")).first()
    assert best.threshold == 0.1 and best.val_f1 == pytest.approx(0.8)


def test_quality_at_the_threshold_and_above_zero(spark):
    rows = [("T", -0.5, True), ("T", -0.6, True), ("T", 0.2, False), ("T", 0.1, True), ("U", 1.0, False)]
    scored = spark.createDataFrame(rows, "topic string, margin double, label boolean")
    thresholds = spark.createDataFrame([("T", -0.5, 0.9), ("U", None, None), ("V", 0.0, 1.0)], "topic string, threshold double, val_f1 double")
    found = {r.topic: tuple(r)[3:] for r in tagging_quality(scored, thresholds).collect()}
    assert found["T"] == (2, 1, 1, pytest.approx(4 / 6), pytest.approx(2 / 5))
    assert found["U"] == (None, None, None, None, 0.0)
    assert found["V"] == (0, 0, 0, None, None)


def test_saved_thresholds_decide_on_tags(spark, tmp_path):
    weights = spark.createDataFrame([(t, i, w) for t in ("A", "B") for i, w in enumerate((-1.0, 0.5))], "run_id string, idx int, weight double")
    save_models(weights, str(tmp_path / "models"), spark.createDataFrame([("A", -0.5)], "topic string, threshold double"))
    examples = spark.createDataFrame([(1, 7, {0: 1.0, 1: 1.0}), (2, 8, {0: 1.0})], "line_id long, doc_id long, features map<int,double>")
    tags = {(r.line_id, r.topic): r.prediction for r in tag_examples(spark, examples, str(tmp_path / "models")).collect()}
    assert tags == {(1, "A"): True, (1, "B"): False, (2, "A"): False, (2, "B"): False}
