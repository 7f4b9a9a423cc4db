"""A model kept up to date shard by shard."""

import pytest

from sparsvm.plans.arriving_shards import learn_new_shards

SETTINGS = {"eta": 0.5, "lam": 0.01, "max_epochs": 6, "window": 2, "eps": 0.01, "length": 4}
# Vector lines made up for the test: shard and text.
LINES = [
    ("test_b", "31  1:1.0"), ("test_b", "41  2:1.0"),  # no story that validates
    ("train", "11  1:1.0 2:0.5"), ("train", "12  2:1.0"), ("train", "19  1:0.5"), ("train", "19  1:0.5"),
    ("test_a", "29  1:1.0"), ("test_a", "39  3:1.0"),  # no story that trains
    ("test_c", "99  1:1.0"), ("test_c", "no vector"),  # no labelled line
]
LABELS = [(11, True), (12, False), (19, True), (29, True), (31, True), (39, False), (41, False)]


def tables(spark, *shards):
    rows = [(i, s, v) for i, (s, v) in enumerate(LINES) if not shards or s in shards]
    lines = spark.createDataFrame(rows, "line_id long, shard string, value string")
    return lines, spark.createDataFrame(LABELS, "doc_id long, label boolean")


def rows_of(done):
    return [tuple(r) for r in done.orderBy("step").collect()]


def test_each_shard_tests_then_trains(spark, tmp_path):
    train, only_validation, only_training = rows_of(learn_new_shards(*tables(spark), str(tmp_path / "m"), **SETTINGS))
    assert train[:5] == (1, "train", 4, 1.0, 0.25)
    assert train[6] < 1.0 and train[7] == 1.0
    assert only_validation[:3] == (2, "test_a", 2)
    assert only_validation[6:] == pytest.approx(only_validation[3:5])  # no weight changed
    assert only_validation[5] == 4  # an unchanged loss stops after two windows
    assert only_training[:3] == (3, "test_b", 2) and only_training[5] == SETTINGS["max_epochs"]


def test_going_on_later_gives_the_same_rows(spark, tmp_path):
    at_once = rows_of(learn_new_shards(*tables(spark), str(tmp_path / "once"), **SETTINGS))
    folder = str(tmp_path / "later")
    first = rows_of(learn_new_shards(*tables(spark, "train", "test_a"), folder, **SETTINGS))
    assert [r[1] for r in first] == ["train", "test_a"]
    # The first shard is gone: later calls don't read it again.
    later = rows_of(learn_new_shards(*tables(spark, "test_a", "test_b"), folder, **SETTINGS))
    assert later[:2] == first
    for a, b in zip(at_once, later, strict=True):
        assert a == pytest.approx(b)
