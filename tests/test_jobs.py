"""Whole jobs on a tiny made-up corpus whose results are worked out by hand or in plain Python."""

import pytest

from sparsvm import jobs
from sparsvm.plans import saved_models
from tests.test_model import plain_objective, plain_step

# shard, line; 'x' doesn't parse, story 9 has no topic, story 2 is stored twice.
LINES = [("train", "1  1:1 2:0.5"), ("train", "2 2:1"), ("train", "2 2:1"), ("train", "3 1:0.5 3:1"), ("train", "x 1:1"),
         ("train", "9 1:1"), ("test_pt0", "4 1:1 3:0.5"), ("test_pt0", "5 2:1 3:1"), ("test_pt1", "6 1:2")]
TOPICS = ["CCAT 1 1", "CC103 1 1", "ECAT 2 1", "CCAT 3 1", "ECAT 4 1", "CCAT 4 1", "ECAT 5 1", "CCAT 6 1"]
CCAT = {1: True, 2: False, 3: True, 4: True, 5: False, 6: True}
GRID = "config_id long, n_workers int, subset_size int, max_epochs int, topic string, learning_rate double, lambda double, validation_share double"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    lines = [(i, *line) for i, line in enumerate(LINES)]
    spark.createDataFrame(lines, "line_id long, shard string, value string").write.parquet(f"{folder}/vector_lines.parquet")
    spark.createDataFrame(list(enumerate(TOPICS)), "line_id long, value string").write.parquet(f"{folder}/topic_lines.parquet")
    return folder


def features(line):
    return {0: 1.0} | {int(k): float(v) for k, v in (t.split(":") for t in line.split()[1:])}


def rows(shard):
    parsed = [(int(line.split()[0]), features(line)) for s, line in LINES if s == shard and line[0] not in "x9"]
    return [(doc, f, CCAT[doc]) for doc, f in parsed]


def test_labelled_corpus_keeps_repeats_and_drops_the_rest(spark, corpus):
    found = jobs.load_labelled_corpus(spark, str(corpus)).collect()
    assert {(r.line_id, r.doc_id, r.part, r.label) for r in found} == {
        (0, 1, "train", True), (1, 2, "train", False), (2, 2, "train", False), (3, 3, "train", True),
        (6, 4, "test", True), (7, 5, "test", False), (8, 6, "test", True)}
    assert next(r.features for r in found if r.line_id == 0) == {0: 1.0, 1: 1.0, 2: 0.5}


def test_full_batch_training_equals_plain_steps(spark, corpus):
    found = [(r.epoch, r.val_loss) for r in jobs.svm_train(spark, str(corpus), max_epochs=4).collect()]
    ws, want = [0.0] * 4, []
    for _ in range(4):
        ws = plain_step(rows("train"), ws, 0.9, 1e-5)
        hinge, penalty, _ = plain_objective(rows("test_pt0"), ws, 1e-5)
        want.append((hinge + penalty) / 2)
    assert found == [(i, pytest.approx(loss)) for i, loss in enumerate(want, 1)]


def test_snapshot_drift_is_the_distance_between_neighbours(spark, tmp_path):
    snapshots = [(1, "a", 10, None, [0.0, 3.0]), (2, "a", 30, None, [4.0, 3.0, 3.0]), (3, "b", 5, None, [1.0])]
    schema = "snapshot_id long, run_id string, epoch int, taken_at timestamp, weights array<double>"
    spark.createDataFrame(snapshots, schema).write.parquet(f"{tmp_path}/weight_snapshots.parquet")
    found = jobs.snapshot_drift(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("a", 1, 2, 20, pytest.approx(5.0))]


def test_a_sweep_run_equals_the_same_run_alone(spark, corpus, tmp_path):
    """Many copies of the corpus, so that a random validation part isn't empty."""
    lines = [(100 * n + i, *line) for n in range(20) for i, line in enumerate(LINES)]
    schema = "line_id long, shard string, value string"
    grids = {"both": [(1, 4, 5, 3, "CCAT", None, None, 0.3), (2, 1, 9, 2, "ECAT", 0.5, 0.1, 0.4)], "alone": [(2, 1, 9, 2, "ECAT", 0.5, 0.1, 0.4)]}
    found = {}
    for name, grid in grids.items():
        spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/{name}/vector_lines.parquet")
        spark.read.parquet(f"{corpus}/topic_lines.parquet").write.parquet(f"{tmp_path}/{name}/topic_lines.parquet")
        spark.createDataFrame(grid, GRID).write.parquet(f"{tmp_path}/{name}/sweep_grid.parquet")
        found[name] = {r.config_id: tuple(r) for r in jobs.parameter_sweep(spark, f"{tmp_path}/{name}").collect()}
    assert found["both"][2] == pytest.approx(found["alone"][2])
    assert found["both"][1][1:6] == (4, 5, 0.25, pytest.approx(0.3), 3)

    split = {r.split: r for r in jobs.train_topic_classifier(spark, f"{tmp_path}/alone", max_epochs=2).collect()}
    assert split["train"].n + split["validation"].n == 80 and split["test"].n == 60
    assert {r.epochs_run for r in split.values()} == {2}

    timed = jobs.train_topic_classifier_timing(spark, f"{tmp_path}/alone", target=10.0, max_epochs=2).first()
    assert (timed.epoch, timed.elapsed_s, timed.epochs_run) == (1, timed.losses[0].elapsed_s, 2)
    assert 0 < timed.losses[0].elapsed_s <= timed.losses[1].elapsed_s and [x.epoch for x in timed.losses] == [1, 2]


def test_saved_models_tag_every_story_without_training(spark, corpus, tmp_path):
    weights = [("CCAT", 0, 0.5), ("CCAT", 1, -1.0), ("CCAT", 2, 0.0), ("CCAT", 3, 2.0), *(("ECAT", i, 0.0) for i in range(4))]
    folder = f"{tmp_path}/models"
    saved_models.save_models(spark.createDataFrame(weights, "run_id string, idx int, weight double"), folder)
    found = jobs.tag_stories_with_saved_models(spark, str(corpus), folder).collect()
    assert len(found) == 2 * (len(LINES) - 1)
    margins = {r.line_id: (r.margin, r.prediction) for r in found if r.topic == "CCAT"}
    assert margins[0] == (-0.5, False) and margins[1] == margins[2] == (0.5, True) and margins[5] == (-0.5, False)
    assert {(r.margin, r.prediction) for r in found if r.topic == "ECAT"} == {(0.0, False)}
