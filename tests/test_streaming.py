"""Streams give the batch results whatever the batching, and resume after a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare
from sparsvm import jobs
from sparsvm.oracles import COORDINATE_SUM_COUNT_SQL, DEDUPE_LOSS_EVENTS_SQL, STREAM_EARLY_STOPPING_SQL
from sparsvm.streaming.losses import LossStreamJob, time_to_target
from sparsvm.streaming.sinks import UpsertTable
from sparsvm.streaming.vectors import CoordinateStatsStream, ScoringStream


def split_table(src_dir, name, dst_dir, parts, order):
    """Copy a table into `parts` files in `order`, as a folder table a stream reads file by file."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def test_loss_stream_restart_equals_batch(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    files = split_table(sf001, "epoch_losses", data, 4, [("arrival_time", "ascending")])
    out = str(tmp_path / "job")
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    LossStreamJob(spark, out, ["stops"], compact_every=2).run(data, files_per_batch=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    job = LossStreamJob(spark, out, ["stops"], compact_every=2)
    job.run(data, files_per_batch=1)
    batches = sorted(os.listdir(os.path.join(out, "current")))
    assert len([b for b in batches if b.startswith("batch=")]) == 4
    assert not compare(job.result("current"), DEDUPE_LOSS_EVENTS_SQL, sf001)
    assert not compare(job.result("stops"), STREAM_EARLY_STOPPING_SQL, sf001)


def test_vector_streams_count_each_line_once(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    for path, chunk in split_table(sf001, "vector_lines", data, 3, [("line_id", "descending")]):
        pq.write_table(chunk, path)
    stats = CoordinateStatsStream(spark, str(tmp_path / "stats"))
    stats.run(data, files_per_batch=1)
    assert not compare(stats.result(), COORDINATE_SUM_COUNT_SQL, sf001)
    weights = jobs._weights(spark, sf001).select("idx", "weight")
    scoring = ScoringStream(spark, str(tmp_path / "score"), weights.where("idx < 40000"), 40000)
    scoring.run(data, files_per_batch=1)
    scored = scoring.result()
    quarantined = scoring.quarantine.read(spark)
    lines = spark.read.parquet(os.path.join(sf001, "vector_lines.parquet")).count()
    assert scored.count() + quarantined.count() == lines
    assert scored.select("line_id").distinct().count() == scored.count()
    assert quarantined.where(F.col("reason") == "index out of range").count() > 0


def upsert(spark, rows):
    return spark.createDataFrame(rows, "run_id string, value int")


def test_a_repeated_batch_leaves_the_table_as_it_is(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "table"), ["run_id"], compact_every=2)
    for batch, value in enumerate([1, 2, 3]):
        table.write(upsert(spark, [("a", value), (f"b{batch}", value)]), batch)
    before = sorted(map(tuple, table.read(spark).collect()))
    for _ in range(2):  # batch 2 writes the whole table anew
        table.write(upsert(spark, [("a", 3), ("b2", 3)]), 2)
    assert sorted(map(tuple, table.read(spark).collect())) == before == [("a", 3), ("b0", 1), ("b1", 2), ("b2", 3)]


def test_touched_keys_without_rows_are_deleted(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "table"), ["run_id"], compact_every=2)
    table.write(upsert(spark, [("a", 1), ("b", 1)]), 0)
    table.write(upsert(spark, [("c", 1)]), 1, touched=upsert(spark, [("a", 0), ("c", 0)]).select("run_id"))
    assert sorted(r.run_id for r in table.read(spark).collect()) == ["b", "c"]
    table.write(upsert(spark, []), 2, touched=upsert(spark, [("b", 0)]).select("run_id"))
    assert [r.run_id for r in table.read(spark).collect()] == ["c"]


def test_runs_with_only_nan_losses_have_a_row_of_nulls(spark):
    losses = {"a": [float("nan"), 0.4, 0.2], "b": [float("nan"), None], "c": [None]}
    rows = [(run, i, f"2026-03-01 00:00:0{i}", x) for run, values in losses.items() for i, x in enumerate(values, 1)]
    current = spark.createDataFrame(rows, "run_id string, epoch int, time string, loss_val double")
    found = time_to_target(current.selectExpr("*", "timestamp(time) loss_time")).collect()
    assert sorted(tuple(r) for r in found) == [("a", 3, 1.0), ("b", None, None)]
