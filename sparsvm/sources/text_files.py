"""Corpora and run logs as plain files, before they are tables.

Vector shards and topic assignments are text files with one item a line, run logs are
folders of JSON files. Files ending in .gz are unpacked while they are read.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.operators.corpus import attach_labels, topic_labels
from sparsvm.sources.run_logs import RUN_COLUMNS, parse_run_logs
from sparsvm.sources.topics import ingest_topic_assignments
from sparsvm.sources.vectors import ingest_vector_shards


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the files that match a path pattern: line_id, shard (the file's name) and value."""
    lines = spark.read.text(pattern)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("shard"), "value")


def load_text_corpus(spark: SparkSession, train: str, test: str, topics: str, out_dir: str,
                     topic: str = config.TOPIC) -> DataFrame:
    """Labelled examples from text files: shard, part ('train' or 'test'), doc_id, features, label.

    train, test and topics are paths or path patterns. shard is the file's name without
    extensions. Valid lines of stories that have a topic row stay, repeated ones too.

    The examples are written to out_dir/corpus. Invalid lines are kept with file name
    (shard) and reason under table=quarantine in out_dir/train, out_dir/test and
    out_dir/topics.
    """
    assigned, _ = ingest_topic_assignments(read_lines(spark, topics), f"{out_dir}/topics")
    parts = []
    for part, pattern in (("train", train), ("test", test)):
        examples, _ = ingest_vector_shards(read_lines(spark, pattern), f"{out_dir}/{part}")
        parts.append(examples.withColumn("part", F.lit(part)))
    labelled = attach_labels(parts[0].unionByName(parts[1]), topic_labels(assigned, topic))
    columns = [F.regexp_extract("shard", r"^[^.]*", 0).alias("shard"), "part", "doc_id", "features", "label"]
    labelled.select(*columns).write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/corpus")
    return spark.read.parquet(f"{out_dir}/corpus").select("shard", "part", "doc_id", "features", "label")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below a folder as one log: log_id, file_path (below the folder) and body.

    Spark's scans skip empty files, so these are taken from the file listing, which
    the driver holds for any scan; their body is null.
    """
    whole = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    base = urlsplit(folder).path.rstrip("/")
    listed = [(uri, unquote(urlsplit(uri).path)[len(base):]) for uri in whole.inputFiles()]
    bodies = whole.select(F.input_file_name().alias("uri"), F.col("value").alias("body"))
    files = spark.createDataFrame(listed, "uri string, file_path string").join(bodies, "uri", "left")
    return files.select(F.monotonically_increasing_id().alias("log_id"), "file_path", "body")


def import_log_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the runs of a folder of log files to out_dir/runs and return them, one row per readable file.

    Logs may span several lines. The paths of unreadable and empty files go to
    out_dir/quarantine.
    """
    parsed = parse_run_logs(read_log_folder(spark, folder)).persist()
    try:
        runs = parsed.where("readable").select(*[c for c in RUN_COLUMNS if c != "log_id"])
        runs.write.mode("overwrite").parquet(f"{out_dir}/runs")
        parsed.where("NOT readable").select("file_path").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/runs")
