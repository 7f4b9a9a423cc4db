"""Fixed schemas and readers of the input tables.

Tables are read with explicit schemas (no inference), so a scan reads only the
columns a query needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "vector_lines": "line_id bigint, shard string, value string",
    "topic_lines": "line_id bigint, value string",
    "epoch_losses": (
        "event_id bigint, run_id string, n_workers int, subset_size int, epoch int, "
        "loss_time timestamp, arrival_time timestamp, loss_val double"
    ),
    "run_logs": "log_id bigint, file_path string, body string",
    "weight_snapshots": (
        "snapshot_id bigint, run_id string, epoch int, taken_at timestamp, weights array<double>"
    ),
    "sweep_grid": (
        "config_id bigint, n_workers int, subset_size int, max_epochs int, topic string, "
        "learning_rate double, lambda double, validation_share double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of data_dir with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name == "vector_lines":
        df = spread_small_input(df)
    return df


def spread_small_input(df: DataFrame, most: int = 8) -> DataFrame:
    """Spread a scan of fewer partitions than `most` over the cluster's cores.

    Parsing vector lines is CPU-heavy and narrow, so a file stored as one row group
    would otherwise be parsed by one task. `most` bounds what is ever shuffled here
    to that many times spark.sql.files.maxPartitionBytes, on a cluster of any size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, most):
        return df.repartition(cores)
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files.

    A table stored as a folder of files streams file by file; a table stored as a
    single file is picked out of data_dir by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
