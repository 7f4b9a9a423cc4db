"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in bytes, that operators broadcast; beyond it Spark shuffles both sides.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is spark.checkpoint.dir when the session names it, else a checkpoint folder
    already set on the SparkContext. On a cluster one of them must name a shared
    folder; only a local session without either gets a new temporary folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparsvm-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sparsvm-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet at `path` (in the shared folder) and read it back.

    The result has a one-step plan and size statistics measured from its files, so
    an iterative job keeps plans and estimates the same size every iteration, and a
    lost executor recomputes from this table rather than from the first iteration.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (never an input)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Hint a broadcast only when rows * row_bytes is under the broadcast limit."""
    if rows * row_bytes <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df
