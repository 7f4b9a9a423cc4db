"""Idempotent streaming sinks for Structured Streaming's foreachBatch.

Each micro-batch writes its rows to its own folder, `batch=<id>`, with overwrite.
A batch that is replayed after a failure or restart has the same id and the same
input (the file source logs its offsets in the checkpoint before running it), so
it rewrites the same folder with the same rows: output is exactly once.

An upsert table is read merge-on-read: for every group key, the rows of the latest
batch that wrote that group win. Writing a whole group (for example all rows of a
run) replaces it, deletions included; writing single keys upserts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


class AppendTable:
    """Rows appended once per micro-batch; a replayed batch replaces its own folder."""

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        if not _exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.path).drop("batch")


class UpsertTable:
    """Merge-on-read table keyed by `keys`: the latest batch holding a key wins.

    Rows are written under batch=<id>/bucket=<hash of the first key>, so a reader
    interested in a few keys lists and reads only their buckets. Every
    `compact_every` batches the whole merged table is written as that batch (a full
    snapshot) and recorded in a marker folder; readers then skip every older batch.
    """

    def __init__(self, path: str, keys: list[str], buckets: int = 64, compact_every: int = 50):
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets
        self.compact_every = compact_every

    def bucket_of(self, col) -> "F.Column":
        return F.pmod(F.xxhash64(col), F.lit(self.buckets)).cast("int")

    def write(self, df: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Write a batch's rows; keys of touched that df lacks lose the rows they had.

        A repeated batch never reads its own first attempt, only the batches before it.
        """
        spark = df.sparkSession
        df = df.withColumn("deleted", F.lit(False))
        if touched is not None:
            gone = touched.join(df.select(*self.keys), self.keys, "left_anti").withColumn("deleted", F.lit(True))
            df = df.unionByName(gone, allowMissingColumns=True)
        full = bool(self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0)
        if full:
            changed = df.withColumn("batch", F.lit(batch_id).cast("long"))
            merged = self._merged(spark, self._rows(spark, before=batch_id), changed)
            df = merged.where(~F.col("deleted")).drop("batch", "bucket")
        out = df.withColumn("bucket", self.bucket_of(F.col(self.keys[0])))
        out.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch={batch_id}")
        if full:
            spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(
                f"{self.path}_full/batch={batch_id}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows as a batch wrote them; a batch that wrote the table anew has all rows."""
        return spark.read.parquet(f"{self.path}/batch={batch_id}")

    def _last_full(self, spark: SparkSession, before: int | None) -> int:
        if not _exists(spark, f"{self.path}_full"):
            return -1
        marks = spark.read.parquet(f"{self.path}_full")
        if before is not None:
            marks = marks.where(F.col("batch") < before)
        found = marks.agg(F.max("batch")).first()[0]
        return -1 if found is None else found

    def _rows(self, spark: SparkSession, bucket_keys: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        if not _exists(spark, self.path):
            return None
        rows = spark.read.parquet(self.path).where(F.col("batch") >= F.lit(self._last_full(spark, before)))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        if bucket_keys is not None:
            wanted = [r[0] for r in bucket_keys.select(self.bucket_of(F.col(self.keys[0]))).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(wanted))
        return rows

    def _merged(self, spark, rows, extra=None):
        if extra is not None:
            extra = extra.withColumn("bucket", self.bucket_of(F.col(self.keys[0])))
            rows = extra if rows is None else rows.unionByName(extra)
        if rows is None:
            return None
        latest = rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        return rows.join(latest, [*self.keys, "batch"], "left_semi")

    def read(self, spark: SparkSession, schema: str | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current table, or only the groups of `keys` (a frame holding the first key column)."""
        merged = self._merged(spark, self._rows(spark, keys))
        if merged is None:
            return spark.createDataFrame([], schema)
        if keys is not None:
            merged = merged.join(keys.select(self.keys[0]).distinct(), self.keys[0], "left_semi")
        return merged.where(~F.col("deleted")).drop("batch", "bucket", "deleted")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop; resumable from `checkpoint`."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
