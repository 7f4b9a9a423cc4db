"""Topic-relevance lines: `CODE ID 1`, fields split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm.functions.parsing import topic_fields


def _parsed(lines: DataFrame) -> DataFrame:
    kept = [c for c in lines.columns if c != "value"]
    return lines.select(*kept, *topic_fields(F.col("value")))


def scan_topic_assignments(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, valid, topic and doc_id (both null unless valid)."""
    return _parsed(lines).select("line_id", "valid", "topic", "doc_id")


def topic_rows(lines: DataFrame) -> DataFrame:
    """Valid topic rows: line_id, topic (as written), doc_id. Repeated lines stay."""
    return _parsed(lines).where("valid").select("line_id", "topic", "doc_id")


def ingest_topic_assignments(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the topics table and the quarantine of malformed lines in one pass.

    Rows go to out_dir/table=topics or out_dir/table=quarantine; both are returned.
    """
    spark = lines.sparkSession
    table = F.when(F.col("valid"), F.lit("topics")).otherwise(F.lit("quarantine"))
    out = _parsed(lines).withColumn("table", table)
    out.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    written = spark.read.schema(out.schema).parquet(out_dir)
    return (
        written.where(F.col("table") == "topics").select("line_id", "topic", "doc_id"),
        written.where(F.col("table") == "quarantine").select("line_id", "reason"),
    )
