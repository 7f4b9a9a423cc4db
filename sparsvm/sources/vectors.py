"""Sparse-vector lines: `ID k:v k:v ...`.

scan_sparse_vectors parses every line and flags the ones that do not parse.
ingest_vector_shards turns valid lines into examples (story vectors with the bias
entry) and sets the rest aside in a quarantine with a reason. Both are narrow
transformations: parsing runs inside the scan's tasks, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsvm import config
from sparsvm.functions.parsing import (
    evaluate_once, last_value_per_key, plain_features, plain_keys, plain_numbers, vector_line_fields, vector_tokens, with_bias)

EXAMPLE_COLUMNS = ["line_id", "shard", "doc_id", "features"]


def _parsed(lines: DataFrame, max_index: int | None) -> DataFrame:
    """Plain lines with their features as `plain`; only the others are taken apart token by token."""
    cols = [c for c in lines.columns if c != "value"]
    rows = evaluate_once(lines, [*cols, "value"], plain_numbers(F.col("value")).alias("numbers"))
    rows = evaluate_once(rows, [*cols, "value", "numbers"], plain_keys(F.col("numbers")).alias("keys"))
    rows = evaluate_once(rows, [*cols, "value", F.get("numbers", F.lit(0)).cast("bigint").alias("plain_id")],
                         plain_features(F.col("numbers"), F.col("keys"), max_index).alias("plain"))
    cols += ["plain_id", "plain"]
    toks = evaluate_once(rows, cols, F.when(F.col("plain").isNull(), vector_tokens(F.col("value"))).alias("toks"))
    parsed = evaluate_once(toks, cols, *vector_line_fields(F.col("toks")))
    doc_id = F.when(F.col("plain").isNotNull(), F.col("plain_id")).otherwise(F.col("doc_id"))
    return parsed.withColumn("doc_id", doc_id).drop("plain_id")


def _line_state(parsed: DataFrame, max_index: int | None) -> DataFrame:
    """Adds `reason` (null when valid) and `features` (null when invalid)."""
    keys = F.transform("entries", lambda e: e["k"])
    bad_value = F.exists("entries", lambda e: e["v"].isNull())
    reason = (
        F.when(F.col("plain").isNotNull(), F.lit(None))
        .when(F.col("id_token") == "", F.lit("blank line"))
        .when(F.col("doc_id").isNull(), F.lit("id is not decimal digits"))
        .when(F.col("bad_tokens") > 0, F.lit("token is not key:value"))
        .when(F.exists("entries", lambda e: e["k"].isNull()), F.lit("index is not a 32-bit integer"))
        .when(bad_value, F.lit("value is not a number"))
    )
    if max_index is not None:
        reason = reason.when(
            F.exists(keys, lambda k: (k < 0) | (k > max_index)), F.lit("index out of range")
        )
    cols = [c for c in parsed.columns if c not in ("id_token", "entries", "bad_tokens", "plain")]
    with_reason = evaluate_once(parsed, cols + ["entries", "plain"], reason.alias("reason"))
    return evaluate_once(
        with_reason,
        cols + ["reason"],
        F.coalesce("plain", F.when(F.col("reason").isNull(), last_value_per_key(F.col("entries")))).alias("features"),
    )


def scan_sparse_vectors(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, valid, doc_id and features (null unless valid).

    No bias is added and no index range is checked. An id-only line parses to an
    empty map; a key repeated in a line keeps its last value.
    """
    state = _line_state(_parsed(lines, None), max_index=None)
    valid = F.col("reason").isNull()
    return state.select(
        "line_id",
        valid.alias("valid"),
        F.when(valid, F.col("doc_id")).alias("doc_id"),
        F.col("features"),
    )


def parse_vector_lines(lines: DataFrame, max_index: int = config.DIMENSION) -> DataFrame:
    """Every line with its parse outcome: line_id, shard, doc_id, features (with bias), reason."""
    state = _line_state(_parsed(lines, max_index), max_index=max_index)
    valid = F.col("reason").isNull()
    return evaluate_once(
        state,
        ["line_id", "shard", "reason"],
        F.when(valid, F.col("doc_id")).alias("doc_id"),
        F.when(valid, with_bias(F.col("features"))).alias("features"),
    ).select("line_id", "shard", "doc_id", "features", "reason")


def examples_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*EXAMPLE_COLUMNS)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    cols = ["line_id", "shard", "reason"] if "shard" in parsed.columns else ["line_id", "reason"]
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


def vector_examples(lines: DataFrame, max_index: int = config.DIMENSION) -> DataFrame:
    """Valid lines as examples: line_id, shard, doc_id, features with the bias at key 0."""
    return examples_of(parse_vector_lines(lines, max_index))


def ingest_vector_shards(lines: DataFrame, out_dir: str, max_index: int = config.DIMENSION) -> tuple[DataFrame, DataFrame]:
    """Parse, validate and write the examples and quarantine tables under out_dir.

    One pass: every line is parsed once and written to out_dir/table=examples or
    out_dir/table=quarantine, with no cache in between. Returns both tables read
    back (each read prunes to its own folder).
    """
    spark = lines.sparkSession
    parsed = parse_vector_lines(lines, max_index)
    table = F.when(F.col("reason").isNull(), F.lit("examples")).otherwise(F.lit("quarantine"))
    out = parsed.withColumn("table", table)
    out.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    written = spark.read.schema(out.schema).parquet(out_dir)
    return (
        written.where(F.col("table") == "examples").select(*EXAMPLE_COLUMNS),
        written.where(F.col("table") == "quarantine").select("line_id", "shard", "reason"),
    )
