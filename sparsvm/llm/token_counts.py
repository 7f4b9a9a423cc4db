"""Token totals of a changing corpus, kept up by adding signed changes.

Every batch of changes is reduced to one row per source, language and tokenizer
version and written to a folder of its own, named by the batch. The totals are the
sums over all batches. A batch that is committed again replaces its own folder, so it
never counts twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.bpe import load_encoder
from sparsvm.llm.pieces import slices

GROUP = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the version's name) and n_tokens, one row per row of docs.

    tokenizer is the path of a byte-level BPE file. A null or empty text has no tokens.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch, texts in slices(batches, "text"):
            counts = encoder.table.tokens_per_text([encoder.split(t or "") for t in texts])
            kept = [batch.column(n) for n in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts.astype(np.int64))], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"), "text",
    )
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def changes(old: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Signed rows for a batch: rows of old count as taken away, rows of new as added.

    Inserted documents are only in new, deleted ones only in old; a revised document
    is in both, with its former and its present count. Both as count_tokens returns them.
    """
    sides = [(old, -1), (new, 1)]
    signed = [df.select(*GROUP, "n_tokens", F.lit(sign).alias("sign")) for df, sign in sides if df is not None]
    if not signed:
        raise ValueError("a batch needs old or new rows")
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def commit(folder: str, batch: int, signed: DataFrame) -> None:
    """Write a batch's net changes; committing the same batch again changes nothing.

    A null source, language or count is kept as a group of its own or counts 0.
    """
    net = signed.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("n_docs"),
        F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("n_tokens"),
    )
    net.write.mode("overwrite").parquet(f"{folder}/batch={int(batch)}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version now in the corpus."""
    deltas = spark.read.schema(f"{DELTA_SCHEMA}, batch long").parquet(folder)
    summed = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return summed.where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))
