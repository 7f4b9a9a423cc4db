"""Jobs whose operators need the path of a tokenizer file, as functions of (spark, data_dir).

The folder of tokenizer files is named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparsvm.llm.bpe import round_trip_report
from sparsvm.llm.token_files import token_file_report


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files of the word tokenizer and read every document back."""
    return token_file_report(spark, sf_dir, tokenizer_path("word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer."""
    return round_trip_report(spark, sf_dir, tokenizer_path("byte_bpe_50k.json"))
