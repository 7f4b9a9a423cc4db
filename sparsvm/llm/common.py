"""Column helpers and table writing shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.session import cut_lineage, remove_own_folder, work_dir

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the corpus tables, stored as Parquet in sf_dir."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and no other letter.

    lower() gives the same for text that is ASCII alone, and is much faster there.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and joins know
    the table's true size. Identical calls write separate folders.
    """
    return cut_lineage(df, work_dir(df.sparkSession, name))


class Scratch:
    """Tables that an operator needs only until later ones are stored.

    Each stands under its name in a folder of its own run, and can be removed as soon as
    everything that reads it is stored.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, work_dir(spark, name)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, f"{self.folder}/{name}")

    def remove(self, *names: str) -> None:
        for name in names:
            remove_own_folder(self.spark, f"{self.folder}/{name}")
