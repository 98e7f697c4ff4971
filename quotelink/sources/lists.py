"""The host allow-list and the positive and negative word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def host_list_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Hosts of allow-list lines: the text before the first TAB, untouched.

    No trimming, case folding or ``www.`` removal, so a listed host only matches a
    host spelled exactly so. Empty entries are dropped; one row per distinct host.
    """
    host = F.substring_index(F.col(line_col), "\t", 1)
    return lines.select(host.alias("host")).where(F.col("host") != "").distinct()


def read_host_list(spark: SparkSession, path: str) -> DataFrame:
    """Allow-list from a text file, one host per line (anything after a TAB ignored)."""
    return host_list_from_lines(spark.read.text(path), "value")


def read_lexicon(word_lists: DataFrame) -> DataFrame:
    """One row per distinct word with ``pos`` and ``neg`` flags (0 or 1).

    ``word_lists`` has columns ``list`` ('positive' or 'negative') and ``word``.
    Words are taken verbatim (case, punctuation and padding kept); empty ones are
    dropped; a word may carry both flags.
    """
    return (
        word_lists.where(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.max((F.col("list") == "positive").cast("int")).alias("pos"),
            F.max((F.col("list") == "negative").cast("int")).alias("neg"),
        )
    )


def read_lexicon_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Lexicon from two word-per-line text files."""
    pos = spark.read.text(positive_path).select(F.lit("positive").alias("list"), F.col("value").alias("word"))
    neg = spark.read.text(negative_path).select(F.lit("negative").alias("list"), F.col("value").alias("word"))
    return read_lexicon(pos.unionByName(neg))
