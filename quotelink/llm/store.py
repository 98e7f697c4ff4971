"""Intermediate tables in the cluster's shared folder, and small array helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quotelink.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it
    ran, and a step that several others read is computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of 8 MB.

    Workers and executors keep the memory of the largest batch that they have seen, and
    texts fill Spark's usual batches to many times this size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def text_slices(texts: list[str], most: int = 2_000_000):
    """Cut a list of texts into runs of about ``most`` characters; a text stays whole."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]
