"""Cleaning operators: resolve URL and time columns of any post-like DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelink.functions import epoch_seconds, url_host


def normalize_hosts(df: DataFrame, url_col: str = "url", out: str = "host") -> DataFrame:
    """Add ``out``: the URL's host without user info, port or one leading ``www.``;
    NULL for illegal syntax or URLs without a host."""
    return df.withColumn(out, url_host(url_col))


def normalize_times(df: DataFrame, time_col: str = "time", tz: str = "UTC", out: str = "ts") -> DataFrame:
    """Add ``out``: epoch seconds of the time read in zone ``tz``; NULL when it does not
    parse or falls before 1970."""
    return df.withColumn(out, epoch_seconds(time_col, tz))
