"""Joins against lists of keys. Spark broadcasts a list if its size in bytes allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_set(keys: DataFrame, key_col: str = "host") -> DataFrame:
    """Distinct values of ``keys[key_col]``."""
    return keys.select(F.col(key_col).alias("_key")).distinct()


def semi_join(df: DataFrame, keys: DataFrame, left_col: str, key_col: str = "host") -> DataFrame:
    """Rows of ``df`` whose ``left_col`` equals a value of ``keys[key_col]`` exactly."""
    return semi_join_set(df, key_set(keys, key_col), left_col)


def semi_join_set(df: DataFrame, keys: DataFrame, left_col: str) -> DataFrame:
    """Semi-join against a prepared ``key_set``."""
    return df.join(keys, df[left_col] == keys["_key"], "left_semi")
