"""Data-quality queries over the post table, the dump lines and the list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelink.functions import epoch_seconds, url_host
from quotelink.operators import quality as qa
from quotelink.plans import inputs
from quotelink.sources import unique_posts


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post of the dump lines."""
    return inputs.dump_posts(spark, data_dir)


def read_host_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.allow_list(spark, data_dir)


def ingest_stats(spark: SparkSession, data_dir: str, tags: str = "PTQL") -> DataFrame:
    return qa.ingest_stats(inputs.dump_lines(spark, data_dir), tags)


def invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.invalid_posts(inputs.raw_posts(spark, data_dir), inputs.posts(spark, data_dir))


def late_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_posts_report(inputs.posts(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_deliveries(inputs.raw_posts(spark, data_dir))


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.recrawl_changes(unique_posts(inputs.raw_posts(spark, data_dir)))


def host_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.host_list_audit(inputs.allow_lines(spark, data_dir), inputs.posts(spark, data_dir))


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.lexicon_audit(inputs.word_lists(spark, data_dir))


def dump_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = inputs.dump_posts(spark, data_dir).select(
        "file", url_host("url").alias("host"), epoch_seconds("time").alias("ts")
    )
    return qa.dump_file_summary(inputs.dump_lines(spark, data_dir), posts)
