"""Quote timeline and phrase-spread queries over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelink.operators import quotes as q
from quotelink.operators import spread
from quotelink.operators.export import order_results as order_results_op
from quotelink.plans import inputs


def post_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.post_quotes(inputs.posts(spark, data_dir))


def quotes_by_host_time(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = q.post_quotes(inputs.listed_posts(spark, data_dir))
    return q.quotes_by_host_time(listed, inputs.allow_list(spark, data_dir))


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote timeline numbered in export order: ts as a number, then host."""
    return order_results_op(quotes_by_host_time(spark, data_dir), ["ts", "host"]).select(
        "rank", "ts", "host", "content"
    )


def quote_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quote_frequency(inputs.quote_keys(spark, data_dir))


def quote_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quote_first_source(inputs.quote_keys(spark, data_dir))


def quote_adoption_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quote_adoption_lag(inputs.quote_keys(spark, data_dir))


def top_quotes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_quotes_per_day(inputs.quote_keys(spark, data_dir))


def quote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quote_bursts(inputs.quote_keys(spark, data_dir))


def host_quote_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.host_quote_overlap(inputs.quote_keys(spark, data_dir), inputs.allow_list(spark, data_dir))


def quote_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts took up each phrase after a host they link to, and how much later."""
    return spread.quote_cascades(inputs.quote_keys(spark, data_dir), inputs.links(spark, data_dir))


def near_duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.near_duplicate_quotes(inputs.quote_keys(spark, data_dir))


def host_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.host_daily_activity(inputs.posts(spark, data_dir))
