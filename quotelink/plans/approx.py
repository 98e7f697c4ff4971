"""Approximate reports and samples over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.functions import utc_day
from quotelink.operators import approx as ax
from quotelink.plans import inputs
from quotelink.plans.graph import approx_links_per_post


def approx_distinct_linkers(spark: SparkSession, data_dir: str) -> DataFrame:
    links = inputs.links(spark, data_dir).select(F.col("dst").alias("host"), "src")
    return ax.distinct_estimate(links, ["host"], "src", "linkers")


def approx_daily_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = inputs.posts(spark, data_dir).where(F.col("ts").isNotNull() & F.col("host").isNotNull())
    return ax.distinct_estimate(posts.select(utc_day("ts").alias("day"), "host"), ["day"], "host", "hosts")


def approx_distinct_quotes_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = inputs.quote_keys(spark, data_dir).where(F.col("host").isNotNull())
    return ax.distinct_estimate(keys, ["host"], "quote", "quotes")


def approx_links_per_post_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.quantiles(approx_links_per_post(spark, data_dir), "n", [0.5, 0.9, 0.99, 0.999])


def approx_heavy_quotes(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    total = inputs.posts(spark, data_dir).count()
    return ax.heavy_keys(inputs.quote_keys(spark, data_dir), total, share).select("quote", "est_posts")


def stratified_host_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    posts = inputs.posts(spark, data_dir).where(F.col("host").isNotNull()).select("post_id", "host")
    return ax.stratified_sample(posts, "host", n, seed, "post_id")
