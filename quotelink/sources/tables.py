"""Parquet tables of a corpus folder, and the resolved post table every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelink.functions import epoch_seconds, one_host
from quotelink.operators.joins import semi_join

POST_COLUMNS = ["post_id", "url", "time", "quotes", "links", "crawl_ts"]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_posts(web_posts: DataFrame) -> DataFrame:
    """One row per post_id. A redelivered copy is identical, so any one row will do.

    ``dropDuplicates`` on the key is planned as a partial then final aggregate, so
    a hot id never piles up in one task before the map-side step.
    """
    return web_posts.dropDuplicates(["post_id"])


def resolved_posts(web_posts: DataFrame, tz: str = "UTC", hosts: DataFrame | None = None) -> DataFrame:
    """Distinct posts with ``host`` (from url) and ``ts`` (epoch seconds from time).

    With ``hosts`` (an allow-list), only posts whose host is listed are kept, and
    they are kept *before* deduplication: copies share their host, so the result is
    the same, but only listed posts are shuffled and only their links parsed later.
    """
    resolved = web_posts.select("*", one_host("url").alias("host"))
    if hosts is not None:
        resolved = semi_join(resolved, hosts, "host")
    # Resolved before deduplication, or every later use of host and ts would parse them anew.
    return unique_posts(resolved.select("post_id", "host", epoch_seconds("time", tz).alias("ts"), "quotes", "links", "crawl_ts"))
