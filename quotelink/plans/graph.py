"""Link-graph queries over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.operators import graph as g
from quotelink.plans import inputs


def normalize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of each distinct post's URL."""
    return inputs.posts(spark, data_dir).select("post_id", "host")


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of each distinct post's time."""
    return inputs.posts(spark, data_dir).select("post_id", "ts")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.links(spark, data_dir)


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.undirected_edges(inputs.links(spark, data_dir))


def restrict_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.listed_posts(spark, data_dir).select("post_id", "host")


def restrict_links(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = g.extract_links(inputs.listed_posts(spark, data_dir))
    return g.restrict_links(listed, inputs.allow_list(spark, data_dir))


def host_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.host_degree(inputs.links(spark, data_dir))


def two_way_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of hosts with both roles: which hosts are most connected."""
    return g.two_way_degree(g.host_degree(inputs.links(spark, data_dir)))


def one_role_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.one_role_hosts(g.host_degree(inputs.links(spark, data_dir)))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_distribution(g.host_degree(inputs.links(spark, data_dir)))


def top_hosts(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    return g.top_hosts(two_way_degree(spark, data_dir), k)


def edge_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links are extracted only from listed hosts' posts, then both ends are checked."""
    listed = g.extract_links(inputs.listed_posts(spark, data_dir))
    return g.edge_first_seen(listed, inputs.allow_list(spark, data_dir))


def daily_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.daily_new_edges(edge_first_seen(spark, data_dir))


def directed_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.directed_link_counts(inputs.links(spark, data_dir))


def distinct_neighbor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.distinct_neighbor_degree(inputs.links(spark, data_dir))


def reciprocal_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.reciprocal_host_pairs(inputs.links(spark, data_dir))


def host_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.host_link_profile(inputs.posts(spark, data_dir))


def top_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_link_targets(inputs.links(spark, data_dir))


def approx_links_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable links per post with a host (0 included), for the quantile report."""
    posts = inputs.posts(spark, data_dir).where(F.col("host").isNotNull())
    counts = inputs.links(spark, data_dir).groupBy("post_id").agg(F.count("*").alias("n"))
    return posts.select("post_id").join(counts, "post_id", "left").select(
        "post_id", F.coalesce("n", F.lit(0)).alias("n")
    )
