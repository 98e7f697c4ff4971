"""Host-graph structure queries: ranks, components, cores, communities, reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.operators import graph_algorithms as ga
from quotelink.plans import inputs

HUB_HOST = "newswire-hub.example"


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.pagerank(inputs.links(spark, data_dir)).select("host", F.col("score").alias("pagerank"))


def host_pagerank_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prominent each host was on each day, by the links of that day alone."""
    return ga.pagerank_by_day(inputs.links(spark, data_dir)).select("day", "host", F.col("score").alias("pagerank"))


def allow_list_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.pagerank(inputs.links(spark, data_dir), personal=inputs.allow_list(spark, data_dir))


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.hits(inputs.links(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.connected_components(inputs.links(spark, data_dir))


def hops_from_hub(spark: SparkSession, data_dir: str, source: str = HUB_HOST) -> DataFrame:
    return ga.bfs_hops(inputs.links(spark, data_dir), source)


def host_core_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.core_numbers(inputs.links(spark, data_dir))


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.label_propagation(inputs.links(spark, data_dir))


def host_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.triangles(inputs.links(spark, data_dir))


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ga.two_hop_reach(inputs.links(spark, data_dir))
