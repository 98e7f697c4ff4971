"""Laws the link-graph and quote reports obey on the corpus tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelink.operators import graph as g
from quotelink.operators import quotes as q
from quotelink.plans import inputs
from quotelink.sources import resolved_posts
from quotelink.operators.export import order_results
from quotelink.functions.text import quote_key
from quotelink.operators.graph_algorithms import connected_components, label_propagation


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_degrees_sum_to_twice_the_links(spark, corpus):
    links = inputs.links(spark, corpus)
    degrees = g.host_degree(links)
    assert degrees.agg(F.sum("degree")).first()[0] == 2 * links.count()
    dist = g.degree_distribution(degrees)
    assert dist.agg(F.sum(F.col("degree") * F.col("hosts"))).first()[0] == 2 * links.count()


def test_roles_cover_every_host_once(spark, corpus):
    degrees = g.host_degree(inputs.links(spark, corpus))
    both = {r.host for r in g.two_way_degree(degrees).collect()}
    one = [r.host for r in g.one_role_hosts(degrees).collect()]
    assert not both & set(one) and len(one) == len(set(one))
    assert both | set(one) == {r.host for r in degrees.collect()}


def test_reversing_every_link_changes_no_first_seen_pair(spark, corpus):
    links = inputs.links(spark, corpus)
    hosts = inputs.allow_list(spark, corpus)
    reversed_links = links.select("post_id", "pos", F.col("dst").alias("src"), F.col("src").alias("dst"), "ts")
    forward = sorted(g.edge_first_seen(links, hosts).collect())
    backward = sorted(g.edge_first_seen(reversed_links, hosts).collect())
    assert forward == backward


def test_row_order_and_redelivered_copies_change_nothing(spark, corpus):
    raw = inputs.raw_posts(spark, corpus)
    shuffled = raw.unionByName(raw.sample(fraction=0.5, seed=3)).orderBy(F.rand(5)).repartition(7)
    hosts = inputs.allow_list(spark, corpus)

    def reports(table):
        posts = resolved_posts(table)
        links = g.extract_links(posts)
        return (
            sorted(g.two_way_degree(g.host_degree(links)).collect()),
            sorted(g.edge_first_seen(links, hosts).collect()),
            sorted(q.quotes_by_host_time(q.post_quotes(posts), hosts).collect()),
        )

    assert reports(raw) == reports(shuffled)


def test_order_results_ranks_every_row_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("key"), F.lit("x" * 20).alias("pad"))
        ranked = order_results(rows, ["key"])
        n, low, high = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert (ranked.count(), n, low, high) == (200_000, 200_000, 1, 200_000)
        last = ranked.agg(F.max_by("key", "rank"), F.max("key")).first()
        assert last[0] == last[1]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_quote_keys_map_case_character_by_character(spark):
    row = spark.createDataFrame([("ΟΔΟΣ  İ x",)], "q string").select(quote_key("q").alias("k")).first()
    assert row.k == "οδοσ i x"


def test_long_chain_is_one_component_and_a_linked_pair_one_community(spark):
    chain = spark.createDataFrame([(f"h{i:03}", f"h{i + 1:03}") for i in range(100)], "src string, dst string")
    assert {(r.component, r.size) for r in connected_components(chain).collect()} == {("h000", 101)}
    pair = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert {r.community for r in label_propagation(pair).collect()} in ({"a"}, {"b"})
