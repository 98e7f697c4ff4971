"""Estimates stay within their error bounds; samples are exact in size and reproducible."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelink.functions import utc_day
from quotelink.operators.approx import distinct_estimate
from quotelink.plans import approx, graph, inputs


def test_distinct_linkers_within_bounds(spark, sf001):
    exact = {
        r.dst: r.n
        for r in inputs.links(spark, sf001).groupBy("dst").agg(F.count_distinct("src").alias("n")).collect()
    }
    got = {r.host: r.linkers for r in approx.approx_distinct_linkers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for host, n in exact.items():
        if n <= 100:
            assert got[host] == n
        assert abs(got[host] - n) <= 0.15 * n


def test_distinct_estimate_is_exact_for_small_keys_and_close_for_large_ones(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 50_000, "large").otherwise("small").alias("k"), F.col("id").cast("string").alias("v"))
    small = rows.withColumn("v", F.when(F.col("k") == "large", F.col("v")).otherwise((F.col("v") % 1500).cast("int").cast("string")))
    odd = spark.createDataFrame([("odd", ""), ("odd", None), ("odd", ""), ("odd", "a"), (None, "b"), ("none", None)], "k string, v string")
    got = dict(distinct_estimate(small.unionByName(odd), ["k"], "v", "n").collect())
    assert abs(got.pop("large") - 50_000) <= 2_500
    assert got == {"small": 1500, "odd": 2, None: 1}


def test_daily_hosts_and_quotes_per_host_within_bounds(spark, sf001):
    posts = inputs.posts(spark, sf001).where("ts IS NOT NULL AND host IS NOT NULL")
    days = dict(posts.groupBy(utc_day("ts")).agg(F.count_distinct("host")).collect())
    quotes = dict(inputs.quote_keys(spark, sf001).where("host IS NOT NULL").groupBy("host").agg(F.count_distinct("quote")).collect())
    for exact, found in (
        (days, approx.approx_daily_distinct_hosts(spark, sf001)),
        (quotes, approx.approx_distinct_quotes_per_host(spark, sf001)),
    ):
        got = dict(found.collect())
        assert set(got) == set(exact)
        assert all(got[k] == n if n <= 1000 else abs(got[k] - n) <= 0.1 * n for k, n in exact.items())


def test_quantiles_within_rank_error(spark, sf001):
    counts = sorted(r.n for r in graph.approx_links_per_post(spark, sf001).collect())
    total = len(counts)
    got = {r.p: r.value for r in approx.approx_links_per_post_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, value in got.items():
        low = sum(1 for c in counts if c < value)
        high = sum(1 for c in counts if c <= value)
        assert low - 0.01 * total <= p * total <= high + 0.01 * total


def test_heavy_quotes_threshold(spark, sf001):
    total = inputs.posts(spark, sf001).count()
    exact = {r.quote: r.n for r in inputs.quote_keys(spark, sf001).groupBy("quote").agg(F.count("*").alias("n")).collect()}
    got = {r.quote: r.est_posts for r in approx.approx_heavy_quotes(spark, sf001).collect()}
    assert {q for q, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[q] >= 0.0005 * total and abs(v - exact[q]) <= 0.0005 * total for q, v in got.items())


def test_stratified_sample_sizes_and_seed(spark, sf001):
    sizes = {
        r.host: r.n
        for r in inputs.posts(spark, sf001).where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("n")).collect()
    }
    sample = approx.stratified_host_sample(spark, sf001, n=5, seed=11)
    got = {r.host: r.n for r in sample.groupBy("host").agg(F.count("*").alias("n")).collect()}
    assert got == {h: min(n, 5) for h, n in sizes.items()}
    again = approx.stratified_host_sample(spark, sf001, n=5, seed=11)
    assert sorted(sample.collect()) == sorted(again.collect())
    other = approx.stratified_host_sample(spark, sf001, n=5, seed=12)
    assert sorted(sample.collect()) != sorted(other.collect())
