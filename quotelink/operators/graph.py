"""The host link graph: link occurrences, degrees, first-seen edges and their reports.

Every link of every post is one occurrence. Degrees and first-seen times are sums
and minimums, so Spark's partial (map-side) aggregation collapses each task's rows
per key before the shuffle, and a hot host costs one row per task, not per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelink.functions import one_host, url_host, utc_day
from quotelink.operators.joins import key_set, semi_join, semi_join_set


def extract_links(posts: DataFrame, id_cols: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per link occurrence with a valid post host and a valid target host.

    ``posts`` has ``host``, ``ts`` and ``links`` (raw URLs). Output: the id columns,
    ``pos`` (0-based place in the list), ``src``, ``dst``, ``ts`` (may be NULL).
    Duplicates and self-links are kept; relative links give no host and drop.
    """
    exploded = posts.where(F.col("host").isNotNull()).select(
        *id_cols,
        F.col("host").alias("src"),
        "ts",
        F.posexplode("links").alias("pos", "link"),
    )
    return exploded.select(
        *id_cols,
        F.col("pos").cast("int").alias("pos"),
        "src",
        one_host("link").alias("dst"),
        "ts",
    ).where(F.col("dst").isNotNull())


def undirected_edges(links: DataFrame, id_cols: tuple[str, ...] = ("post_id", "pos")) -> DataFrame:
    """Each link occurrence as an unordered pair, the smaller host (code-point order) first."""
    return links.select(
        *id_cols,
        F.least("src", "dst").alias("host_a"),
        F.greatest("src", "dst").alias("host_b"),
        "ts",
    )


def restrict_posts(posts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Posts whose host equals a listed host exactly."""
    return semi_join(posts, hosts, "host")


def restrict_links(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Link occurrences whose source and target are both listed."""
    listed = key_set(hosts)
    return semi_join_set(semi_join_set(links, listed, "src"), listed, "dst")


def host_degree(links: DataFrame) -> DataFrame:
    """Per host: ``out_degree``, ``in_degree`` and their sum ``degree`` (occurrences)."""
    ends = links.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("host"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("host"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    )
    return ends.groupBy("host").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    ).withColumn("degree", F.col("out_degree") + F.col("in_degree"))


def two_way_degree(degrees: DataFrame) -> DataFrame:
    """Hosts that both link out and are linked to, with their total degree."""
    return degrees.where((F.col("out_degree") > 0) & (F.col("in_degree") > 0)).select(
        "host", "degree"
    )


def one_role_hosts(degrees: DataFrame) -> DataFrame:
    """Hosts that only link out (``source_only``) or are only linked to (``target_only``)."""
    return degrees.where((F.col("out_degree") == 0) | (F.col("in_degree") == 0)).select(
        "host",
        F.when(F.col("in_degree") == 0, "source_only").otherwise("target_only").alias("role"),
        "degree",
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of hosts with each total degree."""
    return degrees.groupBy("degree").agg(F.count("*").alias("hosts"))


def top_hosts(two_way: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` hosts of highest degree, ties by host ascending (a unique set).

    Planned as a per-task top-k merged once (``TakeOrderedAndProject``).
    """
    return two_way.orderBy(F.desc("degree"), F.asc("host")).limit(k).select("host", "degree")


def edge_first_seen(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Earliest time each unordered pair of listed hosts was linked, either direction.

    Self-pairs are kept. Links without a time are dropped first, then the allow-list
    semi-joins run before the aggregate, so only listed pairs are shuffled.
    """
    timed = restrict_links(links.where(F.col("ts").isNotNull()), hosts)
    pairs = undirected_edges(timed, id_cols=())
    return pairs.groupBy("host_a", "host_b").agg(F.min("ts").alias("first_ts"))


def directed_link_counts(links: DataFrame) -> DataFrame:
    """Per ordered host pair: occurrences, distinct posts, first and last time."""
    return links.groupBy("src", "dst").agg(
        F.count("*").alias("links"),
        F.count_distinct("post_id").alias("posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def host_neighbors(links: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` between different hosts."""
    return links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def distinct_neighbor_degree(links: DataFrame) -> DataFrame:
    """Per host: distinct other hosts it links to and is linked from, and its self-links."""
    edges = host_neighbors(links)
    roles = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("host"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("host"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    ).groupBy("host").agg(F.sum("o").alias("out_neighbors"), F.sum("i").alias("in_neighbors"))
    selfs = (
        links.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("host"))
        .agg(F.count("*").alias("self_links"))
    )
    return roles.join(selfs, "host", "full_outer").select(
        "host",
        F.coalesce("out_neighbors", F.lit(0)).cast("bigint").alias("out_neighbors"),
        F.coalesce("in_neighbors", F.lit(0)).cast("bigint").alias("in_neighbors"),
        F.coalesce("self_links", F.lit(0)).cast("bigint").alias("self_links"),
    )


def reciprocal_host_pairs(links: DataFrame) -> DataFrame:
    """Pairs of distinct hosts linked in both directions, with occurrences each way."""
    pairs = links.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("host_a"),
        F.greatest("src", "dst").alias("host_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    counted = pairs.groupBy("host_a", "host_b").agg(
        F.count_if("forward").alias("links_ab"),
        F.count_if(~F.col("forward")).alias("links_ba"),
    )
    return counted.where((F.col("links_ab") > 0) & (F.col("links_ba") > 0))


def host_link_profile(posts: DataFrame) -> DataFrame:
    """Per posting host: posts, links, usable links, self-links and external links.

    Links are exploded and resolved as columns (inside code generation), then
    counted per host with partial aggregation; post counts come from their own
    aggregate and the two per-host tables are joined.
    """
    hosted = posts.where(F.col("host").isNotNull())
    post_counts = hosted.groupBy("host").agg(F.count("*").alias("posts"))
    targets = (
        hosted.select("host", F.explode("links").alias("link"))
        .where(F.col("link").isNotNull())
        .select("host", url_host("link").alias("target"))
    )
    link_counts = targets.groupBy("host").agg(
        F.count("*").alias("links"),
        F.count("target").alias("valid_links"),
        F.count_if(F.col("target") == F.col("host")).alias("self_links"),
    )
    joined = post_counts.join(link_counts, "host", "left")
    valid = F.coalesce("valid_links", F.lit(0))
    selfs = F.coalesce("self_links", F.lit(0))
    return joined.select(
        "host",
        "posts",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        valid.cast("bigint").alias("valid_links"),
        selfs.cast("bigint").alias("self_links"),
        (valid - selfs).cast("bigint").alias("external_links"),
    )


def daily_new_edges(edges: DataFrame) -> DataFrame:
    """Pairs first linked on each UTC day, and the running total up to that day.

    The running total is a window over the per-day table, one row per day, so it
    stays small whatever the corpus size.
    """
    daily = edges.groupBy(utc_day("first_ts").alias("day")).agg(F.count("*").alias("new_pairs"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_pairs", F.sum("new_pairs").over(running).cast("bigint"))


def top_link_targets(links: DataFrame, k: int = 5) -> DataFrame:
    """For each source host, its ``k`` most linked other hosts, ties by host ascending."""
    counts = (
        links.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("links"))
    )
    ranked = Window.partitionBy("src").orderBy(F.desc("links"), F.asc("dst"))
    return (
        counts.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("src", F.col("rank").cast("int").alias("rank"), "dst", "links")
    )
