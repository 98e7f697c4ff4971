"""How phrases spread: families of near copies, and adoption along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelink.functions import utc_day
from quotelink.operators.graph import host_neighbors
from quotelink.operators.graph_algorithms import connected_components
from quotelink.operators.quotes import near_duplicate_quotes
from quotelink.session import cut, stored


def phrase_families(keys: DataFrame) -> DataFrame:
    """Per phrase of ``keys`` (post_id, quote): its family, named after its most quoted phrase.

    Chains of near-duplicate phrases join a family; of equally often quoted phrases the
    smallest in code-point order gives the name. A phrase without near copies is alone.
    """
    pairs = near_duplicate_quotes(keys).select(F.col("quote_a").alias("src"), F.col("quote_b").alias("dst"))
    groups = connected_components(pairs).select(F.col("host").alias("quote"), "component")
    counts = keys.groupBy("quote").agg(F.count("*").alias("posts"))
    placed = counts.join(groups, "quote", "left").select("quote", "posts", F.coalesce("component", "quote").alias("component"))
    # min_by compares descending counts first, then the phrase.
    names = placed.groupBy("component").agg(F.min_by("quote", F.struct(-F.col("posts"), "quote")).alias("family"))
    return placed.join(names, "component").select("quote", "family")


def family_spread(keys: DataFrame, families: DataFrame) -> DataFrame:
    """Per family: variants, distinct posts and hosts, first and last time, and its busiest UTC day.

    ``keys`` holds post_id, quote, host and ts; a post that quotes several variants
    counts once. Times are NULL for a family whose posts have none.
    """
    named = stored(families.groupBy("family").agg(F.count("*").alias("variants")).withColumn("id", F.monotonically_increasing_id()), "families")
    # From here on a number stands for the family, whose name is far longer.
    numbers = families.join(named.select("family", "id"), "family").select("quote", "id")
    posts = keys.select("quote", "post_id", "host", "ts").join(numbers, "quote").groupBy("id", "post_id").agg(F.first("host").alias("host"), F.first("ts").alias("ts"))
    posts = stored(posts, "family-posts")
    hosts = posts.groupBy("id", "host").agg(F.count("*").alias("posts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    totals = hosts.groupBy("id").agg(
        F.sum("posts").alias("posts"), F.count("host").alias("hosts"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    daily = posts.where("ts IS NOT NULL").groupBy("id", utc_day("ts").alias("day")).agg(F.count("*").alias("n"))
    peaks = daily.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "day")).alias("peak"))
    return named.join(totals, "id").join(peaks, "id", "left").select(
        F.col("family").alias("quote"), "variants", "posts", "hosts", "first_ts", "last_ts",
        F.col("peak.day").alias("peak_day"), (-F.col("peak.n")).alias("peak_posts"),
    )


def quote_cascades(keys: DataFrame, links: DataFrame) -> DataFrame:
    """Hosts that took up a phrase after a host they link to, with the earliest such source.

    A host's time for a phrase is that of its first post with it. For each link, the phrases
    of whichever host has fewer are looked up at the other one, so neither a popular phrase
    nor a host with very many links or phrases multiplies rows.
    """
    timed = cut(keys.where("host IS NOT NULL AND ts IS NOT NULL").select("quote", "host", "ts"))
    # A phrase quoted at a single moment was taken up from nobody.
    lasting = timed.groupBy("quote").agg(F.min("ts").alias("first"), F.max("ts").alias("last")).where("first < last")
    phrases = cut(lasting.select("quote", F.monotonically_increasing_id().alias("phrase")))
    adopted = cut(timed.join(phrases, "quote").groupBy("phrase", "host").agg(F.min("ts").alias("ts")))
    counts = adopted.groupBy("host").agg(F.count("*").alias("phrases"))
    src, dst = (counts.select(F.col("host").alias(end), F.col("phrases").alias(f"{end}_phrases")) for end in ("src", "dst"))
    linked = host_neighbors(links).join(src, "src").join(dst, "dst").withColumn("forward", F.expr("src_phrases <= dst_phrases"))
    asked = linked.select("forward", F.expr("if(forward, src, dst)").alias("host"), F.expr("if(forward, dst, src)").alias("other"))
    others = adopted.select("phrase", F.col("host").alias("other"), F.col("ts").alias("other_ts"))
    met = asked.join(adopted, "host").join(others, ["phrase", "other"]).where("if(forward, other_ts < ts, ts < other_ts)")
    # The linking host is now the later of the two.
    one, two = F.struct("ts", "host"), F.struct(F.col("other_ts").alias("ts"), F.col("other").alias("host"))
    taken = met.select("phrase", F.greatest(one, two).alias("taker"), F.least(one, two).alias("source"))
    found = taken.groupBy("phrase", "taker.host", "taker.ts").agg(F.count("*").alias("sources"), F.min("source").alias("first"))
    return found.join(phrases, "phrase").select("quote", "host", "ts", "sources", F.col("first.host").alias("source"), (F.col("ts") - F.col("first.ts")).alias("delay"))
