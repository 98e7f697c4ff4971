"""Quotes: per-post content, the quote timeline per host and second, and phrase spread.

Quote analytics key phrases by their normal form (``quote_key``): lower case,
single-spaced and trimmed, so case and spacing do not split one phrase in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelink.functions import quote_key, utc_day, word_tokens
from quotelink.operators.graph import extract_links
from quotelink.operators.joins import semi_join
from quotelink.session import cut, stored


def non_empty_quotes(quotes: str = "quotes"):
    """Quote elements that are neither NULL nor empty, in list order."""
    return F.filter(F.coalesce(F.col(quotes), F.array()), lambda q: q.isNotNull() & (q != ""))


def post_quotes(posts: DataFrame, id_cols: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Per post with a host, a time and a non-empty quote: ``ts``, ``host`` and ``content``.

    ``content`` joins the quotes with ',' in page order, unchanged.
    """
    kept = posts.where(F.col("host").isNotNull() & F.col("ts").isNotNull()).select(
        *id_cols, "ts", "host", non_empty_quotes().alias("q")
    )
    return kept.where(F.size("q") > 0).select(
        *id_cols, "ts", "host", F.array_join("q", ",").alias("content")
    )


def quotes_by_host_time(contents: DataFrame, hosts: DataFrame) -> DataFrame:
    """Contents of listed posts that share a host and second, sorted and joined by ','.

    A group spans one host and one second, so even a busy host's groups stay small.
    """
    listed = semi_join(contents, hosts, "host")
    return listed.groupBy("ts", "host").agg(
        F.array_join(F.array_sort(F.collect_list("content")), ",").alias("content")
    )


def post_quote_keys(posts: DataFrame) -> DataFrame:
    """Distinct ``(post_id, quote)`` keys of each post, with the post's host and ts."""
    return (
        posts.select("post_id", "host", "ts", F.explode(F.coalesce("quotes", F.array())).alias("q"))
        .select("post_id", "host", "ts", quote_key("q").alias("quote"))
        .where(F.col("quote").isNotNull())
        .dropDuplicates(["post_id", "quote"])
    )


def quote_frequency(keys: DataFrame) -> DataFrame:
    """Per quote key: posts quoting it, distinct hosts, first and last time."""
    return keys.groupBy("quote").agg(
        F.count("*").alias("posts"),
        F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def quote_first_source(keys: DataFrame) -> DataFrame:
    """Per quote key: first time, the smallest host at that time, and hosts at that time.

    Two aggregates over the key (first time, then the hosts at it) rather than one
    list per key, so a phrase quoted everywhere never becomes one big group.
    """
    timed = keys.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    first = timed.groupBy("quote").agg(F.min("ts").alias("first_ts"))
    at_first = timed.join(first, "quote").where(F.col("ts") == F.col("first_ts"))
    return at_first.groupBy("quote", "first_ts").agg(
        F.min("host").alias("first_host"),
        F.count_distinct("host").alias("hosts_at_first"),
    )


def quote_adoption_lag(keys: DataFrame) -> DataFrame:
    """Per host: phrases picked up, how many it originated, lower-median and max lag.

    The lower median comes from counts per (host, lag) and a running sum over them,
    so a host with very many phrases is never held as one in-memory list.
    """
    timed = keys.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    per_host = timed.groupBy("host", "quote").agg(F.min("ts").alias("host_first"))
    overall = per_host.groupBy("quote").agg(F.min("host_first").alias("first_ts"))
    lags = per_host.join(overall, "quote").select(
        "host", (F.col("host_first") - F.col("first_ts")).alias("lag")
    )
    lag_counts = lags.groupBy("host", "lag").agg(F.count("*").alias("c"))
    running = Window.partitionBy("host").orderBy("lag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("host")
    ranked = lag_counts.select(
        "host",
        "lag",
        "c",
        F.sum("c").over(running).alias("upto"),
        F.sum("c").over(whole).alias("n"),
    )
    # The lower median is the value at 0-based position floor((n - 1) / 2).
    median_pos = F.floor((F.col("n") - 1) / 2) + 1
    return ranked.groupBy("host").agg(
        F.first("n").alias("quotes"),
        F.sum(F.when(F.col("lag") == 0, F.col("c")).otherwise(0)).alias("originated"),
        F.min(F.when(F.col("upto") >= median_pos, F.col("lag"))).alias("median_lag"),
        F.max("lag").alias("max_lag"),
    ).select(
        "host",
        F.col("quotes").cast("bigint"),
        F.col("originated").cast("bigint"),
        F.col("median_lag").cast("bigint"),
        F.col("max_lag").cast("bigint"),
    )


def top_quotes_per_day(keys: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys quoted by the most posts each UTC day, ties by key ascending."""
    daily = (
        keys.where(F.col("ts").isNotNull())
        .groupBy(utc_day("ts").alias("day"), "quote")
        .agg(F.count("*").alias("posts"))
    )
    ranked = Window.partitionBy("day").orderBy(F.desc("posts"), F.asc("quote"))
    return (
        daily.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "quote", "posts")
    )


def quote_bursts(keys: DataFrame, min_posts: int = 5, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Key-days quoted by at least ``min_posts`` posts and ``factor`` times the mean of
    the ``days`` days before (days without posts count 0).

    The baseline is a range window over the per-key daily counts: only days that
    have posts are rows, and missing days add nothing to the sum.
    """
    daily = (
        keys.where(F.col("ts").isNotNull())
        .groupBy("quote", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("posts"))
        .withColumn("day_no", F.unix_date("day"))
    )
    before = Window.partitionBy("quote").orderBy("day_no").rangeBetween(-days, -1)
    with_base = daily.withColumn(
        "baseline", F.coalesce(F.sum("posts").over(before), F.lit(0)).cast("double") / days
    )
    return with_base.where(
        (F.col("posts") >= min_posts) & (F.col("posts") >= factor * F.col("baseline"))
    ).select("quote", "day", "posts", "baseline")


def host_quote_overlap(keys: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per pair of listed hosts sharing a key: shared keys and Jaccard similarity.

    Pairs are formed per key among listed hosts only, so a key yields at most
    (list size choose 2) pairs; the allow-list bounds the fan-out.
    """
    # Cut, as the sizes and both sides of a pair would each compute the keys anew.
    host_keys = cut(
        semi_join(keys.where(F.col("host").isNotNull()), hosts, "host").select("host", "quote").distinct()
    )
    sizes = host_keys.groupBy("host").agg(F.count("*").alias("n"))
    a = host_keys.select(F.col("host").alias("host_a"), "quote")
    b = host_keys.select(F.col("host").alias("host_b"), "quote")
    shared = (
        a.join(b, "quote")
        .where(F.col("host_a") < F.col("host_b"))
        .groupBy("host_a", "host_b")
        .agg(F.count("*").alias("shared"))
    )
    sa = sizes.select(F.col("host").alias("host_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("host").alias("host_b"), F.col("n").alias("nb"))
    return shared.join(sa, "host_a").join(sb, "host_b").select(
        "host_a",
        "host_b",
        "shared",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


def near_duplicate_quotes(keys: DataFrame, threshold: float = 0.8, min_words: int = 4) -> DataFrame:
    """Pairs of distinct keys whose word sets have Jaccard similarity >= ``threshold``.

    Exact prefix filtering: words are ordered rarest first, and two sets with similarity
    >= t share ``k`` words among the first ``|x| - ceil(t * |x|) + k`` of each. Candidates
    share two such words (one, if so few have to agree): pairs of rare words stay rare as
    phrases grow in number while the vocabulary does not. Each word flips one bit of its
    phrase's ``bits``, so phrases whose bits differ in more places than their sets may
    are no candidates. Only numbers are joined; the rest is verified on the word sets.
    """
    # Tables that may be small are stored: Spark then knows their size, and need not shuffle the phrases to meet them.
    distinct = keys.select("quote").distinct().where(F.size(word_tokens("quote")) >= min_words)
    phrases = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "phrases")
    words = phrases.select("id", F.explode(word_tokens("quote")).alias("word"))
    frequency = stored(words.groupBy("word").agg(F.count("*").alias("df")), "word-frequency")
    by_rarity = words.join(frequency, "word").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("df", F.xxhash64("word").alias("word")))).alias("ranked"),
        F.bit_xor(F.expr("shiftleft(1L, cast(pmod(xxhash64(word), 64) as int))")).alias("bits"),
    )
    # A tiny slack keeps floating point from shortening a prefix (t * n exact).
    k = 2 if min_words * threshold - 1e-9 > 1 else 1
    n = F.size("ranked")
    prefix = F.slice("ranked.word", 1, F.least(n, n - F.ceil(n * F.lit(threshold) - 1e-9).cast("int") + k))
    marked = by_rarity.select("id", "bits", n.alias("n"), F.posexplode(prefix).alias("at", "word"), prefix.alias("prefix"))
    if k == 2:
        later = F.explode(F.expr("slice(prefix, at + 2, size(prefix))"))
        marked = marked.select("id", "bits", "n", "word", later.alias("next")).select("id", "bits", "n", F.xxhash64("word", "next").alias("word"))
    a, b = (marked.select("word", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "bits", "n")]) for side in "ab")
    most = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    candidates = (
        a.join(b, "word")
        .where(
            (F.col("id_a") < F.col("id_b"))
            & (F.abs(F.col("n_a") - F.col("n_b")) <= most)
            & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= most)
        )
        .select("id_a", "id_b")
        .distinct()
    )
    qa, qb = (phrases.select(F.col("id").alias(f"id_{s}"), F.col("quote").alias(f"q{s}")) for s in "ab")
    met = stored(candidates, "phrase-pairs").join(qa, "id_a").join(qb, "id_b")
    met = met.withColumns({"wa": word_tokens("qa"), "wb": word_tokens("qb")})
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    scored = met.select(
        F.least("qa", "qb").alias("quote_a"), F.greatest("qa", "qb").alias("quote_b"), (inter / union).alias("similarity")
    )
    return scored.where(F.col("similarity") >= threshold)


def host_daily_activity(posts: DataFrame) -> DataFrame:
    """Per host and UTC day: posts, non-empty quotes and usable links.

    Usable links are counted from the posts' links (from ``extract_links``), which
    are resolved as exploded columns rather than inside array lambdas.
    """
    kept = posts.where(F.col("host").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "day", utc_day("ts")
    )
    per_post = kept.groupBy("host", "day").agg(
        F.count("*").alias("posts"),
        F.sum(F.size(non_empty_quotes())).cast("bigint").alias("quotes"),
    )
    links = extract_links(kept).groupBy(F.col("src").alias("host"), utc_day("ts").alias("day")).agg(
        F.count("*").alias("links")
    )
    return per_post.join(links, ["host", "day"], "left").select(
        "host", "day", "posts", "quotes", F.coalesce("links", F.lit(0)).cast("bigint").alias("links")
    )
