"""Word-list tone of hosts over spans of time: before and after a moment, and as a trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
SUMS = ("rows", "pos", "neg")


def tone(rows: Column, pos: Column, neg: Column) -> Column:
    """(pos - neg) / (pos + neg), 0 without hits and NULL without rows."""
    return F.when(rows > 0, F.coalesce(F.try_divide(pos - neg, pos + neg), F.lit(0.0)))


def totals_before(scored: DataFrame, moments: DataFrame) -> DataFrame:
    """For each row of ``moments`` (host, ts, ...) the host's sums before it and overall.

    ``scored`` holds ts, host, pos_hits and neg_hits. Running sums are taken within each
    day of a host and carried over its days, so that no task holds a host's whole timeline.
    Adds ``rows``, ``pos``, ``neg`` (before ``ts``) and ``all_rows``, ``all_pos``, ``all_neg``.
    """
    asked = moments.select("host", "ts", F.struct(*moments.columns).alias("asked"), *[F.lit(0).cast("long").alias(c) for c in SUMS])
    given = scored.select("host", "ts", F.lit(None).cast(asked.schema["asked"].dataType).alias("asked"), F.lit(1).cast("long").alias("rows"), F.col("pos_hits").alias("pos"), F.col("neg_hits").alias("neg"))
    events = asked.unionByName(given).withColumn("day", F.floor(F.col("ts") / DAY))
    # A moment comes before the rows of its own second.
    in_day = Window.partitionBy("host", "day").orderBy("ts", F.col("asked").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select("host", "day", "asked", *[F.sum(c).over(in_day).alias(c) for c in SUMS]).where("asked IS NOT NULL")
    earlier = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("host")
    days = events.groupBy("host", "day").agg(*[F.sum(c).alias(c) for c in SUMS])
    days = days.select("host", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"past_{c}") for c in SUMS], *[F.sum(c).over(whole).alias(f"all_{c}") for c in SUMS])
    return running.join(days, ["host", "day"]).select("asked.*", *[(F.col(c) + F.col(f"past_{c}")).alias(c) for c in SUMS], *[f"all_{c}" for c in SUMS])


def tones_around_links(edges: DataFrame, scored: DataFrame) -> DataFrame:
    """Both hosts' tone before a pair's first link and from it on.

    ``edges`` holds host_a, host_b and first_ts, one row per pair; pairs of a host with
    itself are left out. ``scored`` holds ts, host, pos_hits and neg_hits.
    """
    pairs = edges.where("host_a != host_b")
    sides = [pairs.select(F.col(f"host_{s}").alias("host"), F.col("first_ts").alias("ts"), "host_a", "host_b", F.lit(s).alias("side")) for s in "ab"]
    found = totals_before(scored, sides[0].unionByName(sides[1]))
    before = tone(*[F.col(c) for c in SUMS])
    after = tone(*[F.col(f"all_{c}") - F.col(c) for c in SUMS])
    one = lambda value, side: F.max(F.when(F.col("side") == side, value))
    return found.groupBy("host_a", "host_b", F.col("ts").alias("first_ts")).agg(
        one(before, "a").alias("a_before"), one(after, "a").alias("a_after"), one(before, "b").alias("b_before"), one(after, "b").alias("b_after"),
    ).select("host_a", "host_b", "first_ts", "a_before", "b_before", "a_after", "b_after")


def sentiment_trend(daily: DataFrame) -> DataFrame:
    """Per host: days and the least-squares slope of its daily sentiment (host, day, sentiment).

    The slope is the change a day; NULL for a single day, and 0 where rounding alone is left.
    """
    fitted = daily.groupBy("host").agg(F.count("*").alias("days"), F.regr_slope("sentiment", F.unix_date("day").cast("double")).alias("slope"))
    slope = F.when(F.abs("slope") < 1e-12, 0.0).otherwise(F.col("slope"))
    return fitted.select("host", "days", F.when(F.col("days") > 1, slope).alias("slope"))
