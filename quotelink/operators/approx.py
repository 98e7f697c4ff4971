"""Estimates and samples: distinct counts, quantiles, heavy phrases, per-host samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: list[str], value: str, name: str, lg_entries: int = 12) -> DataFrame:
    """Per key: the number of distinct ``value``, NULL left out, from one theta sketch.

    A sketch keeps up to 2^lg_entries hashes: it is small for a rare key, exact until it
    fills, and then off by about 1.6% (one standard deviation). Sketches merge map-side,
    so a hot key costs one for each task.
    """
    # Values are hashed first, as sketches skip empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64(value), lg_entries)
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(name))


def quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Rows ``(p, value)``: approximate quantiles with rank error at most about 1/accuracy."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile_approx(value, probs, accuracy).alias("q"))
    return q.select(F.arrays_zip(probs.alias("p"), F.col("q").alias("v")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast("bigint").alias("value"))


def heavy_keys(keyed: DataFrame, total: int, share: float, key: str = "quote") -> DataFrame:
    """Keys held by at least ``share * total`` rows, with their counts.

    Counting is one partially aggregated shuffle, so even the most common keys are
    counted without skew; the counts are exact, well within any estimate's bound.
    """
    counts = keyed.groupBy(key).agg(F.count("*").alias("est_posts"))
    return counts.where(F.col("est_posts") >= F.lit(share * total))


def stratified_sample(df: DataFrame, stratum: str, n: int, seed: int, id_col: str) -> DataFrame:
    """Up to ``n`` rows per stratum, each subset equally likely, reproducible by ``seed``.

    Rows are ordered by a seeded hash of their id (a random permutation that does not
    depend on partitioning) and the first ``n`` per stratum are kept. The rank
    filter is planned as a per-task group limit before the shuffle, so a stratum
    holding a third of all rows ships only ``n`` rows per task.
    """
    keyed = df.withColumn("_k", F.xxhash64(F.col(id_col), F.lit(seed)))
    first = Window.partitionBy(stratum).orderBy("_k", id_col)
    return keyed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_k", "_r")
