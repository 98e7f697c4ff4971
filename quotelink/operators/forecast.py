"""Forecasts learned from the past: first links between listed hosts, and phrases quoted again.

The features of a pair describe the graph before a moment: how many neighbours either
host has, how many they share, and how exclusive the shared ones are. A logistic
regression learns from the pairs not yet linked at an earlier moment which of them were
linked by the cut-off; the same features at the cut-off then give the forecast. Phrases
are forecast alike, from how often, how widely and how lately they were quoted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["busy", "both_busy", "shared", "exclusive"]
PHRASE_FEATURES = ["all_posts", "month_posts", "week_posts", "quoting_hosts", "age", "silence"]
DAY = 86400


def fitted_model(rows: DataFrame, features: list[str], path: str) -> PipelineModel | None:
    """A logistic regression of ``label``, saved at ``path`` and loaded from there; none if all labels are equal."""
    rows = rows.cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        stages = [VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=1e-3, maxIter=100)]
        Pipeline(stages=stages).fit(rows).write().save(path)
    finally:
        rows.unpersist()
    return PipelineModel.load(path)


def hit_chance(judged: DataFrame, name: str) -> DataFrame:
    """One row: the number of scored rows as ``name``, hits (label 1), and the chance that a hit outscores another row."""
    counts = judged.agg(F.count("*").alias(name), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("hits"))
    total, hits = counts.first()
    chance = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(judged) if 0 < hits < total else None
    return counts.withColumn("chance", F.lit(chance).cast("double"))


def linked_pairs(links: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different hosts."""
    return links.where("src != dst").select(F.least("src", "dst").alias("host_a"), F.greatest("src", "dst").alias("host_b")).distinct()


def open_pairs(hosts: DataFrame, linked: DataFrame) -> DataFrame:
    """All unordered pairs of listed hosts that are not linked. The list bounds their number."""
    a, b = (hosts.select(F.col("host").alias(f"host_{s}")) for s in "ab")
    return a.join(b, F.col("host_a") < F.col("host_b")).join(linked, ["host_a", "host_b"], "left_anti")


def pair_features(pairs: DataFrame, linked: DataFrame, hosts: DataFrame) -> DataFrame:
    """``pairs`` with the features of both hosts in the graph of ``linked`` pairs."""
    ends = linked.select("host_a", "host_b").unionByName(linked.select(F.col("host_b").alias("host_a"), F.col("host_a").alias("host_b")))
    ends = ends.toDF("host", "near")
    degrees = ends.groupBy("host").agg(F.log1p(F.count("*")).alias("busy"))
    # Only listed hosts are paired, so a hub costs no more than the list's own pairs.
    listed = ends.join(hosts, "host", "left_semi")
    rare = degrees.select(F.col("host").alias("near"), (1 / F.greatest("busy", F.lit(1.0))).alias("weight"))
    a, b = (listed.select(F.col("host").alias(f"host_{s}"), "near") for s in "ab")
    common = a.join(b, "near").where("host_a < host_b").join(rare, "near")
    common = common.groupBy("host_a", "host_b").agg(F.log1p(F.count("*")).alias("shared"), F.sum("weight").alias("exclusive"))
    for s in "ab":
        pairs = pairs.join(degrees.select(F.col("host").alias(f"host_{s}"), F.col("busy").alias(f"busy_{s}")), f"host_{s}", "left").fillna(0.0, [f"busy_{s}"])
    pairs = pairs.join(common, ["host_a", "host_b"], "left").fillna(0.0, ["shared", "exclusive"])
    return pairs.withColumns({"busy": F.col("busy_a") + F.col("busy_b"), "both_busy": F.col("busy_a") * F.col("busy_b")}).drop("busy_a", "busy_b")


def train_forecast(links: DataFrame, hosts: DataFrame, since: int, cutoff: int, path: str) -> PipelineModel | None:
    """Learn which pairs unlinked at ``since`` were linked before ``cutoff`` (epoch seconds).

    NULL times take no part. The model is saved at ``path`` and returned as later runs
    load it; there is none if no pair, or every pair, was linked by then.
    """
    before = linked_pairs(links.where(F.col("ts") < since))
    new = linked_pairs(links.where((F.col("ts") >= since) & (F.col("ts") < cutoff))).withColumn("label", F.lit(1.0))
    rows = pair_features(open_pairs(hosts, before), before, hosts).join(new, ["host_a", "host_b"], "left").fillna(0.0, ["label"])
    return fitted_model(rows, FEATURES, path)


def forecast_links(links: DataFrame, hosts: DataFrame, cutoff: int, model: PipelineModel | None) -> DataFrame:
    """host_a, host_b and the probability of a link for pairs unlinked before ``cutoff``; 0 without a model."""
    before = linked_pairs(links.where(F.col("ts") < cutoff))
    pairs = open_pairs(hosts, before)
    if model is None:
        return pairs.withColumn("score", F.lit(0.0))
    scored = model.transform(pair_features(pairs, before, hosts))
    return scored.select("host_a", "host_b", vector_to_array("probability")[1].alias("score"))


def forecast_quality(forecast: DataFrame, links: DataFrame, cutoff: int) -> DataFrame:
    """One row: pairs, hits (linked from ``cutoff`` on), and the chance that a hit outscores another pair.

    The chance is NULL if all pairs or none are hits.
    """
    later = linked_pairs(links.where(F.col("ts") >= cutoff)).withColumn("label", F.lit(1.0))
    judged = forecast.join(later, ["host_a", "host_b"], "left").fillna(0.0, ["label"])
    return hit_chance(judged, "pairs")


def phrase_features(keys: DataFrame, moment: int) -> DataFrame:
    """Per phrase of ``keys`` (quote, host, ts) quoted before ``moment``: its features at that time.

    Counts are gathered by phrase and host first, so a phrase quoted everywhere is spread over tasks.
    """
    since = moment - F.col("ts")
    by_host = keys.where(F.col("ts") < moment).groupBy("quote", "host").agg(
        F.count("*").alias("n"), F.count_if(since <= 30 * DAY).alias("month"), F.count_if(since <= 7 * DAY).alias("week"),
        F.min("ts").alias("first"), F.max("ts").alias("last"),
    )
    return by_host.groupBy("quote").agg(
        F.log1p(F.sum("n")).alias("all_posts"), F.log1p(F.sum("month")).alias("month_posts"), F.log1p(F.sum("week")).alias("week_posts"),
        F.log1p(F.count("host")).alias("quoting_hosts"),
        F.log1p((moment - F.min("first")) / DAY).alias("age"), F.log1p((moment - F.max("last")) / DAY).alias("silence"),
    )


def quoted_between(keys: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Distinct phrases quoted from ``start`` on, and before ``end`` if given, with label 1."""
    within = F.col("ts") >= start if end is None else (F.col("ts") >= start) & (F.col("ts") < end)
    return keys.where(within).select("quote").distinct().withColumn("label", F.lit(1.0))


def train_phrase_forecast(keys: DataFrame, since: int, cutoff: int, path: str) -> PipelineModel | None:
    """Learn which phrases known at ``since`` were quoted again before ``cutoff`` (epoch seconds).

    NULL times take no part. There is no model if no phrase, or every phrase, was quoted again.
    """
    again = quoted_between(keys, since, cutoff)
    return fitted_model(phrase_features(keys, since).join(again, "quote", "left").fillna(0.0, ["label"]), PHRASE_FEATURES, path)


def forecast_phrases(keys: DataFrame, cutoff: int, model: PipelineModel | None) -> DataFrame:
    """quote and the probability of its being quoted again, for phrases quoted before ``cutoff``; 0 without a model."""
    known = phrase_features(keys, cutoff)
    if model is None:
        return known.select("quote", F.lit(0.0).alias("score"))
    return model.transform(known).select("quote", vector_to_array("probability")[1].alias("score"))


def phrase_forecast_quality(forecast: DataFrame, keys: DataFrame, cutoff: int) -> DataFrame:
    """One row: phrases, hits (quoted from ``cutoff`` on), and the chance that a hit outscores another phrase."""
    return hit_chance(forecast.join(quoted_between(keys, cutoff), "quote", "left").fillna(0.0, ["label"]), "phrases")
