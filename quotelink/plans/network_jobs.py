"""Jobs over the post table that leave tables or a model behind, and read their result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelink.operators import forecast
from quotelink.operators.spread import family_spread, phrase_families
from quotelink.operators.tone import tones_around_links
from quotelink.plans import inputs
from quotelink.plans.graph import edge_first_seen
from quotelink.plans.jobs import JobResult
from quotelink.plans.sentiment import host_time_sentiment
from quotelink.session import fresh_dir

# 2009-02-01 00:00:00 UTC, and a month before: what happened in between trains the forecast.
FORECAST_CUTOFF = 1233446400
TRAINING_SPAN = 31 * 86400


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def quote_families_job(spark: SparkSession, data_dir: str, output: str) -> JobResult:
    """Write ``members`` (quote, family) and ``families`` (how widely and when each spread)."""
    keys = stored(inputs.quote_keys(spark, data_dir), fresh_dir(spark, "quote-keys"))
    members = stored(phrase_families(keys), f"{output}/members")
    return JobResult(output, stored(family_spread(keys, members), f"{output}/families"))


def sentiment_network_job(spark: SparkSession, data_dir: str, output: str) -> JobResult:
    """Write the pairs of listed hosts with both hosts' tone before and after their first link."""
    network = tones_around_links(edge_first_seen(spark, data_dir), host_time_sentiment(spark, data_dir))
    return JobResult(output, stored(network, output))


def link_forecast_job(spark: SparkSession, data_dir: str, output: str, cutoff: int = FORECAST_CUTOFF) -> JobResult:
    """Write ``model``, ``forecast`` (host_a, host_b, score) and its ``quality`` on later links."""
    links = stored(inputs.links(spark, data_dir).select("src", "dst", "ts").where("ts IS NOT NULL").distinct(), fresh_dir(spark, "timed-links"))
    hosts = inputs.allow_list(spark, data_dir)
    model = forecast.train_forecast(links, hosts, cutoff - TRAINING_SPAN, cutoff, f"{output}/model")
    scores = stored(forecast.forecast_links(links, hosts, cutoff, model), f"{output}/forecast")
    forecast.forecast_quality(scores, links, cutoff).write.mode("errorifexists").json(f"{output}/quality")
    return JobResult(output, scores)


def quote_forecast_job(spark: SparkSession, data_dir: str, output: str, cutoff: int = FORECAST_CUTOFF) -> JobResult:
    """Write ``model``, ``forecast`` (quote, score) and its ``quality`` on later posts."""
    keys = stored(inputs.quote_keys(spark, data_dir).where("ts IS NOT NULL").select("quote", "host", "ts"), fresh_dir(spark, "timed-quotes"))
    model = forecast.train_phrase_forecast(keys, cutoff - TRAINING_SPAN, cutoff, f"{output}/model")
    scores = stored(forecast.forecast_phrases(keys, cutoff, model), f"{output}/forecast")
    forecast.phrase_forecast_quality(scores, keys, cutoff).write.mode("errorifexists").json(f"{output}/quality")
    return JobResult(output, scores)


def run_quote_families_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_families_job(spark, data_dir, fresh_dir(spark, "quote_families")).result


def run_sentiment_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_network_job(spark, data_dir, fresh_dir(spark, "sentiment_network")).result


def run_link_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_forecast_job(spark, data_dir, fresh_dir(spark, "link_forecast")).result


def run_quote_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_forecast_job(spark, data_dir, fresh_dir(spark, "quote_forecast")).result
