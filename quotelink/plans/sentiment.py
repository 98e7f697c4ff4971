"""Sentiment queries: word-list scores of sentences, quotes, hosts and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.functions import clean_token, raw_tokens, utc_day
from quotelink.operators import quotes as q
from quotelink.operators import sentiment as s
from quotelink.operators.graph import restrict_posts
from quotelink.operators.tone import sentiment_trend
from quotelink.plans import inputs


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.lexicon(spark, data_dir)


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list score of every classified sentence."""
    rows = inputs.sentences(spark, data_dir).select("post_id", "idx", "text")
    return s.lexicon_sentiment(rows, ["post_id", "idx"], "text", inputs.lexicon(spark, data_dir))


def host_time_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled sentiment per listed host and second, over the groups of the quote timeline."""
    return s.host_time_sentiment(
        inputs.listed_posts(spark, data_dir), inputs.allow_list(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def longest_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.longest_sentence_sentiment(inputs.sentences(spark, data_dir))


def quote_sentiment(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Word-list score of each phrase key quoted by at least ``min_posts`` posts."""
    counts = q.quote_frequency(inputs.quote_keys(spark, data_dir)).where(
        F.col("posts") >= min_posts
    )
    scored = s.lexicon_sentiment(counts.select("quote"), ["quote"], "quote", inputs.lexicon(spark, data_dir))
    return counts.select("quote", "posts").join(scored, "quote").select(
        "quote", "posts", "pos_hits", "neg_hits", "sentiment"
    )


def host_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = inputs.listed_posts(spark, data_dir).where(F.col("ts").isNotNull())
    listed = restrict_posts(posts, inputs.allow_list(spark, data_dir)).withColumn(
        "day", utc_day("ts")
    )
    daily = s.daily_quote_sentiment(listed, ["host", "day"], inputs.lexicon(spark, data_dir))
    return daily.select("host", "day", "quotes", "pos_hits", "neg_hits", "sentiment")


def host_sentiment_trend(spark: SparkSession, data_dir: str, first: str = "2008-08-01", last: str = "2009-04-30") -> DataFrame:
    """Per listed host, how its daily sentiment rose or fell between two days, both included."""
    daily = host_daily_sentiment(spark, data_dir)
    return sentiment_trend(daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))


def corpus_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = inputs.posts(spark, data_dir).where(F.col("ts").isNotNull()).withColumn(
        "day", utc_day("ts")
    )
    daily = s.daily_quote_sentiment(posts, ["day"], inputs.lexicon(spark, data_dir))
    return daily.select("day", "quotes", "pos_hits", "neg_hits", "sentiment", "positive_share")


def label_class(label: str = "label"):
    return (
        F.when(F.col(label) >= 3, "positive").when(F.col(label) <= 1, "negative").otherwise("neutral")
    )


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How word-list sentiment classes line up with the classifier's labels."""
    rows = inputs.sentences(spark, data_dir).where(F.col("label").isNotNull())
    scored = s.lexicon_sentiment(
        rows.select("post_id", "idx", "text"), ["post_id", "idx"], "text", inputs.lexicon(spark, data_dir)
    )
    lex_class = (
        F.when(F.col("sentiment") > 0, "positive").when(F.col("sentiment") < 0, "negative").otherwise("neutral")
    )
    joined = rows.select("post_id", "idx", "label").join(scored, ["post_id", "idx"])
    return joined.groupBy(lex_class.alias("lexicon_class"), label_class().alias("label_class")).agg(
        F.count("*").alias("sentences")
    )


def word_polarity_from_labels(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """Polarity of each lower-cased token from positive and negative labelled sentences."""
    rows = inputs.sentences(spark, data_dir).where(
        F.col("text").isNotNull() & F.col("label").isNotNull() & (F.col("label") != 2)
    )
    tokens = rows.select(
        (F.col("label") >= 3).alias("positive"),
        F.explode(raw_tokens("text")).alias("piece"),
    ).select("positive", F.lower(clean_token("piece")).alias("word")).where(F.col("word") != "")
    counts = tokens.groupBy("word").agg(
        F.count_if("positive").alias("pos_count"),
        F.count_if(~F.col("positive")).alias("neg_count"),
    )
    total = F.col("pos_count") + F.col("neg_count")
    return counts.where(total >= min_count).select(
        "word",
        "pos_count",
        "neg_count",
        ((F.col("pos_count") - F.col("neg_count")) / total).alias("polarity"),
    )
