"""Word-list sentiment and the roll-up of classified sentences.

A text scores ``(pos - neg) / (pos + neg)`` from its token hits against the two
lists, or 0 without hits. Tokens are exploded next to their text, matched against
the word lists by a broadcast hash join (lists are checked to be small), and summed
back per text; the partial aggregate collapses each text's tokens inside its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelink.functions import clean_token, raw_tokens
from quotelink.operators.graph import restrict_posts
from quotelink.operators.quotes import non_empty_quotes


def score(pos_hits: Column | str, neg_hits: Column | str) -> Column:
    """(pos - neg) / (pos + neg), or 0.0 when there are no hits."""
    p = F.col(pos_hits) if isinstance(pos_hits, str) else pos_hits
    n = F.col(neg_hits) if isinstance(neg_hits, str) else neg_hits
    return F.when(p + n > 0, (p - n) / (p + n)).otherwise(F.lit(0.0))


def token_hits(df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """Per row of ``keys``: tokens of ``text_col`` joined to the lexicon (one row per token)."""
    pieces = df.select(*keys, F.explode(raw_tokens(text_col)).alias("piece"))
    tokens = pieces.select(*keys, clean_token("piece").alias("token"))
    words = lexicon.select(F.col("word").alias("token"), "pos", "neg")
    return tokens.join(words, "token", "left")


def lexicon_sentiment(
    df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Per distinct ``keys``: ``pos_hits``, ``neg_hits`` and ``sentiment`` of the text(s).

    Repeats count; a word in both lists adds one hit to each side. NULL or empty
    text scores 0, 0, 0. Several rows with one key pool their hits.
    """
    hits = token_hits(df, keys, text_col, lexicon)
    summed = hits.groupBy(*keys).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("pos_hits"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("neg_hits"),
    )
    return summed.withColumn("sentiment", score("pos_hits", "neg_hits"))


def quote_rows(posts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-empty quote of each post: ``keys`` and ``quote``."""
    return posts.select(*keys, F.explode(F.coalesce("quotes", F.array())).alias("quote")).where(
        F.col("quote").isNotNull() & (F.col("quote") != "")
    )


def pooled_quote_sentiment(posts: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Hits pooled over the separate non-empty quotes of the posts of each key.

    Quotes are scored one by one (never a comma-joined string, which would fuse
    the words at each seam), then hits are summed per key.
    """
    return lexicon_sentiment(quote_rows(posts, keys), keys, "quote", lexicon)


def host_time_sentiment(posts: DataFrame, hosts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Pooled word-list sentiment per listed host and second.

    The groups are those of the quote timeline: posts with a host, a time and a
    non-empty quote whose host is listed. Each quote is scored on its own.
    """
    kept = posts.where(
        F.col("host").isNotNull() & F.col("ts").isNotNull() & (F.size(non_empty_quotes()) > 0)
    )
    listed = restrict_posts(kept, hosts)
    return pooled_quote_sentiment(listed, ["ts", "host"], lexicon).select(
        "ts", "host", "pos_hits", "neg_hits", "sentiment"
    )


def daily_quote_sentiment(posts: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Per ``keys`` group: quotes, summed hits, pooled sentiment, share of positive quotes.

    Each quote is scored on its own first (keyed by post and position), then the
    per-quote scores are summed per group.
    """
    quotes = posts.select(
        *keys, "post_id", F.posexplode(F.coalesce("quotes", F.array())).alias("qpos", "quote")
    ).where(F.col("quote").isNotNull() & (F.col("quote") != ""))
    scored = lexicon_sentiment(quotes, [*keys, "post_id", "qpos"], "quote", lexicon)
    return scored.groupBy(*keys).agg(
        F.count("*").alias("quotes"),
        F.sum("pos_hits").cast("bigint").alias("pos_hits"),
        F.sum("neg_hits").cast("bigint").alias("neg_hits"),
        F.avg((F.col("sentiment") > 0).cast("double")).alias("positive_share"),
    ).withColumn("sentiment", score("pos_hits", "neg_hits"))


def longest_sentence_sentiment(sentences: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per document: the label of its longest labelled sentence divided by 4.

    The first sentence (smallest ``idx``) wins ties; a winning length of 0 (NULL or
    empty text only) scores 0. Labels run 0..4, so 0.5 is neutral.
    """
    keys = keys or ["post_id"]
    labelled = sentences.where(F.col("label").isNotNull()).select(
        *keys,
        "label",
        F.coalesce(F.length("text"), F.lit(0)).alias("len"),
        F.col("idx"),
    )
    best = labelled.groupBy(*keys).agg(
        F.max_by(F.struct("len", "label"), F.struct("len", -F.col("idx"))).alias("best")
    )
    return best.select(
        *keys,
        F.when(F.col("best.len") > 0, F.col("best.label") / 4.0).otherwise(F.lit(0.0)).alias(
            "sentiment"
        ),
    )
