"""The inputs every plan starts from, read from a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelink.operators.graph import extract_links
from quotelink.operators.quotes import post_quote_keys
from quotelink.session import configure
from quotelink.sources import (
    host_list_from_lines,
    load_table,
    parse_post_lines,
    read_lexicon,
    resolved_posts,
)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``web_posts`` table as delivered (copies included)."""
    configure(spark)
    return load_table(spark, data_dir, "web_posts")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts with resolved ``host`` and ``ts``."""
    return resolved_posts(raw_posts(spark, data_dir))


def listed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts whose host is on the allow-list (filtered before deduplication)."""
    return resolved_posts(raw_posts(spark, data_dir), hosts=allow_list(spark, data_dir))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occurrences ``(post_id, pos, src, dst, ts)`` of the distinct posts."""
    return extract_links(posts(spark, data_dir))


def quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(post_id, quote key)`` with the post's host and ts."""
    return post_quote_keys(posts(spark, data_dir))


def allow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_table(spark, data_dir, "allow_hosts")


def allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow-list as a set of hosts."""
    return host_list_from_lines(allow_lines(spark, data_dir))


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_table(spark, data_dir, "word_lists")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with ``pos`` and ``neg`` flags."""
    return read_lexicon(word_lists(spark, data_dir))


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_table(spark, data_dir, "quote_sentences")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump-file lines ``(file, line_no, line)``."""
    configure(spark)
    return load_table(spark, data_dir, "post_lines")


def dump_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts parsed from the dump lines."""
    return parse_post_lines(dump_lines(spark, data_dir))
