"""Crawl dump files: tagged lines to one row per post.

A dump line is ``TAG<TAB>value``: ``P`` opens a post with its URL, ``T`` gives its
time, ``Q`` a quoted phrase and ``L`` an outgoing link. A blank line, the next
``P`` line or the end of the file ends the post.

Which post a line belongs to depends on the last ``P`` or blank line above it, a
running scan over the file. A window over a whole file would put the file in one
task, and dump files are skewed in size, so the scan runs in two levels: inside
fixed-size blocks of lines (a window per block), and across blocks through a small
table of each block's last boundary. Results are therefore independent of file
sizes and of how files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelink.functions.hosts import trim_ctl
from quotelink.functions.times import time_parses

# Lines per block of the two-level scan; a block is one window partition.
DEFAULT_BLOCK_LINES = 1 << 15

CONTENT_TAGS = ["T", "Q", "L"]


def tagged_lines(lines: DataFrame) -> DataFrame:
    """Trim each line and split it into ``tag`` and ``value`` (NULL if empty or absent)."""
    text = trim_ctl("line")
    fields = F.split(text, "\t")
    return lines.select(
        "file",
        "line_no",
        text.alias("text"),
        F.get(fields, 0).alias("tag"),
        F.nullif(F.get(fields, 1), F.lit("")).alias("value"),
    )


def parse_post_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, tz: str = "UTC") -> DataFrame:
    """Posts from a lines table ``(file, line_no, line)``.

    One row per ``P`` line: ``file``, ``line_no`` of the P line, ``url`` (its value,
    NULL if absent), ``time`` (the last T value that parses in zone ``tz``, else the last one),
    ``quotes`` and ``links`` (all Q and L values, in line order). Lines outside a
    post, unknown tags and tagged lines without a value are ignored.
    """
    tagged = tagged_lines(lines)
    is_open = F.col("tag") == "P"
    is_blank = F.col("text") == ""
    is_content = F.col("tag").isin(CONTENT_TAGS) & F.col("value").isNotNull()
    # A boundary is coded as 2 * line_no, plus 1 when it opens a post, so the
    # largest code at or above a line is the boundary that governs it.
    code = F.when(is_open, F.col("line_no") * 2 + 1).when(is_blank, F.col("line_no") * 2)
    # A line without a file or number cannot be placed in a post.
    placed = F.col("file").isNotNull() & F.col("line_no").isNotNull()
    kept = tagged.where(placed & (is_open | is_blank | is_content)).select(
        "file",
        "line_no",
        ((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias("block"),
        "tag",
        "value",
        code.alias("code"),
    )

    in_block = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = kept.withColumn("last_code", F.max("code").over(in_block))

    before_block = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The carry branch reads the lines a second time (column pruning makes its scan
    # narrower than the main one), but shuffles only one partial maximum per block.
    carry = (
        kept.groupBy("file", "block")
        .agg(F.max("code").alias("block_code"))
        .select("file", "block", F.max("block_code").over(before_block).alias("carry_code"))
    )

    owned = (
        scanned.join(carry, ["file", "block"], "left")
        .select(
            "file",
            "line_no",
            "tag",
            "value",
            F.coalesce("last_code", "carry_code").alias("owner_code"),
        )
        # A P line governs itself; blank lines and lines after one are left out.
        .where(F.col("owner_code") % 2 == 1)
        .withColumn("post_line", F.floor(F.col("owner_code") / 2))
    )

    def in_order(tag: str):
        item = F.when(F.col("tag") == tag, F.struct("line_no", "value"))
        return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["value"])

    time_rank = F.when(
        F.col("tag") == "T",
        F.struct(
            time_parses(F.col("value"), tz).alias("parses"),
            F.col("line_no"),
        ),
    )
    return owned.groupBy("file", "post_line").agg(
        F.max(F.when(F.col("tag") == "P", F.col("value"))).alias("url"),
        F.max_by(F.when(F.col("tag") == "T", F.col("value")), time_rank).alias("time"),
        in_order("Q").alias("quotes"),
        in_order("L").alias("links"),
    ).select(
        "file",
        F.col("post_line").cast("bigint").alias("line_no"),
        "url",
        "time",
        "quotes",
        "links",
    )


def read_dump_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain or gzipped dump files as ``(file, line_no, line)``.

    Line numbers come from each split's position in its file: rows of one split are
    numbered consecutively within their task, and each split is offset by the line
    counts of the splits before it. That table has one short row for each split, so it is
    sent to every task and the text itself stays where it was read. No file is ever read
    by one task for the sake of numbering; gzip files are one split by nature.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "split_start").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_row")
    )
    earlier = Window.partitionBy("file").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "file",
        "split_start",
        "first_row",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    return raw.join(F.broadcast(splits), ["file", "split_start"]).select(
        "file",
        (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "line",
    )


def read_posts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per post of plain or gzipped dump files (see ``parse_post_lines``)."""
    return parse_post_lines(read_dump_lines(spark, paths))


__all__ = ["parse_post_lines", "read_dump_lines", "read_posts", "tagged_lines"]
