"""Data-quality reports: rejected lines, unusable posts, late and repeated deliveries,
and audits of the allow-list and word-list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelink.functions import trim_ctl, url_host
from quotelink.functions.hosts import url_is_illegal
from quotelink.functions.times import time_parses


def stat_columns(tags: str = "PTQL", line_col: str = "line", tz: str = "UTC") -> list:
    """Aggregate columns of the bad-line report over a raw ``line`` column.

    ``bad_url``: P or L values that are not legal URI syntax. ``bad_misc``: legal
    P or L values without a host (a host that is empty after ``www.`` removal is no
    error), and P, T, Q or L lines without a value. ``bad_time``: T values that do
    not parse (a pre-1970 time is no error). Only tags in ``tags`` are checked; each
    line counts in at most one cause. ``total_lines`` counts every non-blank line.
    """
    text = trim_ctl(line_col)
    fields = F.split(text, "\t")
    tag = F.get(fields, 0)
    value = F.nullif(F.get(fields, 1), F.lit(""))
    checked = tag.isin(list(tags))
    is_url = tag.isin("P", "L")
    illegal = url_is_illegal(value)
    raw_host = F.try_parse_url(trim_ctl(value), F.lit("HOST"))
    missing = checked & value.isNull()
    bad_url = checked & is_url & value.isNotNull() & illegal
    bad_host = checked & is_url & value.isNotNull() & ~illegal & raw_host.isNull()
    bad_time = checked & (tag == "T") & value.isNotNull() & ~time_parses(value, tz)
    return [
        F.count_if(text != "").alias("total_lines"),
        F.count_if(bad_url).alias("bad_url"),
        F.count_if(missing | bad_host).alias("bad_misc"),
        F.count_if(bad_time).alias("bad_time"),
    ]


def ingest_stats(lines: DataFrame, tags: str = "PTQL") -> DataFrame:
    """One row of bad-line counts over ``(file, line_no, line)`` (see ``stat_columns``)."""
    return lines.agg(*stat_columns(tags))


def invalid_posts(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Posts without a host or time, with url and time as given and the reason."""
    bad = resolved.where(F.col("host").isNull() | F.col("ts").isNull()).select(
        "post_id",
        F.when(F.col("host").isNull() & F.col("ts").isNull(), "both")
        .when(F.col("host").isNull(), "host")
        .otherwise("time")
        .alias("reason"),
    )
    return bad.join(raw.select("post_id", "url", "time").dropDuplicates(["post_id"]), "post_id").select(
        "post_id", "url", "time", "reason"
    )


def lag_seconds() -> F.Column:
    """Capture time in whole seconds minus the stated time."""
    return F.unix_seconds(F.col("crawl_ts")) - F.col("ts")


def late_posts_report(posts: DataFrame, max_lag: int = 86400) -> DataFrame:
    """Per host: posts captured more than ``max_lag`` seconds after their time, and the worst lag."""
    late = posts.where(F.col("host").isNotNull() & F.col("ts").isNotNull()).select(
        "host", lag_seconds().alias("lag")
    ).where(F.col("lag") > max_lag)
    return late.groupBy("host").agg(F.count("*").alias("late_posts"), F.max("lag").alias("max_lag"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """post_ids delivered in more than one row, with the number of copies."""
    return raw.groupBy("post_id").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def recrawl_changes(posts: DataFrame) -> DataFrame:
    """URLs (trimmed, case kept) captured under several post_ids, and quote versions."""
    keyed = posts.select(
        trim_ctl("url").alias("url"), "post_id", "quotes", "crawl_ts"
    ).where(F.col("url").isNotNull() & (F.col("url") != ""))
    grouped = keyed.groupBy("url").agg(
        F.count_distinct("post_id").alias("captures"),
        (
            F.count_distinct("quotes") + F.max(F.col("quotes").isNull().cast("int"))
        ).cast("bigint").alias("quote_versions"),
        F.min("crawl_ts").alias("first_crawl"),
        F.max("crawl_ts").alias("last_crawl"),
    )
    return grouped.where(F.col("captures") >= 2)


def host_list_audit(allow_lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Status of each allow-list line: 'empty', 'repeat', 'unseen' or 'ok'.

    Hosts seen in the corpus (post and link hosts) are narrowed to listed names
    by a semi-join on the small list before they are compared.
    """
    listed = allow_lines.select("line_no", F.substring_index("line", "\t", 1).alias("host"))
    names = listed.select("host").where(F.col("host") != "").distinct()
    corpus_hosts = posts.select(
        F.explode(
            F.array_union(
                F.array(F.col("host")),
                F.transform(F.coalesce("links", F.array()), lambda u: url_host(u)),
            )
        ).alias("host")
    ).where(F.col("host").isNotNull())
    seen = corpus_hosts.join(names, "host", "left_semi").distinct().withColumn(
        "seen", F.lit(True)
    )
    first = Window.partitionBy("host").orderBy("line_no")
    audited = listed.withColumn("nth", F.row_number().over(first)).join(seen, "host", "left")
    status = (
        F.when(F.col("host") == "", "empty")
        .when(F.col("nth") > 1, "repeat")
        .when(F.col("seen").isNull(), "unseen")
        .otherwise("ok")
    )
    return audited.select("line_no", "host", status.alias("status"))


def lexicon_audit(word_lists: DataFrame) -> DataFrame:
    """Status of each word-list line: 'empty', 'padded', 'repeat', 'both' or 'ok'."""
    first = Window.partitionBy("list", "word").orderBy("line_no")
    lists_of_word = Window.partitionBy("word")
    w = F.col("word")
    status = (
        F.when(w == "", "empty")
        .when(w.rlike(r"^[\x00-\x20]|[\x00-\x20]\z"), "padded")
        .when(F.col("nth") > 1, "repeat")
        .when(F.col("n_lists") > 1, "both")
        .otherwise("ok")
    )
    return word_lists.select(
        "list",
        "line_no",
        "word",
        F.row_number().over(first).alias("nth"),
        F.size(F.collect_set("list").over(lists_of_word)).alias("n_lists"),
    ).select("list", "line_no", "word", status.alias("status"))


def dump_file_summary(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Per dump file: lines, posts found, clean posts (host and ts) and their time span."""
    per_file = lines.groupBy("file").agg(F.count("*").alias("lines"))
    clean = F.col("host").isNotNull() & F.col("ts").isNotNull()
    post_stats = posts.groupBy("file").agg(
        F.count("*").alias("posts"),
        F.count_if(clean).alias("clean_posts"),
        F.min(F.when(clean, F.col("ts"))).alias("min_ts"),
        F.max(F.when(clean, F.col("ts"))).alias("max_ts"),
    )
    return per_file.join(post_stats, "file", "left").select(
        "file",
        "lines",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("clean_posts", F.lit(0)).cast("bigint").alias("clean_posts"),
        "min_ts",
        "max_ts",
    )
