"""End-to-end jobs: dump files (or their lines) in, text or table outputs out.

Each job parses dump lines into posts, resolves hosts and times, runs the analysis
and writes its result to a new folder (failing if it exists), with the bad-line
counts of the tags it reads in ``_stats`` beside the result. Spark broadcasts the
list files if their size allows it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelink import sinks
from quotelink.functions import epoch_seconds, url_host, utc_day
from quotelink.operators import graph as g
from quotelink.operators import quality as qa
from quotelink.operators import quotes as q
from quotelink.operators import sentiment as s
from quotelink.plans import inputs
from quotelink.plans.graph import two_way_degree
from quotelink.session import configure, fresh_dir
from quotelink.sources import (
    host_list_from_lines,
    parse_post_lines,
    read_dump_lines,
    read_lexicon,
    resolved_posts,
    unique_posts,
)
from quotelink.streaming.tables import committed

POST_KEY = ("file", "line_no")
# Files that a run writes for one day at most; a day's posts are spread over them.
DAY_FILES = 8
STAT_NAMES = ["total_lines", "bad_url", "bad_misc", "bad_time"]


@dataclass
class JobResult:
    """Where a job wrote, and its result read back from there."""

    output: str
    result: DataFrame


def resolve_dump_posts(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dump posts with host and ts (their times are in zone ``tz``)."""
    return posts.select(
        *POST_KEY,
        url_host("url").alias("host"),
        epoch_seconds("time", tz).alias("ts"),
        "quotes",
        "links",
    )


def dump_links(resolved: DataFrame) -> DataFrame:
    return g.extract_links(resolved, id_cols=POST_KEY)


def observed_lines(lines: DataFrame, tags: str, tz: str = "UTC") -> tuple[DataFrame, Observation]:
    """The lines, with the job's bad-line counts observed while the job reads them.

    The counts come from the same pass that parses the posts, so the dump files
    are not read again just to count their bad lines.
    """
    observation = Observation()
    return lines.observe(observation, *qa.stat_columns(tags, tz=tz)), observation


def write_stats(spark: SparkSession, observation: Observation, output: str) -> None:
    """The observed bad-line counts, as one JSON row in ``{output}/_stats``."""
    counts = observation.get
    row = spark.createDataFrame(
        [tuple(int(counts[c]) for c in STAT_NAMES)], ", ".join(f"{c} bigint" for c in STAT_NAMES)
    )
    row.coalesce(1).write.mode("errorifexists").json(f"{output}/_stats")


def lines_of(spark: SparkSession, dump: str | list[str] | DataFrame) -> DataFrame:
    """Dump lines from file paths (plain or gzipped) or an existing lines table."""
    configure(spark)
    if isinstance(dump, DataFrame):
        return dump
    return read_dump_lines(spark, dump)


def hosts_of(spark: SparkSession, host_list: str | DataFrame) -> DataFrame:
    """Allow-list from a file path, or from a table of lines (column ``line``)."""
    if isinstance(host_list, DataFrame):
        return host_list_from_lines(host_list)
    return host_list_from_lines(spark.read.text(host_list), "value")


def node_degree_job(spark: SparkSession, dump, output: str) -> JobResult:
    """Degree of every host that both links out and is linked to, as ``host<TAB>degree``."""
    lines, observation = observed_lines(lines_of(spark, dump), "PL")
    links = dump_links(resolve_dump_posts(parse_post_lines(lines)))
    degrees = g.two_way_degree(g.host_degree(links))
    sinks.write_results(degrees, output, "degree")
    write_stats(spark, observation, output)
    return JobResult(output, sinks.parse_degree_lines(sinks.read_lines(spark, output)))


def edge_timestamps_job(spark: SparkSession, dump, host_list, output: str, tz: str = "UTC") -> JobResult:
    """First time each pair of listed hosts was linked, as ``a,b<TAB>seconds``."""
    lines, observation = observed_lines(lines_of(spark, dump), "PTL", tz)
    hosts = hosts_of(spark, host_list)
    posts = g.restrict_posts(resolve_dump_posts(parse_post_lines(lines, tz=tz), tz), hosts)
    edges = g.edge_first_seen(dump_links(posts), hosts)
    sinks.write_results(edges, output, "edge")
    write_stats(spark, observation, output)
    return JobResult(output, sinks.parse_edge_lines(sinks.read_lines(spark, output)))


def url_quotes_job(spark: SparkSession, dump, host_list, output: str, tz: str = "UTC") -> JobResult:
    """Quotes each listed host published at each second, as ``ts,host<TAB>content``."""
    lines, observation = observed_lines(lines_of(spark, dump), "PTQ", tz)
    posts = resolve_dump_posts(parse_post_lines(lines, tz=tz), tz)
    grouped = q.quotes_by_host_time(q.post_quotes(posts, id_cols=POST_KEY), hosts_of(spark, host_list))
    sinks.write_results(grouped, output, "quotes")
    write_stats(spark, observation, output)
    return JobResult(output, sinks.parse_keyed_lines(sinks.read_lines(spark, output), "content"))


def host_sentiment_job(spark: SparkSession, dump, host_list, word_lists: DataFrame, output: str) -> JobResult:
    """Word-list sentiment per listed host and second, as ``ts,host<TAB>sentiment``."""
    lines, observation = observed_lines(lines_of(spark, dump), "PTQ")
    posts = resolve_dump_posts(parse_post_lines(lines))
    scored = s.host_time_sentiment(posts, hosts_of(spark, host_list), read_lexicon(word_lists))
    sinks.write_results(scored, output, "sentiment")
    write_stats(spark, observation, output)
    written = sinks.parse_keyed_lines(sinks.read_lines(spark, output), "sentiment", "double")
    return JobResult(output, written.join(scored.drop("sentiment"), ["ts", "host"]).select(
        "ts", "host", "pos_hits", "neg_hits", "sentiment"
    ))


def allow_list_job(spark: SparkSession, web_posts: DataFrame, output: str, k: int = 500) -> JobResult:
    """The ``k`` hosts of highest two-way degree, written highest first as ``host<TAB>degree``."""
    top = g.top_hosts(g.two_way_degree(g.host_degree(g.extract_links(resolved_posts(web_posts)))), k)
    sinks.write_results(top, output, "degree", order=[F.desc("degree"), F.asc("host")])
    return JobResult(output, sinks.parse_degree_lines(sinks.read_lines(spark, output)))


def chained_corpus_run(spark: SparkSession, dump, output_root: str, k: int = 500) -> JobResult:
    """Degree, allow-list, edge and quote outputs from one parse of the dump files.

    Parsed posts are written once as a Parquet table below ``output_root`` (a lineage
    cut that survives executor loss) and every output reads that table.
    """
    lines, observation = observed_lines(lines_of(spark, dump), "PTQL")
    posts_path = f"{output_root}/posts"
    resolve_dump_posts(parse_post_lines(lines)).write.mode("errorifexists").parquet(posts_path)
    posts = spark.read.parquet(posts_path)
    links = dump_links(posts)

    two_way = g.two_way_degree(g.host_degree(links))
    sinks.write_results(two_way, f"{output_root}/degree", "degree")
    degrees_back = sinks.parse_degree_lines(sinks.read_lines(spark, f"{output_root}/degree"))
    top = g.top_hosts(degrees_back, k)
    sinks.write_results(top, f"{output_root}/hosts", "degree", order=[F.desc("degree"), F.asc("host")])
    hosts = hosts_of(spark, f"{output_root}/hosts")

    edges = g.edge_first_seen(links, hosts)
    sinks.write_results(edges, f"{output_root}/edges", "edge")
    grouped = q.quotes_by_host_time(q.post_quotes(posts, id_cols=POST_KEY), hosts)
    sinks.write_results(grouped, f"{output_root}/quotes", "quotes")
    write_stats(spark, observation, output_root)
    return JobResult(output_root, sinks.parse_edge_lines(sinks.read_lines(spark, f"{output_root}/edges")))


def posts_ingest_job(spark: SparkSession, dump, output_root: str) -> JobResult:
    """Add dump files to a table of clean posts and to a quarantine table of the others.

    Below ``output_root``, ``posts`` holds posts with a host and a time by UTC day,
    ``quarantine`` the rest as given with the reason, and ``stats`` the bad-line counts.
    A run writes its part of each and commits them together by listing its files with
    a mark of their content in ``files``. Files listed with the same mark are passed over,
    so a repeated run writes nothing; a corrected file replaces its former posts.
    """
    lines = lines_of(spark, dump)
    content = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
    files = lines.groupBy("file").agg(F.count("*").alias("lines"), content.alias("content"))
    if committed(spark, f"{output_root}/files"):
        files = files.join(listed_files(spark, output_root), ["file", "lines", "content"], "left_anti")
        if files.isEmpty():
            return JobResult(output_root, ingested(spark, output_root)[0])
    work = fresh_dir(spark, "ingest-work")
    files.write.parquet(f"{work}/files")
    files = spark.read.schema(files.schema).parquet(f"{work}/files")
    lines = lines.join(files, "file", "left_semi")
    no_host, no_time = F.col("host").isNull(), F.col("ts").isNull()
    posts = parse_post_lines(lines).select(
        *POST_KEY, "url", "time", url_host("url").alias("host"), epoch_seconds("time").alias("ts"), "quotes", "links",
    ).withColumn("reason", F.when(no_host & no_time, "both").when(no_host, "host").when(no_time, "time"))
    posts.write.parquet(f"{work}/posts")
    posts = spark.read.schema(posts.schema).parquet(f"{work}/posts")

    run = f"run={time.time_ns()}"
    clean = posts.where("reason IS NULL").select(*POST_KEY, "host", "ts", q.non_empty_quotes().alias("quotes"), "links", utc_day("ts").alias("day"))
    spread = F.pmod(F.hash(*POST_KEY), F.lit(DAY_FILES))
    clean.repartition("day", spread).write.partitionBy("day").mode("errorifexists").parquet(f"{output_root}/posts/{run}")
    rejected = posts.where("reason IS NOT NULL").select(*POST_KEY, "url", "time", "quotes", "links", "reason")
    rejected.write.mode("errorifexists").parquet(f"{output_root}/quarantine/{run}")
    qa.ingest_stats(lines).coalesce(1).write.mode("errorifexists").parquet(f"{output_root}/stats/{run}")
    files.write.mode("errorifexists").parquet(f"{output_root}/files/{run}")
    return JobResult(output_root, ingested(spark, output_root)[0])


def listed_files(spark: SparkSession, output_root: str) -> DataFrame:
    """The ingested files, each with the last run that wrote it and the mark of its content."""
    found = spark.read.schema("file string, lines long, content decimal(38,0), run long").parquet(f"{output_root}/files")
    last = F.max_by(F.struct("lines", "content", "run"), "run")
    return found.groupBy("file").agg(last.alias("last")).select("file", "last.*")


def ingested(spark: SparkSession, output_root: str) -> tuple[DataFrame, DataFrame]:
    """The clean posts and the quarantined ones of all committed dump files."""
    last = listed_files(spark, output_root).select("file", "run")
    key, lists = "file string, line_no long", "quotes array<string>, links array<string>"
    clean = spark.read.schema(f"{key}, host string, ts long, {lists}, run long, day date").parquet(f"{output_root}/posts")
    rejected = spark.read.schema(f"{key}, url string, time string, {lists}, reason string, run long").parquet(f"{output_root}/quarantine")
    clean, rejected = (t.join(last, ["file", "run"], "left_semi") for t in (clean, rejected))
    return clean.drop("run", "day"), rejected.drop("run")


def post_sentiment_job(
    spark: SparkSession, web_posts: DataFrame, word_lists: DataFrame, sentences: DataFrame, output: str
) -> JobResult:
    """Per post: word-list hits pooled over its quotes, and its longest-sentence score."""
    posts = unique_posts(web_posts).select("post_id", "quotes").where(F.size(q.non_empty_quotes()) > 0)
    lexical = s.pooled_quote_sentiment(posts, ["post_id"], read_lexicon(word_lists)).withColumnRenamed(
        "sentiment", "lexicon"
    )
    rolled = s.longest_sentence_sentiment(sentences).withColumnRenamed("sentiment", "sentence")
    scores = lexical.join(rolled, "post_id", "left").select(
        "post_id", "pos_hits", "neg_hits", "lexicon", "sentence"
    )
    scores.write.mode("errorifexists").parquet(output)
    return JobResult(output, spark.read.parquet(output))


# Queries over a corpus folder; outputs go to new folders below the shared folder.


def run_node_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_degree_job(spark, inputs.dump_lines(spark, data_dir), fresh_dir(spark, "node_degree")).result


def run_edge_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_timestamps_job(
        spark, inputs.dump_lines(spark, data_dir), inputs.allow_lines(spark, data_dir),
        fresh_dir(spark, "edge_timestamps"),
    ).result


def run_url_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_quotes_job(
        spark, inputs.dump_lines(spark, data_dir), inputs.allow_lines(spark, data_dir),
        fresh_dir(spark, "url_quotes"),
    ).result


def run_host_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_sentiment_job(
        spark, inputs.dump_lines(spark, data_dir), inputs.allow_lines(spark, data_dir),
        inputs.word_lists(spark, data_dir), fresh_dir(spark, "host_sentiment"),
    ).result


def run_allow_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return allow_list_job(spark, inputs.raw_posts(spark, data_dir), fresh_dir(spark, "allow_list")).result


def run_chained_corpus_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_corpus_run(spark, inputs.dump_lines(spark, data_dir), fresh_dir(spark, "chained")).result


def run_posts_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_ingest_job(spark, inputs.dump_lines(spark, data_dir), fresh_dir(spark, "ingest")).result


def run_post_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_sentiment_job(
        spark, inputs.raw_posts(spark, data_dir), inputs.word_lists(spark, data_dir),
        inputs.sentences(spark, data_dir), fresh_dir(spark, "post_sentiment"),
    ).result


def run_write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way degree written as text lines, and the lines read back."""
    output = fresh_dir(spark, "write_results")
    sinks.write_results(two_way_degree(spark, data_dir), output, "degree")
    return sinks.read_lines(spark, output)
