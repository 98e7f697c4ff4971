"""Jobs count bad lines in the same pass that parses them, exactly as a separate count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelink.operators.quality import ingest_stats
from quotelink.plans import inputs, jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, tags", [("node_degree", "PL"), ("edge_timestamps", "PTL"), ("url_quotes", "PTQ")])
def test_observed_counts_equal_a_separate_count(spark, scratch, folder, job, tags):
    data_dir = f"{data_root()}/{folder}"
    lines = inputs.dump_lines(spark, data_dir)
    output = f"{scratch}/{job}"
    if job == "node_degree":
        jobs.node_degree_job(spark, lines, output)
    else:
        getattr(jobs, f"{job}_job")(spark, lines, inputs.allow_lines(spark, data_dir), output)
    observed = spark.read.json(f"{output}/_stats").first().asDict()
    expected = ingest_stats(lines, tags).first().asDict()
    assert observed == expected


def test_ingest_keeps_earlier_files_and_repeats_change_nothing(spark, scratch, sf001):
    lines = inputs.dump_lines(spark, sf001)
    first, second = (r.file for r in lines.select("file").distinct().orderBy("file").limit(2).collect())
    both, root = f"{scratch}/both", f"{scratch}/ingest"

    def tables_now(path):
        return [sorted(map(str, df.collect())) for df in jobs.ingested(spark, path)]

    jobs.posts_ingest_job(spark, lines.where(F.col("file").isin(first, second)), both)
    def rows_stored():
        return [spark.read.parquet(f"{root}/{table}").count() for table in ("posts", "quarantine", "files")]

    for file in (first, second):
        jobs.posts_ingest_job(spark, lines.where(F.col("file") == file), root)
    stored = rows_stored()
    jobs.posts_ingest_job(spark, lines.where(F.col("file").isin(first, second)), root)
    assert rows_stored() == stored and stored[2] == 2
    assert tables_now(root) == tables_now(both)
    assert len(tables_now(root)[0]) > 0


def test_corrected_files_replace_their_posts(spark, scratch):
    """The dump lines are made up for the test."""
    schema = "file string, line_no long, line string"
    old = [("f", 1, "P\thttp://a.example/x"), ("f", 2, "T\t2008-09-01 00:00:00"), ("g", 1, "P\tnowhere"), ("g", 2, "L\thttp://b.example/")]
    root = f"{scratch}/ingest"
    assert jobs.posts_ingest_job(spark, spark.createDataFrame([], schema), root).result.count() == 0
    jobs.posts_ingest_job(spark, spark.createDataFrame(old, schema), root)
    clean, rejected = jobs.ingested(spark, root)
    assert [(r.file, r.host) for r in clean.collect()] == [("f", "a.example")]
    assert [(r.file, r.url, r.links, r.reason) for r in rejected.collect()] == [("g", "nowhere", ["http://b.example/"], "both")]
    jobs.posts_ingest_job(spark, spark.createDataFrame([("f", 1, "P\thttp://c.example/"), old[1]], schema), root)
    clean, rejected = jobs.ingested(spark, root)
    assert [r.host for r in clean.collect()] == ["c.example"] and rejected.count() == 1


def test_written_quotes_come_back_unchanged(spark, scratch):
    """The dump lines are made up for the test; their quotes hold unusual line breaks."""
    quote = "one\u2028two\u0085three\rfour"
    rows = [("f", 1, "P\thttp://a.example/x"), ("f", 2, "T\t2008-09-01 00:00:00"), ("f", 3, f"Q\t{quote}"), ("f", 4, "")]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    hosts = spark.createDataFrame([(1, "a.example")], "line_no long, line string")
    result = jobs.url_quotes_job(spark, lines, hosts, f"{scratch}/quotes").result
    assert [r.content for r in result.collect()] == [quote]
