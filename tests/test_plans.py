"""Physical plans: no Python evaluation on table paths, list joins broadcast, scans pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelink.plans import graph, inputs, quotes, sentiment


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [graph.two_way_degree, graph.edge_first_seen, quotes.quotes_by_host_time, sentiment.host_time_sentiment],
)
def test_no_python_evaluation(spark, sf001, plan):
    text = plan_text(plan(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_allow_list_joins_are_broadcast(spark, sf001):
    text = plan_text(graph.edge_first_seen(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(graph.two_way_degree(spark, sf001))
    assert "crawl_ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hosts_are_parsed_once_however_often_they_are_used(spark, tiny):
    posts = inputs.posts(spark, tiny)

    def parsings(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("www")

    used = posts.where("host IS NOT NULL AND host != 'a.example'").groupBy("host", F.length("host")).count()
    assert parsings(used) == parsings(posts.select("host")) > 0

