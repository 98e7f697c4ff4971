"""Every query with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from quotelink.plans import graph, jobs, network, quality, quotes, sentiment
from quotelink.plans import duckdb_sql as ref
from tests.compare import assert_same, duckdb_result

CASES = {
    "normalize_hosts": (graph.normalize_hosts, ref.NORMALIZE_HOSTS_SQL),
    "normalize_times": (graph.normalize_times, ref.NORMALIZE_TIMES_SQL),
    "extract_links": (graph.extract_links, ref.EXTRACT_LINKS_SQL),
    "undirected_edges": (graph.undirected_edges, ref.UNDIRECTED_EDGES_SQL),
    "restrict_posts": (graph.restrict_posts, ref.RESTRICT_POSTS_SQL),
    "restrict_links": (graph.restrict_links, ref.RESTRICT_LINKS_SQL),
    "host_degree": (graph.host_degree, ref.HOST_DEGREE_SQL),
    "two_way_degree": (graph.two_way_degree, ref.TWO_WAY_DEGREE_SQL),
    "one_role_hosts": (graph.one_role_hosts, ref.ONE_ROLE_HOSTS_SQL),
    "degree_distribution": (graph.degree_distribution, ref.DEGREE_DISTRIBUTION_SQL),
    "top_hosts": (graph.top_hosts, ref.TOP_HOSTS_SQL),
    "edge_first_seen": (graph.edge_first_seen, ref.EDGE_FIRST_SEEN_SQL),
    "daily_new_edges": (graph.daily_new_edges, ref.DAILY_NEW_EDGES_SQL),
    "directed_link_counts": (graph.directed_link_counts, ref.DIRECTED_LINK_COUNTS_SQL),
    "distinct_neighbor_degree": (graph.distinct_neighbor_degree, ref.DISTINCT_NEIGHBOR_DEGREE_SQL),
    "reciprocal_host_pairs": (graph.reciprocal_host_pairs, ref.RECIPROCAL_HOST_PAIRS_SQL),
    "host_link_profile": (graph.host_link_profile, ref.HOST_LINK_PROFILE_SQL),
    "top_link_targets": (graph.top_link_targets, ref.TOP_LINK_TARGETS_SQL),
    "two_hop_reach": (network.two_hop_reach, ref.TWO_HOP_REACH_SQL),
    "host_triangles": (network.host_triangles, ref.HOST_TRIANGLES_SQL),
    "hops_from_hub": (network.hops_from_hub, ref.HOPS_FROM_HUB_SQL),
    "host_components": (network.host_components, ref.HOST_COMPONENTS_SQL),
    "host_core_number": (network.host_core_number, ref.HOST_CORE_NUMBER_SQL),
    "post_quotes": (quotes.post_quotes, ref.POST_QUOTES_SQL),
    "quotes_by_host_time": (quotes.quotes_by_host_time, ref.QUOTES_BY_HOST_TIME_SQL),
    "order_results": (quotes.order_results, ref.ORDER_RESULTS_SQL),
    "quote_frequency": (quotes.quote_frequency, ref.QUOTE_FREQUENCY_SQL),
    "quote_first_source": (quotes.quote_first_source, ref.QUOTE_FIRST_SOURCE_SQL),
    "quote_adoption_lag": (quotes.quote_adoption_lag, ref.QUOTE_ADOPTION_LAG_SQL),
    "top_quotes_per_day": (quotes.top_quotes_per_day, ref.TOP_QUOTES_PER_DAY_SQL),
    "quote_bursts": (quotes.quote_bursts, ref.QUOTE_BURSTS_SQL),
    "host_quote_overlap": (quotes.host_quote_overlap, ref.HOST_QUOTE_OVERLAP_SQL),
    "near_duplicate_quotes": (quotes.near_duplicate_quotes, ref.NEAR_DUPLICATE_QUOTES_SQL),
    "host_daily_activity": (quotes.host_daily_activity, ref.HOST_DAILY_ACTIVITY_SQL),
    "read_lexicon": (sentiment.read_lexicon, ref.READ_LEXICON_SQL),
    "read_host_list": (quality.read_host_list, ref.READ_HOST_LIST_SQL),
    "lexicon_sentiment": (sentiment.lexicon_sentiment, ref.LEXICON_SENTIMENT_SQL),
    "host_time_sentiment": (sentiment.host_time_sentiment, ref.HOST_TIME_SENTIMENT_SQL),
    "longest_sentence_sentiment": (sentiment.longest_sentence_sentiment, ref.LONGEST_SENTENCE_SENTIMENT_SQL),
    "quote_sentiment": (sentiment.quote_sentiment, ref.QUOTE_SENTIMENT_SQL),
    "host_daily_sentiment": (sentiment.host_daily_sentiment, ref.HOST_DAILY_SENTIMENT_SQL),
    "corpus_daily_sentiment": (sentiment.corpus_daily_sentiment, ref.CORPUS_DAILY_SENTIMENT_SQL),
    "lexicon_label_agreement": (sentiment.lexicon_label_agreement, ref.LEXICON_LABEL_AGREEMENT_SQL),
    "word_polarity_from_labels": (sentiment.word_polarity_from_labels, ref.WORD_POLARITY_FROM_LABELS_SQL),
    "invalid_posts": (quality.invalid_posts, ref.INVALID_POSTS_SQL),
    "late_posts_report": (quality.late_posts_report, ref.LATE_POSTS_REPORT_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries, ref.DUPLICATE_DELIVERIES_SQL),
    "recrawl_changes": (quality.recrawl_changes, ref.RECRAWL_CHANGES_SQL),
    "host_list_audit": (quality.host_list_audit, ref.HOST_LIST_AUDIT_SQL),
    "lexicon_audit": (quality.lexicon_audit, ref.LEXICON_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    plan, sql = CASES[name]
    assert_same(plan(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", ["host_core_number", "two_way_degree", "edge_first_seen", "quotes_by_host_time", "host_link_profile",
                                  "recrawl_changes", "host_list_audit", "lexicon_audit", "lexicon_sentiment",
                                  "invalid_posts", "quote_frequency"])
def test_matches_duckdb_on_odd_rows(spark, name):
    from tests.conftest import data_root

    plan, sql = CASES[name]
    folder = f"{data_root()}/odd"
    assert_same(plan(spark, folder), duckdb_result(folder, sql))


DUMP_CASES = {
    "read_posts": (quality.read_posts, ref.READ_POSTS_SQL),
    "dump_file_summary": (quality.dump_file_summary, ref.DUMP_FILE_SUMMARY_SQL),
    "ingest_stats": (quality.ingest_stats, ref.INGEST_STATS_SQL),
    "node_degree_job": (jobs.run_node_degree_job, ref.NODE_DEGREE_JOB_SQL),
    "edge_timestamps_job": (jobs.run_edge_timestamps_job, ref.EDGE_TIMESTAMPS_JOB_SQL),
    "url_quotes_job": (jobs.run_url_quotes_job, ref.URL_QUOTES_JOB_SQL),
    "host_sentiment_job": (jobs.run_host_sentiment_job, ref.HOST_SENTIMENT_JOB_SQL),
    "chained_corpus_run": (jobs.run_chained_corpus_run, ref.CHAINED_CORPUS_RUN_SQL),
    "posts_ingest_job": (jobs.run_posts_ingest_job, ref.POSTS_INGEST_JOB_SQL),
    "post_sentiment_job": (jobs.run_post_sentiment_job, ref.POST_SENTIMENT_JOB_SQL),
    "allow_list_job": (jobs.run_allow_list_job, ref.ALLOW_LIST_JOB_SQL),
    "write_results": (jobs.run_write_results, ref.WRITE_RESULTS_SQL),
}


@pytest.mark.parametrize("name", sorted(DUMP_CASES))
def test_job_matches_duckdb(spark, sf001, name):
    plan, sql = DUMP_CASES[name]
    assert_same(plan(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", ["read_posts", "ingest_stats", "dump_file_summary", "url_quotes_job"])
def test_job_matches_duckdb_on_odd_rows(spark, name):
    from tests.conftest import data_root

    plan, sql = DUMP_CASES[name]
    folder = f"{data_root()}/odd"
    assert_same(plan(spark, folder), duckdb_result(folder, sql))
