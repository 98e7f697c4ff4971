"""Small hand-written corpora through the file readers, jobs and column rules."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from quotelink import sinks
from quotelink.functions import epoch_seconds, url_host
from quotelink.operators import graph as g
from quotelink.operators import quotes as q
from quotelink.operators import sentiment as s
from quotelink.plans import jobs
from quotelink.sources import read_posts
from quotelink.sources.lists import read_lexicon

TAB = "\t"

# A made-up four-post corpus; hosts use reserved example names.
F1 = """P\thttp://www.alpha.example/post/1
T\t2008-08-01 00:00:10
Q\tgood start
Q\tbad finish
L\thttp://beta.example/a?x=1
L\thttp://www.beta.example/b
L\thttps://gamma.example:8443/c#top

P\thttp://beta.example/post/2
T\t2008-08-01 00:00:05
Q\tgreat work
L\thttp://alpha.example/
L\thttp://beta.example/self

P\thttp://alpha.example/post/3
T\t2008-08-01 00:00:10
Q\tgood again

P\thttp://delta.example/post/4
T\t2008-08-01 00:01:00
Q\tpoor show
L\thttp://alpha.example/post/1

"""


def write(folder: str, name: str, text: str, gz: bool = False) -> str:
    path = os.path.join(folder, name)
    data = text.encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


def hosts_file(folder: str, *hosts: str) -> str:
    return write(folder, "hosts.txt", "".join(h + "\n" for h in hosts))


def lexicon(spark, positive, negative):
    rows = [("positive", w) for w in positive] + [("negative", w) for w in negative]
    return read_lexicon(spark.createDataFrame(rows, "list string, word string"))


def resolved(spark, path):
    return jobs.resolve_dump_posts(read_posts(spark, path))


def test_golden_corpus_degrees_edges_quotes(spark, scratch):
    corpus = write(scratch, "corpus.txt", F1)
    hosts = hosts_file(scratch, "alpha.example", "beta.example")
    degree = jobs.node_degree_job(spark, corpus, f"{scratch}/degree")
    assert sinks.read_lines(spark, f"{scratch}/degree").orderBy("line").collect() == [
        (f"alpha.example{TAB}5",), (f"beta.example{TAB}5",)
    ]
    assert degree.result.count() == 2
    jobs.edge_timestamps_job(spark, corpus, hosts, f"{scratch}/edges")
    assert [r.line for r in sinks.read_lines(spark, f"{scratch}/edges").collect()] == [
        f"alpha.example,beta.example{TAB}1217548805",
        f"beta.example,beta.example{TAB}1217548805",
    ]
    jobs.url_quotes_job(spark, corpus, hosts, f"{scratch}/quotes")
    assert [r.line for r in sinks.read_lines(spark, f"{scratch}/quotes").collect()] == [
        f"1217548805,beta.example{TAB}great work",
        f"1217548810,alpha.example{TAB}good again,good start,bad finish",
    ]
    stats = spark.read.json(f"{scratch}/quotes/_stats").first()
    assert (stats.total_lines, stats.bad_url, stats.bad_misc, stats.bad_time) == (19, 0, 0, 0)


def test_golden_corpus_operator_counts(spark, scratch):
    posts = resolved(spark, write(scratch, "corpus.txt", F1))
    links = g.extract_links(posts, id_cols=("file", "line_no"))
    assert posts.count() == 4 and links.count() == 6
    degrees = {r.host: (r.out_degree, r.in_degree) for r in g.host_degree(links).collect()}
    assert degrees == {
        "alpha.example": (3, 2), "beta.example": (2, 3), "delta.example": (1, 0), "gamma.example": (0, 1)
    }
    top = g.top_hosts(g.two_way_degree(g.host_degree(links)), 1).collect()
    assert [r.host for r in top] == ["alpha.example"]


def test_golden_corpus_sentiment_scores_separate_quotes(spark, scratch):
    posts = resolved(spark, write(scratch, "corpus.txt", F1))
    hosts = spark.createDataFrame([("alpha.example",), ("beta.example",)], "host string")
    listed = g.restrict_posts(posts.where(F.col("ts").isNotNull()), hosts)
    scores = s.pooled_quote_sentiment(listed, ["ts", "host"], lexicon(spark, ["good", "great"], ["bad", "poor"]))
    got = {r.host: r.sentiment for r in scores.collect()}
    assert got["beta.example"] == 1.0
    assert got["alpha.example"] == pytest.approx(1 / 3)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("P a; T 10; L b; L b; ¶; P b; T 5; L a; ¶", {"degree": {"a.example": 3, "b.example": 3}, "edges": {("a.example", "b.example"): 5}}),
        ("P a; T 10; L a; ¶", {"degree": {"a.example": 2}, "edges": {("a.example", "a.example"): 10}}),
        ("P a; T -1; L a; Q x; ¶", {"degree": {"a.example": 2}, "edges": {}}),
        ("P http://bad host/; T 10; L b; ¶; P a; T 20; ¶", {"edges": {}}),
        ("¶; P a; L b; L c; T 10; ¶", {"edges": {("a.example", "b.example"): 10, ("a.example", "c.example"): 10}}),
        ("P a; T 10; L b; T 20; L c; ¶", {"edges": {("a.example", "b.example"): 20, ("a.example", "c.example"): 20}}),
        ("P a; L b; Q x; ¶", {"edges": {}}),
        ("T 10; P a; L b; ¶", {"edges": {}}),
    ],
)
def test_malformed_posts(spark, scratch, text, expected):
    corpus = write(scratch, "c.txt", expand(text))
    posts = resolved(spark, corpus)
    links = g.extract_links(posts, id_cols=("file", "line_no"))
    if "degree" in expected:
        got = {r.host: r.degree for r in g.host_degree(links).collect()}
        assert got == expected["degree"]
    hosts = spark.createDataFrame([(h,) for h in ["a.example", "b.example", "c.example"]], "host string")
    edges = {(r.host_a, r.host_b): r.first_ts for r in g.edge_first_seen(links, hosts).collect()}
    assert edges == expected["edges"]


def expand(spec: str) -> str:
    """Fixture shorthand: ';' separates lines, '¶' is a blank line, 'P a' a URL, 'T 10' a time."""
    lines = []
    for part in spec.split(";"):
        part = part.strip()
        if part == "¶":
            lines.append("")
            continue
        tag, _, value = part.partition(" ")
        if tag in ("P", "L") and len(value) == 1:
            value = f"http://{value}.example/"
        if tag == "T":
            value = {"10": "1970-01-01 00:00:10", "5": "1970-01-01 00:00:05", "20": "1970-01-01 00:00:20",
                     "-1": "1969-12-31 23:59:59"}.get(value, value)
        lines.append(f"{tag}\t{value}")
    return "\n".join(lines) + "\n"


def contents(spark, corpus):
    posts = resolved(spark, corpus)
    return {(r.ts, r.host): r.content for r in q.post_quotes(posts, id_cols=("file", "line_no")).collect()}


def test_post_time_is_the_last_well_formed_t(spark, scratch):
    text = (
        "P\thttp://a.example/\nT\t2008-08-01 00:00:10\nT\tjunk\n\n"
        "P\thttp://b.example/\nT\t2008-08-01 00:00:10\nT\t1969-12-31 23:59:59\nT\tjunk\n\n"
        "P\thttp://c.example/\nT\tjunk\nT\tmore junk\n\n"
    )
    got = {r.url: r.time for r in read_posts(spark, write(scratch, "t.txt", text)).collect()}
    assert got == {
        "http://a.example/": "2008-08-01 00:00:10",
        "http://b.example/": "1969-12-31 23:59:59",
        "http://c.example/": "more junk",
    }


def test_value_is_second_field_and_unknown_tags_ignored(spark, scratch):
    got = contents(spark, write(scratch, "c.txt", "P\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tx\ty\nZ\tz\n\n"))
    assert got == {(10, "a.example"): "x"}


def test_quotes_are_neither_deduplicated_nor_escaped(spark, scratch):
    got = contents(spark, write(scratch, "c.txt", "P\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tx,y\nQ\tx,y\n\n"))
    assert got == {(10, "a.example"): "x,y,x,y"}


def test_final_post_without_blank_line_counts(spark, scratch):
    got = contents(spark, write(scratch, "c.txt", "P\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tx"))
    assert got == {(10, "a.example"): "x"}


def test_every_p_opens_a_post(spark, scratch):
    text = "P\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tx\nP\thttp://b.example/\nT\t1970-01-01 00:00:20\nQ\ty\n\n"
    assert contents(spark, write(scratch, "c.txt", text)) == {(10, "a.example"): "x", (20, "b.example"): "y"}


def test_posts_sharing_a_second_are_sorted_by_content(spark, scratch):
    text = "P\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tz\nQ\tb\n\nP\thttp://a.example/\nT\t1970-01-01 00:00:10\nQ\tm\n\n"
    corpus = write(scratch, "c.txt", text)
    hosts = spark.createDataFrame([("a.example",)], "host string")
    posts = resolved(spark, corpus)
    got = q.quotes_by_host_time(q.post_quotes(posts, id_cols=("file", "line_no")), hosts).collect()
    assert [(r.ts, r.host, r.content) for r in got] == [(10, "a.example", "m,z,b")]


@pytest.mark.parametrize(
    "url, host",
    [
        ("http://www.a.example/x?y=1#z", "a.example"),
        ("https://u:p@a.example:8443/", "a.example"),
        ("//a.example/x", "a.example"),
        ("http://WWW.A.example/", "WWW.A.example"),
        ("http://www.www.a.example/", "www.a.example"),
        ("http://www2.a.example/", "www2.a.example"),
        ("http://10.0.0.1/x", "10.0.0.1"),
        ("http://[::1]/x", "[::1]"),
        ("http://www./", None),
        ("http://a.example/a b", None),
        ("http://a.example/%zz", None),
        ("http://a_b.example/", None),
        ("http://bücher.example/", None),
        ("a.example/x", None),
        ("/rel", None),
        ("mailto:x@a.example", None),
        ("  http://a.example/ \r", "a.example"),
        (None, None),
    ],
)
def test_url_host(spark, url, host):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(url_host("u")).first()[0] == host


@pytest.mark.parametrize(
    "time, ts",
    [
        ("2008-08-01 00:00:10", 1217548810),
        ("2008-8-1 0:0:10", 1217548810),
        (" 2008-08-01 00:00:10\t", 1217548810),
        ("1970-01-01 00:00:00", 0),
        ("1969-12-31 23:59:59", None),
        ("2008-02-30 00:00:00", None),
        ("2008-08-01 24:00:00", None),
        ("2008-08-01 00:00:60", None),
        ("2008-08-01T00:00:10", None),
        ("2008-08-01 00:00:10.5", None),
        ("2008-08-01", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_epoch_seconds(spark, time, ts):
    df = spark.createDataFrame([(time,)], "t string")
    assert df.select(epoch_seconds("t")).first()[0] == ts


def test_a_time_is_matched_but_not_taken_apart(spark):
    df = spark.range(1).select(F.col("id").cast("string").alias("t")).select(epoch_seconds("t").alias("ts"))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_") <= 2 and "split(" not in plan


@pytest.mark.parametrize(
    "text, pos, neg, score",
    [
        ("good good bad", 2, 1, 1 / 3),
        ("bad", 0, 1, -1.0),
        ("not good", 1, 0, 1.0),
        ("a+ mixed", 2, 1, 1 / 3),
        ("Good good,", 0, 0, 0.0),
        ("good\tbad", 0, 0, 0.0),
        ("good\t bad", 1, 1, 0.0),
        ("", 0, 0, 0.0),
        (None, 0, 0, 0.0),
    ],
)
def test_lexicon_scoring(spark, text, pos, neg, score):
    lex = lexicon(spark, ["good", "a+", "mixed"], ["bad", "mixed"])
    df = spark.createDataFrame([(1, text)], "id long, text string")
    r = s.lexicon_sentiment(df, ["id"], "text", lex).first()
    assert (r.pos_hits, r.neg_hits) == (pos, neg)
    assert r.sentiment == pytest.approx(score)


def test_swapping_lists_negates_scores(spark):
    texts = spark.createDataFrame([(1, "good bad bad"), (2, "great"), (3, "meh")], "id long, text string")
    a = s.lexicon_sentiment(texts, ["id"], "text", lexicon(spark, ["good", "great"], ["bad"]))
    b = s.lexicon_sentiment(texts, ["id"], "text", lexicon(spark, ["bad"], ["good", "great"]))
    left = {r.id: r.sentiment for r in a.collect()}
    right = {r.id: r.sentiment for r in b.collect()}
    assert all(left[k] == -right[k] for k in left)


def test_longest_sentence_rollup(spark):
    rows = [(1, 0, "abcde", 1), (1, 1, "abcdefghi", 3), (1, 2, "abcdefghi", 4), (2, 0, "", 4), (3, 0, None, None)]
    df = spark.createDataFrame(rows, "post_id long, idx int, text string, label int")
    got = {r.post_id: r.sentiment for r in s.longest_sentence_sentiment(df).collect()}
    assert got == {1: 0.75, 2: 0.0}


def distinct_posts(n: int) -> list[str]:
    posts = []
    for i in range(n):
        body = [f"P\thttp://h{i % 7}.example/p/{i}", f"T\t2008-08-01 00:{i % 60:02d}:00"]
        body += [f"Q\tquote {i} {j}" for j in range(i % 4)]
        body += [f"L\thttp://h{(i + j) % 5}.example/" for j in range(i % 3)]
        posts.append("\n".join(body))
    return posts


@pytest.mark.parametrize("crlf", [False, True])
@pytest.mark.parametrize("final_blank", [True, False])
def test_reader_is_split_invariant(spark, scratch, crlf, final_blank):
    posts = distinct_posts(60)
    text = ""
    for i, post in enumerate(posts):
        text += post + "\n" + "\n" * (1 + i % 4)
    if not final_blank:
        text = text.rstrip("\n")
    if crlf:
        text = text.replace("\n", "\r\n")
    plain = write(scratch, "posts.txt", text)
    packed = write(scratch, "posts.txt.gz", text, gz=True)
    expected = None
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in [5, 7, 11, 17, 29, 61, 256]:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            got = sorted((r.url, r.time, tuple(r.quotes), tuple(r.links)) for r in read_posts(spark, plain).collect())
            assert len(got) == 60
            expected = expected or got
            assert got == expected
        packed_rows = sorted((r.url, r.time, tuple(r.quotes), tuple(r.links)) for r in read_posts(spark, packed).collect())
        assert packed_rows == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_line_numbers_follow_the_file(spark, scratch):
    text = "# a dump comment\nP\thttp://a.example/\n\n\nP\thttp://b.example/\nQ\tq\n"
    path = write(scratch, "n.txt", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9")
    try:
        got = sorted((r.line_no, r.url) for r in read_posts(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(2, "http://a.example/"), (5, "http://b.example/")]


def test_output_folder_must_not_exist(spark, scratch):
    corpus = write(scratch, "corpus.txt", F1)
    jobs.node_degree_job(spark, corpus, f"{scratch}/out")
    with pytest.raises(Exception):
        jobs.node_degree_job(spark, corpus, f"{scratch}/out")
