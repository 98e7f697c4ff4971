"""Streaming jobs on a small made-up feed: copies, late posts and restarts."""

from __future__ import annotations

import datetime as dt
from quotelink.streaming.tables import merge_into, merged_table, write_changes

UTC = dt.timezone.utc


def at(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def stamp(seconds: int) -> str:
    return at(seconds).strftime("%Y-%m-%d %H:%M:%S")


# Made-up posts: (post_id, host letter, time in seconds, link host letters, crawl seconds).
BATCHES = [
    [(1, "a", 1000, ["b"], 1100), (2, "b", 1500, ["a", "c"], 1600)],
    [(3, "c", 2000, ["a"], 2100), (1, "a", 1000, ["b"], 1100)],  # post 1 redelivered
    [(4, "a", 500, ["b"], 90000), (5, "c", 2500, [], 90000)],  # post 4 arrives a day late
]


def rows(batch):
    return [
        (pid, f"http://{h}.example/p/{pid}", stamp(t), [f"q{pid}"], [f"http://{x}.example/" for x in links], at(crawl))
        for pid, h, t, links, crawl in batch
    ]


def test_a_replayed_batch_writes_nothing_twice(spark, scratch):
    path = f"{scratch}/log"
    rows_ = spark.createDataFrame([("k", 1)], "key string, v int")
    write_changes(rows_, 0, path)
    write_changes(rows_, 0, path)
    assert spark.read.parquet(path).count() == 1


def test_reapplying_a_merge_batch_changes_nothing(spark, scratch):
    path = f"{scratch}/table"
    first = spark.createDataFrame([("u1", 1), ("u2", 2)], "url string, v int")
    second = spark.createDataFrame([("u2", 3), ("u3", 4)], "url string, v int")
    merge_into(spark, path, first, ["url"], 0)
    merge_into(spark, path, second, ["url"], 1)
    once = sorted(merged_table(spark, path).collect())
    merge_into(spark, path, second, ["url"], 1)
    assert sorted(merged_table(spark, path).collect()) == once == [("u1", 1), ("u2", 3), ("u3", 4)]


def test_a_merge_writes_only_the_changes(spark, scratch):
    path = f"{scratch}/table"
    merge_into(spark, path, spark.createDataFrame([(f"u{i}", i) for i in range(50)], "url string, v int"), ["url"], 0)
    merge_into(spark, path, spark.createDataFrame([("u7", None), ("new", 1)], "url string, v int"), ["url"], 1)
    assert spark.read.parquet(path).where("batch_id = 1").count() == 2
    found = dict(merged_table(spark, path).collect())
    assert found == {f"u{i}": i for i in range(50)} | {"u7": None, "new": 1}
