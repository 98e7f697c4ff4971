"""Groups equal those of a comparison of all pairs. Texts are made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelink.llm import near_duplicates
from quotelink.llm.components import components
from quotelink.llm.near_duplicates import group_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (200, 90)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == least_reachable({n for e in edges for n in e}, edges)


def test_groups_equal_all_pairs(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    texts = [" ".join(word() for _ in range(pick.randint(3, 150))) for _ in range(60)]
    rows = []
    for text in texts:
        for _ in range(pick.randint(1, 6)):
            words = text.split()
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(len(words))] = word()
            rows.append("  ".join(words) if pick.random() < 0.3 else " ".join(words).upper())
            text = " ".join(words)
    rows += [None, "", " \t\n", "one two", "one  Two", "one two three four five", "w " * 9000, "w " * 8000]
    pick.shuffle(rows)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").repartition(4)
    sets = [shingles(t) for t in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 85 * len(a | b)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs).collect()}
    expected = least_reachable(range(len(rows)), links)
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_chain_whose_only_links_join_neighbours(spark):
    words = [f"w{i}" for i in range(2000)]
    rows = [" ".join(words)]
    for step in range(11):
        for k in range(32):
            words[5 * (32 * step + k)] = f"x{step}-{k}"
        rows.append(" ".join(words))
    sets = [shingles(t) for t in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    assert links == [(i, i - 1) for i in range(1, 12)]
    found = group_near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("chunk", [2_000_000, 9_000])
def test_open_buckets_are_searched_whole(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", chunk)
    pick = random.Random(4)
    bases = [[f"{kind}-{i}" for i in range(300)] for kind in "abc"]
    texts = []
    for _ in range(60):
        words = list(pick.choice(bases))
        for _ in range(pick.randint(1, 4)):
            words[pick.randrange(300)] = f"x{pick.random()}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    sets = [shingles(t) for t in texts]
    group = [pick.choice([i, i % 5]) for i in range(60)]
    buckets = [{0, i % 4 + 1} for i in range(60)]
    members = [(b, i, len(sets[i]), group[i]) for i in range(60) for b in buckets[i]]
    similar = {(i, j) for j in range(60) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert len(similar) > 150
    sketched = docs.mapInArrow(near_duplicates.sketch, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")
    found = near_duplicates.links_between_groups(
        spark.createDataFrame(members, "bucket long, doc long, n_shingles long, group long"),
        sketched.selectExpr("doc_id doc", "signature"),
        docs.select("doc", near_duplicates.shingles_of("text").alias("shingles")),
        85,
    )
    found = {tuple(sorted(r)) for r in found.collect()}
    assert found <= {(i, j) for i, j in similar if group[i] != group[j]}
    # One task for each bucket returns fewer links than the bucket has members.
    assert chunk < 10_000 or len(found) < len(members)
    grouped = list(enumerate(60 + g for g in group))
    assert least_reachable(range(120), grouped + list(found)) == least_reachable(range(120), grouped + list(similar))


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_bands_miss_hardly_any_pair(percent):
    bands, rows = near_duplicates.band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 2e-6


def test_long_texts_reach_python_in_small_batches(spark):
    # Made-up texts of 10 kB, 40 MB in one partition.
    texts = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    near_duplicates.group_near_duplicates(texts.limit(2))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.nbytes], pa.int64())})

    assert max(r.n for r in texts.mapInArrow(sizes, "n long").collect()) < 10_000_000
