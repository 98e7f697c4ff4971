"""Suffix arrays and cuts equal those of brute-force versions. Texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from quotelink.llm import repeated_passages
from quotelink.llm.repeated_passages import remove_repeats
from quotelink.llm.suffix_array import suffix_array


def test_suffix_arrays():
    pick = random.Random(1)
    for case in range(400):
        text = [pick.randint(1, pick.choice([1, 2, 4, 300, 2**30])) for _ in range(pick.randint(0, 70))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text


def brute_force(rows, length):
    """Spans, in bytes, of strings that also start in a document with a smaller id."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for a in range(len(t) - length + 1):
            s = t[a : a + length]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, t in texts:
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[a : a + length] = [True] * length
        spans = [a for a in range(len(t)) if gone[a] and (a == 0 or not gone[a - 1])]
        out[i] = (len(t), sum(gone), len(spans), bytes(c for c, g in zip(t, gone) if not g))
    return out


def made_rows():
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 7)))
    passages = [" ".join(word() for _ in range(pick.randint(5, 40))) for _ in range(12)]
    rows = [(i, " ".join(pick.choice(passages) if pick.random() < 0.3 else word() for _ in range(pick.randint(0, 50)))) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    rows += [(300, None), (301, ""), (302, "ab" * 3000), (303, "ba" * 400), (304, "x" * 49), (305, "x" * 49), (306, "x" * 50), (307, "x" * 51)]
    pick.shuffle(rows)
    return rows


def test_cuts_equal_brute_force(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, kept string").repartition(5)
    expected = brute_force(rows, 50)
    for _ in range(2):
        found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeats(docs).collect()}
        assert found == expected
        # Once more with anchors shared by three documents counted as common.
        monkeypatch.setattr(repeated_passages, "COMMON", 3)
        monkeypatch.setattr(repeated_passages, "SUFFIXES_AT_ONCE", 20_000)


def test_kept_text_and_empty_table(spark):
    text = "é" * 40
    docs = spark.createDataFrame([(1, "é" * 30), (2, "a" + text)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in remove_repeats(docs, as_text=True).collect()} == {1: "é" * 30, 2: "a"}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "x" * 60), (None, "y" * 60), (None, "y" * 60), (7, "x" * 60)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.kept) for r in remove_repeats(docs, as_text=True).collect())
    assert found == [(0, ""), (0, ""), (0, "y" * 60), (7, "x" * 60)]


def test_common_phrases_are_no_candidates():
    pick = random.Random(3)
    phrases = ["".join(pick.choices("abcdefgh", k=20)) for _ in range(30)]
    texts = [np.frombuffer("".join(pick.choice(phrases) + pick.choice("XYZ") * 3 for _ in range(200)).encode(), np.uint8) for _ in range(2)]
    texts[1] = np.where(texts[1] < 97, texts[1] + 128, texts[1]).astype(np.uint8)
    assert not np.intersect1d(*[repeated_passages.anchors(t, 50) for t in texts]).size


def test_cuts_of_short_passages(spark):
    rows = made_rows()[:60]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, 24).collect()}
    assert found == brute_force(rows, 24)


def test_blocks_with_carried_columns_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "x" * 60, "a"), (2, "x" * 60, "b")], "doc_id long, text string, source string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = remove_repeats(docs, carried=["source"])._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "ReusedExchange" in plan
