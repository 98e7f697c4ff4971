"""Edited texts are put together right, likeness follows what texts share, and the search finds every alike pair."""

from __future__ import annotations

import random

import pytest

from quotelink.llm.spot_signatures import alike_fingerprints, compare_with_edits, fingerprint_classes


def test_edits_and_likeness(spark):
    prose = "The river of stones runs and the old house sings with green light in every room that is left. "
    texts = {9: prose * 2, 7: prose * 2, 5: "of menu | item | list", 4: None, 3: "", 2: "é\U0001f600x" * 3, -1: "Nothing alike: a cat on the warm roof"}
    rows = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()}
    order = sorted(texts, reverse=True)
    assert set(rows) == set(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, other = texts[doc_id] or "", texts[after] or ""
        half = len(text) // 2
        assert (rows[doc_id].n_chars, rows[doc_id].edited) == (len(text), text[: len(text) - half] + other[:half])
        assert 0 <= rows[doc_id].near_edited <= 1
    assert rows[9].found == rows[7].found and rows[9].near_next == 1
    assert rows[7].near_next == 0 and rows[4].near_next == 1 and rows[3].near_next == 0
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8, 1.0])
def test_search_finds_what_comparing_all_pairs_finds(spark, at_least):
    pick = random.Random(8)
    bases = [pick.sample(range(200), n) for n in (1, 2, 4, 5, 10, 16, 40)]
    sets = [set(b[: pick.randint(1, len(b))]) | set(pick.sample(range(200), pick.randint(0, 2))) | {7} for b in bases for _ in range(14)]
    sets += [set(), set(), sets[0], sets[0]]
    rows = [(i, sorted(s)) for i, s in enumerate(sets)] + [(None, [1, 2]), (None, sorted(sets[1]))]
    classes = fingerprint_classes(spark.createDataFrame(rows, "doc_id long, found array<int>").repartition(3))
    kept = {r.class_id: set(r.found) for r in classes.collect()}
    assert sorted(map(sorted, kept.values())) == sorted(map(list, {tuple(sorted(s)) for s in sets if s}))
    want = {
        frozenset((a, b)): len(kept[a] & kept[b]) / len(kept[a] | kept[b])
        for a in kept for b in kept if a < b and len(kept[a] & kept[b]) >= at_least * len(kept[a] | kept[b])
    }
    found = alike_fingerprints(classes, at_least).collect()
    assert {frozenset((r.class_id, r.other_id)): r.likeness for r in found} == want and len(found) == len(want)
    plan = alike_fingerprints(classes, at_least)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_search_over_nothing(spark):
    assert alike_fingerprints(fingerprint_classes(spark.createDataFrame([], "doc_id long, found array<int>"))).isEmpty()
