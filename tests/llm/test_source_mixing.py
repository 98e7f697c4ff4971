"""Budgets are met to within one document, and repeated rows stay bounded."""

from __future__ import annotations

from quotelink.llm.source_mixing import capped_targets, mix_sources


def test_targets_reshare_what_caps_leave():
    assert capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 500 / 3, 250 / 3]
    assert capped_targets([0, 10], [1, 1], 15, 2) == [0, 15]
    assert capped_targets([], [], 0, 2) == []


def test_each_source_comes_near_its_target(spark):
    sources = ["b", "a", None, "B", "é", "hot"]
    rows = [(i, sources[i % 5] if i % 3 else "hot", "w " * (i % 50)) for i in range(3000)] + [(9000, "a", None), (9001, "none", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, [5, 2, 1]).collect()
    assert len(mixed) == len(rows)
    by = {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        by.setdefault((r.source, r.source_size, r.target), []).append(r.size * r.copies)
    assert {k[0] for k in by} == {*sources, "none"}
    for (_, size, target), taken in by.items():
        assert abs(sum(taken) - target) <= 25 and target <= 2 * size
    assert abs(sum(k[2] for k in by) - 1.5 * sum(r.size for r in mixed)) < 1e-3
    assert {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(7), [5, 2, 1]).collect()}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"), [1]).count() == 0
