"""Hard negatives equal those of a comparison of all rows. Vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelink.llm import hard_negatives
from quotelink.llm.hard_negatives import embedding_negatives, mine_hard_negatives

SCHEMA = "vec_id long, label long, v array<long>, note string"


def all_rows_compared(rows, is_anchor, k=5, least_percent=80):
    """(anchor, positive, rank, negative, positive score, negative score) by plain sorting."""
    rows = {r[0]: (r[1], r[2]) for r in rows if None not in r[:3] and None not in r[2]}
    out = []
    for anchor, (label, v) in rows.items():
        if not is_anchor(anchor):
            continue
        scores = {i: sum(a * b for a, b in zip(v, w)) for i, (_, w) in rows.items() if i != anchor and len(w) == len(v)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == label][:k]:
            fit = [i for i in order if rows[i][0] != label and least_percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(anchor, p, r, n, scores[p], scores[n]) for r, n in enumerate(fit[:k], 1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(3)
    centres = rng.integers(-90, 90, (12, 6))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 12] + rng.integers(-9, 9, 6)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(40)]  # ties
    rows += [(500, None, [1] * 6), (501, 1, None), (502, 1, [1, None, 3, 4, 5, 6]), (510, 1, [50, 60]), (511, 1, [50, 61]), (512, 2, [50, 59]), (520, 1, []), (521, 1, []), (522, 2, [])]
    rows += [(530, 1, [2**30, 3, 2**30, 0, 0, 0]), (540, 1, [2**30, 2, 2**30, 0, 0, 0]), (541, 2, [2**30, 1, 2**30, 0, 0, 0])]
    return rows


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 7)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, rows[10], rows[20]]], SCHEMA)
    found = sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    expected = all_rows_compared(rows, lambda i: i % 10 == 0)
    assert found == expected and len(expected) > 500


@pytest.mark.parametrize("keep", ["false", "label = 1"])
def test_empty_table_and_single_label_give_no_negatives(spark, keep):
    frame = spark.createDataFrame([(*r, "x") for r in made_up_rows()], SCHEMA).where(keep)
    assert mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect() == []


def test_embeddings_that_are_not_finite_take_no_part(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, rng.normal(size=8).astype(np.float32).tolist()) for i in range(250)]
    rows += [(300, 1, [float("nan")] * 8), (301, 2, [float("inf")] * 8), (302, 2, None), (303, None, [9.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows[:250]]
    assert sorted(tuple(r) for r in embedding_negatives(spark, scratch).collect()) == all_rows_compared(whole, lambda i: i % 100 == 0)
