"""Links and groups equal those of all cosines. Vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from quotelink.llm import near_vectors
from quotelink.llm.near_vectors import group_near_vectors
from tests.llm.test_near_duplicates import least_reachable


def test_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(5)
    rows = []
    for c in range(60):
        centre = rng.normal(size=64)
        for _ in range(rng.integers(1, 12)):
            rows.append(((centre + rng.normal(size=64) * rng.choice([0.05, 0.09, 0.12])).astype(np.float32).tolist(), c % 3))
    rows += [rows[4]] * 5 + [(rows[4][0], 7), (rows[4][0], None), (None, 1), ([0.0] * 64, 1), ([float("nan")] * 64, 1), ([float("inf")] * 64, 1), ([1.0] + [None] * 63, 1), ([], 1)]
    frame = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id int, embedding array<float>, label int")
    sound = [v is not None and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v) and label is not None for v, label in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for (v, _), ok in zip(rows, sound)]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sound[i] and sound[j] and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.98]
    n = np.bincount(np.array(links).ravel(), minlength=len(rows))
    groups = least_reachable(range(len(rows)), links)
    found = {r.vec_id: (r.n_links, r.component_id) for r in group_near_vectors(frame).collect()}
    assert found == {i: (n[i], groups[i]) for i in range(len(rows))}
    assert group_near_vectors(frame.limit(0)).count() == 0
