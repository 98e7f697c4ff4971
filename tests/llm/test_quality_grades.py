"""Grades learnt from ratings order unseen texts. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from quotelink.llm.quality_grades import fit_grades, grade_texts, text_features, train_grades

WORDS = "stone river walks under light the of and green old house sings often never again".split()


def made_text(grade, pick):
    words = pick.choices(WORDS, k=60)
    if grade == 0:
        return " ".join(w.upper() + "!!" for w in words)
    if grade == 1:
        return " ".join(w + "," if i % 4 == 0 else "hm" if i % 5 == 0 else w for i, w in enumerate(words))
    return " ".join(words).capitalize() + "."


def test_unseen_texts_get_their_grade(spark):
    pick = random.Random(4)
    rows = [(i, made_text(i % 3, pick), i % 3 if i < 300 else None) for i in range(450)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, grade int")
    graded = {r.doc_id: r for r in grade_texts(docs, train_grades(docs, ratings)).collect()}
    unseen = [r for r in rows if r[2] is None]
    assert np.mean([round(graded[i].expected_grade) == i % 3 for i, _, _ in unseen]) > 0.95
    assert all((graded[i].acceptable >= 0.5) == (i % 3 > 0) for i, _, _ in unseen)
    assert graded[900].acceptable == graded[901].acceptable
    assert len(graded) == 452


def test_thresholds_rise_and_one_grade_accepts_all(spark):
    texts = [text_features(t) for t in ("a b", "A! B!", "a c", "")] * 5
    model = fit_grades(texts, np.array([2, 0, 1, 1] * 5), np.array([0.25, 0.5, 0.25]))
    assert model.thresholds[0] < model.thresholds[1]
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    rated = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, grade int")
    for known, ratings in ((docs, rated.limit(0)), (docs, rated), (docs.limit(0), rated)):
        assert grade_texts(docs, train_grades(known, ratings)).first().acceptable > 0.999
