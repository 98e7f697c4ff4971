"""Held-out accuracy on texts made up for the test; mild invented words stand for toxic ones."""

from __future__ import annotations

import random

from quotelink.llm.toxicity import score_toxicity, train_toxicity

BAD = ["grumblefoot", "snortwaddle", "mudbrain", "clodhopper"]
SYLLABLES = "ta re mi so lu ne ka vo di pe".split()


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices(SYLLABLES, k=pick.randint(1, 4)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(40)]
        if i % 3 == 0:
            words[pick.randrange(40)] = pick.choice(BAD)
        rows.append((i, " ".join(words), "clashing"))
    rows += [(2000, None, ""), (2001, "", ""), (2002, "ta " * 20000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    right = sum((scored[i] >= 0.5) == (i % 3 == 0) for i in range(600, 900))
    assert right > 290
    assert len(scored) == len(rows) and all(0 <= s <= 1 for s in scored.values())
    assert max(scored[2000], scored[2001], scored[2002]) < 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first().toxicity < 0.5


def test_short_words_count_and_ties_mark_nothing(spark):
    # Made-up texts: a third carry one word of three letters, or nothing that tells them apart.
    pick = random.Random(6)
    plain = [" ".join("".join(pick.choices(SYLLABLES, k=pick.randint(2, 4))) for _ in range(30)) for _ in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    told = spark.createDataFrame([(i, f"{t} zug" if i % 3 == 0 else t) for i, t in enumerate(plain)] + [(900, "")], "doc_id long, text string")
    scored = {r.doc_id: r.toxicity for r in score_toxicity(told, train_toxicity(told, labels)).collect()}
    assert sum((scored[i] >= 0.5) == (i % 3 == 0) for i in range(600, 900)) > 290 and scored[900] < 0.5
    alike = spark.createDataFrame([(i, "ta re mi") for i in range(900)], "doc_id long, text string")
    assert score_toxicity(alike, train_toxicity(alike, labels)).where("toxicity >= 0.5").isEmpty()


def test_pairs_of_ordinary_words_count(spark):
    # Made-up texts: all hold both words, but only a third hold them side by side.
    pick = random.Random(7)
    rows = []
    for i in range(900):
        words = ["".join(pick.choices(SYLLABLES, k=pick.randint(2, 4))) for _ in range(30)]
        words[5:5] = ["copper", "lantern"] if i % 3 == 0 else ["lantern", "ta", "copper"]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scored) == 901
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in scored if r.doc_id >= 600) > 290


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert score_toxicity(docs, train_toxicity(docs, labels)).isEmpty()
