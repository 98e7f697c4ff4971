"""Strict spans equal those of plain patterns; others follow from votes. All data is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from quotelink.llm.personal_data import KINDS, document_personal_data, find_personal_data, vote_probabilities

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sound(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text, kind):
    return [(m.start(), m.end()) for m in re.finditer(PLAIN[kind], text) if sound(kind, m[0])]


def test_strict_spans_equal_plain_patterns(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "@", ".", "x", "é", "😀", " ", "  ", "-", "+", "(", ")", "1", "255", "0255", "256", "1.2.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "_", "\n", "@h.io", "dot"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([2, 6, 12, 40]))) for _ in range(1500)]
    texts += [None, "", "1 " * 20_000, "a.b@c.de " * 2000]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, email_strict string, spans int")
    rows = find_personal_data(frame).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = (texts[r.doc_id] if r.doc_id < len(texts) else texts[0]) or ""
        sure = [(s.start, s.end) for k in KINDS for s in r[f"{k}_strict"]]
        for k in KINDS:
            assert [(s.start, s.end) for s in r[f"{k}_strict"]] == plain_spans(text, k), text[:200]
            assert all(s.end <= a or b <= s.start for s in r[f"{k}_added"] for a, b in sure)


def test_votes_add_what_strict_patterns_drop(spark, scratch):
    texts = [f"Please call +1 (555) 010-{i:04d} or mail user{i}@mail.example.com today" for i in range(40)]
    texts += [f"paid by card 4111 1111 1111 1111 on day {i}" for i in range(20)] + [f"order no 411111111111111{i % 9 + 2} left" for i in range(20)]
    cases = {
        "two cards 4111111111111111 5500005555555559 here": ["card:10:26", "card:27:43"],
        "call +1 (555) 010-7777 10.20.30.40 now": ["ip:23:34", "phone:5:22"],
        "write to jo.doe (at) example (dot) com please": ["email:9:38"],
        "order 4111111111111112 5500005555555550": [],
        "": [],
    }
    rows = list(enumerate([*texts, *cases]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_personal_data(spark, scratch).collect()}
    assert {t: [s for s in found[i].spans.split(",") if s] for i, t in rows[len(texts):]} == cases
    assert found[0].base_sha256 == hashlib.sha256(b"email:38:60,phone:12:29").hexdigest()
    assert [found[0][f"n_{k}"] for k in KINDS] == [1, 0, 0, 1]


def test_reliabilities_follow_agreement():
    # The second labeler contradicts the others half of the time, so its vote weighs little.
    share = vote_probabilities({(1, 1, 1): 50, (1, 0, 1): 50, (0, 1, 0): 50, (0, 0, 0): 50, (None, 1, None): 5})
    assert share[1, 0, 1] > 0.95 and share[0, 1, 0] < 0.05 and abs(share[None, 1, None] - 0.5) < 0.15
    assert vote_probabilities({}) == {}


def test_long_runs_of_one_character(spark):
    rows = [(0, "a" * 300_000 + "@"), (1, "1" * 300_000), (2, "1." * 100_000), (3, "+" + "(" * 300_000)]
    for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert row.email_strict == row.card_strict == row.phone_strict == []


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
