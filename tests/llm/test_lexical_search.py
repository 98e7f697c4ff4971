"""Rankings equal those of plain counting over all documents. Texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quotelink.llm import lexical_search
from quotelink.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, texts in items.items():
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                for t in {t for text in texts for t in terms(text)} & c.keys()
            )
            scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out, key=str)


def made_up_texts():
    rng = random.Random(8)
    words = ["Ärger", "ärger", "the", "The", "x1", "naïve", "日本", "a", "b" * 300, "un", "\u0085x", " "]
    seams = [" ", "  ", "\n", "-", "\x00", "\x7f", "_", "@"]
    texts = ["".join(rng.choice(words) + rng.choice(seams) for _ in range(rng.choice([1, 3, 20, 400]))) for _ in range(150)]
    return [*enumerate(texts), (150, None), (151, ""), (152, " - "), (153, texts[0]), (154, texts[0]), (0, texts[0]), (None, texts[1]), (155, "word " * 200_000 + "naïve")]


@pytest.mark.parametrize("pass_terms", [50_000, 3])
def test_equals_plain_counting(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    docs = made_up_texts()
    items = [(1, "the NAÏVE naïve x1"), (2, "日本 ärger"), (3, None), (4, ""), (5, "missing"), (6, "a"), (6, "un"), (2, "日本 ärger"), (None, "Ärger, a")]
    frame = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double")
    found = rank_documents(frame, spark.createDataFrame(items, "item_id int, text string"), top=9)
    texts = {i: [t for j, t in items if i == j and t] for i, _ in items}
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_ranking(docs, texts, 9)


def test_empty_tables(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string")
    items = spark.createDataFrame([(1, "the a")], "item_id int, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
