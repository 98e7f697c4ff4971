"""Counts and base scores equal a direct computation; the mixture predicts unseen texts better."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from quotelink.llm.ngram_scoring import score_texts, totals
from quotelink.llm.words import word_hashes


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_word_hashes_tell_words_apart():
    texts = ["Ab ab\tAB\n", "", "  ", "é É ab", "x", "x" * 5000 + " y", "ab"]
    raw = [t.encode() for t in texts]
    found, n = word_hashes(np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw]))
    words = [w for t in texts for w in tokens(t)[:-1]]
    assert n.tolist() == [len(tokens(t)) - 1 for t in texts]
    assert len(set(found.tolist())) == len(set(words)) == len(set(zip(found.tolist(), words)))


def test_scores(spark):
    pick = random.Random(6)
    follows = {w: pick.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    rows = []
    for i in range(400):
        word, text = pick.choice("abcdef"), []
        for _ in range(pick.randint(0, 80)):
            text.append(word.upper() if pick.random() < 0.1 else word)
            word = pick.choice(follows[word])
        rows.append((i, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "  new words " * 3), (503, "a " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(found) == len(rows)
    held = {i for i, _ in rows if crc32(str(i).encode()) % 5 == 1}
    count = Counter(t for i, text in rows if i not in held for t in tokens(text))
    n, v = sum(count.values()), len(count)
    for i, text in rows:
        own = tokens(text)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(own), sum(count[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
    unseen = [found[i] for i in held if i < 400]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert score_texts(docs.limit(0)).count() == 0


def test_documents_without_id_are_learnt_from(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (0, "b c")], "doc_id long, text string")
    found = sorted((r.doc_id is None, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(docs, held_out=crc32(b"0") % 5).collect())
    assert found == [(False, True, 3, 2, 5), (True, False, 2, 2, 5), (True, False, 3, 3, 5)]


def test_totals_beyond_32_bits():
    keys, many, none = np.array([7], np.uint64), np.array([2**31], np.uint32), np.array([0], np.uint32)
    found, known = totals([(keys, many, none), (keys, many, many)])
    assert [(int(a[0]), int(b[0])) for a, b in found] == [(2**32, 2**31)] * 2 and known == 1
