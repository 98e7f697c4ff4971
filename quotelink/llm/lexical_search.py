"""Ranked lexical search by one scan of the documents, without an index of them.

The terms of all queried items are compiled into an Aho-Corasick automaton. Each term
is guarded by a space on both sides, and texts are reduced to terms parted by single
bytes, so that the automaton reports whole terms only. A first scan counts in how many
documents each term occurs; a second one scores every document against every item that
shares a term with it and keeps the best ones of each task.

Items are taken in passes of ``PASS_TERMS`` terms, which bounds the automaton, the scores
and what is sent to the executors whatever the number of items.

A term is a run of letters and digits of ASCII and of all characters beyond it; A-Z count
as a-z. NULL and empty texts have no terms. Items with the same id are one item with the
terms of all their texts. Documents without an id take no part; a document delivered
twice is ranked twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelink.llm.store import ranges
from quotelink.sources.tables import load_table

PASS_TERMS = 50_000
# So many documents are scored at once.
SLICE = 100
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: bytes) -> bytes:
    """The text's terms in lower case, every other byte a space."""
    return b" " + text.translate(FOLDED) + b" "


def count_terms(text: bytes) -> int:
    inside = np.frombuffer(text, np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


def automaton_of(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds terms between spaces; its values are their places in the list."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def scanned(batches: Iterator[pa.RecordBatch], terms: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, list[Counter]]]:
    """Slices of documents: their ids, how many terms they have, and how often each listed one occurs."""
    automaton = automaton_of(terms)
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            texts = [folded(t.as_py() or b"") for t in part.column(1).cast(pa.binary())]
            counts = [Counter(map(itemgetter(1), automaton.iter(t.decode("latin-1")))) for t in texts]
            yield part.column(0).to_numpy(), np.array([count_terms(t) for t in texts], np.int64), counts


def corpus_counts(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents holding each listed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = Counter(), 0, 0
        for _, sizes, counts in scanned(batches, terms):
            n_docs += int(np.count_nonzero(sizes))
            n_terms += int(sizes.sum())
            for found in counts:
                holding.update(found.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding.keys()], pa.int32()), pa.array([n_docs, *holding.values()], pa.int64()), pa.array([n_terms, *[0] * len(holding)], pa.int64())],
            ["term", "docs", "terms"],
        )

    holding, n_docs, n_terms = np.zeros(len(terms), np.int64), 0, 0
    for term, d, t in docs.mapInArrow(count, "term int, docs long, terms long").groupBy("term").agg(F.sum("docs"), F.sum("terms")).collect():
        if term is None:
            n_docs, n_terms = d, t
        else:
            holding[term] = d
    return n_docs, n_terms, holding


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by descending score, then by document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.flatnonzero(np.append(True, item[1:] != item[:-1])[: len(item)])
    place = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return item[place < top], score[place < top], doc[place < top]


def rank_pass(docs: DataFrame, item_terms: list[set[bytes]], top: int) -> DataFrame:
    """The best documents of every task for each item, as (item, score, doc)."""
    terms = sorted(set().union(*item_terms))
    number = {t: i for i, t in enumerate(terms)}
    pairs = np.array(sorted((number[t], i) for i, own in enumerate(item_terms) for t in own), np.int64).reshape(-1, 2)
    n_items_of = np.bincount(pairs[:, 0], minlength=len(terms))
    starts = np.cumsum(n_items_of) - n_items_of
    n_docs, n_terms, holding = corpus_counts(docs, terms)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    n_items = len(item_terms)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(n_items, np.int64)
        for ids, sizes, counts in scanned(batches, terms):
            matched = np.array([len(c) for c in counts])
            term = np.fromiter((t for c in counts for t in c), np.int64, matched.sum())
            times = np.fromiter((n for c in counts for n in c.values()), np.int64, matched.sum())
            doc = np.repeat(np.arange(len(ids)), matched)
            length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
            part = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            items = pairs[ranges(starts[term], n_items_of[term]), 1]
            # Sums stay far below 2**53, up to which doubles hold every integer.
            total = np.bincount(np.repeat(doc, n_items_of[term]) * n_items + items, np.repeat(part, n_items_of[term]), len(ids) * n_items)
            total = total.astype(np.int64).reshape(len(ids), n_items)
            doc, item = np.nonzero(total >= least)
            kept = best_rows(*(np.concatenate(p) for p in zip(kept, (item, total[doc, item], ids[doc]))), top)
            full = np.flatnonzero(np.bincount(kept[0], minlength=n_items) == top)
            least[full] = kept[1][np.searchsorted(kept[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(k) for k in kept], ["item", "score", "doc"])

    return docs.mapInArrow(rank, "item long, score long, doc long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents (doc_id integer, text) for each of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, and counts less the longer the
    document is. Returns item_id, rank from 1, doc_id and score (above 0); equal scores
    come by ascending doc_id.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    ids: list = []
    own: list[set[bytes]] = []
    passes = []

    def close() -> None:
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
        found = rank_pass(docs, own, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        passes.append(found.join(names, "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score"))

    for item_id, texts in items.toLocalIterator():
        terms = {t for text in texts for t in folded(text.encode()).split()}
        if not terms:
            continue
        if own and sum(map(len, own)) + len(terms) > PASS_TERMS:
            close()
            ids, own = [], []
        ids.append(item_id)
        own.append(terms)
    if own:
        close()
    ranked = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for found in passes:
        ranked = ranked.unionByName(found)
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most alike each benchmark item by shared terms."""
    return rank_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
