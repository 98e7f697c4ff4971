"""The stages keep clean documents, drop poor and repeated ones, and end in token ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_all_stages(spark, tiny):
    docs = corpus_pipeline.load_table(spark, tiny, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, tiny), "stage")
        assert docs.columns[: len(columns)] == columns
        counts.append(docs.count())
    assert docs.columns[len(columns) :] == ["token_ids", "decoded"]
    assert 0.7 * counts[0] < counts[1] < counts[0] and 0.7 * counts[1] < counts[2] < counts[1] and counts[3] == counts[2]
    assert docs.where("size(token_ids) = 0 AND text != ''").count() == 0
    assert docs.where("NOT decoded <=> text").count() == 0


def test_copies_are_near_from_four_fifths_on(spark, tiny):
    # Made-up texts of 100 shingles: 90 shared ones of 110 are 0.82, 88 of 112 are 0.79.
    texts = [" ".join([f"{name}{i}" for i in range(104 - new)] + [f"{name}-{copy}-{i}" for i in range(new)]) for name, new in (("a", 10), ("b", 12)) for copy in "xy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, tiny).collect()} == {0, 2, 3}


def test_repeated_rows_and_rows_without_id(spark, tiny):
    # Made-up documents: some are delivered several times, some have no id.
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(1, text["a"])] * 3 + [(2, text["b"]), (None, text["b"]), (None, text["c"]), (None, text["c"]), (None, text["d"])]
    rows += [(3, None)] * 2 + [(4, None), (None, "")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    pairs = lambda found: Counter((r.doc_id, r.text) for r in found.collect())
    once = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(3), tiny)
    assert pairs(once) == Counter([(1, text["a"]), (2, text["b"]), (None, text["c"]), (None, text["d"]), (3, None), (4, None), (None, "")])

    # The other stages leave the number of deliveries as it is.
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, tiny)
    assert cut.columns == docs.columns and cut.where("n_chars != length(text) OR source != 's'").isEmpty()
    found = pairs(cut)
    assert found[1, text["a"]] == 3 and found[2, text["b"]] == found[None, text["c"]] == found[None, text["d"]] == 1
    assert found[None, ""] == 3 and found.total() == len(rows)
    # One source gets one and a half times its words: every row once or twice.
    taken, given = pairs(corpus_pipeline.mix_by_source(spark, docs, tiny)), pairs(docs)
    assert taken.keys() == given.keys() and all(taken[k] in (n, 2 * n) for k, n in given.items())


def test_empty_tables_and_columns_named_like_results(spark, tiny, scratch):
    # Made-up documents; the extra columns bear names that stages use for their own results.
    rows = [(i, f"Words of text {i} run on for a while.", "s", "mine", 1.0, 2.0, 3, 4) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name string, target double, acceptable double, copies int, hash int")
    corpus_pipeline.load_table(spark, tiny, "labels").limit(0).write.parquet(f"{scratch}/labels.parquet")
    for data in (docs, docs.limit(0)):
        n = data.count()
        for _, stage in corpus_pipeline.STAGES:
            columns = data.columns
            data = corpus_pipeline.saved(stage(spark, data, scratch), "stage")
            assert data.columns[: len(columns)] == columns
            assert data.where("NOT (name = 'mine' AND target = 1 AND acceptable = 2 AND copies = 3 AND hash = 4)").isEmpty()
        assert data.select("doc_id").distinct().count() == n
