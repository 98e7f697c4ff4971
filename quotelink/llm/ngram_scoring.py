"""Language-model scores by deleted interpolation.

The model mixes the maximum-likelihood estimate of a word after its predecessor with
the smoothed estimate of the word alone. The weight of the first depends on how often
the predecessor was seen. The weights are learnt by expectation-maximisation: either
half of the training documents is held out in turn and judged by the other half's counts.

Counts cover all documents. Blocks of texts send their distinct words and word pairs
with their counts to the part that owns their range of hashes, and get the totals back.

NULL and empty texts consist of one end token. Documents without an id are learnt from,
in the first half.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm.blocks import pack, pack_sorted, rows_of, text_blocks, unpack, unpack_sorted, with_replies
from quotelink.llm.store import saved
from quotelink.llm.words import scrambled, word_hashes
from quotelink.sources.tables import load_table

KEY_BITS = 56
END, BEGIN = np.uint64(1), np.uint64(2)
BLOCKS_PER_PART = 4
# Context buckets are powers of two of the context's count; ratios are kept in steps of 1/256 octave.
BUCKETS, STEP, UNSEEN = 48, 256, -(2**15)


def half(doc_id: int | None) -> int:
    """The half of the training documents that a document belongs to, 1 or 2."""
    return 1 if doc_id is None else 1 + (crc32(b"half%d" % doc_id) & 1)


def is_held_out(doc_id: int | None, folds: int, held_out: int) -> bool:
    return doc_id is not None and crc32(b"%d" % doc_id) % folds == held_out


def block_tokens(body: bytes, folds: int, held_out: int) -> tuple[np.ndarray, ...]:
    """Document ids, tokens per document, keys of tokens and of pairs, and each token's half (0: held out)."""
    ids, sizes, text = unpack(body)
    words, n_words = word_hashes(text, sizes)
    n_tokens = n_words + 1
    ends = np.cumsum(n_tokens) - 1
    token = np.empty(len(words) + len(ids), np.uint64)
    is_end = np.zeros(len(token), bool)
    is_end[ends] = True
    token[is_end], token[~is_end] = END, words
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[ends - n_words] = BEGIN
    shift = np.uint64(64 - KEY_BITS)
    pair = scrambled(before * np.uint64(0x9E3779B97F4A7C15) + token) >> shift
    halves = np.array([0 if is_held_out(i, folds, held_out) else half(i) for i in ids.tolist()], np.uint64)
    return ids, n_tokens, scrambled(token) >> shift, pair, np.repeat(halves, n_tokens)


def counted(key: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs in either half."""
    both = np.sort(key << np.uint64(2) | halves)
    value, code = both >> np.uint64(2), both & np.uint64(3)
    first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    return value[first], *(np.add.reduceat((code == k).astype(np.uint32), first) for k in (1, 2))


def slices(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's range of keys begins."""
    edges = np.arange(parts, dtype=np.uint64) * np.uint64((1 << KEY_BITS) // parts)
    return np.append(np.searchsorted(keys, edges), len(keys))


def totals(group: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """The totals of both halves for every sender's keys, and the number of keys seen in training."""
    keys = np.concatenate([g[0] for g in group])
    known = np.unique(keys)
    at = np.searchsorted(known, keys)
    one, two = (np.bincount(at, np.concatenate([g[k] for g in group]), len(known)).astype(np.int64) for k in (1, 2))
    bounds = np.cumsum([0, *(len(g[0]) for g in group)])
    return [(one[at[a:b]], two[at[a:b]]) for a, b in zip(bounds, bounds[1:])], int((one + two > 0).sum())


def learn_weights(histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Mixture weight of the pair estimate for each context bucket, by expectation-maximisation.

    ``histogram`` counts held-out tokens by bucket and by the step of log2(pair / word
    estimate); its first column holds tokens whose pair is unseen.
    """
    ratio = np.exp2((np.arange(histogram.shape[1]) + UNSEEN) / STEP)
    ratio[0] = 0
    weight = np.full(len(histogram), 0.5)
    for _ in range(rounds):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = ((histogram * share).sum(1) + 0.5 * 1e-3) / (histogram.sum(1) + 1e-3)
        weight = weight.clip(1e-9, 1 - 1e-6)
    weight[histogram.sum(1) == 0] = 0
    return weight


def steps(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context bucket, and log2 of pair estimate over word estimate in whole steps."""
    bucket = np.where(context > 0, np.frexp(context.astype(float))[1], 0).clip(0, BUCKETS - 1)
    seen = (pair > 0) & (context > 0)
    ratio = np.where(seen, pair, 1) / np.where(seen, context, 1) / word
    return bucket.astype(np.uint8), np.where(seen, np.rint(np.log2(ratio) * STEP), UNSEEN).astype(np.int16)


def score_texts(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Score every document (doc_id integer, text), learning from those outside one fold.

    The fold of a document is crc32 of its id modulo ``folds``. Returns doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (words alone) and score, in log10.
    """
    spark = docs.sparkSession
    blocks = text_blocks(docs, "lm-texts").select("block", "body")
    parts = max(24, blocks.count() // BLOCKS_PER_PART)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, token, pair, halves = block_tokens(row["body"], folds, held_out)
            sides = [counted(token, halves), counted(pair, halves)]
            bounds = [slices(side[0], parts) for side in sides]
            out = []
            for p in range(parts):
                cut = [slice(b[p], b[p + 1]) for b in bounds]
                if any(c.stop > c.start for c in cut):
                    bodies = [pack_sorted(side[0][c]) for side, c in zip(sides, cut)]
                    counts = [side[k][c] for side, c in zip(sides, cut) for k in (1, 2)]
                    out.append({"part": p, "block": row["block"], "words": bodies[0], "pairs": bodies[1], "counts": pack(*counts)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary()), ("counts", pa.binary())]))

    def send_totals(group: pa.Table) -> pa.Table:
        counts = [unpack(c) for c in group["counts"].to_pylist()]
        words, n_words = totals([(unpack_sorted(b), c[0], c[1]) for b, c in zip(group["words"].to_pylist(), counts)])
        tokens = sum(int(c[0].sum()) + int(c[1].sum()) for c in counts)
        pairs, _ = totals([(unpack_sorted(b), c[2], c[3]) for b, c in zip(group["pairs"].to_pylist(), counts)])
        part = np.array(group["part"][0].as_py())
        first = np.arange(len(counts)) == 0
        return pa.table({
            "block": group["block"],
            "body": pa.array([pack(part, *w, *p) for w, p in zip(words, pairs)], pa.binary()),
            "distinct": np.where(first, n_words, 0),
            "tokens": np.where(first, tokens, 0),
        })

    sent = blocks.mapInArrow(send_counts, "part int, block long, words binary, pairs binary, counts binary")
    replies = saved(sent.groupBy("part").applyInArrow(send_totals, "block long, body binary, distinct long, tokens long"), "lm-counts")
    size = replies.agg(F.coalesce(F.sum("distinct"), F.lit(0)).alias("v"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("n")).first()
    floor, total = 0.5 * (size.v + 1), size.n
    n_docs = training_halves(docs, folds, held_out)

    def rate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, n_tokens, token, pair, halves = block_tokens(row["body"], folds, held_out)
            answers = sorted((unpack(r) for r in row["replies"]), key=lambda a: int(a[0]))
            words = np.column_stack([np.concatenate([a[k] for a in answers]) for k in (1, 2)]).astype(np.int64)
            pairs = np.column_stack([np.concatenate([a[k] for a in answers]) for k in (3, 4)]).astype(np.int64)
            word = words[np.unique(token, return_inverse=True)[1]]
            pair = pairs[np.unique(pair, return_inverse=True)[1]]
            starts = np.cumsum(n_tokens) - n_tokens
            context = np.empty_like(word)
            context[1:] = word[:-1]
            context[starts] = n_docs
            base = (word.sum(1) + 0.5) / (total + floor)
            bucket, ratio = steps(pair.sum(1), context.sum(1), base)
            histogram = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if (halves > 0).any():
                # A token of one half is judged by the counts of the other one.
                at = np.flatnonzero(halves > 0)
                other = 2 - halves[at].astype(np.int64)
                alone = (word[at, other] + 0.5) / (total / 2 + floor)
                b, r = steps(pair[at, other], context[at, other], alone)
                histogram = np.unique(b.astype(np.int64) << 16 | r.astype(np.int64) - UNSEEN, return_counts=True)
            body = pack(ids, n_tokens, np.add.reduceat((word.sum(1) > 0).astype(np.int64), starts), np.add.reduceat(np.log10(base), starts), bucket, ratio)
            yield pa.RecordBatch.from_arrays(
                [pa.array([body], pa.binary()), pa.array([[{"cell": c, "n": n} for c, n in zip(*(h.tolist() for h in histogram))]], pa.list_(pa.struct([("cell", pa.int64()), ("n", pa.int64())])))],
                ["body", "histogram"],
            )

    rated = with_replies(blocks, replies.select("block", "body")).mapInArrow(rate_tokens, "body binary, histogram array<struct<cell:long,n:long>>")
    rated = saved(rated, "lm-tokens")
    cells = rated.select(F.inline("histogram")).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    histogram = np.zeros(BUCKETS << 16)
    histogram[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    weights = learn_weights(histogram.reshape(BUCKETS, -1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, n_tokens, n_known, base, bucket, ratio = unpack(row["body"])
            weight = weights[bucket]
            gain = np.log10(1 - weight + weight * np.where(ratio == UNSEEN, 0, np.exp2(ratio / STEP)))
            score = base + np.add.reduceat(gain, np.cumsum(n_tokens) - n_tokens)
            out = np.array([is_held_out(i, folds, held_out) for i in ids.tolist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids, out, n_tokens, n_known, np.full(len(ids), total), base, score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return rated.select("body").mapInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def training_halves(docs: DataFrame, folds: int, held_out: int) -> np.ndarray:
    """Number of training documents in either half."""
    name = F.col("doc_id").cast("long").cast("string")
    which = F.coalesce(F.crc32(F.concat(F.lit("half"), name)) % 2, F.lit(0))
    rows = docs.where(name.isNull() | (F.crc32(name) % folds != held_out)).groupBy(which.alias("half")).count().collect()
    found = {r["half"]: r["count"] for r in rows}
    return np.array([found.get(0, 0), found.get(1, 0)], np.int64)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from four fifths of them."""
    return score_texts(load_table(spark, data_dir, "documents").select("doc_id", "text"))
