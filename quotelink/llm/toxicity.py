"""Toxicity by compression distance.

Two zstandard dictionaries are made, one trained on passages of ordinary text, one
holding every word and pair of words that is typical of texts labelled toxic. The
windows of a text are its words, and its pairs of neighbouring words where both
belong to a typical pair. Each is compressed with either dictionary, and a window
that the toxic one shortens more is evidence; stems count, as compression matches
parts of words. Characters are written as three bytes each before compression, so
that a match outweighs the fixed cost of a compressed block. Thresholds on a text's
strongest windows are calibrated on labelled texts.

Training reads a bounded sample of labelled texts (``per_class``, the lowest hashes
of each class, and ``passages`` of the ordinary ones); scoring covers every whole text.
NULL and empty texts have no windows and get the score of a text without evidence.
Texts with equal evidence are judged alike. Repeated rows are scored each; a column
``toxicity`` of the input is replaced, all others stay.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

WORD = re.compile(r"\w+")
WIDTH = 3
MATCH_BYTES = 7
# One row of fixed pseudo-random bytes for each byte value.
WIDE = np.random.default_rng(1).integers(0, 256, (256, WIDTH), dtype=np.uint8)
REMEMBERED_WORDS = 1_000_000
# Words of so many letters fill their window twice; once would not outweigh a block's fixed cost.
SHORT = 3
# How far above chance, in standard deviations, toxic texts use their typical words and pairs.
TYPICAL_WORD, TYPICAL_PAIR = 4.0, 8.0
PASSAGE_WORDS = 50
DICTIONARY_BYTES = 110_000
# A window that the toxic dictionary shortens by less than this share is no evidence.
LEAST_GAIN = 0.2


class ToxicityModel(NamedTuple):
    """The dictionary of either class, the words of typical pairs, and the weights of the evidence."""

    toxic: bytes
    ordinary: bytes
    paired: frozenset[str]
    weights: tuple[float, ...]


def wide(text: str) -> bytes:
    return WIDE[np.frombuffer(text.encode(), np.uint8)].tobytes()


def trained_dictionary(passages: list[str]) -> bytes:
    """A dictionary trained on passages; if they are too few for that, the passages themselves."""
    samples = [wide(f" {p} ") for p in passages]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples) or wide("  ")


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=len(content), min_match=MATCH_BYTES,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class WindowGains:
    """How many bytes a window is shorter with the toxic dictionary, per byte of its text."""

    def __init__(self, toxic: bytes, ordinary: bytes, paired: frozenset[str]):
        self.toxic, self.ordinary, self.paired = compressor(toxic), compressor(ordinary), paired
        self.known: dict[str, float] = {}

    def gain(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            window = wide(f" {word} ") * (1 if len(word) > SHORT else 2)
            size, shortened = len(window), len(self.toxic.compress(window))
            found = 0.0
            if size - shortened >= LEAST_GAIN * size:
                found = max(0.0, (len(self.ordinary.compress(window)) - shortened) / size)
            self.known[word] = found
        return found

    def evidence(self, text: str | None) -> list[float]:
        """Constant, the three strongest gains of words, the share of words with a clear gain, the strongest gain of a pair."""
        running = WORD.findall(text.lower()) if text else []
        gains = sorted(map(self.gain, set(running)), reverse=True)
        top = gains[:3] + [0.0] * (3 - min(3, len(gains)))
        clear = sum(g > 0.3 for g in gains) / max(1, len(gains))
        known = self.paired
        pairs = {f"{a} {b}" for a, b in pairwise(running) if a in known and b in known} if known else ()
        return [1.0, *top, min(1.0, 10 * clear), max(map(self.gain, pairs), default=0.0)]


@lru_cache(maxsize=2)
def window_gains(toxic: bytes, ordinary: bytes, paired: frozenset[str]) -> WindowGains:
    return WindowGains(toxic, ordinary, paired)


def evidence_column(text: Column | str, toxic: bytes, ordinary: bytes, paired: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        gains = window_gains(toxic, ordinary, paired)
        return pa.array([gains.evidence(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return evidence(text)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Newton's method for logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, passages: int = 10_000) -> ToxicityModel:
    """Train on documents that ``labels`` (doc_id, toxic) marks; NULL labels are left out.

    The sample is bounded by ``per_class`` documents of either class, so its labels
    are small enough to send to every task and no text is shuffled to find them.
    """
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit("toxic"), "doc_id")
    sample = None
    for value in (0, 1):
        part = marked.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("words", words)
    texts = saved(texts, "toxicity-sample")
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(wide("  "), wide("  "), frozenset(), (-5.0 if 1 not in sizes else 5.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    after = F.slice("words", 2, F.size("words"))
    pairs = F.zip_with("words", after, lambda a, b: F.concat(a, F.lit(" "), b))
    windows = texts.select("toxic", F.explode(F.array_distinct(F.concat("words", pairs))).alias("window")).where("window IS NOT NULL")
    counts = windows.groupBy("window").agg(
        F.sum(F.col("toxic").cast("int")).alias("t"), F.sum(1 - F.col("toxic").cast("int")).alias("o")
    )
    all_ = F.col("t") + F.col("o")
    share = sizes[1] / (sizes[0] + sizes[1])
    lift = (F.col("t") - all_ * share) / F.sqrt(all_ * share * (1 - share))
    least = F.when(F.contains("window", F.lit(" ")), TYPICAL_PAIR).otherwise(TYPICAL_WORD)
    # The most telling windows stand last, where references to them are shortest.
    typical = [r.window for r in counts.where((F.col("t") >= 3) & (lift > least)).orderBy(lift, "window").select("window").collect()]
    alone = {w for w in typical if " " not in w}
    # A pair tells something new only if neither of its words does so by itself.
    typical_pairs = [w for w in typical if " " in w and alone.isdisjoint(w.split())]
    toxic = wide(" ".join(["", *typical_pairs, *(w for w in typical if w in alone), ""]) or "  ")
    paired = frozenset(w for pair in typical_pairs for w in pair.split())
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(PASSAGE_WORDS))
    cut = texts.where("toxic = 0").select("doc_id", "words", F.explode(starts).alias("start"))
    cut = cut.select("doc_id", "start", F.array_join(F.slice("words", F.col("start"), PASSAGE_WORDS), " ").alias("passage")).where("passage != ''")
    drawn = cut.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(passages)
    ordinary = trained_dictionary([r.passage for r in drawn.select("passage").collect()])
    rows = texts.select("toxic", evidence_column("text", toxic, ordinary, paired).alias("x")).collect()
    x, y = np.array([r.x for r in rows]), np.array([float(r.toxic) for r in rows])
    weights = fit_logistic(x, y)
    # Cut-off at the score that separates the sample best at the labels' own class shares.
    n = {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    cost = np.where(y == 1, n[1] / max(1, (y == 1).sum()), n[0] / max(1, (y == 0).sum()))
    logit = x @ weights
    order = np.argsort(-logit, kind="stable")
    gained = np.cumsum(np.where(y[order] == 1, cost[order], -cost[order]))
    # It lies between two different scores; texts that score alike are judged alike.
    ranked = logit[order]
    ends = np.flatnonzero(np.append(ranked[1:] < ranked[:-1], True))
    last = ends[np.argmax(gained[ends])]
    if gained[last] <= 0:
        weights[0] -= ranked[0] + 1
    elif last == len(order) - 1:
        weights[0] -= ranked[last] - 1
    else:
        weights[0] -= (ranked[last] + ranked[last + 1]) / 2
    return ToxicityModel(toxic, ordinary, paired, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the calibrated score from 0 to 1 of each whole text."""
    found = evidence_column(text, model.toxic, model.ordinary, model.paired)
    weights = F.array(*[F.lit(w) for w in model.weights])
    logit = F.aggregate(F.zip_with(found, weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-logit)))


def fold(key: Column | str, folds: int = 5) -> Column:
    """A fixed fold of each id: crc32 of its text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(fold("doc_id") != 0))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
