"""Text quality as an ordered grade: cumulative-link regression on hashed text.

One weight vector over hashed features gives a text its position on a line; rising
thresholds cut the line into grades, P(grade > k) = sigmoid(position - threshold k).
A text's features are its words and their shapes (``Word!!`` is ``Aa!``), and how
often a word repeats the one before it, all as shares of the text.

Training reads at most ``per_grade`` rated texts of each grade (the lowest hashes)
and weighs them by how common the grade is; grading covers every whole text. NULL
and empty texts have no features and get the grades' base rates. Without rated texts of
two grades there is nothing to learn, and every text is acceptable.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.sources.tables import load_table

FEATURES = 1 << 15
# A worker process keeps them after its task, beside what the next stage needs.
REMEMBERED_WORDS = 50_000
UPPER, LOWER, DIGITS, MARKS = (re.compile(p) for p in (r"[A-ZÀ-Þ]+", r"[a-zß-ÿ]+", r"\d+", r"(\W)\1+"))


class GradeModel(NamedTuple):
    weights: bytes
    thresholds: tuple[float, ...]


ACCEPT_ALL = GradeModel(bytes(4 * FEATURES), (-40.0,))


def shape(word: str) -> str:
    """The kinds of characters of a word, runs shortened to one."""
    if word.isalpha() and word[1:].islower():
        return "Aa" if word[0].isupper() else "a"
    return MARKS.sub(r"\1", DIGITS.sub("0", LOWER.sub("a", UPPER.sub("A", word))))[:12]


@lru_cache(maxsize=REMEMBERED_WORDS)
def word_features(word: str) -> tuple[int, int]:
    return crc32(b"w" + word.lower().encode()) % FEATURES, crc32(b"s" + shape(word).encode()) % FEATURES


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; numbers may repeat."""
    words = text.split() if text else []
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = Counter(words)
    numbers = np.array(list(map(word_features, counts)), np.int64)
    share = np.fromiter(counts.values(), float, len(counts)) / len(words)
    repeats = sum(map(operator.eq, words, words[1:])) / len(words)
    return (
        np.concatenate([numbers[:, 0], numbers[:, 1], [crc32(b"repeats") % FEATURES]]),
        np.concatenate([0.3 * np.sqrt(share), 4 * share, [8 * repeats]]),
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rates: np.ndarray, rounds: int = 150) -> GradeModel:
    """Maximum likelihood by gradient steps with momentum; thresholds stay in order.

    ``grades`` are 0 to K - 1 and ``rates`` the share of each grade among all ratings.
    """
    sizes = np.array([len(t[0]) for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    number, value = np.concatenate([t[0] for t in texts]), np.concatenate([t[1] for t in texts])
    importance = rates[grades] / np.bincount(grades, minlength=len(rates))[grades]
    above = np.cumsum(rates[::-1])[::-1][1:].clip(1e-6, 1 - 1e-6)
    first = -np.log(above / (1 - above))
    # The thresholds are the first one and the logarithms of the gaps between them.
    w = np.zeros(FEATURES)
    cuts = np.concatenate([first[:1], np.log(np.diff(first).clip(1e-3))])
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(len(cuts)), np.zeros(len(cuts))]
    for step in range(1, rounds + 1):
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
        position = np.bincount(row, w[number] * value, len(texts))
        tail = np.column_stack([np.ones(len(texts)), sigmoid(position[:, None] - thresholds), np.zeros(len(texts))])
        slope = tail * (1 - tail)
        at = np.arange(len(texts))
        chance = (tail[at, grades] - tail[at, grades + 1]).clip(1e-9)
        low, high = importance * slope[at, grades] / chance, importance * slope[at, grades + 1] / chance
        by_position = low - high
        g_w = np.bincount(number, by_position[row] * value, FEATURES) - 1e-5 * w
        g_t = np.array([high[grades == k].sum() - low[grades == k + 1].sum() for k in range(len(thresholds))])
        g_c = np.concatenate([[g_t.sum()], np.exp(cuts[1:]) * np.cumsum(g_t[::-1])[::-1][1:]])
        for x, g, m, v in ((w, g_w, moments[0], moments[1]), (cuts, g_c, moments[2], moments[3])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
    return GradeModel(w.astype(np.float32).tobytes(), tuple(thresholds.tolist()))


def train_grades(docs: DataFrame, ratings: DataFrame, per_grade: int = 1500) -> GradeModel:
    """Fit on documents rated in ``ratings`` (doc_id, grade from 0 up); NULL grades are left out."""
    rated = ratings.where("grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    counts = dict(rated.groupBy("grade").agg(F.count("*")).collect())
    if len(counts) < 2:
        return ACCEPT_ALL
    levels = sorted(counts)
    sample = None
    for k, level in enumerate(levels):
        part = rated.where(F.col("grade") == level).orderBy(F.xxhash64(F.lit("grade"), "doc_id"), "doc_id").limit(per_grade)
        part = part.select("doc_id", F.lit(k).alias("grade"))
        sample = part if sample is None else sample.unionByName(part)

    @F.arrow_udf("struct<numbers:array<int>,values:array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        found = [text_features(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32()))],
            ["numbers", "values"],
        )

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", features("text").alias("f")).toArrow()
    if len(set(rows["grade"].to_pylist())) < 2:
        return ACCEPT_ALL
    numbers, values = (rows["f"].combine_chunks().field(k) for k in ("numbers", "values"))
    texts = [(n.values.to_numpy().astype(np.int64), v.values.to_numpy()) for n, v in zip(numbers, values)]
    rates = np.array([counts[level] for level in levels], float)
    return fit_grades(texts, rows["grade"].to_numpy().astype(np.int64), rates / rates.sum())


@lru_cache(maxsize=2)
def unpacked(weights: bytes) -> np.ndarray:
    return np.frombuffer(weights, np.float32).astype(float)


def grade_texts(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``acceptable``, the probability of a grade above the lowest.

    Columns of these names are replaced.
    """
    packed, thresholds = model.weights, np.array(model.thresholds)

    @F.arrow_udf("struct<expected:double,acceptable:double>")
    def grade(texts: pa.Array) -> pa.Array:
        weights = unpacked(packed)
        position = np.zeros(len(texts))
        for i, t in enumerate(texts):
            number, value = text_features(t.as_py())
            position[i] = weights[number] @ value
        tail = sigmoid(position[:, None] - thresholds)
        return pa.StructArray.from_arrays([pa.array(tail.sum(1)), pa.array(tail[:, 0])], ["expected", "acceptable"])

    graded = docs.withColumn("_grade", grade(text))
    return graded.withColumns({"expected_grade": F.col("_grade.expected"), "acceptable": F.col("_grade.acceptable")}).drop("_grade")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0: poor text; 1: sound text with toxic words; 2: sound text. NULL quality gives no grade."""
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(toxic, 1).otherwise(2)).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is acceptable, and the decision."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_grades(docs, ratings_from_labels(load_table(spark, data_dir, "labels")))
    graded = grade_texts(docs, model)
    return graded.select("doc_id", "expected_grade", "acceptable", (F.col("acceptable") >= 0.5).alias("kept"))
