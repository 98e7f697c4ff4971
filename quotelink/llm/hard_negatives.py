"""Hard negatives for contrastive training, found through packed R-trees.

A hard negative of an anchor is a vector of another label that scores almost as high as
one of the anchor's positives. Scores are inner products of integer vectors, so results
do not depend on the order of sums.

Vectors are dealt out by range and packed into R-trees of ``TREE_VECTORS`` by sort-tile-
recursive packing. The bounding box of a tree node gives an interval for each product of
coordinates, and their sums an interval for the scores inside. A search takes nodes from
a queue, highest bound first; it skips boxes outside the window of wanted scores and ends
once no box reaches the k-th best score found. Queries travel in blocks, and every block
meets every tree; a tree returns its k best rows for a query, of which the k best of all
trees remain.

NULL labels, NULL vectors and vectors with NULL or non-finite components take no part.
Vectors meet only others with as many components. Rows repeated as a whole count once.
Scores must fit 64-bit integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelink.llm.blocks import pack, rows_of, unpack
from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

TREE_VECTORS, LEAF, FAN = 4096, 256, 4
BLOCK_QUERIES = 1000
ANY = np.iinfo(np.int64)


def tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Leaves of nearby rows: slabs along one coordinate, each cut along the next ones."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or axis == vectors.shape[1]:
        return [rows[s : s + LEAF] for s in range(0, len(rows), LEAF)]
    slabs = math.ceil(leaves ** (1 / (vectors.shape[1] - axis)))
    size = -(-leaves // slabs) * LEAF
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    return [leaf for s in range(0, len(rows), size) for leaf in tiles(vectors, rows[s : s + size], axis + 1)]


class BoxTree:
    """Vectors in leaves of ``LEAF`` rows below levels of bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_sizes: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.ends = np.cumsum(leaf_sizes)
        self.starts = self.ends - leaf_sizes
        self.levels = [(np.minimum.reduceat(vectors, self.starts), np.maximum.reduceat(vectors, self.starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            first = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)))

    def best(self, query: np.ndarray, k: int, least: int = ANY.min, most: int = ANY.max, without: int | None = None) -> list[tuple[int, int]]:
        """Up to ``k`` rows scoring from ``least`` to ``most``, as (-score, id) in ascending order."""
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        found: list[tuple[int, int]] = []
        queue: list[tuple[float, int, int]] = [(-math.inf, len(self.levels), 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if len(found) == k:
                if bound > found[-1][0]:
                    break
                least = -found[-1][0]
            if level == 0:
                start, end = self.starts[node], self.ends[node]
                scores = self.vectors[start:end] @ query
                fit = np.flatnonzero((scores >= least) & (scores <= most))
                if len(fit) > k + 1:
                    fit = fit[np.lexsort((self.ids[start + fit], -scores[fit]))[: k + 1]]
                rows = zip((-scores[fit]).astype(np.int64).tolist(), self.ids[start + fit].tolist())
                found = sorted([*found, *(r for r in rows if r[1] != without)])[:k]
                continue
            low, high = (box[node * FAN : (node + 1) * FAN] for box in self.levels[level - 1])
            upper, lower = high @ above + low @ below, low @ above + high @ below
            for child in np.flatnonzero((upper >= least) & (lower <= most)).tolist():
                heapq.heappush(queue, (-upper[child], level - 1, node * FAN + child))
        return found


class Queries(NamedTuple):
    """Searches of one block: whose they are, their own labels, windows and vectors."""

    anchors: np.ndarray
    positives: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    most: np.ndarray
    vectors: np.ndarray


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def runs(*columns: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Stretches of up to ``most`` rows in which all columns stay the same."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    bounds = [*np.flatnonzero(new).tolist(), n]
    return [(s, min(b, s + most)) for a, b in zip(bounds, bounds[1:]) for s in range(a, b, most)]


def tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of consecutive rows (vec_id, label, size, v) with one label and size."""
    for batch in batches:
        ids, labels, sizes = (batch.column(k).to_numpy() for k in range(3))
        for s, e in runs(labels, sizes, most=TREE_VECTORS):
            vectors = vectors_of(batch.column(3).slice(s, e - s))
            leaves = tiles(vectors, np.arange(e - s))
            order = np.concatenate(leaves)
            body = pack(ids[s:e][order], vectors[order], np.array([len(leaf) for leaf in leaves]))
            yield pa.RecordBatch.from_pylist([{"label": int(labels[s]), "size": int(sizes[s]), "body": body}], pa.schema([("label", pa.int64()), ("size", pa.int32()), ("body", pa.binary())]))


def query_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive searches (size, anchor, positive, label, least, most, v) with one vector size."""
    for batch in batches:
        sizes = batch.column(0).to_numpy()
        for s, e in runs(sizes, most=BLOCK_QUERIES):
            part = batch.slice(s, e - s)
            body = pack(*(part.column(k).to_numpy() for k in range(1, 6)), vectors_of(part.column(6)))
            yield pa.RecordBatch.from_pylist([{"query_size": int(sizes[s]), "queries": body}], pa.schema([("query_size", pa.int32()), ("queries", pa.binary())]))


def search(queries: DataFrame, trees: DataFrame, n_trees: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of all ``trees`` for each query, among those of its own label or of others.

    Returns anchor, positive, found (id), score and rank.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, (ids, vectors, leaves) = Queries(*unpack(row["queries"])), unpack(row["body"])
            wanted = np.flatnonzero((block.labels == row["label"]) == same_label)
            # Doubles are faster and exact up to 2**53.
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(block.vectors).max(initial=0)) * row["size"]
            kind = np.float64 if largest < 2**53 else np.int64
            tree, points = BoxTree(ids, vectors.astype(kind), leaves), block.vectors.astype(kind)
            out = []
            for i in wanted.tolist():
                anchor, positive = int(block.anchors[i]), int(block.positives[i])
                best = tree.best(points[i], k, int(block.least[i]), int(block.most[i]), anchor)
                out += [(anchor, positive, found, -minus) for minus, found in best]
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "positive", "found", "score"])

    n_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    blocks = queries.select("size", "anchor", "positive", "label", "least", "most", "v").repartition(n_blocks).sortWithinPartitions("size")
    blocks = blocks.mapInArrow(query_rows, "query_size int, queries binary")
    # Each block visits as many spots as there are trees, and each tree stands at one of them.
    spots = max(n_trees, 1)
    sent = blocks.withColumn("spot", F.explode(F.sequence(F.lit(0), F.lit(spots - 1))))
    placed = trees.withColumn("spot", F.pmod(F.xxhash64("body"), F.lit(spots)).cast("int"))
    # The tables are small for the work on them: without a number of tasks they would share a few.
    met = sent.repartition(spots, "spot").join(placed.repartition(spots, "spot"), "spot").where("size = query_size").select("queries", "label", "size", "body")
    found = met.mapInArrow(look, "anchor long, positive long, found long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, k: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label: integers; v array<long>) where ``anchors`` holds.

    An anchor's positives are the ``k`` best other rows of its label. For each of them the
    ``k`` best rows of other labels are returned whose score is at most the positive's and
    at least ``least_percent`` of it; equal scores come by ascending id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    sound = sound.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("v").alias("size"), "v").distinct()
    sound = saved(sound, "integer-vectors")
    along = F.try_element_at("v", F.lit(1))
    ordered = sound.repartitionByRange("label", "size", along, "vec_id").sortWithinPartitions("label", "size", along, "vec_id")
    trees = saved(ordered.mapInArrow(tree_rows, "label long, size int, body binary"), "vector-trees")
    n_trees = trees.count()

    starts = sound.where(anchors).select("size", F.col("vec_id").alias("anchor"), F.lit(0).cast("long").alias("positive"), "label", F.lit(ANY.min).alias("least"), F.lit(ANY.max).alias("most"), "v")
    positives = saved(search(starts, trees, n_trees, k, True).select("anchor", F.col("found").alias("positive"), F.col("score").alias("most")), "positives")
    # The percentage of the positive's score, rounded up, without a product that could overflow.
    least = F.expr(f"(most div 100) * {least_percent} + ((most % 100) * {least_percent} + 99) div 100")
    windows = positives.where("most >= 0").withColumn("least", least)
    windows = windows.join(starts.select("anchor", "size", "label", "v"), "anchor")
    negatives = search(windows, trees, n_trees, k, False)
    scores = positives.withColumnRenamed("most", "positive_score")
    return negatives.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Components are scaled by 256 and rounded down. Every seventh row carries the next
    label, so that some rows of a label's own cluster count as negatives.
    """
    rows = load_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label").cast("long")
    vectors = rows.where(finite).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("v"),
    )
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
