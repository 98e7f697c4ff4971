"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Unit vectors are projected on many fixed random directions. Two vectors collide in a
projection if one lies in the window around the other; linked vectors collide in
nearly all projections, others in few. Pairs with enough collisions are confirmed by
their cosine in double precision. Window and count are set so that a pair exactly at
the wanted cosine is missed about once in 100,000 times.

Equal vectors are merged first. The others are sorted along the first projection and
packed into blocks; only blocks of one label whose stretches lie within a window of
each other are compared, one pair of blocks at a time. A task returns link counts and
its local groups, never a list of pairs.

Vectors that are NULL, zero or not finite, and rows without a label, have no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm.blocks import pack, rows_of, unpack
from quotelink.llm.components import components
from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

PROJECTIONS, COLLISIONS = 24, 17
BLOCK_VECTORS = 1000


def directions(size: int) -> np.ndarray:
    found = np.random.default_rng(size).normal(size=(size, PROJECTIONS))
    return found / np.linalg.norm(found, axis=0)


def window(size: int, cosine: float) -> float:
    """Two standard deviations of the projected distance of vectors at ``cosine``."""
    return 2 * ((2 - 2 * cosine) / size) ** 0.5


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) that collide often enough and have the cosine."""
    turn, width = directions(a.shape[1]), window(a.shape[1], cosine)
    left, right = a @ turn, b @ turn
    count = np.zeros((len(a), len(b)), np.uint8)
    for k in range(PROJECTIONS):
        order = np.argsort(right[:, k])
        first = np.searchsorted(right[order, k], left[:, k] - width)
        last = np.searchsorted(right[order, k], left[:, k] + width, "right")
        for i in np.flatnonzero(last > first).tolist():
            count[i, order[first[i] : last[i]]] += 1
    i, j = np.nonzero(count >= COLLISIONS)
    sure = np.concatenate([np.zeros(0, bool), *((a[i[s : s + 50_000]] * b[j[s : s + 50_000]]).sum(1) >= cosine for s in range(0, len(i), 50_000))])
    return i[sure], j[sure]


def local_groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' group under the links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one label and size as blocks with the stretch they cover."""
    for batch in batches:
        ids, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        label, size, place = (batch.column(k).to_numpy() for k in (2, 3, 4))
        new = np.append(True, (label[1:] != label[:-1]) | (size[1:] != size[:-1]))[: len(ids)]
        bounds = [*np.flatnonzero(new).tolist(), len(ids)]
        out = []
        for a, b in zip(bounds, bounds[1:]):
            for s in range(a, b, BLOCK_VECTORS):
                e = min(b, s + BLOCK_VECTORS)
                vectors = batch.column(5).slice(s, e - s).flatten().to_numpy().reshape(e - s, -1)
                out.append({"block": int(ids[s]), "label": label[s], "size": int(size[s]), "low": place[s:e].min(), "high": place[s:e].max(), "body": pack(ids[s:e], copies[s:e], vectors)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("body", pa.binary())]))


def group_near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link rows (distinct vec_id integer, embedding, label integer) with equal label and at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly) and component_id.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = rows.withColumn("norm", norm).where(sound)
    units = rows.select("vec_id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    distinct = units.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    @F.arrow_udf("double")
    def place(vectors: pa.Array) -> pa.Array:
        return pa.array([float(np.asarray(v.values) @ directions(len(v))[:, 0]) for v in vectors])

    distinct = saved(distinct.select("vec_id", "copies", "label", F.size("v").alias("size"), place("v").alias("place"), "v"), "vectors")
    ordered = distinct.repartitionByRange("label", "size", "place").sortWithinPartitions("label", "size", "place")
    blocks = saved(ordered.mapInArrow(vector_blocks, "block long, label long, size int, low double, high double, body binary"), "vector-blocks")
    a, b = (blocks.select("label", "size", *[F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high")]) for s in "ab")
    reach = 2 * F.sqrt(F.lit(4 * (2 - 2 * cosine)) / F.col("size"))
    near = a.join(b, ["label", "size"]).where("block_a <= block_b").where((F.col("low_a") - F.col("high_b") <= reach) & (F.col("low_b") - F.col("high_a") <= reach))
    pairs = near.select("block_a", "block_b").repartition("block_a", "block_b")
    for s in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(f"block_{s}"), F.col("body").alias(f"body_{s}")), f"block_{s}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            (ids_a, copies_a, a), (ids_b, copies_b, b) = unpack(row["body_a"]), unpack(row["body_b"])
            i, j = linked(a, b, cosine)
            if row["block_a"] == row["block_b"]:
                i, j = i[(up := i < j)], j[up]
                b_at, ids = 0, ids_a
            else:
                b_at, ids = len(ids_a), np.concatenate([ids_a, ids_b])
            n = np.bincount(i, copies_b[j], len(ids)) + np.bincount(j + b_at, copies_a[i], len(ids))
            root = local_groups(len(ids), i, j + b_at)
            hit = np.flatnonzero(n > 0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(ids[root[hit]]), pa.array(n[hit].astype(np.int64))], ["u", "v", "n"])

    found = saved(pairs.select("block_a", "block_b", "body_a", "body_b").mapInArrow(link, "u long, v long, n long"), "vector-links")
    groups = components(found.select("u", "v"))
    counts = found.groupBy("u").agg(F.sum("n").alias("n"))
    heads = distinct.select("label", "v", "vec_id", "copies").join(counts, F.col("vec_id") == F.col("u"), "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    heads = heads.select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    joined = units.join(heads, ["label", "v"]).select(F.col("vec_id").alias("id"), "n_links", "component_id")
    all_ = embeddings.select(F.col("vec_id").cast("long")).join(joined, F.col("vec_id") == F.col("id"), "left")
    return all_.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one to keep."""
    groups = group_near_vectors(load_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
