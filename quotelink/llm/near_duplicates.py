"""Near-duplicate documents by MinHash banding, confirmed on whole shingle sets.

A document is the set of its distinct word shingles. Equal sets are merged first. The
others get many minima of universal hashes, cut into bands; documents that agree on a
band share a bucket. In a bucket each document is compared with one member of another
group: first by signature, then on the full sets. Links join groups by large-star and
small-star steps, and the search goes on with other members while it finds links. By
then copies are one group. Buckets that still hold several groups are searched whole,
by signature and then by set, so that no link between two groups is lost.

The bands follow from the similarity asked for: two documents that just reach it share
no bucket with a probability of two in a million at most, more similar ones with less.

NULL texts and texts without words have an empty set and are linked with nothing.
Rows with the same id must have the same text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quotelink.llm.components import components
from quotelink.llm.store import ranges, saved, small_batches, text_slices
from quotelink.llm.words import scrambled, word_hashes
from quotelink.sources.tables import load_table

SHINGLE_WORDS = 5
MISSED, MOST_MINIMA = 2e-6, 170
# A chunk of a large bucket holds about so many shingles; each member counts for some more.
CHUNK_SHINGLES, MEMBER_SHINGLES = 2_000_000, 1000
# So many documents are unpacked at once.
SKETCHED = 500
ODD = np.uint64(0x9E3779B97F4A7C15)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of minima in each, for links from ``percent`` on.

    The longest bands (fewest chance meetings) of which ``MOST_MINIMA`` suffice to miss
    no more than ``MISSED`` of the pairs at that similarity.
    """
    similarity = min(percent, 99) / 100
    shapes = [(math.ceil(math.log(MISSED) / math.log1p(-(similarity**rows))), rows) for rows in range(1, 21)]
    return max((s for s in shapes if s[0] * s[1] <= MOST_MINIMA), key=lambda s: s[1], default=shapes[0])


def hash_functions(n: int) -> np.ndarray:
    """Factor (odd) and summand of each of ``n`` universal hash functions."""
    return np.random.default_rng(23).integers(0, 2**32, (n, 2)).astype(np.uint32) | np.array([1, 0], np.uint32)


def shingle_sets(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes."""
    raw = [t.encode() for t in texts]
    words, n_words = word_hashes(np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64))
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * ODD + words[k : k + len(rolled)]
    rolled = scrambled(rolled)
    out, end = [], 0
    for n in n_words.tolist():
        start, end = end, end + n
        if n >= width:
            out.append(np.unique(rolled[start : end - width + 1]))
        elif n:
            whole = xxhash.xxh64_intdigest(words[start:end].tobytes(), seed=n)
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def minima(sets: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over every set (none may be empty)."""
    sizes = np.array([len(s) for s in sets])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    out = np.empty((len(hashes), len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for k, (a, b) in enumerate(hashes):
        np.multiply(values, a, out=hashed)
        hashed += b
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out


def sketch(batches: Iterator[pa.RecordBatch], percent: int = 85) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the set, band keys and a signature of one byte for each minimum."""
    n_bands, n_rows = band_shape(percent)
    hashes = hash_functions(n_bands * n_rows)
    for batch in (b.slice(s, SKETCHED) for b in batches for s in range(0, b.num_rows, SKETCHED)):
        at = 0
        for texts in text_slices([t or "" for t in batch.column(1).to_pylist()], 1_000_000):
            ids = batch.column(0).slice(at, len(texts))
            at += len(texts)
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            signatures: list = [None] * len(sets)
            if full:
                least = minima([sets[i] for i in full], hashes)
                keys = np.zeros((n_bands, len(full)), np.uint64)
                for k in range(n_rows):
                    keys = scrambled(keys * ODD + least[k::n_rows])
                for i, key, low in zip(full, keys.T.view(np.int64), least.T.astype(np.uint8)):
                    bands[i], signatures[i] = key, low.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "signature"],
            )


@F.arrow_udf(ArrayType(LongType()))
def shingles_of(texts: pa.Array) -> pa.Array:
    sets = [s for part in text_slices([t or "" for t in texts.to_pylist()]) for s in shingle_sets(part)]
    return pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))


def least_agreement(percent: int) -> float:
    """On how many minima the signatures of linked sets agree, less 4.5 standard deviations."""
    n, similarity = math.prod(band_shape(percent)), percent / 100
    return n * similarity - 4.5 * (n * similarity * (1 - similarity)) ** 0.5


def signature_rows(signatures: pa.Array, percent: int) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, math.prod(band_shape(percent)))


def agreement(percent: int):
    """Whether two signatures agree on as many minima as those of linked sets."""
    least = least_agreement(percent)

    @F.arrow_udf("boolean")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((signature_rows(a, percent) == signature_rows(b, percent)).sum(1) >= least)

    return agree


def bucket_pairs(members: DataFrame, turn: int) -> DataFrame:
    """For each member (bucket, doc, group) one from another group of its bucket, as distinct pairs.

    Two aggregates choose whom a bucket's members meet: the member with the smallest
    hash, and for its own group the smallest hash of the other groups.
    """
    order = F.xxhash64(F.lit(turn), "bucket", "doc") if turn else F.col("doc")
    one = F.struct(order.alias("order"), "doc", "group")
    first = members.groupBy("bucket").agg(F.min(one).alias("first"), F.min("group").alias("low"), F.max("group").alias("high"))
    open_ = members.join(first.where("low < high").select("bucket", "first"), "bucket")
    second = open_.where(F.col("group") != F.col("first.group")).groupBy("bucket").agg(F.min(one).alias("second"))
    met = F.when(F.col("group") == F.col("first.group"), F.col("second.doc")).otherwise(F.col("first.doc"))
    if turn == 0:
        # Every set is still a group of its own: all meet the first.
        met, joined = F.col("first.doc"), open_
    else:
        joined = open_.join(second, "bucket")
    pairs = joined.select(F.least("doc", met).alias("a"), F.greatest("doc", met).alias("b"))
    return pairs.where("a < b").distinct()


def links_between_groups(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between documents of different groups that share a bucket.

    All pairs whose signatures agree are compared on their full sets, inside the tasks.
    Of the links between two groups a task returns one: enough to join them, and never
    more rows than it has members. A bucket is cut by hash into chunks of about
    ``CHUNK_SHINGLES``; a task holds one bucket, or two chunks of a larger one.
    """
    least = least_agreement(percent)

    def compare(bucket: pa.Table) -> pa.Table:
        docs, groups = bucket["doc"].to_numpy(), bucket["group"].to_numpy().copy()
        rows, shingles = signature_rows(bucket["signature"], percent), bucket["shingles"].combine_chunks()
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        values = np.unique(shingles.flatten().to_numpy(), return_inverse=True)[1]
        mark = np.zeros(len(values), bool)
        found = []
        for k in range(len(docs) - 1):
            agree = (rows[k + 1 :] == rows[k]).sum(1) >= least
            near = k + 1 + np.flatnonzero(agree & (groups[k + 1 :] != groups[k]))
            if not len(near):
                continue
            own = values[starts[k] : starts[k] + sizes[k]]
            mark[own] = True
            hits = mark[values[ranges(starts[near], sizes[near])]]
            mark[own] = False
            both = np.add.reduceat(hits, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            for j in near[100 * both >= percent * (sizes[k] + sizes[near] - both)]:
                if groups[j] != groups[k]:
                    found.append((docs[k], docs[j]))
                    groups[groups == groups[j]] = groups[k]
        u, v = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"u": u, "v": v})

    room = F.sum(F.col("n_shingles") + MEMBER_SHINGLES) / CHUNK_SHINGLES
    cut = members.groupBy("bucket").agg(F.ceil(room).alias("chunks"), F.min("group").alias("low"), F.max("group").alias("high"))
    placed = members.join(cut.where("low < high").select("bucket", "chunks"), "bucket")
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("doc"), "chunks"))
    # Each chunk meets every other one; the only chunk of a bucket meets itself.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: (c != F.col("chunk")) | (F.col("chunks") == 1))
    placed = placed.withColumn("other", F.explode(others))
    placed = placed.select("bucket", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "doc", "group")
    whole = placed.join(signatures, "doc").join(sets, "doc")
    return whole.groupBy("bucket", "one", "two").applyInArrow(compare, "u long, v long")


def group_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents (doc_id integer, text) linked by 100 * shared >= percent * united shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(docs.mapInArrow(lambda batches: sketch(batches, percent), "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"), "sketches")
    same = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc"))
    heads = sketches.join(same, F.col("doc_id") == F.col("doc"), "left_semi")
    placed = heads.select(F.col("doc_id").alias("doc"), "n_shingles", F.posexplode("bands").alias("band", "key"))
    placed = placed.select("doc", "n_shingles", F.xxhash64("band", "key").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(placed.join(shared, "bucket", "left_semi"), "buckets")

    # Only documents that share a bucket need their full sets.
    named = members.select("doc").distinct()
    # Repeated rows go first: the join has sorted the texts, but the far larger sets would be shuffled and sorted anew.
    sets = docs.join(named, F.col("doc_id") == F.col("doc"), "left_semi").select(F.col("doc_id").alias("doc"), "text").dropDuplicates(["doc"])
    sets = saved(sets.select("doc", shingles_of("text").alias("shingles")), "shingle-sets")
    signatures = heads.select(F.col("doc_id").alias("doc"), "signature").dropDuplicates(["doc"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        for side in ("b", "a"):
            pairs = pairs.join(sets.select(F.col("doc").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        both = F.size(F.array_intersect("set_a", "set_b"))
        united = F.size("set_a") + F.size("set_b") - both
        return saved(pairs.where(100 * both >= percent * united).select(F.col("a").alias("u"), F.col("b").alias("v")), "links")

    def joined(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Every linked document with the smallest of its group, and the members of buckets by group."""
        groups = components(links)
        grouped = members.join(groups, F.col("doc") == F.col("node"), "left").select("bucket", "doc", "n_shingles", F.coalesce("component", "doc").alias("group"))
        return groups.select(F.col("node").alias("u"), F.col("component").alias("v")).where("u > v"), grouped

    agree = agreement(percent)
    grouped = members.withColumn("group", F.col("doc"))
    links, turn = None, 0
    while True:
        pairs = bucket_pairs(grouped, turn)
        for side in ("a", "b"):
            pairs = pairs.join(signatures.select(F.col("doc").alias(side), F.col("signature").alias(f"signature_{side}")), side)
        found = linked(pairs.where(agree("signature_a", "signature_b")).select("a", "b"))
        if found.isEmpty():
            break
        links, grouped = joined(found if links is None else links.unionByName(found))
        turn += 1
    found = saved(links_between_groups(grouped, signatures, sets, percent), "links")
    if not found.isEmpty():
        links, _ = joined(found if links is None else links.unionByName(found))
    whole = sketches.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
    if links is not None:
        whole = whole.join(links, F.col("doc") == F.col("u"), "left").select("doc_id", "n_shingles", F.coalesce("v", "doc").alias("doc"))
    return whole.select("doc_id", "n_shingles", F.coalesce("doc", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    groups = group_near_duplicates(load_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
