"""Mixing sources to target weights by hash thresholds.

Every document gets a hash. A source's budget becomes a threshold: documents whose
hash lies below it are taken once more than the others. The threshold is found
without sorting: words are summed by source and hash bucket, the running sum shows
the bucket in which the budget ends, and only that bucket is cut finer. A larger
budget keeps all that a smaller one takes, and reruns take the same documents.

NULL texts have size 0; NULL is a source of its own. Documents without an id are hashed
by their text. Sources are few enough to list on the driver (their names and totals)
and to send to every executor; documents never are, nor are they shuffled by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 60, 12


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a capped source leaves is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, s in enumerate(sizes) if s > 0}
    left = total
    while free:
        weight = sum(weights[i] for i in free)
        capped = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        for i in capped or free:
            targets[i] = float(most * sizes[i]) if capped else left * weights[i] / weight
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        free -= capped
    return targets


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source number, the hash up to which its documents fit the budget.

    ``sized`` holds source_no, size and hash; ``budgets`` source_no and budget, below
    the source's size. The document on the edge is taken if that comes closer.
    """
    open_ = budgets.select("source_no", F.lit(0).cast("bigint").alias("prefix"), F.col("budget").alias("room"))
    shift = HASH_BITS
    while shift > 0:
        inside = sized.join(F.broadcast(open_), "source_no").where(F.shiftright("hash", shift) == F.col("prefix"))
        shift -= BUCKET_BITS
        buckets = inside.groupBy("source_no", "room", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source_no").orderBy("bucket")
        upto = buckets.withColumn("upto", F.sum("words").over(order))
        edge = upto.where(F.col("upto") > F.col("room")).groupBy("source_no").agg(F.min_by(F.struct("bucket", "words", "upto", "room"), "bucket").alias("e"))
        rows = edge.select("source_no", "e.*").collect()
        open_ = sized.sparkSession.createDataFrame(
            [(r.source_no, r.bucket, float(r.room - (r.upto - r.words)), r.words) for r in rows],
            "source_no int, prefix bigint, room double, words bigint",
        )
    closer = F.when(F.col("words") - F.col("room") < F.col("room"), F.col("prefix")).otherwise(F.col("prefix") - 1)
    return open_.select("source_no", closer.alias("threshold"))


def document_hash() -> Column:
    by_id, by_text = (F.xxhash64(F.lit("mix"), c) for c in ("doc_id", "text"))
    return F.shiftrightunsigned(F.when(F.col("doc_id").isNull(), by_text).otherwise(by_id), 64 - HASH_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and hash of every document, saved."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return saved(docs.select("doc_id", "source", size.alias("size"), document_hash().alias("hash")), "document-sizes")


def source_shares(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source (name): source_size, target, and what ``copies`` needs: whole and threshold."""
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    sources = spark.createDataFrame(
        [(i, r.source, s, t, w, t - w * s) for i, (r, s, t, w) in enumerate(zip(totals, sizes, targets, whole))],
        "source_no int, name string, source_size bigint, target double, whole int, budget double",
    )
    numbered = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cut = hash_thresholds(numbered.select("source_no", "size", "hash"), sources.where("budget > 0").select("source_no", "budget"))
    return sources.join(cut, "source_no", "left").select("name", "source_size", "target", "whole", "threshold")


def with_shares(docs: DataFrame, shares: DataFrame, place: Column) -> DataFrame:
    """``docs`` with the columns of their source, and ``copies`` by the hash ``place``."""
    extra = F.coalesce((place <= F.col("threshold")).cast("int"), F.lit(0))
    return docs.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", F.col("whole") + extra)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2) -> DataFrame:
    """Per document: size, its source's size and target, and how often the mix takes it.

    Sources in code-point order (NULL last) get ``weights``, repeated as needed, of
    ``share`` times all words; no source gets more than ``most`` times its own.
    Returns doc_id, source, size, source_size, target, copies.
    """
    sized = document_sizes(docs)
    mixed = with_shares(sized, source_shares(sized, weights, share, most), F.col("hash"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2) -> DataFrame:
    """The rows of ``docs`` that the mix of ``mix_sources`` takes, each as often as it does.

    Other columns are carried along, whatever their names.
    """
    shares = source_shares(document_sizes(docs), weights, share, most)
    packed = docs.select(F.struct("*").alias("row"), "source", document_hash().alias("hash"))
    mixed = with_shares(packed, shares, F.col("hash")).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


MIX_WEIGHTS = [5, 2, 1]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(load_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
