"""Document fingerprints by spot signatures, in DataFrame functions only.

A signature is a very common word and the up to three words that follow it before the
next common word: such chains run through prose and are rare in menus and lists. A
fingerprint is the set of a text's signatures as 32-bit hashes. Two fingerprints are
as alike as their sets (Jaccard); sets whose lengths alone keep them below a wanted
likeness are not compared. ``alike_fingerprints`` finds all pairs above a likeness: it
looks only at sets of neighbouring lengths that share one of their rarest signatures.

A text without any chain has itself as its only signature. NULL and empty texts have
an empty set; two empty sets are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotelink.llm.store import saved
from quotelink.sources.tables import load_table

# Very common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that for with on as are by "
    "le la les de des du et un une est que "
    "der die das und ein eine zu von mit ist "
    "el los las y en por con es"
).split()
CHAIN = 3
# Line ends and tabs part words; the marks after them are left out.
MARKS = "\n\r\t.,;:!?\"'()[]{}|*#%$&"


def signatures(text: Column) -> Column:
    """The fingerprint of a text as an ascending array of distinct hashes."""
    words = F.concat(F.lit(" "), F.translate(F.lower(text), MARKS, "   "), F.lit(" "))
    spots = F.split(words, f" (?=(?:{'|'.join(ANCHORS)}) )")
    chains = F.transform(F.slice(spots, 2, F.greatest(F.size(spots), F.lit(1))), lambda s: F.substring_index(F.rtrim(s), " ", CHAIN + 1))
    chains = F.filter(chains, lambda s: F.contains(s, F.lit(" ")))
    chains = F.when(F.size(chains) > 0, chains).when(text != "", F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda s: F.hash(s))))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints, or 0 if their lengths rule out ``at_least``."""
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(long == 0, 1.0)
        .when((short == 0) | (short < at_least * long), 0.0)
        .otherwise(shared / (short + long - shared))
    )


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in ascending order."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))), " ")


def fingerprint_classes(prints: DataFrame) -> DataFrame:
    """One row for each different non-empty fingerprint (doc_id, found): class_id, its smallest doc_id, found and n_docs.

    Documents without an id count in ``n_docs``; a class of such documents only is left out.
    """
    classes = prints.where(F.size("found") > 0).groupBy("found").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_docs"))
    return classes.where("class_id IS NOT NULL").select("class_id", "found", "n_docs")


def alike_fingerprints(classes: DataFrame, at_least: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints (class_id, found) with a likeness of ``at_least`` (above 0) or more.

    Returns class_id and other_id, the shorter set first (of equal lengths, the smaller id),
    and their likeness. Sets this alike share one of the rarest signatures of each, so that
    only these are joined on. Lengths are parted so that a set's partners lie in its own part
    or the next one. Copies of one text are one class, however many they are.
    """
    spots = classes.select("class_id", F.size("found").alias("n"), F.explode("found").alias("spot"))
    spread = spots.groupBy("spot").agg(F.count("*").alias("n_classes"))
    ranked = spots.join(spread, "spot").groupBy("class_id", "n").agg(F.array_sort(F.collect_list(F.struct("n_classes", "spot"))).alias("ranked"))
    # Rounding may only ever lengthen a prefix or move both lengths of a pair the same way.
    prefix = (F.col("n") - F.ceil(F.col("n") * at_least - 1e-9) + 1).cast("int")
    part = F.floor(F.log("n") / -F.log(F.lit(at_least)) + 1e-9) if at_least < 1 else F.col("n")
    rare = ranked.select("class_id", "n", part.alias("part"), F.explode(F.slice("ranked", 1, prefix)).alias("rare"))
    rare = saved(rare.select("class_id", "n", "part", "rare.spot"), "rare-signatures")
    longer = rare.select(F.col("class_id").alias("other_id"), F.col("n").alias("other_n"), "spot", F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    in_order = F.struct("n", "class_id") < F.struct(F.col("other_n").alias("n"), F.col("other_id").alias("class_id"))
    near = in_order & (F.col("n") >= F.col("other_n") * at_least - 1e-9)
    pairs = rare.join(longer, ["spot", "part"]).where(near).select("class_id", "other_id").distinct()
    found = pairs.join(classes.select("class_id", "found"), "class_id")
    found = found.join(classes.select(F.col("class_id").alias("other_id"), F.col("found").alias("other_found")), "other_id")
    alike = found.select("class_id", "other_id", likeness(F.col("found"), F.col("other_found"), at_least).alias("likeness"))
    return alike.where(F.col("likeness") >= at_least)


def next_ids(ids: DataFrame) -> DataFrame:
    """For each distinct doc_id the next smaller one; the largest follows the smallest.

    Ids are dealt out by range, so each task looks only at its own stretch; stretches
    meet at their ends, of which there is one pair for each task.
    """
    ranged = saved(ids.select("doc_id").repartitionByRange("doc_id").withColumn("stretch", F.spark_partition_id()), "id-order")
    ends = ranged.groupBy("stretch").agg(F.max("doc_id").alias("last"))
    before = ends.select("stretch", F.lag("last").over(Window.orderBy("stretch")).alias("below"), F.max("last").over(Window.partitionBy()).alias("top"))
    inside = ranged.withColumn("next_id", F.lag("doc_id").over(Window.partitionBy("stretch").orderBy("doc_id")))
    return inside.join(F.broadcast(before), "stretch").select("doc_id", F.coalesce("next_id", "below", "top").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text (distinct doc_id, text) and a copy whose second half comes from the next text.

    The next document is the one with the next smaller id. Returns doc_id, n_chars,
    edited (text), found and edited_found (fingerprints), near_edited and near_next.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = saved(texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), signatures(F.col("text")).alias("found")), "fingerprints")
    order = next_ids(prints).join(prints.select("doc_id", "n_chars"), "doc_id")
    order = saved(order.select("doc_id", "next_id", F.floor(F.col("n_chars") / 2).cast("int").alias("half")), "next-ids")
    # Each text sends its beginning to the document that it follows; texts themselves move once.
    sent = texts.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), "half"), "doc_id")
    sent = sent.select("to", F.expr("substring(text, 1, half)").alias("piece"))
    kept = F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 2) as int))")
    edited = texts.join(sent, F.col("doc_id") == F.col("to")).select("doc_id", F.concat(kept, "piece").alias("edited"))
    edited = edited.withColumn("edited_found", signatures(F.col("edited")))
    after = order.select("doc_id", "next_id").join(prints.select(F.col("doc_id").alias("next_id"), F.col("found").alias("next_found")), "next_id")
    both = edited.join(prints, "doc_id").join(after, "doc_id")
    return both.select(
        "doc_id", "n_chars", "edited", "found", "edited_found",
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike they are."""
    compared = compare_with_edits(load_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("found")).alias("fingerprint"), fingerprint_text(F.col("edited_found")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )
