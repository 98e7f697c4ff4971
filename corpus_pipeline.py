"""From crawled documents to encoded training text, in stages.

Each stage takes the documents that its predecessor kept and returns documents with
the same columns; the last one adds the token ids and the text that they decode to.
A stage's result is written below the cluster's shared folder and read again, so a lost
executor never sets the run back further than to the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelink.llm import near_duplicates, quality_grades, repeated_passages, sentencepiece_bpe, source_mixing
from quotelink.llm.store import saved, small_batches
from quotelink.sources.tables import load_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose grade is acceptable with a probability of one half or more."""
    small_batches(spark)
    ratings = quality_grades.ratings_from_labels(load_table(spark, data_dir, "labels"))
    model = quality_grades.train_grades(docs, ratings)
    packed = docs.select(F.struct("*").alias("row"), "text")
    return quality_grades.grade_texts(packed, model).where("acceptable >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by similarities of 0.8 or more.

    Rows are told apart by a number of their own, as ids can repeat or be NULL. A document
    without an id is kept if no other of its group has one. Texts without words are in no
    group; of those, equal rows are kept once.
    """
    numbered = docs.withColumns({"_row": F.monotonically_increasing_id(), "_content": F.xxhash64(*docs.columns)})
    numbered = saved(numbered, "numbered-documents")
    groups = near_duplicates.group_near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "n_shingles", "component_id")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "_content"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = numbered.select("_row", "doc_id", "_content").join(groups, "_row").groupBy(group.alias("group"), wordless.alias("wordless")).agg(F.min(order).alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, if need be with an empty text."""
    kept = repeated_passages.remove_repeats(docs, as_text=True, carried=[c for c in docs.columns if c != "text"])
    new = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight; one that the mix takes twice has two rows."""
    return source_mixing.take_mix(docs, source_mixing.MIX_WEIGHTS)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, and the text decoded from them."""
    return sentencepiece_bpe.encoded_documents(docs, sentencepiece_bpe.model_path())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding and decoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
