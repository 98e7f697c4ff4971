"""The post feed as a stream, and deduplication of redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from quotelink.functions import epoch_seconds, one_host
from quotelink.session import configure

POST_SCHEMA = StructType(
    [
        StructField("post_id", LongType(), False),
        StructField("url", StringType()),
        StructField("time", StringType()),
        StructField("quotes", ArrayType(StringType())),
        StructField("links", ArrayType(StringType())),
        StructField("crawl_ts", TimestampType(), False),
    ]
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def post_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``path`` (oldest first).

    Every micro-batch commits all partitions of the state, so its cost has a fixed part:
    ``bytes_per_batch`` fills batches by size, however small the files are.
    Commits write the changes to the state; whole snapshots follow in the background.
    The state's rows are not counted, which would take a lookup for each write.
    """
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    reader = spark.readStream.schema(POST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def unique_post_stream(feed: DataFrame) -> DataFrame:
    """Each post_id once, however late a copy arrives (keyed state, kept for good)."""
    return feed.dropDuplicates(["post_id"])


def resolved_posts(feed: DataFrame, *columns: str, tz: str = "UTC") -> DataFrame:
    """``post_id`` and the given columns of the feed, with ``host`` and ``ts`` resolved as in batch.

    Copies are still in. Spark shuffles whole rows to find them, and computes a column
    anew wherever a later step of the same task uses it: so choose the columns and the
    posts that a job needs first, and drop the copies (``unique_post_stream``) then.
    """
    resolved = {"host": one_host("url"), "ts": epoch_seconds("time", tz)}
    return feed.select("post_id", *[resolved[c].alias(c) if c in resolved else F.col(c) for c in columns])
