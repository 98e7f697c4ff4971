"""Export order: number the rows of a result in the order its text output uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelink.session import ensure_checkpoint_dir


def order_results(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``, the 1-based position of each row in the order of ``keys``.

    A global ``row_number`` window would pull every row into one task. Instead rows
    are range-partitioned and sorted on the keys, each partition is numbered
    locally, and partition offsets come from a table of one count per partition.
    The numbered rows are checkpointed first: both uses must see the same partitions,
    and range partitioning draws a new sample each time it runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("rank"),
        *df.columns,
    )
