"""Output tables written by micro-batches.

Nothing here deletes or overwrites. A changelog table keeps each micro-batch's
changed rows under ``batch_id=N``, in an attempt folder of its own. Spark replays
a micro-batch with the same input and restored state, so a replay whose batch
already committed writes nothing, and an attempt that never committed is ignored
by readers. The current table is, per key, the row of the latest batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed(spark: SparkSession, folder: str) -> bool:
    """True when some attempt below ``folder`` finished writing (has ``_SUCCESS``)."""
    try:
        spark.read.text(f"{folder}/*/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _attempt() -> str:
    return f"attempt={time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def write_changes(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's changed rows under ``batch_id``, once."""
    folder = f"{path}/batch_id={batch_id}"
    if committed(df.sparkSession, folder):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/{_attempt()}")


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("attempt")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (an aggregate, not a window)."""
    log = _log(spark, path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_groups(spark: SparkSession, path: str, group: list[str]) -> DataFrame:
    """Rows of each group's latest batch, for outputs that replace a whole group."""
    log = _log(spark, path)
    last = log.groupBy(*group).agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, [*group, "batch_id"], "left_semi").drop("batch_id")


def merge_into(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], batch_id: int) -> None:
    """Upsert ``changes`` by ``keys`` into the merged table at ``path`` as batch ``batch_id``.

    Only the changes are written, so a batch costs no more as the table grows.
    """
    values = [c for c in changes.columns if c not in keys]
    write_changes(changes.select(F.struct(*keys).alias("key"), F.struct(*values).alias("row")), batch_id, path)


def merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged table at ``path``: per key, the row of the latest batch."""
    return current_rows(spark, path, ["key"]).select("key.*", "row.*")
