"""Text outputs: headerless, unquoted lines, one per result row.

``degree`` rows are ``host<TAB>degree``, ``edge`` rows ``host_a,host_b<TAB>first_ts``
and ``quotes`` rows ``ts,host<TAB>content``. Values are written verbatim (the CSV
writer would trim and escape them). Writing fails if the folder already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_FORMATS = {
    "degree": (["host"], lambda: F.concat_ws("\t", "host", F.col("degree").cast("string"))),
    "edge": (
        ["host_a", "host_b"],
        lambda: F.concat(F.col("host_a"), F.lit(","), F.col("host_b"), F.lit("\t"), F.col("first_ts").cast("string")),
    ),
    "quotes": (
        ["ts", "host"],
        lambda: F.concat(F.col("ts").cast("string"), F.lit(","), F.col("host"), F.lit("\t"), F.col("content")),
    ),
    "sentiment": (
        ["ts", "host"],
        lambda: F.concat(F.col("ts").cast("string"), F.lit(","), F.col("host"), F.lit("\t"), F.col("sentiment").cast("string")),
    ),
}


def result_lines(df: DataFrame, kind: str, order: list[Column] | None = None) -> DataFrame:
    """The output lines of a result, in export order (default: its key columns)."""
    keys, line = LINE_FORMATS[kind]
    return df.orderBy(*(order or keys)).select(line().alias("value"))


def write_results(df: DataFrame, path: str, kind: str, order: list[Column] | None = None) -> None:
    """Write ``df`` as text lines of the given kind to a new folder ``path``.

    The global sort is a range-partitioned sort, so part files hold consecutive
    runs of the export order and no single task sorts everything.
    """
    result_lines(df, kind, order).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written result folder, as column ``line``; only a line feed ends one."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def parse_degree_lines(lines: DataFrame) -> DataFrame:
    parts = F.split("line", "\t")
    return lines.select(F.get(parts, 0).alias("host"), F.get(parts, 1).cast("bigint").alias("degree"))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    pair = F.substring_index("line", "\t", 1)
    return lines.select(
        F.substring_index(pair, ",", 1).alias("host_a"),
        F.regexp_extract(pair, r"^[^,]*,(.*)$", 1).alias("host_b"),
        F.substring_index("line", "\t", -1).cast("bigint").alias("first_ts"),
    )


def parse_keyed_lines(lines: DataFrame, value: str, value_type: str = "string") -> DataFrame:
    """``ts,host<TAB>value`` lines back to columns (the host holds no comma or TAB)."""
    key = F.substring_index("line", "\t", 1)
    return lines.select(
        F.substring_index(key, ",", 1).cast("bigint").alias("ts"),
        F.substring_index(key, ",", -1).alias("host"),
        F.expr("substring(line, instr(line, '\t') + 1)").cast(value_type).alias(value),
    )
