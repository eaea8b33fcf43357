"""Text-line sources.

``read_numbered_lines`` reads text files as (file_name, line_no, line) without sending a
whole file through one task: each file split is numbered locally, and the line counts of
the earlier splits of the same file (a table with one row per split) are added on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file name and 1-based line number."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    local = raw.withColumn(
        "_local", F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_order"))
    )
    per_split = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = per_split.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    numbered = local.join(before, ["file_path", "_block"])
    return numbered.select(
        "file_name", (F.col("_before") + F.col("_local")).cast("int").alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text lines (one ``line`` column) of the files under ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of files arriving in a folder, as a stream."""
    return spark.readStream.text(path).withColumnRenamed("value", "line")
