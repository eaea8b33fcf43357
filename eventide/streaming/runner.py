"""Reading what the streams have written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sink(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All rows a sink has written, one folder per micro-batch."""
    return spark.read.schema(schema).parquet(f"{sink_dir}/*")
