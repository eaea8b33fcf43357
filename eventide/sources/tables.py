"""Declared schemas of the raw event tables, and readers that never infer them.

Identifiers are read as text (they are zero padded), epoch times as BIGINT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # user actions on items: userId, itemid, categoryId, behavior ('pv', 'cart', 'fav', 'buy'), epoch seconds
    "behavior_log": "userId STRING, itemid STRING, categoryId STRING, behavior STRING, timestamp BIGINT, seq BIGINT",
    # web requests: epoch seconds in eventTime
    "page_views": "ip STRING, userId STRING, eventTime BIGINT, method STRING, url STRING, seq BIGINT",
    # raw login log lines 'userId,loginTime,state,ip'
    "login_lines": "line STRING, seq BIGINT",
    # order life cycle events, epoch milliseconds
    "order_events": "orderId STRING, active STRING, timestamp BIGINT, seq BIGINT",
    # JSON messages as read from a topic
    "raw_messages": "value STRING, received_at TIMESTAMP, seq BIGINT",
    # versions of the area -> 'c1,c2,...' lookup
    "area_snapshots": "version BIGINT, taken_at TIMESTAMP, area STRING, countries STRING",
    # exam score files, one text line per row
    "score_lines": "file_name STRING, line_no INT, line STRING",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one raw table as a stream, schema declared."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
