"""Relational database tables through Spark's JDBC source and sink.

Reads are split into ranges of a numeric column, read in parallel. The ranges are
half open, ``lo <= c < hi``, so a row on a bound is read by exactly one range, and a
last range for ``c IS NULL`` keeps the rows whose split column is null. Column types are
declared (``customSchema``), never taken from whatever the database reports.
Endpoint, table and credentials are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """``parts`` half-open ranges covering ``[lower, upper]``, then the null range.

    The first range is open below and the last open above, so rows outside the bounds
    the caller measured are still read once.
    """
    parts = max(1, parts)
    width = max(1, (upper - lower + 1 + parts - 1) // parts)
    cuts = [lower + i * width for i in range(1, parts) if lower + i * width <= upper]
    ranges = []
    lo = None
    for cut in cuts + [None]:
        if lo is None and cut is None:
            ranges.append(f"{column} IS NOT NULL")
        elif lo is None:
            ranges.append(f"{column} < {cut}")
        elif cut is None:
            ranges.append(f"{column} >= {lo}")
        else:
            ranges.append(f"{column} >= {lo} AND {column} < {cut}")
        lo = cut
    return ranges + [f"{column} IS NULL"]


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Least and greatest value of ``column``, measured by the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    schema: str,
    split_column: str,
    parts: int,
    properties: dict[str, str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table, once, read as ``parts`` parallel ranges of ``split_column``.

    ``schema`` is the declared column list (``name TYPE, ...``); the result has exactly
    those columns, in that order.
    """
    lo, hi = column_bounds(spark, url, table, split_column, properties)
    predicates = split_predicates(split_column, int(lo), int(hi), parts) if lo is not None else ["1 = 1"]
    opts = dict(properties, customSchema=schema, fetchsize=str(fetch_size))
    df = spark.read.jdbc(url, table, predicates=predicates, properties=opts)
    names = [f.strip().split()[0] for f in schema.split(",")]
    return df.select(*names)


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> DataFrame:
    """Append ``df`` to ``table`` (rows already there stay) and return what was written."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)
    return df


def with_event_time(df: DataFrame, seconds_col: str = "timestamp", out: str = "eventTime") -> DataFrame:
    """Add the UTC instant of an epoch-seconds column (null stays null)."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds_col)))
