"""Dimension lookups: inverting an area table and joining it to facts.

The lookup is stored as ``area -> 'c1,c2,...'``. Inverted, it maps each country code to
one area: items are split at commas without trimming, empty items are dropped, and a
code listed under several areas takes the greatest area name, so a message is never
duplicated by the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (rows) joined by broadcast; bigger ones take a shuffled join.
MAX_BROADCAST_ROWS = 1_000_000


def invert_areas(snapshots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., countryCode, area`` with one area per code within each ``by`` group."""
    items = snapshots.select(*by, "area", F.explode(F.split(F.col("countries"), ",", -1)).alias("countryCode"))
    items = items.where(F.col("countryCode") != "")
    return items.groupBy(*by, "countryCode").agg(F.max("area").alias("area"))


def lookup_join(
    facts: DataFrame, dim: DataFrame, key: str | Sequence[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Left join of ``facts`` to a dimension unique in ``key``; a miss keeps the row.

    The dimension is broadcast only after counting it; past ``max_broadcast_rows`` the join
    is left to a shuffled plan.
    """
    small = dim.count() <= max_broadcast_rows
    return facts.join(F.broadcast(dim) if small else dim, key, "left")


def as_of_versions(versions: DataFrame, version_col: str = "version", time_col: str = "taken_at") -> DataFrame:
    """The interval each version is in force: ``version, valid_from, valid_to`` (to is
    exclusive, null for the newest). A missing version number needs no care: the version
    before it stays in force until the next one present. One row per version, so small."""
    per_version = versions.groupBy(version_col).agg(F.min(time_col).alias("valid_from"))
    ordered = Window.orderBy(F.col("valid_from"), F.col(version_col))
    return per_version.withColumn("valid_to", F.lead("valid_from").over(ordered)).select(
        version_col, "valid_from", "valid_to"
    )


def as_of_join(
    facts: DataFrame,
    intervals: DataFrame,
    time_col: str,
    version_col: str = "version",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``version_col``: the version in force at each fact's ``time_col`` (null before
    the first, or when the time is null). ``intervals`` comes from ``as_of_versions``.

    The intervals are trimmed to the facts' time range and joined on time buckets: each
    interval is listed under the buckets it covers and each fact meets only the intervals
    of its own bucket. Up to ``max_broadcast_rows`` listed intervals are broadcast.
    """
    lo, hi = facts.select(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return facts.withColumn(version_col, F.lit(None).cast("bigint"))
    near = intervals.where(
        (F.col("valid_from") <= F.lit(hi)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(lo)))
    )
    n = near.count()
    return _bucketed_as_of_join(facts, near, time_col, version_col, lo, hi, max(n, 1), 2 * n <= max_broadcast_rows)


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def _bucketed_as_of_join(
    facts: DataFrame, near: DataFrame, time_col: str, version_col: str, lo, hi, n: int, small: bool
) -> DataFrame:
    """The as-of join as an equi-join on time buckets plus the interval condition.

    Intervals do not overlap, so with about as many buckets as intervals the listed
    (interval, bucket) rows number at most intervals + buckets.
    """
    lo_us = int(facts.sparkSession.range(1).select(_micros(F.lit(lo))).first()[0])
    hi_us = int(facts.sparkSession.range(1).select(_micros(F.lit(hi))).first()[0])
    width = max(1, -(-(hi_us - lo_us + 1) // n))
    start = F.greatest(_micros(F.col("valid_from")), F.lit(lo_us))
    end = F.least(F.coalesce(_micros(F.col("valid_to")), F.lit(hi_us + 1)), F.lit(hi_us + 1))
    first_b = F.floor((start - F.lit(lo_us)) / F.lit(width))
    last_b = F.floor((end - F.lit(1) - F.lit(lo_us)) / F.lit(width))
    listed = near.select(
        version_col, "valid_from", "valid_to", F.explode(F.sequence(first_b, last_b)).alias("_b")
    )
    t = F.col(f"_f.{time_col}")
    listed = F.broadcast(listed) if small else listed
    tagged = facts.withColumn("_b", F.floor((_micros(F.col(time_col)) - F.lit(lo_us)) / F.lit(width)))
    cond = (
        (F.col("_f._b") == F.col("_iv._b"))
        & (t >= F.col("_iv.valid_from"))
        & (F.col("_iv.valid_to").isNull() | (t < F.col("_iv.valid_to")))
    )
    joined = tagged.alias("_f").join(listed.alias("_iv"), cond, "left")
    return joined.select(*[F.col(f"_f.{c}") for c in facts.columns], F.col(f"_iv.{version_col}").alias(version_col))
