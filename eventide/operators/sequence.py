"""Ordered scans within a key: previous row, position, and carried markers.

Pattern detection needs each key's events in time order: the previous event (for
"two failures in a row"), the position (for numbering an order's history), the latest
marker at or before a row (the start of the current streak) and the first marker at or
after it (the next payment after a create).

A plain ``Window.partitionBy(key)`` puts every row of a key into one task. When one key
may hold a third of all rows, that task holds a third of the data. Here the rows of
*hot* keys are split into time buckets: each (key, bucket) is scanned on its own, and a
bucket summary (one row per bucket: last row, row count, greatest and least marker) is
scanned per key to carry values across bucket edges. The summary has one row per
non-empty bucket, so it is bounded by the time range over the bucket span, not by rows.

A key is hot when it holds at least ``min_rows`` rows, whatever the size of the input, so
no task scans more rows of one key at once. The list of hot keys is broadcast only up to a
counted bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.lookup import MAX_BROADCAST_ROWS
from eventide.session import save_intermediate

BUCKET = "_bucket"


@dataclass(frozen=True)
class HotKeySplit:
    """How to split very frequent keys: bucket width in the unit of the time column."""

    time_span: int
    min_rows: int = 1_000_000


def with_buckets(df: DataFrame, keys: Sequence[str], time_col: str, split: HotKeySplit | None) -> DataFrame:
    """Add the ``_bucket`` column: a time bucket for rows of hot keys, null for all others."""
    if split is None:
        return df.withColumn(BUCKET, F.lit(None).cast("bigint"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    hot = save_intermediate(counts.where(F.col("_key_rows") >= split.min_rows).select(*keys, F.lit(True).alias("_hot")), "hot-keys")
    tagged = df.join(F.broadcast(hot) if hot.count() <= MAX_BROADCAST_ROWS else hot, list(keys), "left")
    bucket = F.when(F.col("_hot"), F.floor(F.col(time_col) / F.lit(split.time_span)))
    return tagged.withColumn(BUCKET, bucket.cast("bigint")).drop("_hot")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    position: str | None = None,
    forward: tuple[str, Column] | None = None,
    backward: tuple[str, Column] | None = None,
) -> DataFrame:
    """Scan each key's rows in ``order`` over a DataFrame that carries ``_bucket``.

    Adds, per row:
      * ``prev_<c>`` for each column in ``previous``: the value on the key's previous row;
      * ``position``: the 1-based row number within the key;
      * ``forward = (name, marker)``: the greatest non-null marker at or before the row;
      * ``backward = (name, marker)``: the least non-null marker at or after the row.
    Markers must grow with ``order`` (a struct led by the order columns) for "greatest at or
    before" to mean "latest", and "least at or after" to mean "next".
    """
    keys, order = list(keys), list(order)
    part = keys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    # Rows of equal order are scanned in any order, so each sees the markers of all of them.
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    w_desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    running_desc = w_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    out = df.withColumn("_rn", F.row_number().over(w))
    for c in previous:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    if forward is not None:
        out = out.withColumn("_fwd", F.max(forward[1]).over(running))
    if backward is not None:
        out = out.withColumn("_bwd", F.min(backward[1]).over(running_desc))

    # Bucket summaries of hot keys, carried across bucket edges.
    hot_rows = df.where(F.col(BUCKET).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous:
        aggs.append(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in previous])).alias("_last"))
    if forward is not None:
        aggs.append(F.max(forward[1]).alias("_fmax"))
    if backward is not None:
        aggs.append(F.min(backward[1]).alias("_bmin"))
    summary = hot_rows.groupBy(*part).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc())
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.sum("_n").over(before).alias("_c_n")]
    if previous:
        carried.append(F.lag("_last").over(wk).alias("_c_last"))
    if forward is not None:
        carried.append(F.max("_fmax").over(before).alias("_c_f"))
    if backward is not None:
        carried.append(F.min("_bmin").over(after).alias("_c_b"))
    carry = summary.select(*part, *carried)
    out = out.join(carry, part, "left")

    first = F.col("_rn") == 1
    for c in previous:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col("_c_last")[f"v_{c}"]).otherwise(F.col(f"_lag_{c}")))
    if position is not None:
        out = out.withColumn(position, (F.col("_rn") + F.coalesce(F.col("_c_n"), F.lit(0))).cast("int"))
    if forward is not None:
        out = out.withColumn(forward[0], F.greatest(F.col("_fwd"), F.col("_c_f")))
    if backward is not None:
        out = out.withColumn(backward[0], F.least(F.col("_bwd"), F.col("_c_b")))
    helper = ["_rn", "_n", "_c_n", "_c_last", "_c_f", "_c_b", "_fwd", "_bwd"] + [f"_lag_{c}" for c in previous]
    return out.drop(*[h for h in helper if h in out.columns])
