"""Event patterns within a key, in (time, seq) order.

* ``adjacent_pairs``: N adjacent events that all satisfy a predicate and lie less than
  ``within`` apart (a longer run gives one for each of its last events);
* ``after_run``: events of another kind right after such a run, however much later;
* ``streaks``: maximal runs of such linked events, with their length;
* ``followed_within``: each start event with the first end event after it within a bound;
* ``followed_by``: each start event with the first end event after it, when it comes
  less than ``within`` later; starts without one are the unmatched (timed-out) starts.

``seq`` breaks time ties in arrival order. Rows with equal ``seq`` are copies of one
delivery and are scanned as separate, adjacent events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import BUCKET, HotKeySplit, ordered_scan, with_buckets

# Width of a time bucket, in multiples of the time a pattern may span.
BUCKET_REACHES = 60


def with_borders(df: DataFrame, time_col: str, reach: int, later: bool, reaches: int | None = None) -> DataFrame:
    """Cut the time line into short buckets that overlap by ``reach``, in one pass.

    Adds ``_bucket`` and ``_copy``. Every row is in its own bucket; a row less than ``reach`` before
    the end of it (``later``), or after its start (not ``later``), is copied to the next or previous
    one. So what lies within ``reach`` before or after a row is always in the row's own bucket,
    and a very frequent key is spread over as many tasks as it has buckets. A bucket is
    ``reaches`` times ``reach`` wide (by default ``BUCKET_REACHES``).
    """
    width = (reaches or BUCKET_REACHES) * reach
    own = F.floor(F.col(time_col) / width)
    offset = F.pmod(F.col(time_col), F.lit(width))
    near = offset >= width - reach if later else offset < reach
    other = own + (1 if later else -1)
    places = F.when(near, F.array(own, other)).otherwise(F.array(own))
    return df.select("*", F.posexplode(places).alias("_copy", BUCKET)).withColumn("_copy", F.col("_copy") > 0)


def adjacent_pairs(
    events: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    seq_col: str,
    predicate: Column,
    within: int,
    carry: tuple[str, ...] = (),
    times: int = 2,
) -> DataFrame:
    """Rows ``key..., first_<time>, last_<time>, first_<c>, last_<c>`` for each linked run.

    A run is ``times`` adjacent events that all satisfy ``predicate``, the last less than ``within``
    after the first. ``key`` is one column or several. Every event takes part in the ordering; one
    that fails ``predicate`` (a null counts as false) breaks the run around it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    flagged = with_borders(events.withColumn("_ok", F.coalesce(predicate, F.lit(False))), time_col, within, later=True)
    w = Window.partitionBy(*keys, BUCKET).orderBy(time_col, seq_col)
    before = times - 1
    scanned = flagged.select(
        *keys, "_copy", time_col, *[c for c in carry if c not in keys],
        F.lag(time_col, before).over(w).alias("_first"),
        *[F.lag(c, before).over(w).alias(f"_first_{c}") for c in carry],
        F.min("_ok").over(w.rowsBetween(-before, 0)).alias("_run"),
    )
    linked = ~F.col("_copy") & F.col("_run") & (F.col(time_col) - F.col("_first") < F.lit(within))
    return scanned.where(linked).select(
        *keys,
        F.col("_first").alias(f"first_{time_col}"),
        F.col(time_col).alias(f"last_{time_col}"),
        *[F.col(f"_first_{c}").alias(f"first_{c}") for c in carry],
        *[F.col(c).alias(f"last_{c}") for c in carry],
    )


def after_run(
    events: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    predicate: Column,
    is_next: Column,
    within: int,
    times: int,
    split: HotKeySplit | None = None,
) -> DataFrame:
    """The events that satisfy ``is_next`` and come right after ``times`` adjacent events that satisfy
    ``predicate``, the last of these less than ``within`` after the first.

    Adds ``first_<time>`` and ``last_<time>`` of the run. The event itself may follow at any later time.
    """
    flagged = events.withColumn("_ok", F.coalesce(predicate, F.lit(False)))
    w = Window.partitionBy(key, BUCKET).orderBy(time_col, seq_col)
    first = F.lag(time_col, times - 1).over(w)
    run = F.min("_ok").over(w.rowsBetween(1 - times, 0)) & (F.col(time_col) - first < F.lit(within))
    # Copies of an event have the same time and place, but may end different runs: the row number keeps their order.
    ended = with_borders(flagged, time_col, within, later=True).select(
        *events.columns, "_copy", F.when(run, first).alias("_first"), F.row_number().over(w).alias("_at")
    )
    bucketed = with_buckets(ended.where(~F.col("_copy")).drop("_copy"), [key], time_col, split)
    scanned = ordered_scan(bucketed, [key], [time_col, seq_col, "_at"], previous=("_first", time_col))
    return scanned.where(is_next & F.col("prev__first").isNotNull()).select(
        *events.columns, F.col("prev__first").alias(f"first_{time_col}"), F.col(f"prev_{time_col}").alias(f"last_{time_col}")
    )


def followed_within(
    events: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    is_start: Column,
    is_end: Column,
    within: int,
    reaches: int | None = None,
) -> DataFrame:
    """Every start event with ``end_time``, the first end event after it less than ``within`` later,
    and ``matched``; without such an end ``end_time`` is null. One pass over the events.
    """
    flagged = events.withColumn("_start", F.coalesce(is_start, F.lit(False))).withColumn("_end", F.coalesce(is_end, F.lit(False)))
    placed = with_borders(flagged.where(F.col("_start") | F.col("_end")), time_col, within, later=False, reaches=reaches)
    after = Window.partitionBy(key, BUCKET).orderBy(F.col(time_col).desc(), F.col(seq_col).desc())
    end = F.min(F.when(F.col("_end"), F.col(time_col))).over(after.rowsBetween(Window.unboundedPreceding, -1))
    found = placed.withColumn("_next", end).where(F.col("_start") & ~F.col("_copy"))
    matched = F.coalesce(F.col("_next") - F.col(time_col) < F.lit(within), F.lit(False))
    return found.withColumn("matched", matched).withColumn("end_time", F.when(F.col("matched"), F.col("_next"))).drop(
        "_start", "_end", "_next", "_copy", BUCKET
    )


def streaks(
    events: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    predicate: Column,
    within: int,
    min_length: int = 2,
    split: HotKeySplit | None = None,
) -> DataFrame:
    """Maximal runs of adjacent events that satisfy ``predicate``, each less than ``within``
    after the one before: ``key, first_time, last_time, length``.
    """
    flagged = events.withColumn("_ok", F.coalesce(predicate, F.lit(False)))
    bucketed = with_buckets(flagged, [key], time_col, split)
    linked = ordered_scan(bucketed, [key], [time_col, seq_col], previous=("_ok", time_col))
    links = (
        F.col("_ok")
        & F.coalesce(F.col("prev__ok"), F.lit(False))
        & (F.col(time_col) - F.col(f"prev_{time_col}") < F.lit(within))
    )
    linked = linked.withColumn("_link", links).drop("prev__ok", f"prev_{time_col}")
    start = F.when(F.col("_ok") & ~F.col("_link"), F.struct(F.col(time_col), F.col(seq_col)))
    marked = ordered_scan(linked, [key], [time_col, seq_col], forward=("_start", start))
    members = marked.where(F.col("_ok"))
    runs = members.groupBy(key, "_start").agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"), F.count(F.lit(1)).alias("length")
    )
    return runs.where(F.col("length") >= min_length).drop("_start")


def followed_by(
    events: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    is_start: Column,
    is_end: Column,
    within: int,
    split: HotKeySplit | None = None,
) -> DataFrame:
    """Every start event with ``end_time``, the time of the first end event after it in
    (time, seq) order, and ``matched``: whether that end came less than ``within`` later.

    One end event serves every earlier open start; starts with no end after them (or one
    too late) have ``matched = false``, and ``end_time`` is null when there is no end at all.
    """
    flagged = events.withColumn("_start", F.coalesce(is_start, F.lit(False))).withColumn(
        "_end", F.coalesce(is_end, F.lit(False))
    )
    relevant = flagged.where(F.col("_start") | F.col("_end"))
    bucketed = with_buckets(relevant, [key], time_col, split)
    end_marker = F.when(F.col("_end"), F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s")))
    scanned = ordered_scan(bucketed, [key], [time_col, seq_col], backward=("_next_end", end_marker))
    starts = scanned.where(F.col("_start"))
    end_time = F.col("_next_end.t")
    return starts.withColumn("end_time", end_time).withColumn(
        "matched", F.coalesce(end_time - F.col(time_col) < F.lit(within), F.lit(False))
    ).drop("_start", "_end", "_next_end", BUCKET)
