"""Sliding-window counts and rankings over a stream, with a per-row watermark.

A counted row is left out of each of its windows whose end is at or behind the row's
own watermark, and still counts in its other windows. Each window's final result is
emitted once, when the watermark passes its end, or when a bounded input ends.

Admission counts each micro-batch by key and span of windows (see ``operators.windows``), with
the late windows cut off. Spans are what stays open between batches: each batch cuts them where
its watermark closes the windows, counts the closed part as a table would be counted, and keeps
the rest. A key so has one open row for each slide, however many windows overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_seconds, instant_from_seconds, utc_text_from_seconds
from eventide.operators.windows import WINDOW_START, span_window_counts, top_n_per_window, window_floors, window_spans
from eventide.plans.rankings import HOT_ITEM_SINK, VIEW_SINK, item_counts, views
from eventide.session import discard, save_intermediate
from eventide.sources.sinks import conform
from eventide.streaming.admission import WATERMARK, Admission
from eventide.streaming.open_events import Append, Keep, OpenEventsJob

VIEW_COLUMNS = ["itemid", "behavior", "timestamp", "seq"]  # of the behaviour log; each micro-batch is cached


def _window_job(
    spark: SparkSession,
    source: DataFrame,
    work_dir: str,
    counted: Callable[[DataFrame], DataFrame],
    time_col: str,
    key: str,
    size: int,
    slide: int,
    delay: int,
    deliver: Callable[[DataFrame, Callable[[DataFrame], None]], None],
    out_dir: str,
    name: str,
) -> OpenEventsJob:
    """``deliver(spans, append)`` passes the results of closed windows, given as spans, to ``append``."""
    admission = Admission(
        relay=f"{work_dir}/relay",
        payload=f"{key} STRING, first BIGINT, last BIGINT, n BIGINT",
        time_col=time_col,
        delay=delay,
        events=lambda batch: batch.where(F.col(time_col).isNotNull()),
        admit=lambda rows: window_spans(counted(rows), time_col, key, size, slide, F.col(WATERMARK)),
        to_timestamp=instant_from_seconds,
    )

    def settle(spans: DataFrame, since: Column, until: Column, append: Append, keep: Keep) -> None:
        ended = until - F.lit(size)
        open_from = ended - F.pmod(ended, F.lit(slide)) + F.lit(slide)
        closed = spans.where(F.col("first") < open_from).withColumn("last", F.least("last", open_from - F.lit(slide)))
        deliver(closed, lambda rows: append(out_dir, rows))
        still = spans.where(until.isNull() | (F.col("last") >= open_from)).withColumn("first", F.greatest("first", open_from))
        keep(still.groupBy(key, "first", "last").agg(F.sum("n").alias("n")))

    return OpenEventsJob(spark, source, work_dir, admission, settle, name)


def _top_n(key: str, size: int, slide: int, n: int, count_col: str, schema: str):
    """Delivers the ``n`` first keys of each closed window."""

    def deliver(closed: DataFrame, append: Callable[[DataFrame], None]) -> None:
        floors = save_intermediate(window_floors(closed, key, size, slide, n), "window-floors")
        ranked = top_n_per_window(closed, key, size, slide, n, count_col, floors=floors)
        append(conform(ranked.withColumn(WINDOW_START, utc_text_from_seconds(WINDOW_START)), schema))
        discard(floors)

    return deliver


def hot_items_stream(
    spark: SparkSession,
    behavior: DataFrame,
    work_dir: str,
    out_dir: str,
    n: int = 3,
    size: str = "1 hour",
    slide: str = "5 minutes",
    delay: str = "5 seconds",
    behavior_value: str = "pv",
) -> OpenEventsJob:
    """The ``n`` most viewed items of each sliding window of a behaviour stream, each
    window's final ranking appended once to ``out_dir`` in the hot-item sink schema.
    Every row with a time moves the watermark, whatever its behaviour."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    deliver = _top_n("itemid", size_s, slide_s, n, "itemCount", HOT_ITEM_SINK)
    return _window_job(
        spark, behavior.select(*VIEW_COLUMNS), work_dir, lambda rows: views(rows, behavior_value), "timestamp", "itemid",
        size_s, slide_s, duration_seconds(delay), deliver, out_dir, "hot_items",
    )


def top_urls_stream(
    spark: SparkSession,
    page_views: DataFrame,
    work_dir: str,
    out_dir: str,
    n: int = 3,
    size: str = "10 minutes",
    slide: str = "5 seconds",
    delay: str = "5 seconds",
) -> OpenEventsJob:
    """The ``n`` most requested URLs of each sliding window of a view-log stream, appended
    once per window to ``out_dir`` in the view sink schema."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    deliver = _top_n("url", size_s, slide_s, n, "viewCount", VIEW_SINK)
    return _window_job(
        spark, page_views.select("url", "eventTime", "seq"), work_dir, lambda rows: rows, "eventTime", "url",
        size_s, slide_s, duration_seconds(delay), deliver, out_dir, "top_urls",
    )


def item_window_counts_stream(
    spark: SparkSession,
    behavior: DataFrame,
    work_dir: str,
    out_dir: str,
    size: str = "1 hour",
    slide: str = "5 minutes",
    delay: str = "5 seconds",
    behavior_value: str = "pv",
) -> OpenEventsJob:
    """The final view count of every item in every sliding window, appended once."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)

    def deliver(closed: DataFrame, append: Callable[[DataFrame], None]) -> None:
        append(item_counts(span_window_counts(closed, "itemid", size_s, slide_s, "itemCount"), size_s))

    return _window_job(
        spark, behavior.select(*VIEW_COLUMNS), work_dir, lambda rows: views(rows, behavior_value), "timestamp", "itemid",
        size_s, slide_s, duration_seconds(delay), deliver, out_dir, "item_window_counts",
    )
