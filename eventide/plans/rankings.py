"""Window rankings over the behaviour log and the view log.

* hot items: every 5 minutes, the 3 most viewed items of the last hour;
* top URLs: every 5 seconds, the 3 most requested URLs of the last 10 minutes;
* their unranked window counts, a daily (tumbling) ranking, per-category rankings and
  the most viewed categories.

Only rows whose behaviour is exactly ``pv`` are views (case and spaces matter); every
request method counts for URLs. Repeated and late rows all count in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_seconds, instant_from_seconds, utc_text_from_seconds
from eventide.operators.windows import WINDOW_START, top_n_per_group, top_n_per_window, window_counts, window_spans
from eventide.sources.sinks import conform
from eventide.sources.tables import read_table

# Output schemas of the two ranking sinks.
HOT_ITEM_SINK = "itemid STRING, w_start STRING, itemCount BIGINT, rk BIGINT"
VIEW_SINK = "url STRING, viewCount BIGINT, w_start STRING, rk INT"
HOT_ITEM_BY_CATEGORY_SINK = "categoryId STRING, itemid STRING, w_start STRING, itemCount BIGINT, rk BIGINT"
HOT_CATEGORY_SINK = "categoryId STRING, w_start STRING, categoryCount BIGINT, rk BIGINT"
ITEM_COUNTS = "itemid STRING, w_start TIMESTAMP, w_end TIMESTAMP, itemCount BIGINT"
URL_COUNTS = "url STRING, w_start TIMESTAMP, w_end TIMESTAMP, viewCount BIGINT"
HOT_ITEM_CHANGES = "itemid STRING, w_start TIMESTAMP, change STRING, rk BIGINT, itemCount BIGINT"


def views(behavior: DataFrame, behavior_value: str = "pv") -> DataFrame:
    """The rows that count as views: behaviour exactly ``behavior_value`` and a known time."""
    return behavior.where((F.col("behavior") == behavior_value) & F.col("timestamp").isNotNull())


def _ranked(rows: DataFrame, time_col: str, groups: list[str], key: str, size: str, slide: str, count_col: str, n: int) -> DataFrame:
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    spans = window_spans(rows, time_col, [*groups, key], size_s, slide_s)
    ranked = top_n_per_window(spans, key, size_s, slide_s, n, count_col, groups)
    return ranked.withColumn(WINDOW_START, utc_text_from_seconds(WINDOW_START))


def hot_items(
    behavior: DataFrame,
    n: int = 3,
    size: str = "1 hour",
    slide: str = "5 minutes",
    behavior_value: str = "pv",
) -> DataFrame:
    """The ``n`` most viewed items of each sliding window, in the hot-item sink schema."""
    ranked = _ranked(views(behavior, behavior_value), "timestamp", [], "itemid", size, slide, "itemCount", n)
    return conform(ranked, HOT_ITEM_SINK)


def top_urls(views_log: DataFrame, n: int = 3, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """The ``n`` most requested URLs of each sliding window, in the view sink schema."""
    return conform(_ranked(views_log, "eventTime", [], "url", size, slide, "viewCount", n), VIEW_SINK)


def item_window_counts(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """View count of every item in every sliding window that holds one of its views."""
    size_s = duration_seconds(size)
    return item_counts(window_counts(views(behavior), "timestamp", "itemid", size_s, duration_seconds(slide), "itemCount"), size_s)


def item_counts(counts: DataFrame, size_s: int) -> DataFrame:
    """Window counts of items with both window bounds as instants, in the schema of their table."""
    return conform(
        counts.withColumn("w_end", instant_from_seconds(F.col(WINDOW_START) + size_s)).withColumn(
            WINDOW_START, instant_from_seconds(WINDOW_START)
        ),
        ITEM_COUNTS,
    )


def url_window_counts(views_log: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Request count of every URL in every sliding window that holds one of its requests."""
    size_s = duration_seconds(size)
    counts = window_counts(views_log, "eventTime", "url", size_s, duration_seconds(slide), "viewCount")
    return conform(
        counts.withColumn("w_end", instant_from_seconds(F.col(WINDOW_START) + size_s)).withColumn(
            WINDOW_START, instant_from_seconds(WINDOW_START)
        ),
        URL_COUNTS,
    )


def hot_items_daily(behavior: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of each UTC day (a tumbling one-day window)."""
    counts = window_counts(views(behavior), "timestamp", "itemid", 86400, 86400, "itemCount")
    ranked = top_n_per_group(counts, WINDOW_START, "itemCount", "itemid", n)
    return conform(ranked.withColumn(WINDOW_START, utc_text_from_seconds(WINDOW_START)), HOT_ITEM_SINK)


def hot_items_by_category(
    behavior: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """The ``n`` most viewed items of each window within each category (the row's own category)."""
    ranked = _ranked(views(behavior), "timestamp", ["categoryId"], "itemid", size, slide, "itemCount", n)
    return conform(ranked, HOT_ITEM_BY_CATEGORY_SINK)


def hot_categories(behavior: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """The ``n`` most viewed categories of each sliding window."""
    return conform(_ranked(views(behavior), "timestamp", [], "categoryId", size, slide, "categoryCount", n), HOT_CATEGORY_SINK)


def hot_item_changes(
    behavior: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Items entering or leaving the top ``n`` from one window to the next (a slide later).

    ``enter`` rows give the item's rank and count in the window it enters; ``leave`` rows
    those of the window it drops out of, reported at the next window. Windows run on the
    slide grid up to the last one holding a view; a window without views has an empty
    ranking. Only the ranked rows (``n`` per window) are joined, so the join is small.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    spans = window_spans(views(behavior), "timestamp", "itemid", size_s, slide_s)
    ranked = top_n_per_window(spans, "itemid", size_s, slide_s, n, "itemCount")
    cur = ranked.select("itemid", WINDOW_START, "rk", "itemCount").alias("c")
    prev = ranked.select(
        "itemid", (F.col(WINDOW_START) + F.lit(slide_s)).alias(WINDOW_START), "rk", "itemCount"
    ).alias("p")
    # Null item ids rank like any other key, so they match null-safely.
    same = F.col("c.itemid").eqNullSafe(F.col("p.itemid")) & (F.col(f"c.{WINDOW_START}") == F.col(f"p.{WINDOW_START}"))
    both = cur.join(prev, same, "full_outer")
    entered = F.col(f"p.{WINDOW_START}").isNull()
    left = F.col(f"c.{WINDOW_START}").isNull()
    start = F.coalesce(F.col(f"c.{WINDOW_START}"), F.col(f"p.{WINDOW_START}"))
    # Leaves are reported up to the last window holding a view, not in the one after it.
    last = spans.agg(F.max("last")).first()[0]
    if last is None:
        return behavior.sparkSession.createDataFrame([], HOT_ITEM_CHANGES)
    changed = both.where(entered | (left & (start <= F.lit(last)))).select(
        F.coalesce(F.col("c.itemid"), F.col("p.itemid")).alias("itemid"),
        start.alias("_s"),
        F.when(entered, F.lit("enter")).otherwise(F.lit("leave")).alias("change"),
        F.when(entered, F.col("c.rk")).otherwise(F.col("p.rk")).cast("bigint").alias("rk"),
        F.when(entered, F.col("c.itemCount")).otherwise(F.col("p.itemCount")).cast("bigint").alias("itemCount"),
    )
    return changed.select("itemid", instant_from_seconds("_s").alias(WINDOW_START), "change", "rk", "itemCount")


def behavior_from_database(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], parts: int = 64, split_column: str = "seq"
) -> DataFrame:
    """The behaviour table as held in a relational database, read in ``parts`` parallel
    ranges of ``split_column``, with its declared schema and the event time added."""
    from eventide.sources.jdbc import read_in_ranges, with_event_time
    from eventide.sources.tables import SCHEMAS

    raw = read_in_ranges(spark, url, table, SCHEMAS["behavior_log"], split_column, parts, properties)
    return with_event_time(raw, "timestamp", "eventTime")


# Entry points over a folder of raw tables.

def hot_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items(read_table(spark, base_dir, "behavior_log"))


def top_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_urls(read_table(spark, base_dir, "page_views"))


def item_window_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_window_counts(read_table(spark, base_dir, "behavior_log"))


def url_window_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_window_counts(read_table(spark, base_dir, "page_views"))


def hot_items_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_daily(read_table(spark, base_dir, "behavior_log"))


def hot_items_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_by_category(read_table(spark, base_dir, "behavior_log"))


def hot_item_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_item_changes(read_table(spark, base_dir, "behavior_log"))


def hot_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_categories(read_table(spark, base_dir, "behavior_log"))


# Reference SQL (DuckDB) for the rankings, over tables registered under their own names.

HOT_ITEMS_SQL = """
WITH v AS (SELECT itemid, "timestamp" AS t FROM behavior_log WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
w AS (SELECT itemid, (t - t % 300) - j * 300 AS s FROM v, range(0, 12) r(j)),
c AS (SELECT itemid, s, count(*) AS cnt FROM w GROUP BY itemid, s),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, itemid ASC NULLS FIRST) AS rk FROM c)
SELECT itemid, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS w_start,
       cnt::BIGINT AS itemCount, rk::BIGINT AS rk
FROM r WHERE rk <= 3
"""

TOP_URLS_SQL = """
WITH v AS (SELECT url, eventTime AS t FROM page_views WHERE eventTime IS NOT NULL),
w AS (SELECT url, (t - t % 5) - j * 5 AS s FROM v, range(0, 120) r(j)),
c AS (SELECT url, s, count(*) AS cnt FROM w GROUP BY url, s),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, url ASC NULLS FIRST) AS rk FROM c)
SELECT url, cnt::BIGINT AS viewCount, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS w_start,
       rk::INTEGER AS rk
FROM r WHERE rk <= 3
"""

ITEM_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT itemid, "timestamp" AS t FROM behavior_log WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
w AS (SELECT itemid, (t - t % 300) - j * 300 AS s FROM v, range(0, 12) r(j))
SELECT itemid, make_timestamp(s * 1000000) AS w_start, make_timestamp((s + 3600) * 1000000) AS w_end,
       count(*)::BIGINT AS itemCount
FROM w GROUP BY itemid, s
"""

URL_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT url, eventTime AS t FROM page_views WHERE eventTime IS NOT NULL),
w AS (SELECT url, (t - t % 5) - j * 5 AS s FROM v, range(0, 120) r(j))
SELECT url, make_timestamp(s * 1000000) AS w_start, make_timestamp((s + 600) * 1000000) AS w_end,
       count(*)::BIGINT AS viewCount
FROM w GROUP BY url, s
"""

HOT_ITEMS_DAILY_SQL = """
WITH c AS (SELECT itemid, "timestamp" - "timestamp" % 86400 AS s, count(*) AS cnt FROM behavior_log
           WHERE behavior = 'pv' AND "timestamp" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, itemid ASC NULLS FIRST) AS rk FROM c)
SELECT itemid, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS w_start,
       cnt::BIGINT AS itemCount, rk::BIGINT AS rk
FROM r WHERE rk <= 3
"""

HOT_ITEMS_BY_CATEGORY_SQL = """
WITH v AS (SELECT categoryId, itemid, "timestamp" AS t FROM behavior_log WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
w AS (SELECT categoryId, itemid, (t - t % 300) - j * 300 AS s FROM v, range(0, 12) r(j)),
c AS (SELECT categoryId, itemid, s, count(*) AS cnt FROM w GROUP BY categoryId, itemid, s),
r AS (SELECT *, row_number() OVER (PARTITION BY s, categoryId ORDER BY cnt DESC, itemid ASC NULLS FIRST) AS rk FROM c)
SELECT categoryId, itemid, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS w_start,
       cnt::BIGINT AS itemCount, rk::BIGINT AS rk
FROM r WHERE rk <= 3
"""

HOT_ITEM_CHANGES_SQL = """
WITH v AS (SELECT itemid, "timestamp" AS t FROM behavior_log WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
w AS (SELECT itemid, (t - t % 300) - j * 300 AS s FROM v, range(0, 12) r(j)),
c AS (SELECT itemid, s, count(*) AS cnt FROM w GROUP BY itemid, s),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, itemid ASC NULLS FIRST) AS rk FROM c)
      WHERE rk <= 3),
p AS (SELECT itemid, s + 300 AS s, rk, cnt FROM r),
last AS (SELECT max(s) AS m FROM c)
SELECT r.itemid, make_timestamp(r.s * 1000000) AS w_start, 'enter' AS change, r.rk::BIGINT AS rk, r.cnt::BIGINT AS itemCount
FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.s = r.s AND p.itemid IS NOT DISTINCT FROM r.itemid)
UNION ALL
SELECT p.itemid, make_timestamp(p.s * 1000000), 'leave', p.rk::BIGINT, p.cnt::BIGINT
FROM p, last WHERE p.s <= last.m
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.s = p.s AND r.itemid IS NOT DISTINCT FROM p.itemid)
"""

HOT_CATEGORIES_SQL = """
WITH v AS (SELECT categoryId, "timestamp" AS t FROM behavior_log WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
w AS (SELECT categoryId, (t - t % 300) - j * 300 AS s FROM v, range(0, 12) r(j)),
c AS (SELECT categoryId, s, count(*) AS cnt FROM w GROUP BY categoryId, s),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, categoryId ASC NULLS FIRST) AS rk FROM c)
SELECT categoryId, strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS w_start,
       cnt::BIGINT AS categoryCount, rk::BIGINT AS rk
FROM r WHERE rk <= 3
"""


# Late rows of the hot-item stream.

LATE_BEHAVIOR = (
    "userId STRING, itemid STRING, categoryId STRING, behavior STRING, timestamp BIGINT, seq BIGINT, "
    "watermark_s BIGINT, lag_s BIGINT"
)


def late_behavior_rows(behavior: DataFrame, delay: str = "5 seconds", rows_per_block: int = 2_000_000) -> DataFrame:
    """The rows behind the watermark of the rows that arrived before them: the rows a
    streaming ranking treats as late, reported instead of dropped silently."""
    from eventide.operators.lateness import late_rows

    late = late_rows(behavior, "timestamp", duration_seconds(delay), "seq", rows_per_block)
    return conform(late.withColumnRenamed("watermark", "watermark_s").withColumnRenamed("lag", "lag_s"), LATE_BEHAVIOR)


def late_behavior_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_behavior_rows(read_table(spark, base_dir, "behavior_log"))


LATE_BEHAVIOR_ROWS_SQL = """
WITH w AS (SELECT *, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS wm
           FROM behavior_log)
SELECT userId, itemid, categoryId, behavior, "timestamp", seq, wm AS watermark_s, wm - "timestamp" AS lag_s
FROM w WHERE "timestamp" IS NOT NULL AND "timestamp" < wm
"""
