"""Activity statistics: daily active users, daily URL visitors and hourly heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.functions.time import instant_from_seconds, utc_day_from_seconds
from eventide.operators.sketches import approx_distinct
from eventide.plans.rankings import views
from eventide.session import checkpoint_root, fresh_subdir
from eventide.sources.archive import add_to_archive
from eventide.sources.tables import read_table

ANONYMOUS = "-"  # userId of requests without a signed-in user
BEHAVIORS = ("pv", "cart", "fav", "buy")  # behaviour codes: view, add to cart, favourite, buy


def daily_active_users(behavior: DataFrame) -> DataFrame:
    """Per UTC day: the exact row count and the approximate number of distinct users."""
    timed = behavior.where(F.col("timestamp").isNotNull())
    return timed.groupBy(utc_day_from_seconds("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rowCount"), approx_distinct(F.col("userId")).alias("approxUsers")
    )


def daily_url_visitors(page_views: DataFrame) -> DataFrame:
    """Per UTC day and URL: exact requests and approximate distinct signed-in visitors."""
    timed = page_views.where(F.col("eventTime").isNotNull())
    visitor = F.when(F.col("userId") != ANONYMOUS, F.col("userId"))
    return timed.groupBy(utc_day_from_seconds("eventTime").alias("day"), "url").agg(
        F.count(F.lit(1)).alias("views"), approx_distinct(visitor).alias("approxVisitors")
    )


def hourly_heavy_hitters(behavior: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC hour, the items holding at least ``share`` of the hour's views.

    Counts per (hour, item) are combined map-side before the shuffle, so a hot item costs
    one partial count per task; the hour totals are one row per hour. The counts reported
    are exact, which is within any error bound an approximate answer may have.
    """
    v = views(behavior).select("itemid", (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600))).alias("_h"))
    per_item = v.groupBy("_h", "itemid").agg(F.count(F.lit(1)).alias("approxCount"))
    per_hour = v.groupBy("_h").agg(F.count(F.lit(1)).alias("hourRows"))
    joined = per_item.join(per_hour, "_h")
    heavy = joined.where(F.col("approxCount") >= F.col("hourRows") * F.lit(share))
    return heavy.select(instant_from_seconds("_h").alias("hour_start"), "itemid", "approxCount", "hourRows")


def item_behavior_funnel(behavior: DataFrame) -> DataFrame:
    """Per item: rows of each behaviour, the rows matching none of them, and buys per view.

    Behaviours match by exact, case-sensitive text, as the rankings do; every other value,
    null included, is counted in ``otherRows`` so the counts add up to the item's rows.
    Each count is a partial aggregate combined before the shuffle, so a hot item sends one
    row per task.
    """
    b = F.col("behavior")
    counts = [F.count(F.when(b == v, F.lit(1))).alias(f"{v}Rows") for v in BEHAVIORS]
    other = F.count(F.when(b.isNull() | ~b.isin(*BEHAVIORS), F.lit(1))).alias("otherRows")
    per_item = behavior.groupBy("itemid").agg(*counts, other)
    rate = F.when(F.col("pvRows") > 0, F.col("buyRows") / F.col("pvRows"))
    return per_item.withColumn("viewToBuyRate", rate)


def url_request_methods(page_views: DataFrame) -> DataFrame:
    """Per URL and request method: requests and the method's share of the URL's requests.

    Methods are kept as written (``GET`` and ``get`` differ; a null method is its own
    group). The share comes from a window over the already counted (url, method) rows,
    a handful per URL, so the second shuffle moves counts, not requests.
    """
    counted = page_views.groupBy("url", "method").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("url"))
    return counted.withColumn("share", F.col("requests") / total)


def user_retention(behavior: DataFrame) -> DataFrame:
    """For the users first seen on each UTC day, how many are active again on each later day.

    ``firstDay, dayNo, newUsers, activeUsers, share``. Counts are exact. A user's days are gathered in one
    row, which holds as many dates as the log has days.
    """
    timed = behavior.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
    days = timed.groupBy("userId").agg(F.collect_set(utc_day_from_seconds("timestamp")).alias("days"))
    active = days.select(F.array_min("days").alias("firstDay"), F.explode("days").alias("day"))
    counts = active.groupBy("firstDay", F.datediff("day", "firstDay").alias("dayNo")).agg(F.count(F.lit(1)).alias("activeUsers"))
    new_users = F.max(F.when(F.col("dayNo") == 0, F.col("activeUsers"))).over(Window.partitionBy("firstDay"))
    return counts.select("firstDay", "dayNo", new_users.alias("newUsers"), "activeUsers", (F.col("activeUsers") / new_users).alias("share"))



def approx_daily_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_active_users(read_table(spark, base_dir, "behavior_log"))


def approx_url_visitors_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_url_visitors(read_table(spark, base_dir, "page_views"))


def approx_hot_items_hourly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_heavy_hitters(read_table(spark, base_dir, "behavior_log"))


def item_behavior_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_behavior_funnel(read_table(spark, base_dir, "behavior_log"))


def url_request_methods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_request_methods(read_table(spark, base_dir, "page_views"))


def user_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(read_table(spark, base_dir, "behavior_log"))


def behavior_archive_job(spark: SparkSession, base_dir: str, archive: str | None = None) -> DataFrame:
    """Add the behaviour log to the table by day in the folder ``archive`` and return the table.

    Without ``archive`` a new table is made below the session's checkpoint folder.
    """
    archive = archive or fresh_subdir(checkpoint_root(spark), "behavior-archive")
    return add_to_archive(read_table(spark, base_dir, "behavior_log"), archive, "seq", "timestamp")


# Exact counterparts (DuckDB) that the estimates are checked against.

DAILY_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(make_timestamp(("timestamp" - "timestamp" % 86400) * 1000000) AS DATE) AS day, count(*)::BIGINT AS rowCount,
       count(DISTINCT userId)::BIGINT AS exactUsers
FROM behavior_log WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

URL_VISITORS_DAILY_EXACT_SQL = """
SELECT CAST(make_timestamp((eventTime - eventTime % 86400) * 1000000) AS DATE) AS day, url, count(*)::BIGINT AS views,
       count(DISTINCT CASE WHEN userId <> '-' THEN userId END)::BIGINT AS exactVisitors
FROM page_views WHERE eventTime IS NOT NULL GROUP BY 1, 2
"""

HOT_ITEMS_HOURLY_EXACT_SQL = """
WITH v AS (SELECT itemid, "timestamp" - "timestamp" % 3600 AS h FROM behavior_log
           WHERE behavior = 'pv' AND "timestamp" IS NOT NULL),
c AS (SELECT h, itemid, count(*) AS cnt FROM v GROUP BY h, itemid),
n AS (SELECT h, count(*) AS total FROM v GROUP BY h)
SELECT make_timestamp(c.h * 1000000) AS hour_start, itemid, cnt::BIGINT AS approxCount, total::BIGINT AS hourRows
FROM c JOIN n USING (h) WHERE cnt >= total * 0.01
"""

ITEM_BEHAVIOR_FUNNEL_SQL = """
SELECT itemid,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pvRows,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cartRows,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS favRows,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buyRows,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy'))::BIGINT AS otherRows,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS viewToBuyRate
FROM behavior_log GROUP BY itemid
"""

URL_REQUEST_METHODS_SQL = """
SELECT url, method, count(*)::BIGINT AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM page_views GROUP BY url, method
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day FROM behavior_log
           WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY userId) AS firstDay FROM a),
c AS (SELECT firstDay, (day - firstDay)::INTEGER AS dayNo, count(*) AS activeUsers FROM f GROUP BY ALL)
SELECT firstDay, dayNo, first_value(activeUsers) OVER (PARTITION BY firstDay ORDER BY dayNo) AS newUsers, activeUsers,
       activeUsers / newUsers AS share FROM c
"""

BEHAVIOR_ARCHIVE_SQL = """
SELECT DISTINCT *, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day FROM behavior_log
"""
