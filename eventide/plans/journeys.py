"""What users do one after another: visits, items viewed next, and purchases after a search.

One user may hold a large part of the behaviour log. Steps and purchases look at most half an hour
back or ahead, so time is cut into short buckets that overlap by that much. Visits have no greatest
length: the rows of very active users are split into hours and visits are joined across the cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_seconds
from eventide.operators.patterns import followed_within, with_borders
from eventide.operators.sequence import BUCKET, HotKeySplit, ordered_scan, with_buckets
from eventide.operators.windows import top_n_per_group
from eventide.plans.rankings import views
from eventide.sources.tables import read_table

SEARCH = "/search?q="
DEFAULT_SPLIT = HotKeySplit(time_span=3600)
# Buckets of half an hour's reach are this many times as wide: 4 hours, so an eighth of the rows is read twice.
REACHES = 8


def user_sessions(behavior: DataFrame, idle: str = "30 minutes", split: HotKeySplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Visits of each user: runs of actions in which none comes ``idle`` or more after the one before.

    ``userId, startTime, endTime, nRows, views, buys, items``. Every row with a user and a time counts,
    repeated rows included; ``items`` are the distinct known items of all its rows.
    """
    rows = behavior.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()).select("userId", "itemid", "behavior", "timestamp")
    scanned = ordered_scan(with_buckets(rows, ["userId"], "timestamp", split), ["userId"], ["timestamp"], previous=("timestamp",))
    gap = F.col("timestamp") - F.col("prev_timestamp")
    starts = F.when(gap.isNull() | (gap >= duration_seconds(idle)), F.col("timestamp"))
    marked = ordered_scan(scanned.withColumn("_new", starts), ["userId"], ["timestamp"], forward=("_start", F.col("_new")))
    return marked.groupBy("userId", F.timestamp_seconds("_start").alias("startTime")).agg(
        F.timestamp_seconds(F.max("timestamp")).alias("endTime"),
        F.count(F.lit(1)).alias("nRows"),
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.count_distinct("itemid").alias("items"),
    )


def view_steps(behavior: DataFrame, within: str = "30 minutes") -> DataFrame:
    """``itemid, nextItemid`` for every view of another item less than ``within`` after the user's view before it."""
    reach = duration_seconds(within)
    seen = views(behavior).where(F.col("userId").isNotNull() & F.col("itemid").isNotNull()).select("userId", "itemid", "timestamp", "seq")
    order = Window.partitionBy("userId", BUCKET).orderBy("timestamp", "seq")
    steps = with_borders(seen, "timestamp", reach, later=True, reaches=REACHES).select(
        "_copy",
        F.lag("itemid").over(order).alias("itemid"),
        F.col("itemid").alias("nextItemid"),
        (F.col("timestamp") - F.lag("timestamp").over(order)).alias("_after"),
    )
    return steps.where(~F.col("_copy") & (F.col("_after") < reach) & (F.col("itemid") != F.col("nextItemid"))).select("itemid", "nextItemid")


def next_viewed_items(behavior: DataFrame, n: int = 3, within: str = "30 minutes") -> DataFrame:
    """The ``n`` items most often viewed right after each item, with the share of the steps that leave it."""
    counts = view_steps(behavior, within).groupBy("itemid", "nextItemid").agg(F.count(F.lit(1)).alias("steps"))
    leaving = counts.groupBy("itemid").agg(F.sum("steps").alias("_all"))
    return top_n_per_group(counts, "itemid", "steps", "nextItemid", n).join(leaving, "itemid").select(
        "itemid", "rk", "nextItemid", "steps", (F.col("steps") / F.col("_all")).alias("share")
    )


def search_conversions(page_views: DataFrame, behavior: DataFrame, within: str = "30 minutes") -> DataFrame:
    """For each search phrase: its searches, and how many the same user follows with a purchase in time.

    A purchase in the second of the search counts, one exactly ``within`` later does not.
    """
    searches = page_views.where(
        F.col("eventTime").isNotNull() & (F.col("userId") != "-") & F.col("url").startswith(SEARCH)
    ).select(
        "userId",
        F.col("eventTime").alias("time"),
        F.substring_index(F.expr(f"substring(url, {len(SEARCH) + 1})"), "&", 1).alias("phrase"),
        F.lit(0).alias("place"),
    )
    bought = behavior.where((F.col("behavior") == "buy") & F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
    events = searches.union(bought.select("userId", "timestamp", F.lit(None).cast("string"), F.lit(1)))
    found = followed_within(
        events, "userId", "time", "place", F.col("place") == 0, F.col("place") == 1, duration_seconds(within), REACHES
    )
    return found.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("matched").alias("converted"),
        F.avg(F.col("matched").cast("int")).alias("rate"),
    )


# Entry points over a folder of raw tables.

def user_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, base_dir, "behavior_log"))


def next_viewed_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_viewed_items(read_table(spark, base_dir, "behavior_log"))


def search_conversions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_conversions(read_table(spark, base_dir, "page_views"), read_table(spark, base_dir, "behavior_log"))


# Reference SQL (DuckDB).

USER_SESSIONS_SQL = """
WITH r AS (SELECT *, lag("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp") AS before
           FROM behavior_log WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, max(CASE WHEN before IS NULL OR "timestamp" - before >= 1800 THEN "timestamp" END)
                OVER (PARTITION BY userId ORDER BY "timestamp") AS start FROM r)
SELECT userId, make_timestamp(start * 1000000) AS startTime, make_timestamp(max("timestamp") * 1000000) AS endTime,
       count(*) AS nRows, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT itemid) AS items
FROM s GROUP BY userId, start
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH v AS (SELECT itemid AS nextItemid, "timestamp" AS t, lag(itemid) OVER w AS itemid, lag("timestamp") OVER w AS before
           FROM behavior_log WHERE behavior = 'pv' AND userId IS NOT NULL AND itemid IS NOT NULL AND "timestamp" IS NOT NULL
           WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", seq)),
c AS (SELECT itemid, nextItemid, count(*) AS steps FROM v WHERE itemid <> nextItemid AND t - before < 1800 GROUP BY ALL)
SELECT itemid, (row_number() OVER (PARTITION BY itemid ORDER BY steps DESC, nextItemid))::INTEGER AS rk, nextItemid, steps,
       steps / sum(steps) OVER (PARTITION BY itemid) AS share
FROM c QUALIFY rk <= 3
"""

SEARCH_CONVERSIONS_SQL = """
WITH s AS (SELECT userId, eventTime, split_part(url[11:], '&', 1) AS phrase FROM page_views
           WHERE eventTime IS NOT NULL AND userId <> '-' AND starts_with(url, '/search?q=')),
m AS (SELECT *, EXISTS (SELECT 1 FROM behavior_log b WHERE b.behavior = 'buy' AND b.userId = s.userId
                        AND b."timestamp" >= s.eventTime AND b."timestamp" < s.eventTime + 1800) AS done FROM s)
SELECT phrase, count(*) AS searches, count(*) FILTER (done) AS converted, converted / searches AS rate FROM m GROUP BY phrase
"""
