"""Order timeouts: creates that are not paid within a bound, and the matched payments.

Per order, in (timestamp, seq) order, each ``create`` is paired with the first ``pay``
after it; it is paid when that payment comes less than ``within`` later. One payment
pays every earlier open create, a payment before its create does not count, and creates
still open at the end of the input time out. Other actions are ignored and do not
interrupt; rows with a null action or time are skipped. Times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_millis, utc_day_from_millis
from eventide.operators.patterns import followed_by, followed_within
from eventide.operators.sequence import HotKeySplit, ordered_scan, with_buckets
from eventide.sources.tables import read_table

CREATE = "create"
PAY = "pay"
ORDER_EVENT = "orderId STRING, active STRING, timestamp BIGINT"
DEFAULT_SPLIT = HotKeySplit(time_span=3_600_000)


def usable(events: DataFrame) -> DataFrame:
    return events.where(F.col("active").isNotNull() & F.col("timestamp").isNotNull())


def matched_creates(events: DataFrame, within: str = "600 seconds") -> DataFrame:
    """Every create, whether it was paid in time (``matched``), and that payment's ``end_time``."""
    return followed_within(
        usable(events), "orderId", "timestamp", "seq", F.col("active") == CREATE, F.col("active") == PAY, duration_millis(within)
    )


def order_timeouts(events: DataFrame, within: str = "600 seconds") -> DataFrame:
    """The create events not paid in time, as a side output of the matching."""
    return matched_creates(events, within).where(~F.col("matched")).select("orderId", "active", "timestamp")


def paid_orders(events: DataFrame, within: str = "600 seconds") -> DataFrame:
    return matched_creates(events, within).where(F.col("matched")).select(
        "orderId", F.col("timestamp").alias("createTime"), F.col("end_time").alias("payTime")
    )


def order_event_sequence(events: DataFrame, split: HotKeySplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Each order's events numbered in event-time order, with the previous event beside each."""
    timed = events.where(F.col("timestamp").isNotNull())
    bucketed = with_buckets(timed, ["orderId"], "timestamp", split)
    scanned = ordered_scan(bucketed, ["orderId"], ["timestamp", "seq"], previous=("active", "timestamp"), position="pos")
    return scanned.select(
        "orderId",
        "pos",
        "seq",
        "active",
        "timestamp",
        F.col("prev_active").alias("prevActive"),
        F.col("prev_timestamp").alias("prevTimestamp"),
    )


def unpaid_order_rate(events: DataFrame, within: str = "600 seconds") -> DataFrame:
    """Per UTC day of creation: creates, timeouts and the share that timed out."""
    m = matched_creates(events, within)
    daily = m.groupBy(utc_day_from_millis("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"), F.sum(F.when(~F.col("matched"), 1).otherwise(0)).cast("bigint").alias("timeouts")
    )
    return daily.withColumn("timeoutShare", F.col("timeouts") / F.col("creates"))


def order_funnel(events: DataFrame, within: str = "600 seconds", split: HotKeySplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Per UTC day of creation: creates, and how many were paid in time, paid late (a
    first later payment at or past the bound) or never paid; the last two together are
    the timeouts. One partial aggregate over the matched creates."""
    m = followed_by(
        usable(events), "orderId", "timestamp", "seq", F.col("active") == CREATE, F.col("active") == PAY,
        duration_millis(within), split,
    )
    in_time = F.col("matched")
    late = ~F.col("matched") & F.col("end_time").isNotNull()
    never = F.col("end_time").isNull()
    return m.groupBy(utc_day_from_millis("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(in_time, F.lit(1))).alias("paidInTime"),
        F.count(F.when(late, F.lit(1))).alias("paidLate"),
        F.count(F.when(never, F.lit(1))).alias("neverPaid"),
    )


def payment_delay_quantiles(events: DataFrame, within: str = "600 seconds", accuracy: int = 10000) -> DataFrame:
    """Per UTC day of creation: matched payments, approximate median and 95th percentile
    delay (each an actual delay), and the exact largest delay."""
    paid = paid_orders(events, within).withColumn("delay", F.col("payTime") - F.col("createTime"))
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    daily = paid.groupBy(utc_day_from_millis("createTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay").alias("maxDelay")
    )
    return daily.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "maxDelay")


# Entry points over a folder of raw tables.

def order_timeouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_timeouts(read_table(spark, base_dir, "order_events"))


def paid_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return paid_orders(read_table(spark, base_dir, "order_events"))


def order_event_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_event_sequence(read_table(spark, base_dir, "order_events"))


def unpaid_order_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unpaid_order_rate(read_table(spark, base_dir, "order_events"))


def order_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_funnel(read_table(spark, base_dir, "order_events"))


def payment_delay_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_delay_quantiles(read_table(spark, base_dir, "order_events"))


# Reference SQL (DuckDB): the first later payment found by a join and a minimum.

MATCHES_SQL = """
WITH k AS (SELECT *, row_number() OVER () AS rid FROM order_events WHERE active IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT * FROM k WHERE active = 'create'),
p AS (SELECT * FROM k WHERE active = 'pay')
SELECT c.rid, c.orderId, c."timestamp" AS createTime, min(p."timestamp") AS payTime
FROM c LEFT JOIN p ON p.orderId = c.orderId
  AND (p."timestamp" > c."timestamp" OR (p."timestamp" = c."timestamp" AND p.seq > c.seq))
GROUP BY c.rid, c.orderId, c."timestamp"
"""

ORDER_TIMEOUTS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT orderId, 'create' AS active, createTime AS "timestamp" FROM m
WHERE payTime IS NULL OR payTime - createTime >= 600000
"""

PAID_ORDERS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT orderId, createTime, payTime FROM m WHERE payTime - createTime < 600000
"""

UNPAID_ORDER_RATE_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT CAST(make_timestamp((createTime - createTime % 86400000) * 1000) AS DATE) AS day, count(*)::BIGINT AS creates,
       sum(CASE WHEN payTime IS NULL OR payTime - createTime >= 600000 THEN 1 ELSE 0 END)::BIGINT AS timeouts,
       sum(CASE WHEN payTime IS NULL OR payTime - createTime >= 600000 THEN 1 ELSE 0 END) / count(*) AS timeoutShare
FROM m GROUP BY 1
"""

ORDER_FUNNEL_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT CAST(make_timestamp((createTime - createTime % 86400000) * 1000) AS DATE) AS day, count(*)::BIGINT AS creates,
       count(*) FILTER (WHERE payTime - createTime < 600000)::BIGINT AS paidInTime,
       count(*) FILTER (WHERE payTime - createTime >= 600000)::BIGINT AS paidLate,
       count(*) FILTER (WHERE payTime IS NULL)::BIGINT AS neverPaid
FROM m GROUP BY 1
"""

ORDER_EVENT_SEQUENCE_SQL = """
WITH k AS (SELECT * FROM order_events WHERE "timestamp" IS NOT NULL)
SELECT orderId, (row_number() OVER w)::INTEGER AS pos, seq, active, "timestamp",
       lag(active) OVER w AS prevActive, lag("timestamp") OVER w AS prevTimestamp
FROM k WINDOW w AS (PARTITION BY orderId ORDER BY "timestamp", seq)
"""
