"""Event-sequence detection over streams: login failure alerts and order timeouts.

Both jobs drop the events behind their own watermark, set malformed log lines aside, and match
the rest with the operators of the batch jobs (see ``open_events``). Logins stay open for as long
as a run of failures may take, creates until they are paid or time out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_millis, instant_from_millis
from eventide.plans.logins import ALERT, bad_login_lines, login_alerts, parse_login_lines
from eventide.plans.orders import matched_creates
from eventide.sources.sinks import conform
from eventide.streaming.admission import WATERMARK, Admission
from eventide.streaming.open_events import Append, Keep, OpenEventsJob

LOGIN_PAYLOAD = "userId STRING, loginTime BIGINT, state STRING, ip STRING, seq BIGINT"
ORDER_PAYLOAD = "orderId STRING, active STRING, timestamp BIGINT, seq BIGINT"
TIMEOUT_ROWS = "orderId STRING, active STRING, timestamp BIGINT"
PAID_ROWS = "orderId STRING, createTime BIGINT, payTime BIGINT"


def _on_time(rows: DataFrame, time_col: str) -> DataFrame:
    """Events at or after their watermark (all of them before any time is known)."""
    wm = F.col(WATERMARK)
    return rows.where(wm.isNull() | (F.col(time_col) >= wm))


def login_alerts_stream(
    spark: SparkSession,
    lines: DataFrame,
    work_dir: str,
    out_dir: str,
    bad_lines_dir: str,
    times: int = 2,
    within: str = "2 seconds",
    delay: str = "3 seconds",
) -> OpenEventsJob:
    """Alerts for ``times`` adjacent quick failures of a user over a stream of login log lines.

    Malformed lines are appended to ``bad_lines_dir``; events behind their watermark (the
    greatest earlier login time minus ``delay``) are dropped; each alert is appended once
    to ``out_dir`` as soon as all its failures are final.
    """
    admission = Admission(
        relay=f"{work_dir}/relay",
        payload=LOGIN_PAYLOAD,
        time_col="loginTime",
        delay=duration_millis(delay),
        events=parse_login_lines,
        admit=lambda rows: _on_time(rows, "loginTime"),
        to_timestamp=instant_from_millis,
        side_outputs={bad_lines_dir: bad_login_lines},
    )

    def settle(events: DataFrame, since: Column, until: Column, append: Append, keep: Keep) -> None:
        time = F.col("loginTime")
        alerts = login_alerts(events.where(time < until), times, within)
        # Earlier alerts were raised by the batch that made their last failure final.
        append(out_dir, conform(alerts.where(since.isNull() | (F.col("lastFailTime") >= since)), ALERT))
        keep(events.where(until.isNull() | (time > until - F.lit(duration_millis(within)))))

    return OpenEventsJob(spark, lines, work_dir, admission, settle, "login_alerts")


def order_timeouts_stream(
    spark: SparkSession,
    events: DataFrame,
    work_dir: str,
    timeouts_dir: str,
    paid_dir: str,
    within: str = "600 seconds",
    delay: str = "3 seconds",
) -> OpenEventsJob:
    """Order matching over a stream of order events: paid orders to ``paid_dir`` and, as a
    side output, creates not paid within ``within`` to ``timeouts_dir``, each once.

    Every row with a time moves the watermark; rows behind it are dropped, and rows with
    no action are skipped.
    """
    admission = Admission(
        relay=f"{work_dir}/relay",
        payload=ORDER_PAYLOAD,
        time_col="timestamp",
        delay=duration_millis(delay),
        events=lambda batch: batch.where(F.col("timestamp").isNotNull()),
        admit=lambda rows: _on_time(rows, "timestamp").where(F.col("active").isNotNull()),
        to_timestamp=instant_from_millis,
    )

    def settle(rows: DataFrame, since: Column, until: Column, append: Append, keep: Keep) -> None:
        time, matched = F.col("timestamp"), F.col("matched")
        creates = matched_creates(rows.where(time < until), within).persist()
        paid = creates.where(matched).withColumnsRenamed({"timestamp": "createTime", "end_time": "payTime"})
        append(paid_dir, conform(paid, PAID_ROWS))
        # Whatever comes next is at or after the watermark, too late for these creates.
        too_late = time <= until - F.lit(duration_millis(within))
        append(timeouts_dir, conform(creates.where(~matched & too_late), TIMEOUT_ROWS))
        waiting = conform(creates.where(~matched & ~too_late), ORDER_PAYLOAD)
        keep(waiting.unionByName(conform(rows.where(until.isNull() | (time >= until)), ORDER_PAYLOAD)))
        creates.unpersist()

    return OpenEventsJob(spark, events, work_dir, admission, settle, "order_timeouts")
