"""Login monitoring: parse the raw login log and alert on quick repeated failures.

A log line is ``userId,loginTime,state,ip`` (epoch milliseconds). Lines are split at
every comma without trimming; a line is an event when it has at least four fields and
its time is a base-10 integer within 64 bits. Other lines are set aside, never fatal.

Only the exact state ``fail`` is a failure. Per user, in (loginTime, seq) order, two
adjacent failures less than ``within`` apart raise one alert; any other event between
them (an empty state included) breaks the pair, and three quick failures give two alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.alerts import failure_message
from eventide.functions.parsing import field, split_exact, strict_integer
from eventide.functions.time import duration_millis
from eventide.operators.components import connected_components
from eventide.operators.lookup import lookup_join
from eventide.operators.patterns import adjacent_pairs, after_run, streaks
from eventide.operators.sequence import HotKeySplit
from eventide.session import save_intermediate
from eventide.sources.tables import read_table

FAIL_STATE = "fail"
SUCCESS_STATE = "success"
LOGIN_EVENT = "userId STRING, loginTime BIGINT, state STRING, ip STRING, seq BIGINT"
ALERT = "userId STRING, firstFailTime BIGINT, lastFailTime BIGINT, warningMsg STRING"
# Rows of one very active user are split into one-hour buckets.
DEFAULT_SPLIT = HotKeySplit(time_span=3_600_000)


def _parsed(lines: DataFrame) -> DataFrame:
    parts = split_exact(F.col("line"), ",")
    out = lines.select(
        "line",
        "seq",
        F.size(parts).alias("_nf"),
        field(parts, 1).alias("userId"),
        strict_integer(field(parts, 2), "bigint").alias("loginTime"),
        field(parts, 3).alias("state"),
        field(parts, 4).alias("ip"),
    )
    ok = F.col("line").isNotNull() & (F.col("_nf") >= 4) & F.col("loginTime").isNotNull()
    return out.withColumn("_ok", ok)


def parse_login_lines(lines: DataFrame) -> DataFrame:
    """Typed login events from (line, seq) rows; malformed lines give no event."""
    return _parsed(lines).where("_ok").select("userId", "loginTime", "state", "ip", "seq")


def bad_login_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be read as events, with their position, kept for inspection."""
    return _parsed(lines).where(~F.col("_ok")).select("line", "seq")


def login_alerts(events: DataFrame, times: int = 2, within: str = "2 seconds") -> DataFrame:
    """One alert per run of ``times`` adjacent quick failures of a user, late events included."""
    runs = adjacent_pairs(
        events, "userId", "loginTime", "seq", F.col("state") == FAIL_STATE, duration_millis(within), times=times
    )
    return runs.select(
        "userId",
        F.col("first_loginTime").alias("firstFailTime"),
        F.col("last_loginTime").alias("lastFailTime"),
        F.lit(failure_message(times)).alias("warningMsg"),
    )


def ip_login_alerts(events: DataFrame, within: str = "2 seconds") -> DataFrame:
    """As ``login_alerts`` but per client address, whatever the users, naming both users."""
    pairs = adjacent_pairs(
        events, "ip", "loginTime", "seq", F.col("state") == FAIL_STATE, duration_millis(within), ("userId",)
    )
    return pairs.select(
        "ip",
        F.col("first_loginTime").alias("firstFailTime"),
        F.col("last_loginTime").alias("lastFailTime"),
        F.col("first_userId").alias("firstUserId"),
        F.col("last_userId").alias("lastUserId"),
    )


def user_ip_login_alerts(events: DataFrame, within: str = "2 seconds") -> DataFrame:
    """As ``login_alerts`` but per (user, client address): a user failing from two
    addresses in turn raises none, which separates one client's guessing from a user
    locked out across devices."""
    pairs = adjacent_pairs(
        events, ["userId", "ip"], "loginTime", "seq", F.col("state") == FAIL_STATE, duration_millis(within)
    )
    return pairs.select(
        "userId",
        "ip",
        F.col("first_loginTime").alias("firstFailTime"),
        F.col("last_loginTime").alias("lastFailTime"),
    )


def failure_streaks(events: DataFrame, within: str = "2 seconds", split: HotKeySplit | None = DEFAULT_SPLIT) -> DataFrame:
    """Each user's maximal runs of two or more quick consecutive failures."""
    runs = streaks(events, "userId", "loginTime", "seq", F.col("state") == FAIL_STATE, duration_millis(within), 2, split)
    return runs.select(
        "userId",
        F.col("first_time").alias("firstFailTime"),
        F.col("last_time").alias("lastFailTime"),
        F.col("length").alias("nFails"),
    )


def takeover_alerts(
    events: DataFrame, times: int = 3, within: str = "2 seconds", split: HotKeySplit | None = DEFAULT_SPLIT
) -> DataFrame:
    """A success right after ``times`` quick failures in a row by the same user: a sign of a guessed password.

    The success may come at any later time and from any address.
    """
    failed, succeeded = F.col("state") == FAIL_STATE, F.col("state") == SUCCESS_STATE
    found = after_run(events, "userId", "loginTime", "seq", failed, succeeded, duration_millis(within), times, split)
    return found.select(
        "userId",
        F.col("first_loginTime").alias("firstFailTime"),
        F.col("last_loginTime").alias("lastFailTime"),
        F.col("loginTime").alias("successTime"),
        F.col("ip").alias("successIp"),
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Groups of accounts that shared addresses connect, directly or through other accounts.

    Each user is linked to the addresses used, never to other users, so an address that a third of all
    users share costs one link for each of them. One row per user: ``userId, groupId`` (the group's
    smallest user), ``groupUsers`` and ``groupIps`` (its users and addresses). Events without a user or
    an address are left out.
    """
    used = save_intermediate(events.where((F.col("userId") != "") & (F.col("ip") != "")).select("userId", "ip").distinct(), "account-addresses")
    # The marks keep users and addresses apart and let every group's least node be a user.
    nodes = connected_components(used.select(F.concat(F.lit("0"), "userId").alias("a"), F.concat(F.lit("1"), "ip").alias("b")))
    nodes = save_intermediate(nodes, "account-groups")
    user = F.col("node").startswith("0")
    sizes = nodes.groupBy("component").agg(F.count_if(user).alias("groupUsers"), F.count_if(~user).alias("groupIps"))
    return lookup_join(nodes.where(user), save_intermediate(sizes, "group-sizes"), "component").select(
        F.expr("substring(node, 2)").alias("userId"), F.expr("substring(component, 2)").alias("groupId"), "groupUsers", "groupIps"
    )


# Entry points over a folder of raw tables.

def login_events_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_login_lines(read_table(spark, base_dir, "login_lines"))


def login_bad_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bad_login_lines(read_table(spark, base_dir, "login_lines"))


def login_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_alerts(parse_login_lines(read_table(spark, base_dir, "login_lines")))


def ip_login_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_login_alerts(parse_login_lines(read_table(spark, base_dir, "login_lines")))


def user_ip_login_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ip_login_alerts(parse_login_lines(read_table(spark, base_dir, "login_lines")))


def login_failure_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_streaks(parse_login_lines(read_table(spark, base_dir, "login_lines")))


def login_takeover_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return takeover_alerts(parse_login_lines(read_table(spark, base_dir, "login_lines")))


def linked_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_accounts(parse_login_lines(read_table(spark, base_dir, "login_lines")))


# Reference SQL (DuckDB).

LOGIN_EVENTS_SQL = """
WITH p AS (SELECT line, seq, string_split(line, ',') AS f FROM login_lines)
SELECT f[1] AS userId, CAST(f[2] AS BIGINT) AS loginTime, f[3] AS state, f[4] AS ip, seq FROM p
WHERE len(f) >= 4 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

LOGIN_BAD_LINES_SQL = """
WITH p AS (SELECT line, seq, string_split(line, ',') AS f FROM login_lines)
SELECT line, seq FROM p
WHERE NOT coalesce(len(f) >= 4 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
"""

LOGIN_ALERTS_SQL = f"""
WITH e AS ({LOGIN_EVENTS_SQL}),
l AS (SELECT *, lag(state) OVER w AS ps, lag(loginTime) OVER w AS pt FROM e
      WINDOW w AS (PARTITION BY userId ORDER BY loginTime, seq))
SELECT userId, pt AS firstFailTime, loginTime AS lastFailTime, '登陆异常，连续登陆2次错误。' AS warningMsg
FROM l WHERE state = 'fail' AND ps = 'fail' AND loginTime - pt < 2000
"""

IP_LOGIN_ALERTS_SQL = f"""
WITH e AS ({LOGIN_EVENTS_SQL}),
l AS (SELECT *, lag(state) OVER w AS ps, lag(loginTime) OVER w AS pt, lag(userId) OVER w AS pu FROM e
      WINDOW w AS (PARTITION BY ip ORDER BY loginTime, seq))
SELECT ip, pt AS firstFailTime, loginTime AS lastFailTime, pu AS firstUserId, userId AS lastUserId
FROM l WHERE state = 'fail' AND ps = 'fail' AND loginTime - pt < 2000
"""

USER_IP_LOGIN_ALERTS_SQL = f"""
WITH e AS ({LOGIN_EVENTS_SQL}),
l AS (SELECT *, lag(state) OVER w AS ps, lag(loginTime) OVER w AS pt FROM e
      WINDOW w AS (PARTITION BY userId, ip ORDER BY loginTime, seq))
SELECT userId, ip, pt AS firstFailTime, loginTime AS lastFailTime
FROM l WHERE state = 'fail' AND ps = 'fail' AND loginTime - pt < 2000
"""

LOGIN_FAILURE_STREAKS_SQL = f"""
WITH e AS ({LOGIN_EVENTS_SQL}),
l AS (SELECT *, lag(state) OVER w AS ps, lag(loginTime) OVER w AS pt,
             row_number() OVER w AS rn FROM e WINDOW w AS (PARTITION BY userId ORDER BY loginTime, seq)),
k AS (SELECT *, state = 'fail' AND coalesce(ps = 'fail', false) AND loginTime - pt < 2000 AS link FROM l),
g AS (SELECT *, sum(CASE WHEN state = 'fail' AND NOT coalesce(link, false) THEN 1 ELSE 0 END)
               OVER (PARTITION BY userId ORDER BY rn) AS grp FROM k)
SELECT userId, min(loginTime) AS firstFailTime, max(loginTime) AS lastFailTime, count(*)::BIGINT AS nFails
FROM g WHERE state = 'fail' GROUP BY userId, grp HAVING count(*) >= 2
"""

LOGIN_TAKEOVER_ALERTS_SQL = f"""
WITH e AS ({LOGIN_EVENTS_SQL}),
l AS (SELECT *, lag(state, 1) OVER w AS s3, lag(state, 2) OVER w AS s2, lag(state, 3) OVER w AS s1,
             lag(loginTime, 1) OVER w AS t3, lag(loginTime, 3) OVER w AS t1
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY loginTime, seq))
SELECT userId, t1 AS firstFailTime, t3 AS lastFailTime, loginTime AS successTime, ip AS successIp
FROM l WHERE state = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail' AND t3 - t1 < 2000
"""
