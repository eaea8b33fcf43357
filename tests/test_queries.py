"""Every batch job that has reference SQL returns the same rows as DuckDB does.

Each job runs on the small tables and on the copy with nulls, repeated rows and
repeated keys; results are compared as bags of rows.
"""

import pytest

from eventide.plans import activity as AC
from eventide.plans import enrichment as EN
from eventide.plans import exam as EX
from eventide.plans import journeys as JO
from eventide.plans import logins as LG
from eventide.plans import orders as OR
from eventide.plans import rankings as RK
from tests.compare import assert_same_bag, duck

EXACT = [
    ("hot_items", RK.hot_items_job, RK.HOT_ITEMS_SQL),
    ("top_urls", RK.top_urls_job, RK.TOP_URLS_SQL),
    ("item_window_counts", RK.item_window_counts_job, RK.ITEM_WINDOW_COUNTS_SQL),
    ("url_window_counts", RK.url_window_counts_job, RK.URL_WINDOW_COUNTS_SQL),
    ("hot_items_daily", RK.hot_items_daily_job, RK.HOT_ITEMS_DAILY_SQL),
    ("hot_items_by_category", RK.hot_items_by_category_job, RK.HOT_ITEMS_BY_CATEGORY_SQL),
    ("hot_categories", RK.hot_categories_job, RK.HOT_CATEGORIES_SQL),
    ("hot_item_changes", RK.hot_item_changes_job, RK.HOT_ITEM_CHANGES_SQL),
    ("late_behavior_rows", RK.late_behavior_rows_job, RK.LATE_BEHAVIOR_ROWS_SQL),
    ("exam_scores_load", EX.exam_scores_load_job, EX.SCORE_ROWS_SQL),
    ("exam_bad_lines", EX.exam_bad_lines_job, EX.BAD_SCORE_LINES_SQL),
    ("exam_student_totals", EX.exam_student_totals_job, EX.STUDENT_TOTALS_SQL),
    ("exam_class_subject_stats", EX.exam_class_subject_stats_job, EX.CLASS_SUBJECT_STATS_SQL),
    ("exam_class_top_students", EX.exam_class_top_students_job, EX.CLASS_TOP_STUDENTS_SQL),
    *[(f"exam_{k}", getattr(EX, f"exam_{k}_job"), sql) for k, sql in EX.REPORT_SQL.items()],
    ("area_lookup", EN.area_lookup_job, EN.AREA_LOOKUP_SQL),
    ("area_lookup_versions", EN.area_lookup_versions_job, EN.AREA_LOOKUP_VERSIONS_SQL),
    ("message_parse", EN.message_parse_job, EN.MESSAGE_PARSE_SQL),
    ("message_quarantine", EN.message_quarantine_job, EN.MESSAGE_QUARANTINE_SQL),
    ("area_lookup_misses", EN.area_lookup_misses_job, EN.AREA_LOOKUP_MISSES_SQL),
    ("login_events_parse", LG.login_events_parse_job, LG.LOGIN_EVENTS_SQL),
    ("login_bad_lines", LG.login_bad_lines_job, LG.LOGIN_BAD_LINES_SQL),
    ("login_alerts", LG.login_alerts_job, LG.LOGIN_ALERTS_SQL),
    ("ip_login_alerts", LG.ip_login_alerts_job, LG.IP_LOGIN_ALERTS_SQL),
    ("user_ip_login_alerts", LG.user_ip_login_alerts_job, LG.USER_IP_LOGIN_ALERTS_SQL),
    ("login_failure_streaks", LG.login_failure_streaks_job, LG.LOGIN_FAILURE_STREAKS_SQL),
    ("order_timeouts", OR.order_timeouts_job, OR.ORDER_TIMEOUTS_SQL),
    ("paid_orders", OR.paid_orders_job, OR.PAID_ORDERS_SQL),
    ("order_event_sequence", OR.order_event_sequence_job, OR.ORDER_EVENT_SEQUENCE_SQL),
    ("unpaid_order_rate", OR.unpaid_order_rate_job, OR.UNPAID_ORDER_RATE_SQL),
    ("order_funnel", OR.order_funnel_job, OR.ORDER_FUNNEL_SQL),
    ("item_behavior_funnel", AC.item_behavior_funnel_job, AC.ITEM_BEHAVIOR_FUNNEL_SQL),
    ("login_takeover_alerts", LG.login_takeover_alerts_job, LG.LOGIN_TAKEOVER_ALERTS_SQL),
    ("user_sessions", JO.user_sessions_job, JO.USER_SESSIONS_SQL),
    ("next_viewed_items", JO.next_viewed_items_job, JO.NEXT_VIEWED_ITEMS_SQL),
    ("search_conversions", JO.search_conversions_job, JO.SEARCH_CONVERSIONS_SQL),
    ("user_retention", AC.user_retention_job, AC.USER_RETENTION_SQL),
    ("behavior_archive", AC.behavior_archive_job, AC.BEHAVIOR_ARCHIVE_SQL),
    ("url_request_methods", AC.url_request_methods_job, AC.URL_REQUEST_METHODS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(j, s) for _, j, s in EXACT], ids=[n for n, _, _ in EXACT])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_bag(job(spark, base), duck(base, sql))


def test_hot_item_changes_on_built_rows(spark):
    # Made-up views: (userId, itemid, categoryId, behavior, timestamp, seq).
    rows = [("u", "a", "c", "pv", 0, 1), ("u", "a", "c", "pv", 1, 2), ("u", "b", "c", "pv", 6, 3),
            ("u", "c", "c", "pv", 30, 4), ("u", "d", "c", "buy", 31, 5), ("u", "d", "c", "pv", None, 6)]
    df = spark.createDataFrame(rows, "userId STRING, itemid STRING, categoryId STRING, behavior STRING, "
                                     "timestamp BIGINT, seq BIGINT")
    got = {(r.itemid, int(r.w_start.timestamp()), r.change, r.rk, r.itemCount)
           for r in RK.hot_item_changes(df, n=1, size="10 seconds", slide="5 seconds").collect()}
    # Window -5 ranks a first; b takes over at 5; the empty window at 10 drops b; c enters
    # at 25; the window after the last one with a view (35) is not reported.
    assert got == {("a", -5, "enter", 1, 2), ("b", 5, "enter", 1, 1), ("a", 5, "leave", 1, 2),
                   ("b", 10, "leave", 1, 1), ("c", 25, "enter", 1, 1)}


def failure_runs(events, key, times):
    """Brute force: runs of ``times`` adjacent failures within 2 seconds, as (key, first, last)."""
    out, groups = [], {}
    for e in sorted(events, key=lambda e: (e.loginTime, e.seq)):
        groups.setdefault(key(e), []).append(e)
    for k, own in groups.items():
        for i in range(times - 1, len(own)):
            run = own[i - times + 1 : i + 1]
            if all(e.state == "fail" for e in run) and run[-1].loginTime - run[0].loginTime < 2000:
                out.append((k, run[0].loginTime, run[-1].loginTime))
    return sorted(out, key=str)


def test_alerts_for_more_failures_and_across_time_buckets(spark, odd, monkeypatch):
    from eventide.operators import patterns
    from eventide.sources.tables import read_table

    monkeypatch.setattr(patterns, "BUCKET_REACHES", 2)  # buckets of 4 seconds, so that many runs cross a border
    events = LG.parse_login_lines(read_table(spark, odd, "login_lines"))
    rows = events.collect()
    for times in (2, 3):
        got = sorted(((r.userId, r.firstFailTime, r.lastFailTime) for r in LG.login_alerts(events, times).collect()), key=str)
        assert got == failure_runs(rows, lambda e: e.userId, times)
    assert failure_runs(rows, lambda e: e.userId, 2)


def test_streaks_agree_when_every_key_is_split(spark, odd):
    from eventide.operators.sequence import HotKeySplit
    from eventide.sources.tables import read_table

    events = LG.parse_login_lines(read_table(spark, odd, "login_lines"))
    whole = sorted(map(tuple, LG.failure_streaks(events, split=None).collect()), key=str)
    split = sorted(map(tuple, LG.failure_streaks(events, split=HotKeySplit(time_span=1000, min_rows=1)).collect()), key=str)
    assert whole and split == whole


def test_exam_report_table_holds_every_answer(spark, sf001):
    table = EX.exam_report_job(spark, sf001).collect()
    for number, (name, sql) in enumerate(EX.REPORT_SQL.items(), start=1):
        want = sorted(round(float(x), 6) for x in duck(sf001, sql).iloc[:, -1])
        assert sorted(round(r.answer, 6) for r in table if r.question == number) == want, name


def test_elements_and_area_scores_match_the_messages(spark, odd):
    import json
    from collections import Counter

    parsed = {r.seq: r.value for r in spark.read.parquet(f"{odd}/raw_messages.parquet").collect()}
    bad = {r.seq for r in EN.message_quarantine_job(spark, odd).select("seq").collect()}
    elements = Counter({seq: len(json.loads(value)["data"]) for seq, value in parsed.items() if seq not in bad})
    got = Counter(r.seq for r in EN.flatten_message_elements_job(spark, odd).dropDuplicates(["seq", "pos"]).collect())
    assert got == +elements
    scores = EN.area_type_scores_job(spark, odd)
    counted = next(c for c, kind in scores.dtypes if kind == "bigint")
    assert scores.agg({counted: "sum"}).first()[0] == EN.enrich_messages_job(spark, odd).count()
