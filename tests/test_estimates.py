"""The approximate statistics stay within their error bounds of the exact answers."""

import pytest

from eventide.plans import activity as AC
from eventide.plans import exam as EX
from eventide.plans import orders as OR
from tests.compare import assert_same_bag, duck

# HyperLogLog with lg_k = 16: about 0.4% relative standard error; 2% is five sigma.
DISTINCT_TOLERANCE = 0.02


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(1, DISTINCT_TOLERANCE * exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_active_users(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {str(r["day"]): r for r in AC.approx_daily_active_users_job(spark, base).collect()}
    want = duck(base, AC.DAILY_ACTIVE_USERS_EXACT_SQL)
    assert len(got) == len(want)
    for w in want.itertuples():
        g = got[str(w.day.date())]
        assert g["rowCount"] == w.rowCount
        assert _within(g["approxUsers"], w.exactUsers)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_url_visitors_daily(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(str(r["day"]), r["url"]): r for r in AC.approx_url_visitors_daily_job(spark, base).collect()}
    want = duck(base, AC.URL_VISITORS_DAILY_EXACT_SQL)
    assert len(got) == len(want)
    for w in want.itertuples():
        g = got[(str(w.day.date()), None if w.url is None or w.url != w.url else w.url)]
        assert g["views"] == w.views
        assert _within(g["approxVisitors"], w.exactVisitors)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_heavy_hitters(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_bag(AC.approx_hot_items_hourly_job(spark, base), duck(base, AC.HOT_ITEMS_HOURLY_EXACT_SQL))


def _bracketed(value, exact_values: list, p: float, slack: float = 0.01) -> bool:
    """``value`` lies between the exact p - slack and p + slack quantiles."""
    s = sorted(exact_values)
    lo = s[max(0, int((p - slack) * len(s)) - 1)]
    hi = s[min(len(s) - 1, int((p + slack) * len(s)))]
    return lo <= value <= hi


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_score_quartiles(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck(base, EX.SCORE_ROWS_SQL)
    for r in EX.exam_score_quantiles_job(spark, base).collect():
        scores = rows[rows["subject"] == r["subject"]]["score"].dropna().tolist()
        assert r["nRows"] == len(rows[rows["subject"] == r["subject"]])
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _bracketed(r[name], scores, p)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payment_delay_quantiles(spark, request, folder):
    base = request.getfixturevalue(folder)
    paid = duck(base, OR.PAID_ORDERS_SQL)
    paid["delay"] = paid["payTime"] - paid["createTime"]
    paid["day"] = (paid["createTime"] // 86_400_000).astype("int64")
    got = OR.payment_delay_quantiles_job(spark, base).collect()
    assert sum(r["n"] for r in got) == len(paid)
    for r in got:
        day = (r["day"].toordinal() - 719163)
        delays = paid[paid["day"] == day]["delay"].tolist()
        assert r["n"] == len(delays)
        assert r["maxDelay"] == max(delays)
        assert _bracketed(r["p50"], delays, 0.5) and _bracketed(r["p95"], delays, 0.95)
