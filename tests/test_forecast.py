"""Item view forecasts against a brute-force least-squares fit of each item's series."""

from collections import Counter

import numpy as np
import pytest

from eventide.plans.forecast import item_view_forecast
from eventide.sources.tables import read_table, table_path
from tests.compare import duck

SIZE, SLIDE, HISTORY, MIN_VIEWS = 3600, 300, 6 * 3600, 24


def _brute(base):
    rows = duck(base, f"""SELECT itemid, "timestamp" AS t FROM read_parquet('{table_path(base, "behavior_log")}')
                          WHERE behavior = 'pv' AND "timestamp" IS NOT NULL""")
    items = [None if isinstance(i, float) else i for i in rows["itemid"]]
    times = rows["t"].astype("int64").tolist()
    latest = max(times)
    origin = (latest + 1 - SIZE) - (latest + 1 - SIZE) % SLIDE
    counts = Counter()
    for item, t in zip(items, times):
        for s in range(t - t % SLIDE - SIZE + SLIDE, t + 1, SLIDE):
            counts[(item, s + SIZE)] += 1
    points = HISTORY // SLIDE
    ends = [origin - k * SLIDE for k in range(points)]
    history = {}
    for item in {i for i, _ in counts}:
        series = [counts.get((item, e), 0) for e in ends]
        if sum(series) >= MIN_VIEWS:
            history[item] = series
    out = {}
    for item in history:
        xs = np.array([-k for k in range(points)], dtype=float)
        slope, intercept = np.polyfit(xs, np.array(history[item], dtype=float), 1)
        out[item] = (sum(history[item]), max(0.0, intercept + slope * SIZE / SLIDE), counts.get((item, origin + SIZE), 0))
    return origin, out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_matches_least_squares(spark, request, folder):
    base = request.getfixturevalue(folder)
    origin, want = _brute(base)
    got = item_view_forecast(read_table(spark, base, "behavior_log")).collect()
    assert len(got) == len(want)
    for r in got:
        views, forecast, actual = want[r["itemid"]]
        assert int(r["origin"].timestamp()) == origin
        assert r["historyViews"] == views and r["actualViews"] == actual
        assert r["forecastViews"] == pytest.approx(forecast, abs=1e-6)


def test_every_item_above_the_minimum_gets_a_forecast(spark):
    views = [("%04d" % i, "pv", 100_000 + 60 * k) for i in range(250) for k in range(1000)] + [("rare", "pv", 130_000)]
    log = spark.createDataFrame(views, "itemid string, behavior string, timestamp long")
    assert item_view_forecast(log).count() == 250
