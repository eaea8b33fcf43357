"""Visits, steps, searches and recommendations on rows built here, beside the comparison with SQL."""

import random
from collections import Counter

from eventide.operators.sequence import HotKeySplit
from eventide.plans import journeys as JO
from eventide.plans import recommendations as RE
from eventide.sources.tables import SCHEMAS, read_table


def test_sessions_agree_when_every_user_is_split(spark, odd):
    behavior = read_table(spark, odd, "behavior_log")
    whole = sorted(map(tuple, JO.user_sessions(behavior, split=None).collect()))
    split = sorted(map(tuple, JO.user_sessions(behavior, split=HotKeySplit(time_span=600, min_rows=1)).collect()))
    assert len(whole) > 100 and split == whole


def test_a_session_may_last_for_days_and_ends_after_exactly_the_idle_time(spark):
    # Made-up actions of one user: every 1,799 seconds for over two days, then one exactly 1,800 seconds later.
    times = [k * 1799 for k in range(100)]
    times.append(times[-1] + 1800)
    rows = [("u", f"i{t % 3}", "c", "buy" if t else "pv", t, n) for n, t in enumerate(times)]
    got = JO.user_sessions(spark.createDataFrame(rows, SCHEMAS["behavior_log"]), split=HotKeySplit(time_span=3600, min_rows=1)).orderBy("startTime").collect()
    assert [(r.nRows, r.views, r.buys, r.startTime.timestamp(), r.endTime.timestamp()) for r in got] == [
        (100, 1, 99, 0, times[99]), (1, 0, 1, times[100], times[100])
    ]


def test_searches_convert_from_their_own_second_up_to_the_limit(spark):
    # Made-up searches, each by its own user, and purchases at set delays after them.
    delays = {"a": 0, "b": 1799, "c": 1800, "d": -1, "e": None}
    searches = [("1.1.1.1", u, 14_000 + k, "GET", f"/search?q={u}&page=2", k) for k, u in enumerate(delays)]
    bought = [(u, "i", "c", "buy", 14_000 + k + d, k) for k, (u, d) in enumerate(delays.items()) if d is not None]
    got = JO.search_conversions(
        spark.createDataFrame(searches, SCHEMAS["page_views"]), spark.createDataFrame(bought, SCHEMAS["behavior_log"])
    )
    assert {r.phrase: (r.searches, r.converted, r.rate) for r in got.collect()} == {
        "a": (1, 1, 1.0), "b": (1, 1, 1.0), "c": (1, 0, 0.0), "d": (1, 0, 0.0), "e": (1, 0, 0.0)
    }


def shoppers(users: int, actions: int) -> list[tuple]:
    """Made-up actions: each user has one of eight tastes of 40 items, and a fifth of all views go to ten popular items."""
    rng, rows = random.Random(5), []
    for u in range(users):
        for k in range(actions):
            popular = rng.random() < 0.2
            item = f"top{rng.randrange(10)}" if popular else f"t{u % 8}-{min(int(rng.expovariate(0.1)), 39):02}"
            rows.append((f"u{u:04}", item, "c", rng.choice(["pv", "pv", "pv", "cart", "buy"]), 1_000_000 + u * 37 + k * 400, len(rows)))
    return rows


def test_recommendations_beat_the_most_popular_items(spark):
    rows = shoppers(400, 16)
    # The last four actions of every user are held out.
    learnt = [r for n, r in enumerate(rows) if n % 16 < 12]
    seen, later = {}, {}
    for n, r in enumerate(rows):
        (seen if n % 16 < 12 else later).setdefault(r[0], set()).add(r[1])
    got = RE.recommend(spark.createDataFrame(learnt, SCHEMAS["behavior_log"])).collect()
    given = {}
    for r in got:
        given.setdefault(r.userId, []).append(r.itemid)
    assert all(len(set(given[u])) == 10 and not set(given[u]) & seen[u] for u in seen)
    ranked = [i for i, _ in Counter(r[1] for r in learnt).most_common()]
    hits = sum(len(later[u] & set(given[u])) for u in seen)
    popular = sum(len(later[u] & set([i for i in ranked if i not in seen[u]][:10])) for u in seen)
    assert hits > 1.5 * popular, (hits, popular)


def test_each_taste_is_shuffled_once_with_all_neighbours_of_its_item(spark):
    tastes = spark.createDataFrame([("u", "a", 1.0), ("u", "b", 2.0), ("v", "b", 1.0), ("w", "x", 1.0)], "userId string, itemid string, liking double")
    near = [("a", "b", 0.5), ("a", "c", 0.25), ("b", "a", 0.5), ("b", "c", 0.5), ("b", "d", 0.75)]
    liked = RE.liked_items(tastes, spark.createDataFrame(near, "itemid string, neighbour string, closeness double"), 2)
    assert sorted((r.userId, r.rk, r.itemid, r.score) for r in liked.collect()) == [
        ("u", 1, "d", 1.5), ("u", 2, "c", 1.25), ("v", 1, "d", 0.75), ("v", 2, "a", 0.5)
    ]
    # Nothing is shuffled after the neighbours have become rows of their own.
    plan = liked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_every_user_gets_ten_new_items(spark, odd):
    behavior = read_table(spark, odd, "behavior_log")
    got = RE.recommend(behavior).collect()
    users = {r.userId for r in behavior.select("userId").distinct().collect()} - {None}
    ranks = {}
    for r in got:
        ranks.setdefault(r.userId, []).append(r.rk)
    assert set(ranks) == users and all(sorted(k) == list(range(1, 11)) for k in ranks.values())
    assert len({(r.userId, r.itemid) for r in got}) == len(got)
    acted = {(r.userId, r.itemid) for r in RE.actions(behavior).collect()}
    assert not acted & {(r.userId, r.itemid) for r in got}
