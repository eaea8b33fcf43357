"""Window counts and rankings over small logs built here, against brute force, and what their plans shuffle."""

from collections import Counter

import pytest

from eventide.operators.windows import WINDOW_START, top_n_per_window, window_counts, window_spans
from eventide.plans.rankings import top_urls, url_window_counts

# Made-up requests: one key at all times, others in bursts, copies, null keys and a null time.
ROWS = (
    [("a", t) for t in range(-30, 200, 3)]
    + [("b", t) for t in range(40, 80)]
    + [("c", 41), ("c", 41), ("c", 300), (None, 42), (None, 43), ("d", None)]
)


def _brute(size, slide):
    counts = Counter()
    for url, t in ROWS:
        if t is not None:
            for start in range((t - size) // slide * slide + slide, t + 1, slide):
                counts[(start, url)] += 1
    return counts


@pytest.mark.parametrize("size,slide", [(20, 5), (60, 5), (20, 20), (25, 10), (5, 20)])
def test_window_counts_and_rankings_match_brute_force(spark, size, slide):
    df, want = spark.createDataFrame(ROWS, "url STRING, t BIGINT"), _brute(size, slide)
    got = window_counts(df, "t", "url", size, slide).collect()
    assert len(got) == len(want) and {(r[WINDOW_START], r["url"]): r["cnt"] for r in got} == want
    ranked = top_n_per_window(window_spans(df, "t", "url", size, slide), "url", size, slide, 2).collect()
    best = set()
    for start in {s for s, _ in want}:
        order = sorted((-n, url is not None, url or "", url) for (s, url), n in want.items() if s == start)
        best |= {(start, rank, o[3], -o[0]) for rank, o in enumerate(order[:2], 1)}
    assert len(ranked) == len(best) and {(r[WINDOW_START], r["rk"], r["url"], r["cnt"]) for r in ranked} == best


@pytest.mark.parametrize("query,exchanges", [(url_window_counts, 0), (top_urls, 1)])
def test_single_windows_are_listed_after_counting(spark, query, exchanges):
    """The 120 windows of a row are shuffled at most once, to be ranked, and never to be counted."""
    plan = query(spark.createDataFrame(ROWS, "url STRING, eventTime BIGINT"))._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate explode(sequence(")]
    assert above.count("Exchange hashpartitioning") == exchanges
