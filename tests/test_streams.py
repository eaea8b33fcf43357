"""Stream jobs over small inputs built here, against brute-force versions of their rules.

Rows arrive as files in ``seq`` order, one file per micro-batch; each job is stopped
after the first files and started again from its checkpoints for the rest. The inputs
carry the odd cases: null times and keys, copies (equal ``seq``), variant spellings and
rows far behind the watermark.
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from eventide.sources.tables import SCHEMAS, read_stream_table
from eventide.streaming.patterns import PAID_ROWS, TIMEOUT_ROWS, login_alerts_stream, order_timeouts_stream
from eventide.streaming.rankings import hot_items_stream, item_window_counts_stream, top_urls_stream
from eventide.streaming.runner import read_sink
from eventide.plans.logins import ALERT
from eventide.plans.rankings import HOT_ITEM_SINK, ITEM_COUNTS


def _arrive(spark, folder, rows, table, first):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/arrival-{first:05d}")


def _run(spark, tmp_path, table, chunks, build):
    """Feed ``chunks`` (lists of rows) one file each; stop after the first half, restart."""
    arrivals = str(tmp_path / "input")
    half = len(chunks) // 2
    job = None
    for part in (chunks[:half], chunks[half:]):
        for rows in part:
            _arrive(spark, arrivals, rows, table, chunks.index(rows))
        job = build(read_stream_table(spark, f"{arrivals}/*", table, max_files_per_trigger=1))
        job.run_available()
    job.end_of_input()


def _assert_bounded(folder):
    """Of the working tables of two runs, the last one of each and the closing one are left."""
    names = sorted(p.name for p in folder.iterdir())
    assert len(names) <= 3 and not any(n.endswith("-data") for n in names), names


def _watermarks(rows, time_of, delay):
    """Each row's watermark: the greatest time among rows with smaller seq, minus delay."""
    out, best, pending_seq, pending_best = [], None, None, None
    for r in sorted(rows, key=lambda r: r[-1]):
        if r[-1] != pending_seq:
            best = pending_best if pending_best is not None else best
            pending_seq = r[-1]
        out.append((r, None if best is None else best - delay))
        t = time_of(r)
        if t is not None:
            pending_best = t if pending_best is None else max(pending_best, t)
    return out


# Made-up behaviour rows: (userId, itemid, categoryId, behavior, timestamp, seq).
BEHAVIOR = [
    [("u1", "a", "c1", "pv", 100, 1), ("u2", "b", "c1", "pv", 101, 2), ("u3", "a", "c1", "pv", 103, 3),
     ("u3", "a", "c1", "pv", 103, 3), ("u4", None, None, "pv", 104, 4), ("u5", "c", "c2", "PV", 104, 5)],
    [("u1", "b", "c1", "pv", 112, 6), ("u1", "a", "c1", "pv", 99, 7), ("u2", "b", "c1", "buy", 140, 8),
     ("u2", "a", "c1", "pv", 137, 9), ("u6", "c", "c2", "pv", None, 10), ("u6", "c", "c2", "pv", 141, 11)],
    [(None, "a", "c1", "pv", 125, 12), ("u7", "b", "c1", "pv", 139, 13), ("u7", "b", "c1", "pv", 150, 14),
     ("u8", "c", "c2", "pv", 151, 15), ("u8", "a", "c1", "pv", 149, 16)],
    [("u9", "c", "c2", "pv", 152, 17), ("u9", "c", "c2", "pv", 30, 18), ("u9", None, None, "pv", 160, 19),
     ("u9", "b", "c1", " pv", 161, 20)],
]
SIZE, SLIDE, DELAY = 20, 5, 2


def _brute_window_counts():
    rows = [r for chunk in BEHAVIOR for r in chunk]
    counts = Counter()
    for r, wm in _watermarks(rows, lambda r: r[4], DELAY):
        t = r[4]
        if r[3] != "pv" or t is None:
            continue
        for s in range(t - t % SLIDE - SIZE + SLIDE, t + 1, SLIDE):
            if wm is None or s + SIZE > wm:
                counts[(s, r[1])] += 1
    return counts


def test_stream_window_counts_match_brute_force(spark, tmp_path):
    def build(source):
        return item_window_counts_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out"),
                                         size=f"{SIZE} seconds", slide=f"{SLIDE} seconds", delay=f"{DELAY} seconds")

    _run(spark, tmp_path, "behavior_log", BEHAVIOR, build)
    _assert_bounded(tmp_path / "job" / "relay")
    got = Counter()
    for r in read_sink(spark, str(tmp_path / "out"), ITEM_COUNTS).collect():
        s = int(r["w_start"].timestamp())
        assert int(r["w_end"].timestamp()) == s + SIZE
        assert (s, r["itemid"]) not in got, "a window and item was emitted twice"
        got[(s, r["itemid"])] = r["itemCount"]
    assert got == _brute_window_counts()


def test_stream_hot_items_match_brute_force(spark, tmp_path):
    def build(source):
        return hot_items_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out"), n=2,
                                size=f"{SIZE} seconds", slide=f"{SLIDE} seconds", delay=f"{DELAY} seconds")

    _run(spark, tmp_path, "behavior_log", BEHAVIOR, build)
    per_window = defaultdict(list)
    for (s, item), c in _brute_window_counts().items():
        per_window[s].append((-c, item is not None, item or "", item, c))
    import datetime

    want = set()
    for s, entries in per_window.items():
        text = datetime.datetime.fromtimestamp(s, datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        for rk, e in enumerate(sorted(entries)[:2], start=1):
            want.add((e[3], text, e[4], rk))
    got = [tuple(r) for r in read_sink(spark, str(tmp_path / "out"), HOT_ITEM_SINK).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


# Made-up login log lines: 'userId,loginTime,state,ip', with malformed ones.
LOGINS = [
    [("10000001,1000,fail,1.1.1.1", 1), ("10000001,1500,fail,1.1.1.1", 2), ("10000002,1600,fail,2.2.2.2", 3),
     ("broken line", 4), ("10000001,2400,fail,1.1.1.1", 5), ("10000001,2400,fail,1.1.1.1", 5)],
    [("10000002,1700,fail,2.2.2.2", 6), ("10000003,9000,success,3.3.3.3", 7), ("10000002,3000,fail,2.2.2.2", 8),
     ("10000001,n/a,fail,1.1.1.1", 9), ("10000004,9100,fail,4.4.4.4", 10), ("10000004,9200,Fail,4.4.4.4", 11)],
    [("10000004,9300,fail,4.4.4.4", 12), ("10000004,6500,fail,4.4.4.4", 13), ("10000004,9301,fail,4.4.4.4\r", 14),
     ("10000005,9400,fail,5.5.5.5,extra", 15)],
    [("10000005,9401,fail,5.5.5.5", 16), ("10000005,20000,fail,5.5.5.5", 17), ("10000005,21999,fail,5.5.5.5", 18)],
]


def _parse_login(line):
    f = line.split(",")
    if len(f) < 4:
        return None
    try:
        t = int(f[1])
    except ValueError:
        return None
    if not f[1].lstrip("-").isdigit():
        return None
    return f[0], t, f[2]


@pytest.mark.parametrize("times", [2, 3])
def test_stream_login_alerts_match_brute_force(spark, tmp_path, times):
    def build(source):
        return login_alerts_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out"), str(tmp_path / "bad"), times)

    _run(spark, tmp_path, "login_lines", LOGINS, build)
    events = [(*_parse_login(line), seq) for chunk in LOGINS for line, seq in chunk if _parse_login(line)]
    kept = [e for e, wm in _watermarks(events, lambda e: e[1], 3000) if wm is None or e[1] >= wm]
    want = Counter()
    for user in {e[0] for e in kept}:
        mine = sorted((e for e in kept if e[0] == user), key=lambda e: (e[1], e[3]))
        for run in zip(*[mine[n:] for n in range(times)]):
            if all(e[2] == "fail" for e in run) and run[-1][1] - run[0][1] < 2000:
                want[(user, run[0][1], run[-1][1])] += 1
    _assert_bounded(tmp_path / "job" / "relay")
    _assert_bounded(tmp_path / "job" / "open")
    got = Counter((r["userId"], r["firstFailTime"], r["lastFailTime"])
                  for r in read_sink(spark, str(tmp_path / "out"), ALERT).collect())
    assert got == want and sum(want.values()) > 0
    bad = read_sink(spark, str(tmp_path / "bad"), "line STRING, seq BIGINT").collect()
    assert sorted(r["seq"] for r in bad) == [4, 9]


# Made-up order events: (orderId, active, timestamp ms, seq).
ORDERS = [
    [("o1", "create", 1_000, 1), ("o2", "create", 2_000, 2), ("o1", "pay", 500_000, 3), ("o3", "pay", 3_000, 4),
     ("o3", "create", 3_500, 5), ("o4", "create", 4_000, 6), ("o4", "create", 4_000, 6)],
    [("o2", "pay", 602_000, 7), ("o4", "pay", 603_999, 8), ("o5", "create", 700_000, 9), ("o5", None, 700_100, 10),
     ("o6", "create", None, 11), ("o6", "PAY", 700_200, 12)],
    [("o7", "create", 600_000, 13), ("o5", "pay", 1_299_999, 14), ("o8", "create", 1_300_000, 15),
     ("o8", "pay", 1_300_000, 16), ("o9", "create", 1_000_000, 17)],
    [("o10", "create", 1_400_000, 18), ("o10", "pay", 1_400_001, 19), ("o10", "pay", 1_400_002, 20)],
]


def test_stream_order_matching_matches_brute_force(spark, tmp_path):
    def build(source):
        return order_timeouts_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "timeouts"),
                                     str(tmp_path / "paid"))

    _run(spark, tmp_path, "order_events", ORDERS, build)
    timed = [r for chunk in ORDERS for r in chunk if r[2] is not None]
    kept = [r for r, wm in _watermarks(timed, lambda r: r[2], 3000)
            if (wm is None or r[2] >= wm) and r[1] is not None]
    paid, timeouts = Counter(), Counter()
    for c in (r for r in kept if r[1] == "create"):
        later = [p for p in kept if p[0] == c[0] and p[1] == "pay" and (p[2], p[3]) > (c[2], c[3])]
        first = min(later, key=lambda p: (p[2], p[3]), default=None)
        if first is not None and first[2] - c[2] < 600_000:
            paid[(c[0], c[2], first[2])] += 1
        else:
            timeouts[(c[0], "create", c[2])] += 1
    got_paid = Counter(tuple(r) for r in read_sink(spark, str(tmp_path / "paid"), PAID_ROWS).collect())
    got_timeouts = Counter(tuple(r) for r in read_sink(spark, str(tmp_path / "timeouts"), TIMEOUT_ROWS).collect())
    assert got_paid == paid and got_timeouts == timeouts
    assert paid and timeouts


@pytest.mark.parametrize("delay,expected", [(2, [None, None, 98, 98, 101])])
def test_watermark_helper_skips_copies(delay, expected):
    rows = [("x", 100, 1), ("x", 100, 1), ("x", 99, 2), ("x", 103, 2), ("x", 1, 3)]
    assert [wm for _, wm in _watermarks(rows, lambda r: r[1], delay)] == expected


def test_open_windows_take_one_row_for_each_slide(spark, tmp_path):
    """Requests of 100 seconds lie in 139 windows that are open; 20 rows, one for each slide, wait for them."""
    _arrive(spark, str(tmp_path / "input"), [(None, None, t, "GET", "/a", t) for t in range(1000, 1100)], "page_views", 0)
    source = read_stream_table(spark, f"{tmp_path}/input/*", "page_views")
    top_urls_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out")).run_available()
    assert spark.read.parquet(f"{tmp_path}/job/open/*").count() == 20


@pytest.mark.parametrize("stream", [hot_items_stream, item_window_counts_stream])
def test_open_views_take_one_row_for_each_slide(spark, tmp_path, stream):
    """Views of 50 minutes lie in 21 windows that are open; 10 rows, one for each slide, wait for them."""
    _arrive(spark, str(tmp_path / "input"), [("u", "a", "c", "pv", t, t) for t in range(6000, 9000, 20)], "behavior_log", 0)
    source = read_stream_table(spark, f"{tmp_path}/input/*", "behavior_log")
    stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out")).run_available()
    assert spark.read.parquet(f"{tmp_path}/job/open/*").count() == 10


def test_view_streams_cache_each_batch_once_with_the_columns_they_use(spark, tmp_path, monkeypatch):
    cached, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a: cached.append(df.columns) or persist(df, *a))
    _arrive(spark, str(tmp_path / "input"), BEHAVIOR[0], "behavior_log", 0)
    source = read_stream_table(spark, f"{tmp_path}/input/*", "behavior_log")
    item_window_counts_stream(spark, source, str(tmp_path / "job"), str(tmp_path / "out")).run_available()
    assert cached == [["itemid", "behavior", "timestamp", "seq"]]
