"""Linked accounts and takeover alerts against brute force."""

from eventide.operators.sequence import HotKeySplit
from eventide.plans import logins as LG
from eventide.sources.tables import read_table


def brute_groups(pairs):
    """Union of users over shared addresses: user -> (group, users, addresses)."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for user, ip in pairs:
        parent[root(("u", user))] = root(("i", ip))
    members = {}
    for node in parent:
        members.setdefault(root(node), []).append(node)
    out = {}
    for nodes in members.values():
        users = [n for k, n in nodes if k == "u"]
        for u in users:
            out[u] = (min(users), len(users), len(nodes) - len(users))
    return out


def events(spark, rows):
    return spark.createDataFrame([(u, 0, "fail", ip, n) for n, (u, ip) in enumerate(rows)], LG.LOGIN_EVENT)


def groups(df):
    rows = df.collect()
    assert len({r.userId for r in rows}) == len(rows)
    return {r.userId: (r.groupId, r.groupUsers, r.groupIps) for r in rows}


def test_groups_of_the_log(spark, odd, sf01):
    for folder in (odd, sf01):
        parsed = LG.parse_login_lines(read_table(spark, folder, "login_lines"))
        pairs = {(r.userId, r.ip) for r in parsed.collect() if r.userId and r.ip}
        assert groups(LG.linked_accounts(parsed)) == brute_groups(pairs)


def test_a_long_chain_and_an_address_shared_by_a_third_of_the_users(spark):
    # Made-up logins: users 0 to 299 form a chain, 300 to 599 share one address, 600 to 899 share none.
    chain = [(f"{u:04}", f"10.0.0.{a}") for u in range(300) for a in (u, u + 1)]
    shared = [(f"{u:04}", "10.1.1.1") for u in range(300, 600)]
    alone = [(f"{u:04}", f"10.2.{u}.1") for u in range(600, 900)]
    rows = chain + shared + alone + [("", "10.0.0.1"), ("0001", ""), ("0900", "10.0.0.1\r")]
    got = groups(LG.linked_accounts(events(spark, rows)))
    assert got == brute_groups([r for r in rows if all(r)])
    assert got["0299"] == ("0000", 300, 301) and got["0599"] == ("0300", 300, 1) and got["0899"] == ("0899", 1, 1)


def test_no_events_give_no_groups(spark):
    assert LG.linked_accounts(events(spark, [("", "")])).isEmpty()


def takeovers(rows, times):
    out, own = [], {}
    for e in sorted(rows, key=lambda e: (e.loginTime, e.seq)):
        before = own.setdefault(e.userId, [])
        run = before[-times:]
        if e.state == "success" and len(run) == times and all(r.state == "fail" for r in run) and run[-1].loginTime - run[0].loginTime < 2000:
            out.append((e.userId, run[0].loginTime, run[-1].loginTime, e.loginTime, e.ip))
        before.append(e)
    return sorted(out)


def test_takeovers_for_any_number_of_failures_and_split_users(spark, odd):
    parsed = LG.parse_login_lines(read_table(spark, odd, "login_lines"))
    rows = parsed.collect()
    assert takeovers(rows, 2)
    for times in (2, 3, 4):
        for split in (None, HotKeySplit(time_span=1500, min_rows=1)):
            assert sorted(map(tuple, LG.takeover_alerts(parsed, times, split=split).collect())) == takeovers(rows, times)
