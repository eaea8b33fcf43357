"""The range predicates of a parallel database read cover every row exactly once."""

import duckdb
import pytest

from eventide.sources.jdbc import split_predicates


@pytest.mark.parametrize("lower,upper,parts", [(0, 102, 4), (0, 102, 7), (0, 102, 1), (10, 50, 3), (5, 5, 8), (0, 3, 64)])
def test_ranges_cover_each_row_once(lower, upper, parts):
    con = duckdb.connect()
    # Values below, inside and above the measured bounds, repeated values and nulls.
    con.execute("CREATE TABLE t AS SELECT * FROM range(-5, 110) r(seq) UNION ALL SELECT 7 UNION ALL SELECT NULL")
    total = con.execute("SELECT count(*) FROM t").fetchone()[0]
    preds = split_predicates("seq", lower, upper, parts)
    assert sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in preds) == total
    overlap = " + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for p in preds)
    assert con.execute(f"SELECT max({overlap}) FROM t").fetchone()[0] == 1
