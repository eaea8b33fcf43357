"""Bag comparison of a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["behavior_log", "page_views", "login_lines", "order_events", "raw_messages", "area_snapshots", "score_lines"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return (1, str(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return (1, round(v, 9))
    if hasattr(v, "isoformat"):
        import datetime

        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (1, str(pd.Timestamp(v)))
    return (1, v)


def rows_of_pandas(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None))


def rows_of_spark(df, cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def assert_same_bag(spark_df, duck_df: pd.DataFrame, cols: list[str] | None = None) -> None:
    cols = cols or spark_df.columns
    got = rows_of_spark(spark_df, cols)
    want = rows_of_pandas(duck_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
