"""Plain-Python recomputation of the enrichment records, for comparing with the jobs."""

from __future__ import annotations

import json

import duckdb


def _numbers_as_float(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_numbers_as_float(x) for x in v]
    return {k: _numbers_as_float(x) for k, x in v.items()}


def canonical_json(text_or_obj) -> str:
    """JSON text with sorted keys and every number spelled as a float."""
    obj = json.loads(text_or_obj) if isinstance(text_or_obj, str) else text_or_obj
    return json.dumps(_numbers_as_float(obj), sort_keys=True)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def versions_lookup(snapshot_path: str) -> tuple[list[tuple], dict[int, dict[str, str]]]:
    rows = duckdb.sql(f"SELECT version, taken_at, area, countries FROM read_parquet('{snapshot_path}')").fetchall()
    taken: dict[int, object] = {}
    lookup: dict[int, dict[str, str]] = {}
    for version, taken_at, area, countries in rows:
        taken[version] = min(taken_at, taken.get(version, taken_at))
        for code in countries.split(","):
            if code:
                per = lookup.setdefault(version, {})
                per[code] = max(area, per.get(code, area))
    return sorted((t, v) for v, t in taken.items()), lookup


def records(messages_path: str, snapshot_path: str, versioned: bool) -> list[tuple]:
    """(seq, pos, dt, area, record as canonical JSON, version) per element of valid messages.

    ``versioned``: each message takes the newest version taken at or before it arrived;
    otherwise every message takes the newest version of all, and no version is reported.
    """
    times, lookup = versions_lookup(snapshot_path)
    newest = max(lookup) if lookup else None
    out = []
    rows = duckdb.sql(f"SELECT seq, received_at, value FROM read_parquet('{messages_path}')").fetchall()
    for seq, received_at, value in rows:
        try:
            msg = json.loads(value) if value is not None else None
        except ValueError:
            continue
        if not isinstance(msg, dict) or not isinstance(msg.get("data"), list):
            continue
        if not all(isinstance(e, dict) for e in msg["data"]):
            continue
        if versioned:
            version = None
            for t, v in times:
                if t <= received_at:
                    version = v
        else:
            version = newest
        dt = _text(msg.get("dt"))
        code = msg.get("countryCode")
        area = lookup.get(version, {}).get(code) if isinstance(code, str) else None
        for pos, element in enumerate(msg["data"]):
            rec = {k: v for k, v in element.items() if v is not None and k not in ("dt", "area")}
            if dt is not None:
                rec["dt"] = dt
            if area is not None:
                rec["area"] = area
            out.append((seq, pos, dt, area, canonical_json(rec), version if versioned else None))
    return out


def canonical(spark_rows, with_version: bool) -> list[tuple]:
    got = []
    for r in spark_rows:
        rec = canonical_json(r["record"])
        got.append((r["seq"], r["pos"], r["dt"], r["area"], rec, r["version"] if with_version else None))
    return got
