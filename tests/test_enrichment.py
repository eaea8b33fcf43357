"""Enriched records against a plain-Python reading of the messages, compared as JSON."""

import json

import pytest
from pyspark.sql import functions as F

from eventide.operators.lookup import as_of_join, as_of_versions
from eventide.plans import enrichment as EN
from eventide.sources.tables import SCHEMAS, read_stream_table, read_table, table_path
from eventide.streaming.enrichment import VERSIONED_RECORD, enrich_messages_stream
from eventide.streaming.runner import read_sink
from tests.enrich_oracle import canonical, canonical_json, records


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrich_messages_with_newest_lookup(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = sorted(records(table_path(base, "raw_messages"), table_path(base, "area_snapshots"), versioned=False))
    got = sorted(canonical(EN.enrich_messages_job(spark, base).collect(), with_version=False))
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrich_stream_uses_the_version_in_force(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    messages = read_table(spark, base, "raw_messages")
    lo, hi = messages.select(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 3 + 1
    arrivals = str(tmp_path / "input")
    for i in range(3):
        part = messages.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{arrivals}/arrival-{i:05d}")
        # Stop after every arrival and start again from the checkpoint.
        source = read_stream_table(spark, f"{arrivals}/*", "raw_messages", max_files_per_trigger=1)
        enrich_messages_stream(
            spark, source, lambda: read_table(spark, base, "area_snapshots"), str(tmp_path / "job"),
            str(tmp_path / "out"), str(tmp_path / "bad"), processing_time=None,
        ).awaitTermination()
    want = set(records(table_path(base, "raw_messages"), table_path(base, "area_snapshots"), versioned=True))
    got = set(canonical(read_sink(spark, str(tmp_path / "out"), VERSIONED_RECORD).collect(), with_version=True))
    assert got == want
    bad = read_sink(spark, str(tmp_path / "bad"), "seq BIGINT, value STRING, reason STRING")
    assert bad.count() == EN.message_quarantine_job(spark, base).count()


def test_failed_lookup_load_keeps_the_last_good_snapshot(spark, tmp_path):
    from eventide.sources.dimension import SnapshotKeeper

    # Made-up snapshot rows for the test.
    good = spark.createDataFrame([(1, "NORTH", "AA,BB")], "version BIGINT, area STRING, countries STRING")
    loads = iter([lambda: good, lambda: 1 / 0, lambda: good.limit(0)])
    keeper = SnapshotKeeper(spark, lambda: next(loads)(), str(tmp_path / "snap"))
    first = keeper.refresh().collect()
    assert keeper.refresh().collect() == first
    assert keeper.refresh().collect() == first
    restarted = SnapshotKeeper(spark, lambda: 1 / 0, str(tmp_path / "snap"))
    assert restarted.refresh().collect() == first


def _brute_force_versions(messages, snapshots):
    """Version in force per message seq: the highest version taken at or before it."""
    taken = {}
    for r in snapshots:
        taken[r.version] = min(taken.get(r.version, r.taken_at), r.taken_at)
    out = {}
    for m in messages:
        live = [v for v, t in taken.items() if m.received_at is not None and t <= m.received_at]
        # Versions take over in order of their first snapshot time, then version number.
        out[m.seq] = max(live, key=lambda v: (taken[v], v)) if live else None
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("max_broadcast_rows", [1_000_000, 0], ids=["broadcast", "bucketed"])
def test_as_of_join_matches_brute_force(spark, request, folder, max_broadcast_rows):
    base = request.getfixturevalue(folder)
    messages = read_table(spark, base, "raw_messages").select("seq", "received_at")
    snapshots = read_table(spark, base, "area_snapshots")
    got = as_of_join(messages, as_of_versions(snapshots), "received_at", max_broadcast_rows=max_broadcast_rows)
    want = _brute_force_versions(messages.collect(), snapshots.collect())
    rows = got.collect()
    assert len(rows) == messages.count()
    assert {r.seq: r.version for r in rows} == want


def test_as_of_join_keeps_untimed_and_early_facts(spark):
    facts = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00"), (2, None), (3, "2024-01-02 00:00:00"), (3, "2024-01-02 00:00:00"),
         (4, "2024-01-05 00:00:00")],
        "seq BIGINT, t STRING",
    ).withColumn("t", F.to_timestamp("t"))
    versions = spark.createDataFrame(
        [(7, "2024-01-01 12:00:00"), (8, "2024-01-03 00:00:00"), (9, "2024-01-03 00:00:00")],
        "version BIGINT, taken_at STRING",
    ).withColumn("taken_at", F.to_timestamp("taken_at"))
    for cap in (1_000_000, 0):
        got = sorted((r.seq, r.version) for r in as_of_join(facts, as_of_versions(versions), "t",
                                                             max_broadcast_rows=cap).collect())
        assert got == [(1, None), (2, None), (3, 7), (3, 7), (4, 9)]


def test_only_one_whole_json_value_is_a_message(spark):
    from eventide.functions.json import message_fields

    # Made-up messages, most of them corrupted on purpose.
    whole = ['{"data":[]}', ' {"data":[{"a":1}]} \n']
    broken = ['{"data":[]} garbage', '{"data":[]}{"x":1}', '{"data":[]}] x', '{"data":[]},0] x', '{"data":[],"a":1,"a":2}', "", "[]", "1,2"]
    df = spark.createDataFrame([(v,) for v in [*whole, *broken, None]], "value string")
    reasons = {r.value: r.reason for r in df.select("value", message_fields(F.col("value"))["reason"].alias("reason")).collect()}
    assert [v for v, reason in reasons.items() if reason is None] == whole
    assert all(reasons[v] == "bad_json" for v in broken)


def test_a_write_that_dies_half_way_is_not_seen_twice(spark, tmp_path, monkeypatch):
    from eventide.streaming import relay

    folder, rows = f"{tmp_path}/relay/000-data", spark.range(100)
    move = relay.move_into_place
    monkeypatch.setattr(relay, "move_into_place", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        relay.write_once(rows, folder)
    assert not relay.path_exists(spark, folder)
    monkeypatch.setattr(relay, "move_into_place", move)
    relay.write_once(rows, folder)
    relay.write_once(rows, folder)
    assert spark.read.schema("id long").parquet(f"{tmp_path}/relay/*").count() == 100


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_are_the_records_whose_area_changed(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    paths = table_path(base, "raw_messages"), table_path(base, "area_snapshots")
    old = sorted(records(*paths, versioned=True), key=lambda r: r[:2])
    new = sorted(records(*paths, versioned=False), key=lambda r: r[:2])
    want = sorted(((n[0], n[1], o[3], n[3], n[4]) for o, n in zip(old, new) if o[3] != n[3]), key=str)
    got = EN.enrichment_corrections_job(spark, base, str(tmp_path / "out")).collect()
    assert want and sorted(((r.seq, r.pos, r.oldArea, r.area, canonical_json(r.record)) for r in got), key=str) == want
    lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert sorted(map(canonical_json, lines)) == sorted(w[4] for w in want)


def test_a_country_that_loses_its_area_loses_it_in_the_corrected_record(spark):
    from datetime import datetime

    # Made-up snapshots: BB moves from NORTH to none, CC from none to SOUTH, AA stays.
    taken = [datetime(2025, 6, 1), datetime(2025, 6, 3)]
    areas = [(1, taken[0], "NORTH", "AA,BB"), (2, taken[1], "NORTH", "AA"), (2, taken[1], "SOUTH", "CC")]
    messages = [
        (f'{{"dt": "d", "countryCode": "{code}", "data": [{{"type": "x", "area": "own"}}]}}', datetime(2025, 6, day), n)
        for n, (code, day) in enumerate([("AA", 2), ("BB", 2), ("CC", 2), ("BB", 4), ("AA", 1), ("ZZ", 2)])
    ]
    messages[4] = (messages[4][0], datetime(2025, 5, 1), 4)  # before the first snapshot
    got = EN.corrections(spark.createDataFrame(messages, SCHEMAS["raw_messages"]), spark.createDataFrame(areas, SCHEMAS["area_snapshots"])).collect()
    assert {r.seq: (r.oldArea, r.area, json.loads(r.record)) for r in got} == {
        1: ("NORTH", None, {"dt": "d", "type": "x"}),
        2: (None, "SOUTH", {"dt": "d", "type": "x", "area": "SOUTH"}),
        4: (None, "NORTH", {"dt": "d", "type": "x", "area": "NORTH"}),
    }
