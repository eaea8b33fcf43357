"""The day-partitioned table under overlapping, repeated and broken deliveries."""

import pytest
from pyspark.sql import functions as F

from eventide.sources import archive
from eventide.sources.tables import read_table


def test_overlapping_deliveries_store_each_record_once(spark, odd, tmp_path, monkeypatch):
    log = read_table(spark, odd, "behavior_log")
    path = str(tmp_path / "table")

    def add(rows):
        return archive.add_to_archive(rows, path, "seq", "timestamp")

    first = log.where(F.col("seq") % 3 != 0)
    want = sorted(map(tuple, first.distinct().collect()), key=str)
    assert sorted((tuple(r)[:-1] for r in add(first).collect()), key=str) == want

    # A writer that is lost before its delivery is moved in leaves the table as it was.
    with monkeypatch.context() as m:
        m.setattr(archive, "move_into_place", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            add(log)
    assert sorted((tuple(r)[:-1] for r in archive.read_archive(spark, path, log.schema).collect()), key=str) == want

    for _ in range(2):
        got = add(log)
        assert sorted((tuple(r)[:-1] for r in got.collect()), key=str) == sorted(map(tuple, log.distinct().collect()), key=str)
    assert got.where(F.col("timestamp").isNull() != F.col("day").isNull()).isEmpty()


def test_reading_one_day_opens_only_its_files(spark, odd, tmp_path):
    table = archive.add_to_archive(read_table(spark, odd, "behavior_log"), str(tmp_path / "table"), "seq", "timestamp")
    plan = table.where("day = DATE'2025-06-04'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
