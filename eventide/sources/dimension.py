"""Lookup-table snapshots: the current area table from a snapshot table or a key-value store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

AREA_SNAPSHOT = "area STRING, countries STRING"


def newest_version(snapshots: DataFrame) -> DataFrame:
    """The rows of the newest snapshot version."""
    newest = snapshots.select(F.max("version")).scalar()
    return snapshots.where(F.col("version") == newest)


def areas_from_hash(spark: SparkSession, client: Any, key: str = "areas") -> DataFrame:
    """The ``area -> countries`` hash of a key-value store (anything with ``hgetall``).

    The hash is one lookup table (one entry per area), so it is small by construction.
    """
    entries = client.hgetall(key) or {}
    rows = [(_text(a), _text(c)) for a, c in entries.items()]
    return spark.createDataFrame(rows, AREA_SNAPSHOT)


def _text(v: Any) -> str:
    return v.decode("utf-8") if isinstance(v, bytes) else str(v)


class SnapshotKeeper:
    """Keeps the last good snapshot: an empty or failed load leaves the previous one in use.

    ``load`` returns the snapshot as a DataFrame. A good one that differs from the last is written to
    ``store`` (a folder in shared storage) and read back, so later batches, and a job started
    again, never depend on the source being readable. Of the generations written by this
    keeper only the newest two stay.
    """

    def __init__(self, spark: SparkSession, load: Callable[[], DataFrame], store: str):
        self.spark, self.load, self.store = spark, load, store
        self.written: list[str] = []
        self.generation = max(self._complete_generations(), default=0)
        self.current = spark.read.parquet(self._path(self.generation)) if self.generation else None

    def _path(self, generation: int) -> str:
        return f"{self.store}/generation={generation}"

    def _file_system(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path
        return path(self.store).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _complete_generations(self) -> list[int]:
        fs, path = self._file_system()
        if not fs.exists(path(self.store)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path(self.store))]
        numbers = [int(n.partition("=")[2]) for n in names if n.startswith("generation=")]
        return [n for n in numbers if fs.exists(path(f"{self._path(n)}/_SUCCESS"))]

    def refresh(self) -> DataFrame | None:
        try:
            fresh = self.load()
            if fresh.isEmpty() or (self.current is not None and self._same(fresh)):
                return self.current
            path = self._path(self.generation + 1)
            fresh.write.mode("overwrite").parquet(path)
        except Exception:  # any failure of the source leaves the last good snapshot in force
            log.warning("the lookup could not be loaded; generation %d stays in use", self.generation, exc_info=True)
            return self.current
        self.generation += 1
        self.current = self.spark.read.parquet(path)
        self.written.append(path)
        fs, hadoop_path = self._file_system()
        while len(self.written) > 2:
            fs.delete(hadoop_path(self.written.pop(0)), True)
        return self.current

    def _same(self, fresh: DataFrame) -> bool:
        if fresh.columns != self.current.columns:
            return False
        return fresh.exceptAll(self.current).isEmpty() and self.current.exceptAll(fresh).isEmpty()
