"""Message enrichment over a stream, with the area lookup reloaded while running.

Each micro-batch reloads the snapshot table (a failed or empty load keeps the last good
copy), turns its versions into validity intervals and gives every message the version in
force when it arrived: the highest version taken at or before ``received_at``. The
message's elements then take the area of its country in that version. A lookup without
versions, such as a hash of a key-value store, serves every message of the batch as it was
loaded. There is no watermark: no message is late. Records and set-aside messages are written
once per micro-batch, so a batch run again after a failure replaces nothing and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.lookup import as_of_join, as_of_versions, invert_areas
from eventide.plans.enrichment import enrich_valid, quarantine, valid_messages
from eventide.sources.dimension import SnapshotKeeper, areas_from_hash
from eventide.sources.kafka import topic_messages, topic_values, write_topic
from eventide.sources.sinks import conform
from eventide.streaming import relay as R

VERSIONED_RECORD = "seq BIGINT, pos INT, dt STRING, area STRING, record STRING, version BIGINT"
SET_ASIDE = "seq BIGINT, value STRING, reason STRING"


class EnrichBatch:
    """The ``foreachBatch`` function of the enrichment stream.

    ``deliver``, where given, gets each batch's records after they are stored, as rows with one
    ``value`` column. A batch run again after a failure delivers its stored records again.
    """

    def __init__(
        self, keeper: SnapshotKeeper, out_dir: str, set_aside_dir: str, deliver: Callable[[DataFrame], None] | None = None
    ):
        self.keeper, self.out_dir, self.set_aside_dir, self.deliver = keeper, out_dir, set_aside_dir, deliver

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out, aside = f"{self.out_dir}/{batch_id:012d}", f"{self.set_aside_dir}/{batch_id:012d}"
        if not (R.is_complete(spark, out) and R.is_complete(spark, aside)):
            self._store(batch, out, aside)
        if self.deliver:
            self.deliver(records_as_topic_values(spark.read.schema(VERSIONED_RECORD).parquet(out)))

    def _store(self, batch: DataFrame, out: str, aside: str) -> None:
        snapshots = self.keeper.refresh()
        batch = batch.persist()
        try:
            R.write_once(conform(quarantine(batch), SET_ASIDE), aside)
            versioned, lookup = self._versions(valid_messages(batch), snapshots)
            records = enrich_valid(versioned, lookup, ("version", "countryCode"))
            R.write_once(conform(records, VERSIONED_RECORD), out)
        finally:
            batch.unpersist()

    def _versions(self, valid: DataFrame, snapshots: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The messages with the lookup version in force for each, and the areas by version."""
        if snapshots is None:
            empty = valid.sparkSession.createDataFrame([], "version BIGINT, countryCode STRING, area STRING")
            return valid.withColumn("version", F.lit(None).cast("bigint")), empty
        if "version" in snapshots.columns:
            return as_of_join(valid, as_of_versions(snapshots), "received_at"), invert_areas(snapshots, ["version"])
        loaded = F.lit(self.keeper.generation).cast("bigint")
        return valid.withColumn("version", loaded), invert_areas(snapshots.withColumn("version", loaded), ["version"])


def enrich_messages_stream(
    spark: SparkSession,
    messages: DataFrame,
    load_snapshots: Callable[[], DataFrame],
    work_dir: str,
    out_dir: str,
    set_aside_dir: str,
    processing_time: str | None = "10 seconds",
    deliver: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the enrichment stream; ``processing_time=None`` processes what is available
    now and stops. ``load_snapshots`` is called once per micro-batch and returns the snapshot
    table (version, taken_at, area, countries) or the current lookup alone (area, countries).
    ``deliver`` passes the records on to a further sink, at least once."""
    keeper = SnapshotKeeper(spark, load_snapshots, f"{work_dir}/snapshots")
    writer = (
        messages.writeStream.queryName("enrich_messages")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(EnrichBatch(keeper, out_dir, set_aside_dir, deliver))
    )
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def records_as_topic_values(records: DataFrame) -> DataFrame:
    """The records as the ``value`` column of an output topic."""
    return records.select(F.col("record").alias("value"))


def enrich_topic(
    spark: SparkSession, servers: str, messages: str, records: str, areas: Any, work_dir: str, options: dict[str, str] | None = None
) -> StreamingQuery:
    """Enrich the topic ``messages`` into the topic ``records``.

    ``areas`` is a client of the key-value store that holds the area lookup (see
    ``areas_from_hash``). ``work_dir`` keeps the checkpoint, the last good lookup, the records and
    the set-aside messages.
    """
    return enrich_messages_stream(
        spark,
        topic_messages(topic_values(spark, servers, messages, options=options)),
        lambda: areas_from_hash(spark, areas),
        work_dir,
        f"{work_dir}/records",
        f"{work_dir}/set-aside",
        deliver=lambda rows: write_topic(rows, servers, records, options=options),
    )
