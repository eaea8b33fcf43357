"""The admission step of a watermarked stream: exact per-row watermarks per micro-batch.

Within a micro-batch the rows are ordered by ``seq``; a row's watermark is the greatest
event time among the rows before it (earlier batches included, carried by the previous
batch's beat) minus the allowed delay. The in-batch prefix maximum is the distributed
block scan of ``operators.lateness``, so no batch is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.lateness import prior_max
from eventide.streaming import relay as R

WATERMARK = "watermark"  # the row's own watermark, in the unit of the event time


@dataclass
class Admission:
    """A ``foreachBatch`` function that writes admitted rows and a beat to a relay folder.

    ``events`` turns the raw batch into rows with an event time (``time_col``, which may be
    null) and ``seq``; every such row with a time moves the watermark. ``admit`` takes those
    rows with ``watermark`` added and returns the relay payload (it decides what is late).
    ``side_outputs`` maps a folder to a function of the raw batch, for rows set aside.
    ``to_timestamp`` turns a value in the time unit into a TIMESTAMP column.
    """

    relay: str
    payload: str
    time_col: str
    delay: int
    events: Callable[[DataFrame], DataFrame]
    admit: Callable[[DataFrame], DataFrame]
    to_timestamp: Callable[[F.Column], F.Column]
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    seq_col: str = "seq"
    folders: R.OwnFolders = field(default_factory=R.OwnFolders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        beat_dir = R.batch_dir(self.relay, batch_id, R.BEAT)
        if R.is_complete(spark, beat_dir):
            return
        if self.side_outputs:
            batch = batch.persist()
        try:
            for folder, select in self.side_outputs.items():
                R.write_once(select(batch), f"{folder}/{batch_id:012d}")
            before = R.previous_running_max(spark, self.relay, batch_id)
            events = self.events(batch).persist()
            # This fills the cache, so that the jobs below don't wait for each other while they do.
            in_batch = events.select(F.max(self.time_col)).first()[0]
            marked = prior_max(events, self.time_col, self.seq_col, "_in_batch")
            prior = F.greatest(F.col("_in_batch"), F.lit(before).cast("bigint"))
            admitted = self.admit(marked.withColumn(WATERMARK, prior - F.lit(self.delay)).drop("_in_batch"))
            self.folders.write(R.conform_relay(admitted.withColumn(R.KIND, F.lit(R.DATA)), self.payload),
                               R.batch_dir(self.relay, batch_id, R.DATA))
            running = max([v for v in (before, in_batch) if v is not None], default=None)
            beat_value = F.lit(None) if running is None else self.to_timestamp(F.lit(running - self.delay))
            self.folders.write(R.beat_row(spark, self.payload, running, beat_value), beat_dir)
            events.unpersist()
        finally:
            if self.side_outputs:
                batch.unpersist()
