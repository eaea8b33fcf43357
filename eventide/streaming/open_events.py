"""Event patterns over a stream as batch operations on the events that are still open.

A micro-batch first passes admission, which drops late events and moves the watermark. The
admitted events then join those that earlier batches left open. Events before the watermark
are final: nothing that arrives later can come before them. So the batch operators match
them as they would match a table, and only what a later event can still pair with is kept
open for the next batch, as a Parquet table. Hot keys are split as in the batch jobs, no
row passes through Python, and the open table spans no more time than a pattern may.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.sinks import conform
from eventide.streaming import relay as R
from eventide.streaming.admission import Admission

END_OF_TIME = (1 << 63) - 1
Append = Callable[[str, DataFrame], None]
Keep = Callable[[DataFrame], None]


@dataclass
class OpenEventsJob:
    """A stream of patterns, resumed from its checkpoint when it is started again.

    ``settle(events, since, until, append, keep)`` gets the open and new events and the watermarks
    before and after the batch (null columns while no time is known). It passes each result to
    ``append`` with its folder, and lastly the events to keep open to ``keep``.
    """

    spark: SparkSession
    source: DataFrame
    work_dir: str
    admission: Admission
    settle: Callable[[DataFrame, Column, Column, Append, Keep], None]
    name: str = "patterns"

    @property
    def open_dir(self) -> str:
        return f"{self.work_dir}/open"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, admission = batch.sparkSession, self.admission
        name = f"{batch_id:012d}"
        if R.is_complete(spark, f"{self.open_dir}/{name}"):
            return
        admission(batch, batch_id)
        events = [R.batch_dir(admission.relay, batch_id, R.DATA)]
        if batch_id:
            events.append(f"{self.open_dir}/{batch_id - 1:012d}")
        since, until = (R.previous_running_max(spark, admission.relay, n) for n in (batch_id, batch_id + 1))
        self._settle(spark, events, since, until, name)
        # The next batch needs this one's beat and open events only.
        needed = {R.batch_dir(admission.relay, batch_id, R.BEAT), f"{self.open_dir}/{name}"}
        admission.folders.remove(spark, [f for f in admission.folders.written if f not in needed])

    def _settle(self, spark: SparkSession, folders: list[str], since: int | None, until: int | None, name: str) -> None:
        payload = self.admission.payload
        events = spark.read.schema(payload).parquet(*folders)
        since, until = (F.lit(None if t is None else t - self.admission.delay).cast("bigint") for t in (since, until))
        self.settle(
            events, since, until,
            lambda folder, rows: R.write_once(rows, f"{folder}/{name}"),
            lambda rows: self.admission.folders.write(conform(rows, payload), f"{self.open_dir}/{name}"),
        )

    def start(self, processing_time: str | None = "10 seconds") -> StreamingQuery:
        """Run continuously, or over all input available now with ``processing_time=None``."""
        trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
        writer = self.source.writeStream.queryName(self.name).option("checkpointLocation", f"{self.work_dir}/checkpoint")
        return writer.foreachBatch(self).trigger(**trigger).start()

    def run_available(self) -> None:
        """Process all input available now, then stop."""
        self.start(None).awaitTermination()

    def end_of_input(self) -> None:
        """The input is exhausted: settle every event still open. The job takes no input after this."""
        last = R.latest_folder(self.spark, self.open_dir)
        if last is not None and last != R.END:
            since = R.previous_running_max(self.spark, self.admission.relay, int(last) + 1)
            self._settle(self.spark, [f"{self.open_dir}/{last}"], since, END_OF_TIME, R.END)
