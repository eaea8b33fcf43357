"""Working folders between the steps of a stream's micro-batches.

Spark's event-time watermark is set once per micro-batch, from the rows of earlier
batches. The jobs here define lateness per row: a row's watermark is set by every row
that arrived before it, in the same batch or an earlier one. So admission gives every row its
exact watermark, drops what is late, and writes the admitted rows to a relay folder, then one
*beat* row: the exact watermark after the batch. The next batch goes on from that beat.

Layout of a relay folder, one pair of folders per admission batch::

    <relay>/<batch>-data/   admitted rows (kind = 'data')
    <relay>/<batch>-beat/   one row (kind = 'beat'): running max event time and watermark

A batch's beat is written after its data is complete, so a listing that sees the beat
sees all of the batch's rows. Each folder is moved in whole once it is written, and not
written again when it is there, so a batch that is run again after a failure adds nothing
twice. Folders that the job has finished with are removed; the latest beat stays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import fresh_subdir, plain_timestamps

DATA = "data"
BEAT = "beat"
END = "end"
KIND = "kind"
EVENT_TIME = "wm_time"  # the exact watermark as a TIMESTAMP
RUNNING_MAX = "running_max"  # greatest event time so far, in the stream's own unit


def batch_dir(relay: str, batch_id: int, part: str) -> str:
    return f"{relay}/{batch_id:012d}-{part}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_folder(spark: SparkSession, parent: str) -> str | None:
    """The name of the last folder in ``parent`` by name, null when there is none."""
    if not path_exists(spark, parent):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max((entry.getPath().getName() for entry in entries if entry.isDirectory()), default=None)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a finished Spark job (it holds the job's ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target`` in one step of the file system."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def write_once(df: DataFrame, folder: str) -> bool:
    """Write ``df`` to ``folder`` unless a copy is already there; whether it was written now.

    The files are written beside the parent folder and moved in whole, so a reader of the
    parent sees all of them or none, and a writer that dies half-way leaves nothing to be read
    twice. This needs a file system whose renames are atomic.
    """
    spark = df.sparkSession
    if is_complete(spark, folder):
        return False
    parent, _, name = folder.rpartition("/")
    staged = fresh_subdir(f"{parent}.staged", name)
    with plain_timestamps(spark):
        df.write.parquet(staged)
    move_into_place(spark, staged, folder)
    return True


class OwnFolders:
    """The working folders that one running job has written, oldest first, and may remove again.

    Folders left by an earlier run of the job are never listed, so at most the last few of each
    run stay behind.
    """

    def __init__(self) -> None:
        self.written: list[str] = []

    def write(self, df: DataFrame, folder: str) -> None:
        if write_once(df, folder):
            self.written.append(folder)

    def remove(self, spark: SparkSession, folders: Iterable[str]) -> None:
        """Remove those of ``folders`` that this job has written."""
        for folder in [f for f in folders if f in self.written]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(folder)


def relay_schema(payload: str) -> str:
    """Schema of relay rows: the stream's payload columns plus the relay columns."""
    return f"{KIND} STRING, {EVENT_TIME} TIMESTAMP, {RUNNING_MAX} BIGINT, {payload}"


def previous_running_max(spark: SparkSession, relay: str, batch_id: int) -> int | None:
    """The greatest event time of all admission batches before ``batch_id``."""
    if batch_id == 0:
        return None
    folder = batch_dir(relay, batch_id - 1, BEAT)
    if not is_complete(spark, folder):
        raise RuntimeError(f"the beat of batch {batch_id - 1} is missing from {relay}")
    return spark.read.parquet(folder).select(F.max(RUNNING_MAX)).first()[0]


def beat_row(spark: SparkSession, payload: str, running_max: int | None, watermark: Column) -> DataFrame:
    """The one-row beat DataFrame: running max and exact watermark, payload all null."""
    one = spark.range(1).select(F.lit(running_max).cast("bigint").alias(RUNNING_MAX))
    return conform_relay(one.select(F.lit(BEAT).alias(KIND), watermark.alias(EVENT_TIME), RUNNING_MAX), payload)


def conform_relay(df: DataFrame, payload: str) -> DataFrame:
    """Cast and order ``df`` to the relay schema; missing payload columns become null."""
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(relay_schema(payload))
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in st.fields]
    )
