"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eventide") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def cluster_settings(shuffle_partitions: int = 4000, large_state: bool = True) -> dict[str, str]:
    """Settings for running the jobs over a large cluster; apply them with ``builder.config``.

    * Adaptive execution coalesces the shuffle partitions to about 256 MB each and splits
      skewed join partitions, so one hot key does not stall a stage.
    * Scans read 256 MB splits of the Parquet files.
    * ``shuffle_partitions`` is also the partition count of every streaming state store,
      fixed when a stream's checkpoint is first made: size it for the largest state.
    * With ``large_state`` the streams keep state in RocksDB, off the JVM heap, with
      changelog checkpoints (small state is faster in the default in-memory store).
    """
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if large_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    return conf


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, offsets and state below it, so a job that loses an
    executor reads them again from a place every machine sees. Where the setting is
    absent, a single-machine session uses its temporary folder and a cluster session the
    warehouse folder, which is shared; the session's own setting is never changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}/eventide-{spark.sparkContext.applicationId}"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "4m"  # of the rows that go to a Python worker at once; 10,000 texts, Spark's usual batch, can be any size
_saved: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # tables written by this process, with their folders


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Hold one of the session's settings at ``value`` for what runs inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dropping_shuffle_files(spark: SparkSession):
    """Remove the shuffle files of what runs inside as soon as it ends, not when the driver next collects garbage."""
    return setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession):
    """Bound the bytes of each batch for Python in what runs inside, and so the memory that executors and their workers take."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def plain_timestamps(spark: SparkSession):
    """Write timestamps to Parquet as microseconds, which take half the time of Spark's default to write and to read."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def save_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return it as read back.

    This cuts the lineage: lost executors cost a reread, not a recomputation, and later
    steps read only the columns they use. A table that this function returned is not written again.
    """
    if df in _saved:
        return df
    path = fresh_subdir(checkpoint_root(df.sparkSession), name)
    with dropping_shuffle_files(df.sparkSession), small_batches(df.sparkSession):
        df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    _saved[saved] = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``save_intermediate`` wrote in this process and that nothing reads any more."""
    for table in tables:
        path = _saved.pop(table, None)
        if path:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name below ``root`` for one run's outputs."""
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"
