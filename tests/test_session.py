"""Session settings: those for large clusters are known to Spark, and batches for Python are bounded in bytes."""

import pyarrow as pa
from pyspark.sql import functions as F

from eventide.session import cluster_settings, save_intermediate


def test_cluster_settings_are_accepted_by_spark(spark):
    conf = cluster_settings(shuffle_partitions=64)
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
            assert spark.conf.get(k) in (v, str(256 * 1024 * 1024) + "b", str(256 * 1024 * 1024))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]


def test_small_state_keeps_the_default_store():
    assert "spark.sql.streaming.stateStore.providerClass" not in cluster_settings(large_state=False)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = save_intermediate(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").agg(F.sum("rows"), F.max("bytes")).first()
    assert found[0] == 3000
    assert found[1] < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
