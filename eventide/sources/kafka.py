"""Message topics: the value of each record of a Kafka topic as text, and topic writes.

Reading needs the Spark Kafka connector (``spark-sql-kafka``) on the classpath. Offsets
are tracked in the stream's checkpoint, never committed back to the brokers, so a
restarted query resumes exactly where its checkpoint says, whatever consumer groups do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_values(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The stream of a topic's record values as ``value STRING``, with the arrival order
    kept as ``partition`` and ``offset`` so a replay gives the same rows.

    ``servers`` and ``topic`` are arguments, never literals; ``options`` carries security
    settings (``kafka.security.protocol``, ``kafka.sasl.jaas.config`` and so on).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp")


def topic_messages(records: DataFrame) -> DataFrame:
    """The rows of ``topic_values`` as messages: ``value, received_at, seq``.

    ``received_at`` is the time the topic recorded. ``seq`` joins partition and offset into one
    number, so it is unique in the topic and grows within each partition.
    """
    seq = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    return records.select("value", F.col("timestamp").alias("received_at"), seq.alias("seq"))


def write_topic(
    df: DataFrame, servers: str, topic: str, value_col: str = "value", options: dict[str, str] | None = None
) -> None:
    """Append the rows of ``df`` to a topic, ``value_col`` as the record value, no key.

    Called from ``foreachBatch``: a micro-batch run again after a failure writes its rows
    again, so delivery is at least once.
    """
    writer = df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
