"""A day-partitioned table that takes overlapping deliveries and stores each record once.

Layout: ``<path>/delivery=<name>/day=<date>/``. A delivery is written beside the table and moved in
whole, by one rename, so readers see all of it or nothing, and a writer that dies half-way leaves
the table as it was. Records already stored are found by their key and left out, so a delivery that
is sent again adds nothing. This needs a file system with atomic renames, and one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import utc_day_from_seconds
from eventide.session import fresh_subdir
from eventide.streaming.relay import move_into_place, path_exists

DAY = "day"


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The archived records with their ``day``. ``schema`` is that of the records as delivered."""
    stored = StructType([*schema.fields]).add(DAY, "date").add("delivery", "string")
    return spark.read.schema(stored).parquet(path).drop("delivery")


def add_to_archive(records: DataFrame, path: str, key: str, epoch_seconds: str) -> DataFrame:
    """Store the records whose ``key`` the archive does not hold yet, and return the archive.

    Rows with equal keys are copies of one record. ``day`` is the UTC day of the column
    ``epoch_seconds``, null where that is null; only days that the delivery touches are searched for
    copies. Columns are stored as they are.
    """
    spark = records.sparkSession
    day = utc_day_from_seconds(epoch_seconds)
    fresh = records.dropDuplicates([key]).withColumn(DAY, day)
    if path_exists(spark, path):
        first, last = records.select(F.min(day), F.max(day)).first()
        held = read_archive(spark, path, records.schema).where(F.col(DAY).isNull() | F.col(DAY).between(F.lit(first), F.lit(last)))
        fresh = fresh.join(held.select(key), key, "left_anti")
    staged = fresh_subdir(f"{path}.staged", "delivery")
    # Few files a day, and large days still spread over many tasks.
    fresh.select(*records.columns, DAY).hint("rebalance", DAY).write.partitionBy(DAY).parquet(staged)
    move_into_place(spark, staged, f"{path}/delivery={staged.rpartition('/')[2]}")
    return read_archive(spark, path, records.schema)
