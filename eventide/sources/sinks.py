"""Sinks with declared output schemas: print (console) tables, folders and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast ``df`` to a declared sink schema, by column name, in schema order."""
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def print_rows(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Display a batch result, the batch counterpart of a print table."""
    df.show(n, truncate=truncate)


def print_stream(df: DataFrame, checkpoint: str, available_now: bool = False, truncate: bool = False):
    """Print each appended row of a stream to the console (standard output of the driver).

    ``available_now`` processes what is there and stops, as for a bounded input.
    """
    writer = (
        df.writeStream.format("console")
        .outputMode("append")
        .option("truncate", str(truncate).lower())
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def write_folder(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Write a result to a folder (parquet by default)."""
    df.write.mode(mode).format(fmt).save(path)
