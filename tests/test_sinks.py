"""Print sinks, console streams and topic readers."""

import pytest
from pyspark.errors import AnalysisException

from eventide.plans.rankings import HOT_ITEM_SINK, hot_items_job
from eventide.sources.kafka import topic_values
from eventide.sources.sinks import conform, print_rows, print_stream
from eventide.sources.tables import read_stream_table, table_path


def test_print_rows_shows_the_declared_columns(spark, sf001, capsys):
    print_rows(hot_items_job(spark, sf001), n=5)
    header = capsys.readouterr().out.splitlines()[1]
    names = [f.split()[0] for f in HOT_ITEM_SINK.split(", ")]
    assert [c.strip() for c in header.strip("|").split("|")] == names


def test_conform_casts_and_orders_by_schema(spark):
    df = spark.createDataFrame([(3, "a", "7")], "rk INT, itemid STRING, itemCount STRING")
    out = conform(df.withColumn("w_start", df.itemid), HOT_ITEM_SINK)
    assert out.schema.simpleString() == "struct<itemid:string,w_start:string,itemCount:bigint,rk:bigint>"
    assert out.first().asDict() == {"itemid": "a", "w_start": "a", "itemCount": 7, "rk": 3}


def test_print_stream_reads_every_row(spark, sf001, tmp_path):
    lines = spark.read.parquet(table_path(sf001, "login_lines"))
    lines.repartition(3).write.parquet(str(tmp_path / "in"))
    src = read_stream_table(spark, str(tmp_path / "in"), "login_lines", max_files_per_trigger=1)
    q = print_stream(src, str(tmp_path / "ck"), available_now=True)
    q.awaitTermination(300)
    expected = lines.count()
    assert sum(p["numInputRows"] for p in q.recentProgress) == expected


def test_topic_values_schema_when_the_connector_is_present(spark):
    try:
        df = topic_values(spark, "localhost:1", "messages")
    except AnalysisException as e:
        if "kafka" in str(e).lower():
            pytest.skip("the Spark Kafka connector is not on the classpath")
        raise
    assert df.isStreaming
    assert [f.name for f in df.schema.fields] == ["value", "partition", "offset", "timestamp"]
