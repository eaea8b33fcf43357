"""The enrichment stream from a topic's rows and a key-value lookup to JSON values."""

import json

from eventide.sources.dimension import areas_from_hash
from eventide.sources.kafka import topic_messages
from eventide.streaming.enrichment import enrich_messages_stream

TOPIC = "value STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


class Hash:
    """Stands in for a key-value store's client."""

    def __init__(self):
        self.entries, self.down = {b"AREA_US": b"US", "AREA_AR": "SA,KW"}, False

    def hgetall(self, key):
        if self.down:
            raise ConnectionError("made up for the test")
        return self.entries


def _message(code, *names):
    return json.dumps({"dt": "2018-01-01 10:11:11", "countryCode": code, "data": [{"type": n, "score": 0.5} for n in names]})


def test_topic_rows_become_json_values(spark, tmp_path):
    store, delivered, failing = Hash(), [], [True]

    def deliver(rows):
        if failing and failing.pop():
            raise ConnectionError("made up for the test: the topic is away after the batch is stored")
        assert rows.columns == ["value"]
        delivered.extend(json.loads(r.value) for r in rows.collect())

    def run(number, messages):
        rows = [(v, p, o, None) for v, p, o in messages]
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(str(tmp_path / "in" / str(number)))
        source = topic_messages(spark.readStream.schema(TOPIC).parquet(str(tmp_path / "in" / "*")))
        return enrich_messages_stream(
            spark, source, lambda: areas_from_hash(spark, store), str(tmp_path / "work"), str(tmp_path / "out"), str(tmp_path / "aside"),
            processing_time=None, deliver=deliver,
        )

    first = run(0, [(_message("US", "s1", "s2"), 0, 0), ("no json", 1, 0), (_message("KW", "s3"), 1, 1)])
    try:
        first.awaitTermination()
    except Exception as error:
        assert "made up for the test" in str(error)
    assert first.exception() is not None and not delivered
    store.down = True
    run(1, [(_message("SA", "s4"), 1, 2), (_message("XX", "s5"), 0, 1)]).awaitTermination()
    assert {r["type"]: r.get("area") for r in delivered} == {"s1": "AREA_US", "s2": "AREA_US", "s3": "AREA_AR", "s4": "AREA_AR", "s5": None}
    assert len(delivered) == 5
    assert [r.value for r in spark.read.parquet(str(tmp_path / "aside" / "*")).collect()] == ["no json"]


def test_topic_positions_are_unique(spark):
    rows = spark.createDataFrame([("a", p, o, None) for p in range(3) for o in (0, 1, 2**40)], TOPIC)
    seqs = [r.seq for r in topic_messages(rows).orderBy("seq").collect()]
    assert len(set(seqs)) == 9 and seqs[0] == 0
