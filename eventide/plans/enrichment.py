"""Message enrichment: validate raw JSON messages, flatten their elements and add the area.

A message is ``{"dt": ..., "countryCode": ..., "data": [{...}, ...]}``. It is valid when
it is a JSON object whose ``data`` is an array of objects (an empty array is valid).
Invalid messages are set aside with a reason instead of failing the job.

Each element of a valid message becomes one record: the element's members, with ``dt``
set to the message date and ``area`` to the area of the message's country in the
current lookup. A missing value removes the member; JSON nulls are left out; the
envelope's ``countryCode`` is not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import is_number, merged_record, message_fields, text_of
from eventide.operators.lookup import as_of_join, as_of_versions, invert_areas, lookup_join
from eventide.session import checkpoint_root, fresh_subdir, save_intermediate
from eventide.sources.dimension import newest_version
from eventide.sources.sinks import write_folder
from eventide.sources.tables import read_table

RECORD = "seq BIGINT, pos INT, dt STRING, area STRING, record STRING"


def _checked(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_m", message_fields(F.col("value")))


def valid_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages: ``seq, received_at, dt, countryCode, nElements`` plus their elements and the columns in ``keep``."""
    m = _checked(messages).where(F.col("_m.reason").isNull())
    return m.select(
        "seq",
        "received_at",
        F.col("_m.dt").alias("dt"),
        F.col("_m.countryCode").alias("countryCode"),
        F.size("_m.elements").cast("int").alias("nElements"),
        F.col("_m.elements").alias("elements"),
        F.col("_m.objects").alias("objects"),
        *keep,
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    return valid_messages(messages).drop("elements", "objects")


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid messages with the first reason that applies."""
    m = _checked(messages).where(F.col("_m.reason").isNotNull())
    return m.select("seq", "value", F.col("_m.reason").alias("reason"))


def flatten_elements(messages: DataFrame) -> DataFrame:
    """One row per element of each valid message: ``seq, pos, element`` (JSON text)."""
    v = valid_messages(messages)
    return v.select("seq", F.posexplode("elements").alias("pos", "_e")).select(
        "seq", F.col("pos").cast("int").alias("pos"), F.to_json("_e").alias("element")
    )


def area_lookup(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot inverted to ``countryCode, area, version``."""
    newest = newest_version(snapshots)
    inverted = invert_areas(newest, ["version"])
    return inverted.select("countryCode", "area", "version")


def area_lookup_versions(snapshots: DataFrame) -> DataFrame:
    """Every snapshot inverted: ``version, taken_at, countryCode, area``."""
    inverted = invert_areas(snapshots, ["version", "taken_at"])
    return inverted.select("version", "taken_at", "countryCode", "area")


def _elements_with_area(valid: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = ("countryCode",)) -> DataFrame:
    joined = lookup_join(valid, lookup.select(*keys, "area"), list(keys))
    extra = [k for k in keys if k != "countryCode"]
    return joined.select("seq", "dt", "area", *extra, F.posexplode("objects").alias("pos", "_obj"))


def enrich_valid(valid: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = ("countryCode",)) -> DataFrame:
    """Records of the elements of already validated messages (see ``valid_messages``).

    ``lookup`` is ``keys..., area``, unique by ``keys``; the key columns other than
    ``countryCode`` are kept in the output.
    """
    flat = _elements_with_area(valid, lookup, keys)
    record = merged_record(F.col("_obj"), {"dt": F.col("dt"), "area": F.col("area")})
    extra = [k for k in keys if k != "countryCode"]
    return flat.select("seq", F.col("pos").cast("int").alias("pos"), "dt", "area", record.alias("record"), *extra)


def enrich(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records of every element of every valid message, with ``dt`` and ``area`` set.

    ``lookup`` is ``countryCode, area`` (unique by code). The lookup is joined per message,
    before the elements are flattened, so it is probed once per message.
    """
    return enrich_valid(valid_messages(messages), lookup)


def lookup_misses(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid messages whose country has no area, counted per country code."""
    valid = parse_messages(messages)
    missing = valid.join(lookup.select("countryCode"), "countryCode", "left_anti")
    return missing.groupBy("countryCode").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("nElements").cast("bigint").alias("elements")
    )


def area_type_scores(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Score statistics of the enriched records by area, element type and level."""
    flat = _elements_with_area(valid_messages(messages), lookup)
    score = F.col("_obj")["score"]
    numeric = is_number(score)
    value = F.when(numeric, F.try_variant_get(score, "$", "double"))
    keyed = flat.select(
        "area",
        text_of(F.col("_obj")["type"]).alias("type"),
        text_of(F.col("_obj")["level"]).alias("level"),
        numeric.alias("_numeric"),
        value.alias("_score"),
    )
    return keyed.groupBy("area", "type", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_numeric").cast("int")).cast("bigint").alias("scored"),
        F.avg("_score").alias("avgScore"),
        F.max("_score").alias("maxScore"),
    )


def enrich_to_json_lines(records: DataFrame) -> DataFrame:
    """The output records as a single ``value`` column of JSON text, ready for a topic."""
    return records.select(F.col("record").alias("value"))


def corrections(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Records whose area in the newest lookup is not the one in force when their message arrived.

    ``seq, pos, oldArea, area, record``: the whole record with the newest area. An area that came or went
    counts as changed; snapshots in between do not matter. Only messages of changed countries are flattened.
    """
    dated = as_of_join(messages, as_of_versions(snapshots), "received_at")
    old = area_lookup_versions(snapshots).select("version", "countryCode", F.col("area").alias("oldArea"))
    both = lookup_join(valid_messages(dated, ("version",)), old, ["version", "countryCode"])
    both = lookup_join(both, area_lookup(snapshots).select("countryCode", "area"), "countryCode")
    flat = both.where(~F.col("oldArea").eqNullSafe(F.col("area"))).select("seq", "dt", "oldArea", "area", F.posexplode("objects").alias("pos", "_obj"))
    record = merged_record(F.col("_obj"), {"dt": F.col("dt"), "area": F.col("area")})
    return flat.select("seq", F.col("pos").cast("int").alias("pos"), "oldArea", "area", record.alias("record"))


# Entry points over a folder of raw tables.

def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "raw_messages"), read_table(spark, base_dir, "area_snapshots")


def message_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, base_dir, "raw_messages"))


def message_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine(read_table(spark, base_dir, "raw_messages"))


def flatten_message_elements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_elements(read_table(spark, base_dir, "raw_messages"))


def area_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_lookup(read_table(spark, base_dir, "area_snapshots"))


def area_lookup_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_lookup_versions(read_table(spark, base_dir, "area_snapshots"))


def enrich_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    messages, snapshots = _tables(spark, base_dir)
    return enrich(messages, area_lookup(snapshots))


def area_lookup_misses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    messages, snapshots = _tables(spark, base_dir)
    return lookup_misses(messages, area_lookup(snapshots))


def area_type_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    messages, snapshots = _tables(spark, base_dir)
    return area_type_scores(messages, area_lookup(snapshots))


def enrichment_corrections_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the corrected records as JSON lines to the ``output`` folder and return them.

    Without ``output`` they go to a new folder below the session's checkpoint folder.
    """
    corrected = save_intermediate(corrections(*_tables(spark, base_dir)), "corrections")
    write_folder(enrich_to_json_lines(corrected), output or fresh_subdir(checkpoint_root(spark), "corrected-records"), "text")
    return corrected


# Reference SQL (DuckDB JSON functions).

AREA_LOOKUP_VERSIONS_SQL = """
WITH items AS (SELECT version, taken_at, area, unnest(string_split(countries, ',')) AS countryCode FROM area_snapshots)
SELECT version, taken_at, countryCode, max(area) AS area FROM items WHERE countryCode <> ''
GROUP BY version, taken_at, countryCode
"""

AREA_LOOKUP_SQL = f"""
WITH v AS ({AREA_LOOKUP_VERSIONS_SQL})
SELECT countryCode, area, version FROM v WHERE version = (SELECT max(version) FROM area_snapshots)
"""

MESSAGE_CHECK_SQL = """
WITH j AS (SELECT seq, received_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS js FROM raw_messages),
t AS (SELECT *, json_type(js) AS jt, json_type(js, '$.data') AS dtp FROM j)
SELECT seq, received_at, value, js,
  CASE WHEN js IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
       WHEN dtp IS NULL OR dtp = 'NULL' THEN 'no_data'
       WHEN dtp <> 'ARRAY' THEN 'data_not_array'
       WHEN list_bool_or(list_transform(json_extract(js, '$.data[*]'), lambda e: json_type(e) <> 'OBJECT')) THEN 'bad_element'
  END AS reason
FROM t
"""

MESSAGE_PARSE_SQL = f"""
WITH c AS ({MESSAGE_CHECK_SQL})
SELECT seq, received_at,
  CASE WHEN json_type(js, '$.dt') = 'VARCHAR' THEN json_extract_string(js, '$.dt')
       WHEN json_type(js, '$.dt') IN ('NULL') THEN NULL ELSE json_extract(js, '$.dt')::VARCHAR END AS dt,
  CASE WHEN json_type(js, '$.countryCode') = 'VARCHAR' THEN json_extract_string(js, '$.countryCode')
       WHEN json_type(js, '$.countryCode') IN ('NULL') THEN NULL ELSE json_extract(js, '$.countryCode')::VARCHAR END
    AS countryCode,
  json_array_length(js, '$.data')::INTEGER AS nElements
FROM c WHERE reason IS NULL
"""

MESSAGE_QUARANTINE_SQL = f"""
WITH c AS ({MESSAGE_CHECK_SQL}) SELECT seq, value, reason FROM c WHERE reason IS NOT NULL
"""

AREA_LOOKUP_MISSES_SQL = f"""
WITH p AS ({MESSAGE_PARSE_SQL}), l AS ({AREA_LOOKUP_SQL})
SELECT countryCode, count(*)::BIGINT AS messages, sum(nElements)::BIGINT AS elements FROM p
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.countryCode = p.countryCode)
GROUP BY countryCode
"""
