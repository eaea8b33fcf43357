"""JSON message handling on Spark's VARIANT type.

Messages are parsed once into a variant, which keeps every member of every element with
its nesting and type, so records can be rebuilt without a fixed element schema. All the
checks below are JVM expressions; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message is set aside, in the order they are checked.
BAD_JSON = "bad_json"
NO_DATA = "no_data"
DATA_NOT_ARRAY = "data_not_array"
BAD_ELEMENT = "bad_element"


def parse(value: Column) -> Column:
    """VARIANT of JSON text, null when the text is null or not exactly one JSON value.

    The parser stops after the first value it finds. So the text is parsed as the first of two
    array elements, the second being a hash of the text: only a single complete value leaves
    both in their places. An object that repeats a member name is not accepted either.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    elements = F.try_variant_get(pair, "$", "array<variant>")
    whole = (F.size(elements) == 2) & (F.try_variant_get(pair, "$[1]", "bigint") == mark)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def as_object(v: Column) -> Column:
    """MAP<STRING, VARIANT> of a JSON object, null for any other JSON value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_missing(x: Column) -> Column:
    """True for an absent member or a JSON null."""
    return x.isNull() | F.is_variant_null(x)


def text_of(x: Column) -> Column:
    """A member as text: strings as they are, other values as JSON text, null when absent."""
    return F.when(~is_missing(x), F.try_variant_get(x, "$", "string"))


def is_number(x: Column) -> Column:
    """True when the variant holds a JSON number."""
    t = F.schema_of_variant(x)
    return x.isNotNull() & (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))


def message_fields(value: Column) -> Column:
    """Struct of a raw message: the parsed envelope, its elements and the rejection reason.

    Fields: ``dt`` and ``countryCode`` (text), ``elements`` (ARRAY<VARIANT>),
    ``objects`` (ARRAY<MAP<STRING,VARIANT>>, a null entry for a non-object element) and
    ``reason`` (null for a valid message).
    """
    v = parse(value)
    obj = as_object(v)
    data = F.try_variant_get(v, "$.data", "variant")
    elements = F.try_variant_get(v, "$.data", "array<variant>")
    objects = F.try_variant_get(v, "$.data", "array<map<string,variant>>")
    reason = (
        F.when(obj.isNull(), F.lit(BAD_JSON))
        .when(is_missing(data), F.lit(NO_DATA))
        .when(elements.isNull(), F.lit(DATA_NOT_ARRAY))
        .when(F.exists(objects, lambda e: e.isNull()), F.lit(BAD_ELEMENT))
    )
    return F.struct(
        text_of(obj["dt"]).alias("dt"),
        text_of(obj["countryCode"]).alias("countryCode"),
        elements.alias("elements"),
        objects.alias("objects"),
        reason.alias("reason"),
    )


def merged_record(element: Column, updates: dict[str, Column]) -> Column:
    """JSON text of an element with members replaced by ``updates`` (text values).

    Members with JSON null values are left out; an update whose value is null removes the
    member, even when the element had one of its own.
    """
    names = list(updates)
    kept = F.map_filter(element, lambda k, x: ~F.is_variant_null(x) & ~k.isin(*names))
    added = F.map_filter(
        F.create_map(*[c for n in names for c in (F.lit(n), updates[n].cast("variant"))]),
        lambda k, x: x.isNotNull(),
    )
    return F.to_json(F.map_concat(kept, added))
