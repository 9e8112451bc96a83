"""Typed reads of loosely typed JSON, on Spark's VARIANT values.

Feed payloads mix numbers and numeric text, may omit keys or hold explicit
nulls, and sometimes carry junk. Parsing each document once into a VARIANT
keeps the value kinds, so these helpers can tell an absent key from a null and
a JSON number from text, which a typed ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# ISO-8601 date, with an optional time and zone.
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
# Seconds of the first and last instant of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: str | Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is not exactly one valid JSON value.

    The parser stops after the first value, whatever follows. A text that holds
    more than one value, or more than a value, breaks an array or an object
    that it is put into.
    """
    t = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"x":'), t, F.lit("}")))
    return F.when(held.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def field(v: Column, key: str) -> Column:
    """VARIANT of an object's key; SQL NULL when absent, a VARIANT null when null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    """True when the object holds the key, whatever its value (null included)."""
    return field(v, key).isNotNull()


def as_object(v: Column) -> Column:
    """The value as map<string, variant>, NULL unless it is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The value as array<variant>, NULL unless it is a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(as_array(v).isNotNull(), F.lit(False))


def scalar_kind(v: Column) -> Column:
    """'null', 'integer', 'number', 'string', 'boolean', 'object', 'array'; NULL when absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "VOID", F.lit("null"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_text(v: Column) -> Column:
    """Text of a JSON string; NULL for any other kind."""
    return F.when(scalar_kind(v) == "string", _text(v))


def as_double(v: Column) -> Column:
    """Double from a JSON number or numeric text; NULL otherwise."""
    k = scalar_kind(v)
    t = _text(v)
    return (
        F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
        .when((k == "string") & t.rlike(NUMERIC_TEXT), F.trim(t).try_cast("double"))
    )


def is_non_numeric_text(v: Column) -> Column:
    """True when the value is text that is not a number (junk in a number field)."""
    return F.coalesce((scalar_kind(v) == "string") & ~_text(v).rlike(NUMERIC_TEXT), F.lit(False))


def as_integer(v: Column) -> Column:
    """Bigint from an integer number or integer text; NULL for 45.5, '45.5', 'n/a' or null."""
    k = scalar_kind(v)
    t = _text(v)
    return (
        F.when(k == "integer", F.try_variant_get(v, "$", "bigint"))
        .when((k == "string") & t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint"))
    )


def as_iso_timestamp(v: Column) -> Column:
    """UTC instant from ISO-8601 text ('Z' or an offset); NULL otherwise."""
    t = F.trim(_text(v))
    return F.when((scalar_kind(v) == "string") & t.rlike(ISO_TEXT), t.try_cast("timestamp"))


def as_epoch_timestamp(v: Column) -> Column:
    """UTC instant from integer epoch seconds given as a number or text; NULL outside the years 1 to 9999."""
    seconds = as_integer(v)
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))
