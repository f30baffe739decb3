"""Strict JSON parsing, where values of the wrong type become null instead of being coerced."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, regardless of its field values.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in a two-element array with its own hash as a sentinel. The text cannot close the array early
    without containing its own hash, or inject elements without changing the array's length.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    tail = F.slice(from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 2, 2)
    return text.rlike(r"\A[ \t\r\n]*\{") & tail.eqNullSafe(array(sentinel))


def parse_object(text: Column, schema: str) -> Column:
    """Parse one complete JSON object into the struct type ``schema``; other input yields null."""
    parsed = try_variant_get(try_parse_json(text), "$", schema)
    # The variant parser rejects objects with duplicate keys, although JSON allows them.
    fallback = from_json(text, schema, _STRICT_JSON_OPTIONS)
    return when(is_single_json_object(text), coalesce(parsed, fallback))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, else return null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return when(is_number, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits, else return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
