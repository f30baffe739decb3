"""Parsing of potentially malformed CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, split, when

from shoptrail.functions.events import is_valid
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_COLUMNS

EMPTY = "empty"
MALFORMED = "malformed"
INVALID = "invalid"
VALID = "valid"

_INTEGER_FIELD_PATTERN = r'(?:[+-]?[0-9]++|"(?:[+-]?[0-9]++)?")?'
_LINE_PATTERN = rf"\A{_INTEGER_FIELD_PATTERN},{_INTEGER_FIELD_PATTERN},{_INTEGER_FIELD_PATTERN},[^,]*+,{_INTEGER_FIELD_PATTERN}\z"
_INTEGER_COLUMNS = [name for name in EVENT_COLUMNS if name != "behavior_type"]


def parse_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the ``line`` column, adding the five event columns and a ``status``.

    Every comma is a delimiter, even inside quotes, so an unmatched quote cannot affect later lines.
    The status is ``empty``, ``malformed`` (not five fields, or an integer field that is not a
    64-bit integer; all five columns are then null), ``invalid`` (parsed, but fails validation) or
    ``valid``. Supports both batch and streaming DataFrames.
    """
    line = col("line")
    tokenized = lines.withColumn(
        "_fields", when(line.rlike(_LINE_PATTERN), split(line, ","))
    )
    tokenized = tokenized.withColumns(
        {
            name: _unquote(col("_fields")[index])
            for index, name in enumerate(EVENT_COLUMNS)
        }
    )

    values = {name: col(name).try_cast("bigint") for name in _INTEGER_COLUMNS}
    well_formed = col("_fields").isNotNull()
    for name, value in values.items():
        well_formed &= col(name).isNull() | value.isNotNull()
    values["behavior_type"] = col("behavior_type")

    status = (
        when(line == "", EMPTY)
        .when(~col("_well_formed"), MALFORMED)
        .when(is_valid(rules), VALID)
        .otherwise(INVALID)
    )
    return (
        tokenized.withColumn("_well_formed", well_formed)
        .withColumns(
            {name: when(col("_well_formed"), value) for name, value in values.items()}
        )
        .withColumn("status", status)
        .drop("_fields", "_well_formed")
    )


def _unquote(field: Column) -> Column:
    """Strip one pair of enclosing double quotes, returning null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return (
        when(field.isin("", '""'), None)
        .when(is_quoted, field.substr(lit(2), length(field) - 2))
        .otherwise(field)
    )
