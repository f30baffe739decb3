"""Percentage and rounding helpers for audits and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_number, lit, replace, when


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 when ``total`` is not positive."""
    return when(total > 0, part / total * 100).otherwise(0.0)


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places and no thousands separators.

    Like Python, ``format_number`` rounds the double's exact binary value, with ties to even.
    Spark's ``round`` and ``bround`` use its shortest decimal representation and can differ.
    """
    return replace(format_number(value, scale), lit(","), lit(""))


def round_half_even(value: Column, scale: int) -> Column:
    """Round a number as ``format_fixed_point`` does, leaving infinities and NaN unchanged."""
    return coalesce(format_fixed_point(value, scale).try_cast("double"), value)
