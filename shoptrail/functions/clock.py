"""Calendar arithmetic on Unix seconds that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod

from shoptrail.rules import Rules

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def floor_to_multiple(value: Column, width: int) -> Column:
    """The greatest multiple of ``width`` that does not exceed the integer ``value``."""
    return value - pmod(value, lit(width))


def local_epoch_day(seconds: Column, rules: Rules) -> Column:
    """The shop's day, counted from 1970-01-01."""
    return floor((seconds + rules.utc_offset) / DAY).cast("int")


def local_date(seconds: Column, rules: Rules) -> Column:
    """The shop's calendar date."""
    return date_from_unix_date(local_epoch_day(seconds, rules))


def local_hour(seconds: Column, rules: Rules) -> Column:
    """The hour on the shop's clock, from 0 to 23."""
    return (pmod(seconds + rules.utc_offset, lit(DAY)) / HOUR).cast("int")
