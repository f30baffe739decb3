"""Determine the time period a log covers, ignoring outlier timestamps."""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from shoptrail.functions.clock import local_epoch_day
from shoptrail.rules import Rules

# A day is busy if its user count is at least 1 / BUSY_RATIO of the weighted median daily count.
BUSY_RATIO = 5


class Period(NamedTuple):
    """Half-open interval ``[start, end)`` in epoch seconds."""

    start: int
    end: int


def get_covered_period(valid_rows: DataFrame, rules: Rules) -> Period:
    """Return the period from the first event of the first busy day to the last event of the last.

    Incorrect clocks produce a few outlier rows far beyond both ends of a log. The median daily user
    count is therefore weighted by users, so these rows cannot skew it. Empty input returns an empty
    period.
    """
    timestamp = col("timestamp")
    daily_stats = (
        valid_rows.groupBy(local_epoch_day(timestamp, rules))
        .agg(
            count_distinct("user_id").alias("users"),
            F.min(timestamp).alias("first"),
            F.max(timestamp).alias("last"),
        )
        .collect()
    )
    if not daily_stats:
        return Period(0, 0)
    user_counts = sorted(day.users for day in daily_stats)
    running_totals = zip(user_counts, itertools.accumulate(user_counts))
    weighted_median = next(
        count
        for count, cumulative in running_totals
        if 2 * cumulative >= sum(user_counts)
    )
    busy_days = [
        day for day in daily_stats if day.users * BUSY_RATIO >= weighted_median
    ]
    return Period(
        min(day.first for day in busy_days), max(day.last for day in busy_days) + 1
    )
