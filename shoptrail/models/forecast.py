"""Daily visitor forecasts per category."""

import datetime
import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    lit,
    posexplode,
    zeroifnull,
)

from shoptrail.functions.clock import local_date
from shoptrail.operators.cleaning import clean
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize

HALF_LIFE_DAYS = 14
SEASON_WEEKS = 4

# Days below this fraction of last week's median traffic are treated as outside the log's coverage.
MIN_DAY_SHARE = 0.1


def category_traffic(
    log: DataFrame,
    start_date: datetime.date,
    days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual users per category for ``days`` days from ``start_date``.

    The forecast uses only earlier days. Per-category weekday counts are too noisy to use directly,
    so weekly seasonality is estimated across all categories, using a median to be robust to sale
    days. The total is then allocated to categories by their recent share of traffic.
    """
    daily_users = (
        clean(log, rules)
        .dropna(subset=["category_id"])
        .groupBy("category_id", local_date(col("timestamp"), rules).alias("event_date"))
        .agg(count_distinct("user_id").alias("users"))
    )
    daily_users = materialize(daily_users, "category-days").frame
    history = daily_users.withColumn(
        "age", datediff(lit(start_date), "event_date")
    ).filter("age > 0")

    # Safe to collect: at most one row per day in the valid time range.
    totals = dict(history.groupBy("age").agg(F.sum("users")).collect())
    weighted_total = sum(
        totals[age] * 0.5 ** (age / HALF_LIFE_DAYS) for age in sorted(totals)
    )
    share = (
        F.sum(col("users") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)) / weighted_total
    )
    forecasts = posexplode(
        lit([_forecast_total(totals, days_ahead) for days_ahead in range(days)])
    )
    return (
        history.groupBy("category_id")
        .agg(share.alias("share"))
        .select("*", forecasts.alias("ahead", "total"))
        .withColumn("event_date", date_add(lit(start_date), "ahead"))
        .join(daily_users, ["category_id", "event_date"], "left")
        .select(
            "category_id",
            "event_date",
            zeroifnull("users").alias("actual_users"),
            (col("share") * col("total")).alias("forecast_users"),
        )
    )


def _forecast_total(totals: dict[int, int], days_ahead: int) -> float:
    """Return the recent median for the same weekday, given ``totals`` keyed by age in days."""
    baseline = statistics.median([totals[age] for age in sorted(totals)[:7]] or [0])
    same_weekday = [
        totals.get(7 * week - days_ahead % 7, 0) for week in range(1, SEASON_WEEKS + 1)
    ]
    valid_totals = [
        total for total in same_weekday if total >= MIN_DAY_SHARE * baseline
    ]
    return float(statistics.median(valid_totals or [baseline]))
