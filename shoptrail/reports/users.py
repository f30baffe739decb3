"""User reports: activity profiles, retention, growth and recency/frequency scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import floor_to_multiple, local_date, local_epoch_day
from shoptrail.functions.events import is_behavior
from shoptrail.functions.metrics import percentage
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.ordered import running_sum, with_running_aggregates
from shoptrail.operators.sessions import build_session_table
from shoptrail.reports.coverage import get_covered_period
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import Stored, materialize

# Width of the value range that one task sums when computing score thresholds.
VALUES_PER_BLOCK = 4096


def activity_profiles(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize each user's events by behavior, items, days, sessions and first/last timestamps."""
    events = clean(log, rules)
    counts = {f"{name}_events": count_if(is_behavior(name)) for name in rules.behaviors}
    session_stats = (
        build_session_table(distinct_events(events), ["user_id"], rules.gap, **counts)
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("*").alias("sessions"),
            F.max("session_duration").alias("longest_session"),
            F.min("session_start").alias("first_ts"),
            F.max("session_end").alias("last_ts"),
        )
    )
    distinct_counts = events.groupBy("user_id").agg(
        count_distinct("item_id").alias("distinct_items"),
        count_distinct(local_epoch_day(col("timestamp"), rules)).alias("active_days"),
    )
    return session_stats.join(distinct_counts, "user_id").select(
        "user_id",
        *counts,
        "distinct_items",
        "active_days",
        "sessions",
        "longest_session",
        "first_ts",
        "last_ts",
    )


def _active_days(log: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per user and ``day``, so per-user windows are bounded by the date range."""
    day = local_date(col("timestamp"), rules).alias("day")
    return clean(log, rules).select("user_id", day).distinct()


def retention_cohorts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by their first active date."""
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        _active_days(log, rules)
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn(
            "retention_pct", percentage(col("active_users"), col("cohort_users"))
        )
    )


def weekly_growth(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count new, retained, returning and churned users week over week.

    Weeks start on Monday, and empty weeks are included. ``covered_days`` is the number of days in
    the week that the log covers. If it is zero, churn is unknown and ``lost_users`` is null.
    """
    events = clean(log, rules)
    week = col("week_start")
    gap_days = datediff(
        week, lag(week).over(Window.partitionBy("user_id").orderBy(week))
    )
    counts = {
        "active_users": F.count("*"),
        "new_users": count_if(col("away").isNull()),
        "retained_users": count_if(col("away") == 7),
        "returning_users": count_if(col("away") > 7),
    }
    weeks = (
        events.select("user_id", trunc(local_date(col("timestamp"), rules), "week"))
        .toDF("user_id", "week_start")
        .distinct()
        .withColumn("away", gap_days)
        .groupBy(week)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    # From here on there is one row per week.
    weeks = materialize(weeks, "weekly-users").frame
    week_spine = weeks.agg(
        sequence(F.min(week), F.max(week), expr("INTERVAL 7 DAYS")).alias("all")
    )
    start, end = get_covered_period(events, rules)
    first_day = greatest(week, local_date(lit(start), rules))
    last_day = least(date_add(week, 6), local_date(lit(end - 1), rules))
    covered_days = greatest(datediff(last_day, first_day) + 1, lit(0))
    churned_users = lag("active_users", 1, 0).over(Window.orderBy(week)) - col(
        "retained_users"
    )
    return (
        week_spine.select(explode("all").alias("week_start"))
        .join(weeks, "week_start", "left")
        .fillna(0)
        .select(week, covered_days.alias("covered_days"), *counts)
        .withColumn("lost_users", when(col("covered_days") > 0, churned_users))
    )


def rolling_active_users(
    log: DataFrame,
    window_sizes: Sequence[int] = (1, 7, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each day's new users and exact active users over the trailing ``window_sizes`` days.

    On any date, a user is counted once, via their latest active day. Every window can therefore be
    computed from user counts by active day and days until next activity. That table is bounded by
    the date range, which avoids exploding user-level rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_return = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_sizes))
    )
    is_first_day = lag("day").over(user_window).isNull()
    gap_histogram = (
        _active_days(log, rules)
        .select("day", days_to_return.alias("wait"), is_first_day.alias("new"))
        .groupBy("day", "wait", "new")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    age = col("age")
    totals = {f"users_{size}d": count_users_if(age < size) for size in window_sizes}
    totals["new_users"] = count_users_if(col("new") & (age == 0))
    daily_counts = (
        gap_histogram.withColumn("age", explode(sequence(lit(0), col("wait") - 1)))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            bool_or(age == 0).alias("active"),
            *(v.alias(name) for name, v in totals.items()),
        )
    )
    return _fill_missing_dates(daily_counts, list(totals))


def _fill_missing_dates(daily_counts: DataFrame, count_cols: list[str]) -> DataFrame:
    """Zero-fill missing dates in a table with one row per day, ending at the last active date."""
    last_active = F.max(when(col("active"), col("day"))).over(Window.partitionBy())
    fill_until = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    has_data = col("event_date") == col("day")
    return (
        daily_counts.withColumns({"last_active": last_active, "until": fill_until})
        .withColumn("event_date", explode(sequence("day", "until")))
        .filter(col("event_date") <= col("last_active"))
        .select(
            "event_date",
            *(when(has_data, col(c)).otherwise(0).alias(c) for c in count_cols),
        )
    )


def recency_frequency(
    log: DataFrame, levels: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on purchase recency and frequency.

    Scores are quantile buckets of the share of buyers ranked strictly lower, so ties score equally.
    """
    purchases = distinct_events(clean(log, rules).filter(is_behavior("buy")))
    per_buyer = purchases.groupBy("user_id").agg(
        F.max("timestamp").alias("last_buy_ts"), F.count("*").alias("purchases")
    )
    buyers = materialize(per_buyer, "buyers")
    thresholds = _compute_score_thresholds(buyers, ["last_buy_ts", "purchases"], levels)

    def score(measure: str) -> Column:
        return sum(
            ((col(measure) >= t).cast("int") for t in thresholds.get(measure, [])),
            lit(1),
        )

    return buyers.frame.withColumns(
        {"recency_score": score("last_buy_ts"), "frequency_score": score("purchases")}
    )


def _compute_score_thresholds(
    buyers: Stored, measures: list[str], levels: int
) -> dict[str, list[int]]:
    """Return each measure's exact minimum value per score above 1, omitting unreachable scores."""
    histogram = (
        buyers.frame.unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn("block", floor_to_multiple(col("value"), VALUES_PER_BLOCK))
    )
    cumulative = with_running_aggregates(
        histogram, ["measure"], ["value"], "block", so_far=running_sum(col("count"))
    )
    buyers_below = col("so_far") - col("count")
    thresholds = [
        F.min(when(buyers_below * levels >= buyers.rows * level, col("value")))
        for level in range(1, levels)
    ]
    return dict(
        cumulative.groupBy("measure").agg(array_compact(array(*thresholds))).collect()
    )
