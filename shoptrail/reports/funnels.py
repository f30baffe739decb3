"""View-save-buy conversion funnels by user, day, category and session, plus an ordered funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    when,
)

from shoptrail.functions.clock import DAY, floor_to_multiple, local_date
from shoptrail.functions.events import is_behavior
from shoptrail.functions.metrics import percentage
from shoptrail.operators.cleaning import clean
from shoptrail.operators.funnel import (
    funnel_from_counts,
    stage_flags,
    count_stage_users,
)
from shoptrail.operators.sessions import build_session_table
from shoptrail.rules import DEFAULT_RULES, FUNNEL_STAGES, Rules


def user_stage_flags(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flag the funnel stages that each user reached."""
    return stage_flags(clean(log, rules))


def _funnel_by(events: DataFrame, group_col: str) -> DataFrame:
    viewers, savers, buyers = (col(f"{stage.stem}_users") for stage in FUNNEL_STAGES)
    return count_stage_users(events, [group_col]).withColumns(
        {
            "save_rate_pct": percentage(savers, viewers),
            "buy_rate_pct": percentage(buyers, savers),
            "overall_rate_pct": percentage(buyers, viewers),
        }
    )


def funnel_by_day(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each stage's user count and conversion rate per day."""
    events = clean(log, rules).withColumn(
        "event_date", local_date(col("timestamp"), rules)
    )
    return _funnel_by(events, "event_date")


def funnel_by_category(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each stage's user count and conversion rate per category, including null."""
    return _funnel_by(clean(log, rules), "category_id")


def session_funnel(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute session count, user count and mean duration per combination of funnel stages."""
    stage_aggs = {
        stage.stem: count_if(is_behavior(*stage.behaviors)) for stage in FUNNEL_STAGES
    }
    flags = {f"has_{stem}": col(stem) > 0 for stem in stage_aggs}
    combinations = (
        build_session_table(clean(log, rules), ["user_id"], rules.gap, **stage_aggs)
        .withColumns(flags)
        .groupBy(*flags)
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
            avg("session_duration").alias("mean_duration"),
        )
    )
    # The unpartitioned window is safe: three flags produce at most seven rows.
    share = percentage(col("sessions"), F.sum("sessions").over(Window.partitionBy()))
    return combinations.select(
        *flags, "sessions", "users", share.alias("share_pct"), "mean_duration"
    )


def ordered_funnel(
    log: DataFrame, within: int = DAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count users who view, save and buy in order, at most ``within`` seconds after the view.

    Steps may share a timestamp and need not involve the same item. The latest view before a save
    is always the best start for a sequence, so a running maximum avoids a self-join.

    Events are bucketed into periods of ``within`` seconds, so each window partition has at most one
    row per second. A sequence spans at most two periods, so five timestamps per period are enough
    to detect sequences that cross a period boundary.
    """
    event_ts = col("timestamp")
    has_view, has_save, has_buy = (col(f"has_{stage.stem}") for stage in FUNNEL_STAGES)
    by_period = Window.partitionBy("user_id", "period").orderBy(event_ts)
    per_second = (
        stage_flags(clean(log, rules), ["timestamp"])
        .withColumn("period", floor_to_multiple(event_ts, within))
        .withColumns(
            {
                "latest_view": F.max(when(has_view, event_ts)).over(by_period),
                "saved": bool_or(has_save).over(by_period),
            }
        )
        .withColumn(
            "chain_start", F.max(when(has_save, col("latest_view"))).over(by_period)
        )
    )
    per_period = per_second.groupBy("user_id", "period").agg(
        F.max("latest_view").alias("last_view"),
        F.max("chain_start").alias("last_saved_view"),
        F.min(when(has_save, event_ts)).alias("first_save"),
        F.min(when(has_buy, event_ts)).alias("first_buy"),
        F.min(when(has_buy & col("saved"), event_ts)).alias("first_buy_after_save"),
        bool_or(has_buy & col("chain_start").isNotNull()).alias("whole_chain"),
    )

    def converts_across_periods(step_col: str, start_col: str) -> Column:
        prev_start_ts = lag(start_col).over(
            Window.partitionBy("user_id").orderBy("period")
        )
        return col(step_col) - prev_start_ts <= within

    stage_conditions = [
        col("last_view").isNotNull(),
        col("last_saved_view").isNotNull()
        | converts_across_periods("first_save", "last_view"),
        col("whole_chain")
        | converts_across_periods("first_buy_after_save", "last_view")
        | converts_across_periods("first_buy", "last_saved_view"),
    ]
    stage_cols = [f"{stage.stem}_users" for stage in FUNNEL_STAGES]
    counts = (
        per_period.withColumns(dict(zip(stage_cols, stage_conditions)))
        .groupBy("user_id")
        .agg(*(bool_or(name).alias(name) for name in stage_cols))
        .agg(*(count_if(name).alias(name) for name in stage_cols))
    )
    return funnel_from_counts(counts).select("stage_order", "stage", "users")
