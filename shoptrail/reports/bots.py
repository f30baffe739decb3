"""Reports on bot-like users and how well the long-session rule detects them."""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import DAY, HOUR, MINUTE, floor_to_multiple
from shoptrail.functions.events import stage_label
from shoptrail.functions.metrics import percentage
from shoptrail.operators.bots import flagged_users, is_abnormal, screen_users
from shoptrail.operators.cleaning import clean, distinct_events
from shoptrail.operators.grids import expand_grid, fill_grid
from shoptrail.operators.sessions import (
    build_deduplicated_spans,
    merge_spans,
    is_session_start,
    build_session_table,
    sessions_by_gap,
    slot_start,
    build_slot_session_lookup,
)
from shoptrail.rules import DEFAULT_RULES, FUNNEL_STAGES, Rules

_USER_BEHAVIOR_KEY = ["user_id", "behavior_type"]


def event_gaps(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the inter-event gap and session used by bot detection per user, behavior and second."""
    valid_rows = clean(log, rules)
    slot_key = [*_USER_BEHAVIOR_KEY, "slot"]
    slot_window = Window.partitionBy(slot_key).orderBy("timestamp")
    prev_ts = coalesce("previous_in_slot", "previous_end")
    event_gap = col("timestamp") - prev_ts
    return (
        distinct_events(valid_rows)
        .groupBy(*_USER_BEHAVIOR_KEY, "timestamp")
        .agg(count("*").alias("events"))
        .withColumn("slot", slot_start(col("timestamp"), rules.gap))
        .withColumn("previous_in_slot", lag("timestamp").over(slot_window))
        .join(
            build_slot_session_lookup(valid_rows, _USER_BEHAVIOR_KEY, rules.gap),
            slot_key,
        )
        .select(
            *_USER_BEHAVIOR_KEY,
            "timestamp",
            "events",
            prev_ts.alias("prev_ts"),
            event_gap.alias("timediff"),
            is_session_start(event_gap, rules.gap).alias("is_new_session"),
            "session_seq",
        )
    )


def abnormal_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the abnormal sessions, numbered among all sessions with the same detection key."""
    events = distinct_events(screen_users(clean(log, rules), rules).suspect_rows)
    sessions = build_session_table(
        events, rules.detection_keys, rules.gap, behavior_num=count("*")
    )
    return sessions.filter(is_abnormal(rules))


def _build_behavior_spans(rows: DataFrame, gap: int) -> DataFrame:
    """Build per-behavior spans, partitioned by user so later per-user steps share one shuffle."""
    return build_deduplicated_spans(
        rows, _USER_BEHAVIOR_KEY, gap, behavior_num=count("*")
    )


def rule_comparison(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return users flagged on all behaviors combined, and whether a single behavior flags them too.

    Users with ``flagged_per_behavior`` false evade the default rule by alternating behaviors.
    """
    is_combined = col("together")
    spans = _build_behavior_spans(
        screen_users(clean(log, rules), rules).suspect_rows, rules.gap
    )
    spans_by_mode = expand_grid(spans, together=[True, False]).withColumn(
        "behavior_type", when(~is_combined, col("behavior_type"))
    )
    return (
        merge_spans(
            spans_by_mode,
            [*_USER_BEHAVIOR_KEY, "together"],
            rules.gap,
            ["behavior_num"],
        )
        .groupBy("user_id")
        .agg(
            F.max(when(is_combined, col("session_duration"))).alias("longest_overall"),
            F.max(when(~is_combined, col("session_duration"))).alias(
                "longest_one_behavior"
            ),
            bool_or(~is_combined & is_abnormal(rules)).alias("flagged_per_behavior"),
            bool_or(is_combined & is_abnormal(rules)).alias("flagged_overall"),
        )
        .filter("flagged_overall")
        .drop("flagged_overall")
    )


def threshold_sweep(
    log: DataFrame,
    gaps: Sequence[int] = (900, 1800, 7200),
    max_durations: Sequence[int] = (14400, 28800),
    min_events: Sequence[int] = (10, 30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count abnormal sessions, flagged users and removed events for each threshold combination."""
    spans = _build_behavior_spans(clean(log, rules), min(gaps))
    sessions = sessions_by_gap(spans, rules.detection_keys, gaps, ["behavior_num"])
    abnormal_counts = [
        struct(
            lit(duration).alias("max_duration"),
            lit(event_count).alias("min_events"),
            count_if(
                is_abnormal(
                    replace(rules, max_duration=duration, min_events=event_count)
                )
            ).alias("abnormal"),
        )
        for duration, event_count in itertools.product(max_durations, min_events)
    ]
    totals = (
        sessions.groupBy("user_id", "gap")
        .agg(
            F.sum("behavior_num").alias("events"),
            array(*abnormal_counts).alias("verdicts"),
        )
        .select("gap", "events", inline("verdicts"))
        .filter(col("abnormal") > 0)
        .groupBy("gap", "max_duration", "min_events")
        .agg(
            F.sum("abnormal").alias("abnormal_sessions"),
            count("*").alias("flagged_users"),
            F.sum("events").alias("removed_events"),
        )
    )
    return fill_grid(
        totals, gap=gaps, max_duration=max_durations, min_events=min_events
    ).fillna(0)


def traffic_impact(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return events, users and conversion rate per funnel stage, with and without flagged users."""
    valid_rows = clean(log, rules)
    totals = (
        distinct_events(valid_rows)
        .groupBy("user_id", stage_label().alias("stage"))
        .agg(count("*").alias("events"))
        .join(flagged_users(valid_rows, rules), "user_id", "left")
        .withColumn("kept", col("abnormal_sessions").isNull())
        .groupBy("stage")
        .agg(
            F.sum("events").alias("events_all"),
            count("*").alias("users_all"),
            F.sum(when(col("kept"), col("events"))).alias("events_kept"),
            count_if("kept").alias("users_kept"),
        )
    )

    def conversion_rate(users_col: str) -> Column:
        first_stage_users = when(col("stage") == FUNNEL_STAGES[0].label, col(users_col))
        return percentage(
            col(users_col), F.max(first_stage_users).over(Window.partitionBy())
        )

    stages = fill_grid(totals, stage=[stage.label for stage in FUNNEL_STAGES]).fillna(0)
    return stages.withColumns(
        {
            "rate_all_pct": conversion_rate("users_all"),
            "rate_kept_pct": conversion_rate("users_kept"),
        }
    )


def burst_rates(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each user's peak event count per sliding minute and hour, and the peak minute's end.

    Events are counted per second and partitioned by user and day, with the preceding hour copied
    into each day as a lookback. A window that ends in the lookback can only undercount, so it never
    produces a false peak.
    """
    timestamp = col("timestamp")
    day_buckets = array_distinct(
        array(
            floor_to_multiple(timestamp, DAY), floor_to_multiple(timestamp + HOUR, DAY)
        )
    )
    day_window = Window.partitionBy("user_id", "day").orderBy(timestamp)

    def rolling_count(seconds: int) -> Column:
        # Subtracting two cumulative sums takes linear time; a sliding frame is recomputed per row.
        expired_count = F.sum("count").over(
            day_window.rangeBetween(Window.unboundedPreceding, -seconds)
        )
        return F.sum("count").over(day_window) - zeroifnull(expired_count)

    earliest_peak_minute = F.max(struct("minute", (-timestamp).alias("negated_end")))
    return (
        distinct_events(clean(log, rules))
        .groupBy("user_id", "timestamp")
        .count()
        .withColumn("day", explode(day_buckets))
        .withColumns({"minute": rolling_count(MINUTE), "hour": rolling_count(HOUR)})
        .groupBy("user_id")
        .agg(
            earliest_peak_minute["minute"].alias("peak_minute_events"),
            (-earliest_peak_minute["negated_end"]).alias("peak_minute_end"),
            F.max("hour").alias("peak_hour_events"),
        )
    )
