"""Session reports: counts, sizes, timing and behavior paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import HOUR, floor_to_multiple, local_date, local_hour
from shoptrail.functions.events import (
    behavior_counts,
    behavior_name,
    behavior_rank,
    is_behavior,
)
from shoptrail.functions.metrics import percentage, round_half_even
from shoptrail.operators.bots import remove_bots
from shoptrail.operators.cleaning import clean, deduplicate, distinct_events
from shoptrail.operators.grids import fill_grid
from shoptrail.operators.ordered import hour_block, previous, with_previous
from shoptrail.operators.sessions import (
    build_activity_spans,
    build_deduplicated_spans,
    assign_session_seq,
    build_session_table,
    sessions_by_gap,
)
from shoptrail.rules import DEFAULT_RULES, Rules


def session_summary(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each session's per-user sequence number, start, end, event count and duration."""
    events = distinct_events(clean(log, rules))
    return build_session_table(
        events, ["user_id"], rules.gap, behavior_num=F.count("*")
    )


def events_per_session(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the exact event count, session count and their ratio."""
    event_count = zeroifnull(F.sum("behavior_num"))
    session_count = F.count("*")
    return session_summary(log, rules).agg(
        event_count.alias("total_rows"),
        session_count.alias("session_count"),
        round_half_even(try_divide(event_count, session_count), 2).alias(
            "events_per_session"
        ),
    )


def gap_sweep(
    log: DataFrame,
    gaps: Sequence[int] = (300, 900, 1800, 3600, 7200),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute session counts and sizes for each inactivity timeout in ``gaps``.

    A longer timeout only merges the sessions of a shorter one, so the log is scanned once.
    """
    spans = build_deduplicated_spans(
        clean(log, rules), ["user_id"], min(gaps), events=F.count("*")
    )
    totals = (
        sessions_by_gap(spans, ["user_id"], gaps, ["events"])
        .groupBy("gap")
        .agg(
            F.count("*").alias("session_count"),
            count_if(col("events") == 1).alias("single_event_sessions"),
            avg("events").alias("mean_events"),
            avg("session_duration").alias("mean_duration"),
            F.max("session_duration").alias("max_duration"),
        )
    )
    return fill_grid(totals, gap=gaps).fillna(
        0, ["session_count", "single_event_sessions"]
    )


def daily_metrics(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report sessions, users, bounces, conversions and length by start date, excluding bots."""
    sessions = build_session_table(
        distinct_events(remove_bots(clean(log, rules), rules)),
        ["user_id"],
        rules.gap,
        events=F.count("*"),
        purchases=count_if(is_behavior("buy")),
    )
    # Sessions are already partitioned by user, so ranking them per user and day needs no shuffle.
    user_day_window = Window.partitionBy("user_id", "event_date").orderBy("session_seq")
    counts = {
        "sessions": F.count("*"),
        "users": count_if(col("visit_no") == 1),
        "bounces": count_if(col("events") == 1),
        "buying_sessions": count_if(col("purchases") > 0),
    }
    # The exact median only needs a histogram of durations, not every session of the day.
    duration_histogram = (
        sessions.withColumn("event_date", local_date(col("session_start"), rules))
        .withColumn("visit_no", row_number().over(user_day_window))
        .groupBy("event_date", "session_duration")
        .agg(
            F.sum("events").alias("events"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
    )
    return duration_histogram.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        (F.sum("events") / F.sum("sessions")).alias("mean_events"),
        percentile("session_duration", 0.5, col("sessions")).alias("median_duration"),
    )


def activity_by_hour(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count events and users by day of week (1 is Monday) and hour, excluding bots."""
    event_ts = col("timestamp")
    per_user = (
        distinct_events(remove_bots(clean(log, rules), rules))
        .groupBy(
            (weekday(local_date(event_ts, rules)) + 1).alias("day_of_week"),
            local_hour(event_ts, rules).alias("hour_of_day"),
            "user_id",
        )
        .agg(*behavior_counts(rules, "events"))
    )
    totals = per_user.groupBy("day_of_week", "hour_of_day").agg(
        *(F.sum(f"{name}_events").alias(f"{name}_events") for name in rules.behaviors),
        F.count("*").alias("users"),
    )
    return fill_grid(totals, day_of_week=range(1, 8), hour_of_day=range(24)).fillna(0)


def concurrent_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the sessions active in each clock hour and their peak concurrency in any second.

    Sessions are clipped to each hour they overlap and converted to open/close deltas per second.
    Hours are then independent, and each one's running sum has at most 3,601 rows.
    """
    start = col("session_start")
    end = col("session_end")
    hour = col("hour_start")
    hours = sequence(
        floor_to_multiple(start, HOUR),
        floor_to_multiple(end, HOUR),
        lit(HOUR).cast("bigint"),
    )
    open_delta = struct(greatest(start, hour).alias("second"), lit(1).alias("change"))
    close_delta = struct(
        least(end + 1, hour + HOUR).alias("second"), lit(-1).alias("change")
    )
    return (
        build_session_table(clean(log, rules), ["user_id"], rules.gap)
        .withColumn("hour_start", explode(hours))
        .select("hour_start", inline(array(open_delta, close_delta)))
        .groupBy("hour_start", "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy(hour).orderBy("second"))
        )
        .groupBy("hour_start")
        .agg(
            F.sum("opened").alias("open_sessions"), F.max("open").alias("peak_sessions")
        )
    )


def landing_categories(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize session outcomes by landing category, excluding bots.

    The landing category is the session's first non-null category, with timestamp ties broken by
    the smallest ID. Sessions without any category are grouped under null.
    """
    landing_key = when(
        col("category_id").isNotNull(), struct("timestamp", "category_id")
    )
    spans = build_activity_spans(
        deduplicate(remove_bots(clean(log, rules), rules)),
        ["user_id"],
        rules.gap,
        landing=F.min(landing_key),
        events=F.count("*"),
        bought=bool_or(is_behavior("buy")),
    )
    return (
        assign_session_seq(spans, ["user_id"], rules.gap)
        .groupBy("user_id", "session_seq")
        .agg(
            F.min("landing")["category_id"].alias("category_id"),
            F.sum("events").alias("events"),
            bool_or("bought").alias("bought"),
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("sessions"),
            avg("events").alias("mean_events"),
            percentage(count_if(col("events") == 1), F.count("*")).alias("bounce_pct"),
            percentage(count_if("bought"), F.count("*")).alias("buying_pct"),
        )
    )


def behavior_transitions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count behavior transitions within sessions, including the ``start`` and ``end`` states.

    Every event has exactly one incoming and one outgoing transition, so only incoming ones are
    counted. Transitions to ``end`` are derived from each behavior's remainder.
    """
    rank = behavior_rank(rules).alias("rank")
    events = with_previous(
        clean(log, rules).select("user_id", "timestamp", rank, "item_id"),
        keys=["user_id"],
        order=["timestamp", "rank", "item_id"],
        block=hour_block(),
        carry=["timestamp", "rank"],
    )
    time_diff = col("timestamp") - previous("timestamp")
    from_rank = when(time_diff <= rules.gap, previous("rank")).alias("origin")
    transitions = (
        events.groupBy(from_rank, "rank")
        .agg(
            F.count("*").alias("transitions"),
            avg(when(time_diff <= rules.gap, time_diff)).alias("mean_seconds"),
        )
        .select(
            coalesce(behavior_name(col("origin"), rules), lit("start")).alias(
                "from_state"
            ),
            behavior_name(col("rank"), rules).alias("to_state"),
            "transitions",
            "mean_seconds",
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_state")
    )
    return _add_end_transitions(transitions).select(
        "from_state", "to_state", "transitions", share.alias("share"), "mean_seconds"
    )


def _add_end_transitions(transitions: DataFrame) -> DataFrame:
    """Add each behavior's transitions to ``end``: its incoming count minus its outgoing count."""

    def build_end_row(state_col: str, count: Column) -> Column:
        values = [col(state_col), lit("end"), count, lit(None)]
        return struct(
            *(value.alias(name) for name, value in zip(transitions.columns, values))
        )

    count = col("transitions")
    entries = (
        struct(*transitions.columns),
        build_end_row("to_state", count),
        build_end_row("from_state", -count),
    )
    return (
        transitions.select(inline(array(*entries)))
        .groupBy("from_state", "to_state")
        .agg(
            F.sum(count).alias("transitions"),
            F.max("mean_seconds").alias("mean_seconds"),
        )
        .filter(count > 0)
    )


def session_paths(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each session's behavior path with consecutive duplicates collapsed, e.g. ``pv>buy``.

    Paths are built per time slot and then concatenated, so collected arrays are bounded by time,
    not event volume: one entry per second and behavior in a slot, then one per slot in a session.
    """
    num_behaviors = lit(len(rules.behaviors))
    sort_keys = sort_array(
        collect_set(col("timestamp") * num_behaviors + behavior_rank(rules))
    )
    ranks = transform(sort_keys, lambda key: pmod(key, num_behaviors).cast("byte"))
    spans = build_activity_spans(
        events, ["user_id"], rules.gap, ranks=ranks
    ).withColumn("ranks", _collapse_consecutive_duplicates(col("ranks")))
    sorted_spans = sort_array(collect_list(struct("slot", "ranks")))
    names = transform(
        _collapse_consecutive_duplicates(col("ranks")),
        lambda rank: behavior_name(rank, rules),
    )
    return (
        assign_session_seq(spans, ["user_id"], rules.gap)
        .groupBy("user_id", "session_seq")
        .agg(flatten(sorted_spans["ranks"]).alias("ranks"))
        .select("user_id", "session_seq", array_join(names, ">").alias("path"))
    )


def _collapse_consecutive_duplicates(values: Column) -> Column:
    return F.filter(
        values, lambda value, index: ~value.eqNullSafe(get(values, index - 1))
    )


def top_paths(
    log: DataFrame, limit: int = 50, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most frequent session paths with session and user counts, excluding bots."""
    sort_order = [desc("sessions"), asc("path")]
    return (
        session_paths(remove_bots(clean(log, rules), rules), rules)
        .groupBy("path")
        .agg(F.count("*").alias("sessions"), count_distinct("user_id").alias("users"))
        .orderBy(*sort_order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("path_rank"), "*")
    )
