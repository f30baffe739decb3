"""Data quality reports: log profiling, cleaning audits and rejection reasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    min_by,
    percentile,
    stack,
    try_subtract,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import DAY, HOUR, floor_to_multiple
from shoptrail.functions.events import has_valid_user, is_behavior, is_valid
from shoptrail.functions.metrics import percentage, round_half_even
from shoptrail.operators.bots import flagged_users
from shoptrail.operators.cleaning import clean, count_duplicates
from shoptrail.operators.grids import fill_grid
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.lines import EMPTY, INVALID, MALFORMED, VALID, parse_lines
from shoptrail.reports.coverage import get_covered_period
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_COLUMNS, EVENT_KEY
from shoptrail.sources.scratch import materialize


def cleaning_audit(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with raw, valid and filtered row counts, plus valid counts per behavior."""
    is_valid_row = is_valid(rules)
    per_behavior = {
        f"{name}_rows": is_valid_row & is_behavior(name) for name in rules.behaviors
    }
    filtered_count = count("*") - count_if(is_valid_row)
    return log.agg(
        count("*").alias("raw_rows"),
        count_if(is_valid_row).alias("valid_rows"),
        filtered_count.alias("filtered_rows"),
        round_half_even(percentage(filtered_count, count("*")), 4).alias(
            "filtered_ratio"
        ),
        *(count_if(condition).alias(name) for name, condition in per_behavior.items()),
    )


def rejection_reasons(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rejected rows by their user, behavior and timestamp validation errors."""

    def when_missing(name: str) -> Column:
        return when(col(name).isNull(), "missing")

    reasons = {
        "user_fault": when_missing("user_id").when(~has_valid_user(), "not_positive"),
        "behavior_fault": when_missing("behavior_type").when(
            ~is_behavior(*rules.behaviors), "unknown"
        ),
        "time_fault": when_missing("timestamp")
        .when(col("timestamp") < rules.ts_min, "too_early")
        .when(col("timestamp") > rules.ts_max, "too_late"),
    }
    return (
        log.filter(~is_valid(rules).eqNullSafe(True))
        .groupBy(
            *(reason.otherwise("ok").alias(name) for name, reason in reasons.items())
        )
        .agg(count("*").alias("rejected_rows"))
    )


def dedup_audit(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows before and after deduplication per behavior, with a ``total`` row."""
    per_behavior = (
        count_duplicates(clean(log, rules))
        .groupBy("behavior_type")
        .agg(F.sum("copies").alias("rows_before"), count("*").alias("rows_after"))
    )
    before = F.sum("rows_before")
    after = F.sum("rows_after")
    return (
        fill_grid(per_behavior, behavior_type=rules.behaviors)
        .fillna(0)
        .rollup("behavior_type")
        .agg(
            before.alias("rows_before"),
            after.alias("rows_after"),
            (before - after).alias("dup_count"),
            round_half_even(percentage(before - after, before), 4).alias("dup_ratio"),
        )
        .fillna({"behavior_type": "total"})
    )


def duplicate_conflicts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return duplicated events, with ``conflict`` set where the duplicates differ in category.

    A null category conflicts with a non-null one.
    """
    return (
        clean(log, rules)
        .groupBy(EVENT_COLUMNS)
        .count()
        .groupBy(EVENT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("category_id").alias("categories"),
            F.min("category_id").alias("min_category_id"),
            F.max("category_id").alias("max_category_id"),
            (count("*") > 1).alias("conflict"),
        )
        .filter(col("copies") > 1)
    )


def log_profile(log: DataFrame) -> DataFrame:
    """Profile each raw log column: null count, distinct count, top value frequency, min and max.

    For ``behavior_type``, min and max are string lengths. One scan profiles all five columns.
    """
    null_number = lit(None).cast("bigint")
    null_text = lit(None).cast("string")
    stack_args = []
    for index, name in enumerate(EVENT_COLUMNS):
        value = (
            (null_number, col(name))
            if name == "behavior_type"
            else (col(name), null_text)
        )
        stack_args += [lit(index), *value]
    stacked = stack(lit(len(EVENT_COLUMNS)), *stack_args).alias(
        "place", "number", "text"
    )

    value_or_length = coalesce("number", length("text"))
    profile = (
        log.select(stacked)
        .groupBy("place", "number", "text")
        .count()
        .groupBy(get(lit(EVENT_COLUMNS), col("place")).alias("column_name"))
        .agg(
            F.sum(when(value_or_length.isNull(), col("count"))).alias("null_rows"),
            count(value_or_length).alias("distinct_values"),
            F.max(when(value_or_length.isNotNull(), col("count"))).alias(
                "top_value_rows"
            ),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )
    count_cols = ["null_rows", "distinct_values", "top_value_rows"]
    return fill_grid(profile, column_name=EVENT_COLUMNS).fillna(0, count_cols)


def row_reconciliation(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down each behavior's raw row count into filtered, duplicate, flagged and final rows.

    Rows with an unknown or null behavior are grouped under ``other``.
    """
    flagged = flagged_users(clean(log, rules), rules).select(
        "user_id", lit(True).alias("bot")
    )
    group = when(is_behavior(*rules.behaviors), col("behavior_type")).otherwise("other")
    # Null out the keys of invalid rows so they aggregate to one row per group before the shuffle.
    key_cols = [when(is_valid(rules), col(name)).alias(name) for name in EVENT_KEY]
    events = log.groupBy(group.alias("behavior_group"), *key_cols).agg(
        count("*").alias("copies")
    )

    is_valid_row = col("user_id").isNotNull()
    row_count = col("copies")
    totals = (
        join_lookup(events, materialize(flagged, "flagged-users"), ["user_id"], "left")
        .groupBy("behavior_group")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum(when(~is_valid_row, row_count)).alias("filtered_rows"),
            F.sum(when(is_valid_row, row_count - 1)).alias("duplicate_rows"),
            count("bot").alias("flagged_rows"),
            (count_if(is_valid_row) - count("bot")).alias("final_rows"),
        )
    )
    return fill_grid(totals, behavior_group=[*rules.behaviors, "other"]).fillna(0)


def unusual_hours(
    log: DataFrame,
    factor: float = 1.5,
    min_difference: int = 20,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect hours with a ``drop`` (e.g. a collector outage) or ``surge`` in distinct users.

    The baseline is the median for the same hour over the previous seven days. An hour, even an
    empty one, is anomalous if it deviates by both ``factor`` and ``min_difference`` users.
    Users are counted instead of events so that one bot cannot cause a surge. Only the log's
    covered period is evaluated; non-empty hours outside it are reported as ``outside_log``.
    """
    hour = col("hour_start")
    users = col("users")
    baseline = col("usual_users")
    events = clean(log, rules)
    period = get_covered_period(events, rules)
    hourly = events.groupBy(
        floor_to_multiple(col("timestamp"), HOUR).alias("hour_start")
    ).agg(count_distinct("user_id").alias("users"))
    hour_spine = log.sparkSession.range(
        period.start - period.start % HOUR, period.end, HOUR, 1
    )
    is_covered = col("covered")
    prior_week = (
        Window.partitionBy(is_covered, hour % DAY).orderBy(hour).rowsBetween(-7, -1)
    )
    change = when(users * factor < baseline, "drop").when(
        users > baseline * factor, "surge"
    )
    is_significant = (baseline > 0) & (F.abs(users - baseline) >= min_difference)
    return (
        hour_spine.select(col("id").alias("hour_start"), lit(True).alias("covered"))
        .join(hourly, "hour_start", "full")
        .fillna(0)
        .withColumn(
            "usual_users", when(is_covered, percentile("users", 0.5).over(prior_week))
        )
        .withColumn(
            "kind",
            when(is_covered.isNull(), "outside_log").when(is_significant, change),
        )
        .dropna(subset=["kind"])
        .drop("covered")
    )


def csv_file_quality(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each CSV file's line counts by parse status and the time range of its valid rows."""
    status = col("status")
    valid_ts = when(status == VALID, col("timestamp"))
    return (
        parse_lines(lines, rules)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(status == EMPTY).alias("empty_lines"),
            count_if(status == MALFORMED).alias("malformed_lines"),
            count_if(status == INVALID).alias("invalid_rows"),
            count_if(status == VALID).alias("valid_rows"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )


def feed_lateness(
    log: DataFrame, feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize arrival delays and duplicates among each delivery's valid messages.

    For each event missing from the log, only the message with the lowest ID counts as new.
    Every other valid message is a duplicate, so no pairwise comparison is needed.
    """
    all_events = clean(feed, rules).unionByName(
        clean(log, rules), allowMissingColumns=True
    )
    new_event_counts = (
        all_events.groupBy(EVENT_KEY)
        .agg(
            min_by("delivery_no", "message_id").alias("delivery_no"),
            bool_or(col("message_id").isNull()).alias("in_log"),
        )
        .filter(~col("in_log"))
        .groupBy("delivery_no")
        .agg(count("*").alias("news"))
    )
    delay = when(is_valid(rules), try_subtract("arrived_ts", "timestamp"))
    return (
        feed.groupBy("delivery_no")
        .agg(
            count("*").alias("messages"),
            count_if(is_valid(rules)).alias("valid_messages"),
            count_if(delay < 0).alias("early"),
            count_if(delay > HOUR).alias("over_hour"),
            count_if(delay > DAY).alias("over_day"),
            F.max(delay).alias("max_delay"),
        )
        .join(new_event_counts, "delivery_no", "left")
        .withColumn("repeats", col("valid_messages") - zeroifnull("news"))
        .drop("news")
    )
