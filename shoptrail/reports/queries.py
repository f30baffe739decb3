"""Entry points that run each report with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.reports import (
    bots,
    drift,
    estimates,
    funnels,
    items,
    quality,
    runs,
    sessions,
    users,
    verdicts,
)
from shoptrail.sources import tables
from shoptrail.sources.scratch import new_scratch_path


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and filtered out by cleaning."""
    return quality.cleaning_audit(tables.behavior_log(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by reason."""
    return quality.rejection_reasons(tables.behavior_log(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates removed per behavior."""
    return quality.dedup_audit(tables.behavior_log(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated events and flag those with conflicting categories."""
    return quality.duplicate_conflicts(tables.behavior_log(spark, data_dir))


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, range and skew of each raw column."""
    return quality.log_profile(tables.behavior_log(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw log and the final table."""
    return quality.row_reconciliation(tables.behavior_log(spark, data_dir))


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with unusually low or high user counts."""
    return quality.unusual_hours(tables.behavior_log(spark, data_dir))


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by parse status in each collector's CSV file."""
    return quality.csv_file_quality(tables.csv_lines(spark, data_dir))


def feed_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays and duplicates per feed delivery."""
    log = tables.behavior_log(spark, data_dir)
    feed = tables.behavior_feed(spark, data_dir)
    return quality.feed_lateness(log, feed)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's drift from the log's behavior, category and hour distributions."""
    log = tables.behavior_log(spark, data_dir)
    feed = tables.behavior_feed(spark, data_dir)
    return drift.delivery_drift(log, feed)


def run_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage timings and output size of each readable run."""
    return runs.run_history(tables.run_records(spark, data_dir)).drop("saved_ts")


def unreadable_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs whose saved record cannot be parsed."""
    return runs.unreadable_records(tables.run_records(spark, data_dir))


def run_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run record's row counts for consistency."""
    return runs.record_checks(tables.run_records(spark, data_dir))


def run_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's duration with its median over recent runs."""
    return runs.slowdowns(tables.run_records(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the change from v1 to v2 in each log's timings and output."""
    records = tables.run_records(spark, data_dir)
    return runs.save_comparison(records, new_scratch_path(spark, "run-comparison"))


def incomparable_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logs that cannot be compared because they lack a readable v1 or v2 run."""
    records = tables.run_records(spark, data_dir)
    return runs.incomparable_logs(records, runs.latest_run_pairs(records))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start, end, size and duration."""
    return sessions.session_summary(tables.behavior_log(spark, data_dir))


def events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, session count and average events per session."""
    return sessions.events_per_session(tables.behavior_log(spark, data_dir))


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session metrics across inactivity timeouts."""
    return sessions.gap_sweep(tables.behavior_log(spark, data_dir))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sessions, bounces, converting sessions and session duration, excluding bots."""
    return sessions.daily_metrics(tables.behavior_log(spark, data_dir))


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour of the week, excluding bots."""
    return sessions.activity_by_hour(tables.behavior_log(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour."""
    return sessions.concurrent_sessions(tables.behavior_log(spark, data_dir))


def landing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce and conversion rates per landing category, excluding bots."""
    return sessions.landing_categories(tables.behavior_log(spark, data_dir))


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive behaviors within a session."""
    return sessions.behavior_transitions(tables.behavior_log(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent session paths, excluding bots."""
    return sessions.top_paths(tables.behavior_log(spark, data_dir))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event gaps and sessions per user and behavior at one-second granularity."""
    return bots.event_gaps(tables.behavior_log(spark, data_dir))


def abnormal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the abnormally long sessions that cause users to be flagged."""
    return bots.abnormal_sessions(tables.behavior_log(spark, data_dir))


def abnormal_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abnormal users across all behaviors, and whether the per-behavior rule flags them."""
    return bots.rule_comparison(tables.behavior_log(spark, data_dir))


def abnormal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each of twelve bot rule configurations would remove."""
    return bots.threshold_sweep(tables.behavior_log(spark, data_dir))


def bot_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bot rule's false positives and false negatives against manual reviews."""
    log = tables.behavior_log(spark, data_dir)
    reviews = tables.account_reviews(spark, data_dir)
    return verdicts.rule_accuracy(log, reviews)


def bot_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the funnel before and after bot removal."""
    return bots.traffic_impact(tables.behavior_log(spark, data_dir))


def user_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak activity per minute and per hour."""
    return bots.burst_rates(tables.behavior_log(spark, data_dir))


def user_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel stages that each user reached."""
    return funnels.user_stage_flags(tables.behavior_log(spark, data_dir))


def funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel per day."""
    return funnels.funnel_by_day(tables.behavior_log(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel per category."""
    return funnels.funnel_by_category(tables.behavior_log(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions by the funnel stages they contain."""
    return funnels.session_funnel(tables.behavior_log(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who view, save and buy in that order within a day."""
    return funnels.ordered_funnel(tables.behavior_log(spark, data_dir))


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's traffic, buyer count and conversion rate."""
    return items.item_conversion(tables.behavior_log(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per category by buyer count."""
    return items.top_items_per_category(tables.behavior_log(spark, data_dir))


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's category history with validity periods."""
    return items.category_history(tables.behavior_log(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each cart addition converted to a purchase."""
    return items.cart_abandonment(tables.behavior_log(spark, data_dir))


def cart_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative cart conversion by days elapsed, accounting for right-censoring."""
    return items.cart_conversion_curve(tables.behavior_log(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch and last-touch attribution for each purchase."""
    return items.purchase_attribution(tables.behavior_log(spark, data_dir))


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per user."""
    return users.activity_profiles(tables.behavior_log(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return users.retention_cohorts(tables.behavior_log(spark, data_dir))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per week."""
    return users.weekly_growth(tables.behavior_log(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return users.rolling_active_users(tables.behavior_log(spark, data_dir))


def buyer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on purchase recency and frequency."""
    return users.recency_frequency(tables.behavior_log(spark, data_dir))


def approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily user counts per funnel stage."""
    return estimates.daily_funnel(tables.behavior_log(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily audience sketches per category and merge them to estimate weekly reach."""
    path = new_scratch_path(spark, "audience-sketches")
    estimates.save_audience_sketches(tables.behavior_log(spark, data_dir), path)
    return estimates.weekly_reach(spark, path)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session duration, session size and inactivity gaps."""
    return estimates.session_quantiles(tables.behavior_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users, items and categories in the log."""
    return estimates.heavy_hitters(tables.behavior_log(spark, data_dir))
