"""Run the streaming jobs in scratch space by replaying a data directory's feed or CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import tables
from shoptrail.sources.replay import feed_as_stream, lines_as_stream
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.streaming.conversions import CartConversions, StreamingFunnel
from shoptrail.streaming.ingest import CsvExtract, FeedDedup
from shoptrail.streaming.sessions import AbnormalAlerts, StreamingSessions
from shoptrail.streaming.traffic import TrafficWindows, TrendingItems


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_as_stream(tables.behavior_feed(spark, data_dir))


def stream_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid rows from CSV files as they land."""
    lines = lines_as_stream(tables.csv_lines(spark, data_dir))
    return CsvExtract(spark, new_scratch_path(spark, "csv-extract")).run(lines)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's on-time events."""
    return FeedDedup(spark, new_scratch_path(spark, "feed-dedup")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed incrementally."""
    return StreamingSessions(spark, new_scratch_path(spark, "live-sessions")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel published after the feed's last batch."""
    return StreamingFunnel(spark, new_scratch_path(spark, "live-funnel")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_abnormal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for single-behavior sessions that exceed eight hours."""
    return AbnormalAlerts(spark, new_scratch_path(spark, "alerts")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's events and users in one-hour windows that slide every 15 minutes."""
    return TrafficWindows(spark, new_scratch_path(spark, "traffic")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed's purchases to preceding cart additions within the session timeout."""
    return CartConversions(spark, new_scratch_path(spark, "conversions")).run(
        _read_feed_stream(spark, data_dir)
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten items per hour by distinct users, ignoring excluded users."""
    excluded_users = tables.excluded_users(spark, data_dir)
    job = TrendingItems(spark, new_scratch_path(spark, "trending"), excluded_users)
    return job.run(_read_feed_stream(spark, data_dir))
