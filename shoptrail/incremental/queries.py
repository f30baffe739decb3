"""Queries that run the incremental jobs in scratch storage on a data directory's log and feed."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.bot_purge import BotFreeEvents
from shoptrail.incremental.daily_traffic import DailyTraffic
from shoptrail.incremental.deliveries import IncrementalJob, apply_pending_batches
from shoptrail.incremental.events import MergedEvents
from shoptrail.incremental.sessions import MergedSessions
from shoptrail.sources import tables
from shoptrail.sources.scratch import new_scratch_path


def _apply_pending_batches(
    job: IncrementalJob, spark: SparkSession, data_dir: str
) -> None:
    apply_pending_batches(
        job, tables.behavior_log(spark, data_dir), tables.behavior_feed(spark, data_dir)
    )


def upsert_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the deduplicated log."""
    job = MergedEvents(spark, new_scratch_path(spark, "merged-events"))
    _apply_pending_batches(job, spark, data_dir)
    return job.read()


def incremental_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and return the session table."""
    job = MergedSessions(spark, new_scratch_path(spark, "merged-sessions"))
    _apply_pending_batches(job, spark, data_dir)
    return job.read()


def incremental_bot_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of newly flagged bots, purged rows and added rows for each feed batch."""
    job = BotFreeEvents(spark, new_scratch_path(spark, "bot-free-events"))
    _apply_pending_batches(job, spark, data_dir)
    job.erase_purged()
    return job.history.read().filter("delivery_no > 0")


def backfill_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dates affected by each batch and return the daily traffic table."""
    job = DailyTraffic(spark, new_scratch_path(spark, "daily-traffic"))
    _apply_pending_batches(job, spark, data_dir)
    return job.read()
