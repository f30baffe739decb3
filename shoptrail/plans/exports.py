"""Exports for downstream tools: the globally sorted log or final table, and a sample of users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, pmod, xxhash64

from shoptrail import schemas
from shoptrail.operators.bots import flagged_users
from shoptrail.operators.cleaning import clean, deduplicate
from shoptrail.operators.joins import exclude_users
from shoptrail.operators.sessionize import sessionize
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.event_files import write_table
from shoptrail.sources.scratch import materialize
from shoptrail.sources.sorted_files import read_with_position, write_sorted

SAMPLE_RESOLUTION = 1_000_000

_SORT_COLUMNS = ["user_id", "timestamp", "behavior_type", "item_id"]


def export_sorted(
    raw_events: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    files: int | None = None,
) -> None:
    """Write valid, deduplicated events, sorted by user and then time across files in name order."""
    write_sorted(deduplicate(clean(raw_events, rules)), path, _SORT_COLUMNS, files)


def export_sorted_final(
    raw_events: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    files: int | None = None,
) -> DataFrame:
    """Write sessionized, bot-free events sorted by user and time, so each user spans few files.

    Returns:
        The written rows, each with its global row number as ``row_no``.
    """
    events = clean(raw_events, rules)
    # Materialize first, because range partitioning takes an extra pass to choose the boundaries.
    final = materialize(
        exclude_users(sessionize(events, rules), flagged_users(events, rules)), "final"
    )
    write_sorted(final.frame, path, _SORT_COLUMNS, files)
    written = read_with_position(
        raw_events.sparkSession, path, schemas.SESSIONIZED_EVENTS
    )
    return written.select(
        col("position").alias("row_no"), *written.drop("position").columns
    )


def build_user_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the position and timestamp of each user's first and last row in a sorted export."""
    return (
        read_with_position(spark, path, schemas.EVENTS)
        .groupBy("user_id")
        .agg(
            F.min("position").alias("first_row"),
            F.max("position").alias("last_row"),
            min_by("timestamp", "position").alias("first_ts"),
            max_by("timestamp", "position").alias("last_ts"),
        )
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a random ``fraction`` of users, keeping sessions and funnels intact.

    Sampling uses a hash of the user ID and seed, so it is deterministic across runs and datasets,
    and increasing the fraction only adds users.
    """
    hash_bucket = pmod(xxhash64(lit(seed), "user_id"), lit(SAMPLE_RESOLUTION))
    return events.filter(hash_bucket < round(fraction * SAMPLE_RESOLUTION))


def export_sample(
    raw_events: DataFrame,
    path: str,
    fraction: float = 0.1,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the valid rows of a sample of users and return each user's row count and time range."""
    write_table(sample_users(clean(raw_events, rules), fraction, seed), path)
    written = raw_events.sparkSession.read.schema(schemas.EVENTS).parquet(path)
    return written.groupBy("user_id").agg(
        count("*").alias("valid_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
