"""Transformations for the feed stream: lateness filtering, watermarks and deduplication.

Messages are read in arrival order. Jobs with bounded state count only *on-time* messages, whose
event time is within ``rules.max_delay`` of their arrival time. An on-time message lags the maximum
event time seen by at most twice that, so a watermark with that delay never drops one.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    timestamp_seconds,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.operators.cleaning import clean
from shoptrail.rules import Rules
from shoptrail.streaming.job import StreamJob

EVENT_TIME = "event_time"


def read_feed(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files that land in ``input_dir``, oldest file first."""
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def is_on_time(rules: Rules) -> Column:
    """Return whether a message arrived at most ``max_delay`` before or after its event time."""
    delay = try_subtract("arrived_ts", "timestamp")
    return coalesce(delay.between(-rules.max_delay, rules.max_delay), lit(False))


def filter_on_time_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return the valid, on-time messages, including duplicates."""
    return clean(messages, rules).filter(is_on_time(rules))


def with_watermark(
    df: DataFrame, time_column: str, rules: Rules, rounded_by: int = 0
) -> DataFrame:
    """Watermark on-time rows on a column of Unix seconds, rounded down by up to ``rounded_by``."""
    delay_seconds = 2 * rules.max_delay + rounded_by + 1
    timestamped_df = df.withColumn(EVENT_TIME, timestamp_seconds(time_column))
    return timestamped_df.withWatermark(EVENT_TIME, f"{delay_seconds} seconds")


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side combine and sends all copies of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def timely_events(messages: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate on-time events, emitting each as soon as it first arrives."""
    events = deduplicate_locally(
        filter_on_time_messages(messages, rules).select(schemas.EVENT_COLUMNS)
    )
    return with_watermark(events, "timestamp", rules).dropDuplicates(
        [*schemas.EVENT_KEY, EVENT_TIME]
    )


def deduplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key in the batch where it first occurs. Requires update output mode.

    Unlike ``dropDuplicates``, this partially aggregates before the shuffle, which matters for skewed
    keys such as a very active user. In a stream, ``current_timestamp`` is the batch timestamp.
    """
    batch_time = col("batch_time")
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class OnTimeFeedJob(StreamJob):
    """A job that processes on-time messages and stores the other valid ones for backfill."""

    def _set_aside(self, messages: DataFrame) -> StreamingQuery:
        early_or_late_messages = clean(messages, self.rules).filter(
            ~is_on_time(self.rules)
        )
        return self._append_to_files(early_or_late_messages, "set_aside")

    def read_set_aside(self) -> DataFrame:
        """Read the valid messages that arrived too late or too early to be processed."""
        return self.spark.read.schema(schemas.FEED).parquet(f"{self.path}/set_aside")
