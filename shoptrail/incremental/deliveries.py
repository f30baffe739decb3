"""Incoming event batches and helpers for matching them against stored events."""

import datetime
import logging
import math
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, lit, pmod, xxhash64

from shoptrail.functions.clock import local_date
from shoptrail.functions.events import equi_join_condition
from shoptrail.operators.cleaning import clean, deduplicate
from shoptrail.operators.joins import fits_broadcast, hot_keys
from shoptrail.operators.ordered import hour_block
from shoptrail.rules import Rules
from shoptrail.runtime import get_rows_per_task, estimate_num_partitions
from shoptrail.schemas import EVENT_COLUMNS, EVENT_KEY, EVENTS
from shoptrail.sources.change_table import ChangeTable
from shoptrail.sources.scratch import Stored, scratch_scope, materialize

logger = logging.getLogger(__name__)

DATED_EVENTS_SCHEMA = f"{EVENTS}, event_date DATE"

# Storage layout for events: batches read only their own dates, each of which is clustered by user.
DATE_USER_COLUMNS = ("event_date", "user_id")


class EventBatch:
    """The distinct valid events in a batch of raw rows."""

    def __init__(self, number: int, rows: DataFrame, rules: Rules) -> None:
        self.number = number
        self._rows = clean(rows, rules).select(EVENT_COLUMNS)
        self._date = local_date(col("timestamp"), rules).alias("event_date")
        self.events = deduplicate(self._rows).select("*", self._date)

    def events_by_day(self) -> DataFrame:
        """Return the same ``events``, deduplicated and partitioned by date in a single shuffle.

        High-volume dates are salted by user and hour. Only if a user-hour is a hot key are rows
        deduplicated in a separate shuffle, so that they can be salted by event key instead.
        """
        spark = self._rows.sparkSession
        rows = self._rows
        salt_hash = xxhash64("user_id", hour_block())
        row_counts = _count_rows_by_date(rows.select(self._date))
        if hot_keys(rows.select(salt_hash.alias("lot")), ["lot"]).rows:
            rows = deduplicate(rows)
            salt_hash = xxhash64(*EVENT_KEY)
        bucket_counts = {
            day: math.ceil(2 * count / get_rows_per_task(spark))
            for day, count in row_counts.items()
        }
        map_args = ", ".join(
            f"DATE '{day}', {count}"
            for day, count in bucket_counts.items()
            if count > 1
        )
        num_buckets = expr(
            f"coalesce(try_element_at(map({map_args}), event_date), 1)"
            if map_args
            else "1"
        )
        return (
            rows.select("*", self._date)
            .withColumn("slice", pmod(salt_hash, num_buckets))
            .repartition(
                estimate_num_partitions(spark, sum(row_counts.values())),
                "event_date",
                "slice",
            )
            .groupBy("event_date", "slice", *EVENT_KEY)
            .agg(F.min("category_id").alias("category_id"))
            .select(self.events.columns)
        )

    @cached_property
    def _stored(self) -> Stored:
        materialized = materialize(
            self.events, "delivery", days=collect_set("event_date")
        )
        logger.info("delivery %d holds %d valid events", self.number, materialized.rows)
        return materialized

    def on_touched_day(self) -> Column:
        """Build an ``event_date`` filter for the batch's dates, bounded by the valid time range."""
        return _date_filter(self._stored.measured["days"])

    def join_stored(self, table: ChangeTable, how: str) -> DataFrame:
        """Join the batch (alias ``new``) to previously stored events (alias ``old``) by event key.

        Only dates present in the batch are read. Dates with few incoming events also avoid a full
        shuffle: a broadcast semi-join on event hashes prefilters the stored rows to candidate
        matches, at most about one per event.
        """
        incoming = self._stored.frame
        can_broadcast = fits_broadcast(self._stored)
        days = self._stored.measured["days"]
        sparse_days = days if can_broadcast else self._sparse_days()
        dense_days = set(days) - set(sparse_days)

        def filter_candidates(stored: DataFrame) -> DataFrame:
            event_hash = xxhash64(*EVENT_KEY)
            hashes = broadcast(
                incoming.filter(_date_filter(sparse_days)).select(
                    event_hash.alias("event_hash")
                )
            )
            sparse_day_events = stored.filter(_date_filter(sparse_days))
            matches = sparse_day_events.join(
                hashes, event_hash == col("event_hash"), "left_semi"
            )
            return (
                matches.union(stored.filter(_date_filter(dense_days)))
                if dense_days
                else matches
            )

        existing = table.read(before=self.number, narrow=filter_candidates).alias("old")
        join_condition = equi_join_condition("new", "old", EVENT_KEY)
        return incoming.alias("new").join(
            broadcast(existing) if can_broadcast else existing, join_condition, how
        )

    def _sparse_days(self) -> list[datetime.date]:
        """Return the lowest-volume dates whose combined event hashes fit in one broadcast."""
        row_counts = _count_rows_by_date(self._stored.frame)
        days = []
        total_rows = 0
        for day in sorted(row_counts, key=row_counts.get):
            total_rows += row_counts[day]
            if not fits_broadcast(
                self._stored._replace(rows=total_rows), cells_per_row=1
            ):
                break
            days.append(day)
        return days

    def unseen(self, table: ChangeTable) -> DataFrame:
        """Return events not previously in ``table``, partitioned by date on the initial load."""
        if self.is_first(table):
            return self.events_by_day()
        return self.join_stored(table, "left_anti")

    def is_first(self, table: ChangeTable) -> bool:
        """Check whether ``table`` has no batch committed before this one."""
        return not table.versions(before=self.number)


def _count_rows_by_date(rows: DataFrame) -> dict[datetime.date, int]:
    """Collect row counts per ``event_date``. The valid time range bounds the result size."""
    return dict(rows.groupBy("event_date").count().collect())


def _date_filter(days: Iterable[datetime.date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"event_date IN ({date_literals})") if date_literals else lit(False)


def require_previous_batch_complete(
    number: int, first_table: ChangeTable, is_done: Callable[[int], bool]
) -> None:
    """Raise ``ValueError`` if the previous batch was committed to only some of a job's tables."""
    previous = max(first_table.versions(before=number), default=None)
    if previous is not None and not is_done(previous):
        raise ValueError(
            f"delivery {previous} stopped midway; apply it again before {number}"
        )


class IncrementalJob(Protocol):
    """A job that applies batches to a stored table in ascending order."""

    def apply(self, number: int, rows: DataFrame) -> None:
        """Merge one batch of raw rows."""


def apply_pending_batches(job: IncrementalJob, log: DataFrame, feed: DataFrame) -> None:
    """Apply the log as batch 0, then each batch in the feed, skipping those already applied."""
    batch_ids = sorted(
        row.delivery_no for row in feed.select("delivery_no").distinct().collect()
    )
    batches = [
        (0, log),
        *((n, feed.filter(col("delivery_no") == n)) for n in batch_ids),
    ]
    for batch_id, batch_df in batches:
        with scratch_scope(log.sparkSession):
            job.apply(batch_id, batch_df)
