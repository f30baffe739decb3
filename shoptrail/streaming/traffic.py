"""Streaming traffic metrics: sliding-window event and user counts, and top items per hour."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.clock import HOUR, MINUTE, floor_to_multiple
from shoptrail.operators.joins import exclude_users
from shoptrail.operators.ordered import top_per_group
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.change_table import CHANGE_COLUMN, REPLACE, ChangeTable
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.feed import (
    EVENT_TIME,
    OnTimeFeedJob,
    deduplicate_keys,
    filter_on_time_messages,
    deduplicate_locally,
    with_watermark,
)
from shoptrail.streaming.job import StreamJob

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 15 * MINUTE


class TrafficWindows(OnTimeFeedJob):
    """Maintains exact event and user counts per behavior in one-hour windows sliding by 15 minutes.

    Streams do not support distinct counts. Instead, each message emits one key for its event
    and one for its user in each of its windows, and only previously unseen keys are counted.
    """

    @cached_property
    def table(self) -> ChangeTable:
        """The table of counts per window, including open windows."""
        schema = (
            "window_start BIGINT, behavior_type STRING, events BIGINT, users BIGINT"
        )
        key = ["window_start", "behavior_type"]
        return ChangeTable(self.spark, f"{self.path}/windows", schema, key)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        event_ts = col("timestamp")
        is_event = col("place") == 0
        exploded_times = posexplode(array_prepend(_window_starts(event_ts), event_ts))
        dedup_keys = (
            filter_on_time_messages(stream, self.rules)
            .select(
                "user_id",
                "item_id",
                "behavior_type",
                exploded_times.alias("place", "time"),
            )
            .withColumns(
                {"is_event": is_event, "item_id": when(is_event, col("item_id"))}
            )
            .drop("place")
        )
        dedup_keys = with_watermark(
            dedup_keys, "time", self.rules, rounded_by=WINDOW_SECONDS
        )
        new_keys = deduplicate_keys(dedup_keys, dedup_keys.columns)
        return [
            self._commit_batches(new_keys, self.table, self._add),
            self._set_aside(stream),
        ]

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, new_keys: DataFrame, batch_id: int) -> None:
        is_event = col("is_event")
        windows = when(is_event, _window_starts(col("time"))).otherwise(array("time"))
        increments = new_keys.select(
            explode(windows).alias("window_start"),
            "behavior_type",
            is_event.cast("bigint").alias("events"),
            (~is_event).cast("bigint").alias("users"),
            lit(True).alias("touched"),
        )
        updated_counts = (
            increments.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(self.table.key)
            .agg(
                F.sum("events").alias("events"),
                F.sum("users").alias("users"),
                bool_or("touched").alias("touched"),
            )
            .filter("touched")
            .drop("touched")
        )
        self.table.commit(
            batch_id, updated_counts.withColumn(CHANGE_COLUMN, lit(REPLACE))
        )


def _window_starts(event_ts: Column) -> Column:
    """Return the start times of the sliding windows that contain ``event_ts``, in Unix seconds."""
    return array(
        *(
            floor_to_multiple(event_ts, SLIDE_SECONDS) - offset
            for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
        )
    )


class TrendingItems(StreamJob):
    """Maintains the top ``limit`` items per hour by distinct users, ignoring ``excluded_users``.

    Counts only increase, so an item can enter the ranking only in a batch that changes its count.
    Each batch therefore ranks just its changed items together with the stored top items.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded_users: DataFrame,
        limit: int = 10,
        rules: Rules = DEFAULT_RULES,
        trigger_interval: str | None = None,
    ) -> None:
        super().__init__(spark, path, rules, trigger_interval)
        self.excluded = excluded_users
        self.limit = limit
        schema = "hour_start BIGINT, item_rank INT, item_id BIGINT, users BIGINT"
        self.table = ChangeTable(
            spark, f"{path}/ranking", schema, key=["hour_start", "item_rank"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        visits = (
            exclude_users(filter_on_time_messages(stream, self.rules), self.excluded)
            .dropna(subset=["item_id"])
            .select(
                floor_to_multiple(col("timestamp"), HOUR).alias("hour_start"),
                "item_id",
                "user_id",
            )
        )
        counts = (
            with_watermark(
                deduplicate_locally(visits), "hour_start", self.rules, rounded_by=HOUR
            )
            .dropDuplicates()
            .groupBy(EVENT_TIME, "hour_start", "item_id")
            .agg(count("*").alias("users"))
            .drop(EVENT_TIME)
        )
        return [self._commit_batches(counts, self.table, self._rank)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _rank(self, counts: DataFrame, batch_id: int) -> None:
        batch_top_items = materialize(
            self._leaders(counts), "risers", earliest=F.min("hour_start")
        )
        stored_top_items = self.table.read().filter(
            col("hour_start") >= lit(batch_top_items.measured["earliest"])
        )
        candidates = (
            batch_top_items.frame.unionByName(stored_top_items)
            .groupBy("hour_start", "item_id")
            .agg(F.max("users").alias("users"))
        )
        self.table.commit(
            batch_id, self._leaders(candidates).withColumn(CHANGE_COLUMN, lit(REPLACE))
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        order_by = [desc("users"), "item_id"]
        return top_per_group(counts, ["hour_start"], order_by, self.limit, "item_rank")
