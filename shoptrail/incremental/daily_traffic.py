"""A daily traffic table in which each batch overwrites only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from shoptrail.incremental.deliveries import (
    DATE_USER_COLUMNS,
    DATED_EVENTS_SCHEMA,
    EventBatch,
    require_previous_batch_complete,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources import filesystem
from shoptrail.sources.change_table import ChangeTable

_TRAFFIC_SCHEMA = "event_date DATE, behavior_type STRING, events BIGINT, users BIGINT, restated_by INT"


class DailyTraffic:
    """Exact event and user counts per date and behavior, partitioned by date.

    Distinct user counts are not additive, so affected dates are recomputed from the stored events.
    This also makes retries safe: the completion marker is written last, and reapplying a batch
    overwrites the same partitions with the same metrics.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.events = ChangeTable(
            spark, f"{path}/events", DATED_EVENTS_SCHEMA, layout=DATE_USER_COLUMNS
        )
        self.figures_path = f"{path}/figures"
        self.done_path = f"{path}/restated"

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Store the batch's new events and recompute every date for which it has a valid row."""
        if self._is_done(batch_id):
            return
        require_previous_batch_complete(batch_id, self.events, self._is_done)
        batch = EventBatch(batch_id, batch_df, self.rules)
        is_first = batch.is_first(self.events)
        self.events.commit(batch_id, batch.unseen(self.events), arranged=is_first)

        affected_events = self.events.read()
        if not is_first:
            affected_events = affected_events.filter(batch.on_touched_day())
        metrics = affected_events.groupBy("event_date", "behavior_type").agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            lit(batch_id).alias("restated_by"),
        )
        # The output is tiny, but opening one file per date is slow unless done in parallel.
        repartitioned = metrics.repartition(
            self.spark.sparkContext.defaultParallelism, "event_date"
        )
        writer = repartitioned.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("event_date").parquet(self.figures_path)
        filesystem.write_text(self.spark, f"{self.done_path}/{batch_id}", "")

    def _is_done(self, batch_id: int) -> bool:
        return filesystem.exists(self.spark, f"{self.done_path}/{batch_id}")

    def read(self) -> DataFrame:
        """Return the daily metrics, with the ID of the last batch that recomputed each date."""
        metrics = self.spark.read.schema(_TRAFFIC_SCHEMA).parquet(self.figures_path)
        return metrics.select(
            "event_date", "behavior_type", "events", "users", "restated_by"
        )
