"""A deduplicated event table maintained by batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shoptrail.incremental.deliveries import (
    DATE_USER_COLUMNS,
    DATED_EVENTS_SCHEMA,
    EventBatch,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_KEY
from shoptrail.sources.change_table import CHANGE_COLUMN, INSERT, REPLACE, ChangeTable


class MergedEvents:
    """One row per event, with the first and last batch that contained it.

    If a redelivered event has a category, it is treated as a correction and overwrites the stored
    category. If its category is null, the stored value is kept.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        schema = f"{DATED_EVENTS_SCHEMA}, first_delivery INT, last_delivery INT"
        self.table = ChangeTable(spark, path, schema, EVENT_KEY, DATE_USER_COLUMNS)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert the batch, inserting new events and updating existing ones."""
        if self.table.has(batch_id):
            return
        batch = EventBatch(batch_id, batch_df, self.rules)
        batch_id_col = lit(batch_id)
        is_first = not self.table.versions()
        if not is_first:
            is_matched = col("old.first_delivery").isNotNull()
            changes = batch.join_stored(self.table, "left").select(
                *(f"new.{name}" for name in (*EVENT_KEY, "event_date")),
                coalesce("new.category_id", "old.category_id").alias("category_id"),
                coalesce("old.first_delivery", batch_id_col).alias("first_delivery"),
                when(is_matched, REPLACE).otherwise(INSERT).alias(CHANGE_COLUMN),
            )
        else:
            changes = batch.events_by_day().withColumn("first_delivery", batch_id_col)
        self.table.commit(
            batch_id,
            changes.withColumn("last_delivery", batch_id_col),
            arranged=is_first,
        )

    def read(self) -> DataFrame:
        """Return the merged events."""
        return self.table.read().drop("event_date")
