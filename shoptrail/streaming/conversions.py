"""Streaming conversion metrics: the funnel and cart-to-purchase conversions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_behavior, stage_label
from shoptrail.operators.cleaning import clean
from shoptrail.operators.funnel import funnel_from_counts
from shoptrail.operators.sessions import slot_start
from shoptrail.rules import FUNNEL_STAGES
from shoptrail.sources.change_table import CHANGE_COLUMN, REPLACE, ChangeTable
from shoptrail.streaming.feed import EVENT_TIME, deduplicate_keys, timely_events
from shoptrail.streaming.job import StreamJob

_CONVERSION_SCHEMA = "user_id BIGINT, item_id BIGINT, cart_ts BIGINT, buy_ts BIGINT, seconds_to_buy BIGINT"


class StreamingFunnel(StreamJob):
    """Publishes the exact funnel of all valid messages, including late ones, after every batch.

    The state holds one entry per user and stage reached, and never expires.
    """

    @cached_property
    def table(self) -> ChangeTable:
        """The funnel table. Each version is a full snapshot as of that batch."""
        schema = "stage_order INT, stage STRING, users BIGINT, overall_rate_pct DOUBLE"
        return ChangeTable(
            self.spark, f"{self.path}/funnel", schema, key=["stage_order"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        user_stages = clean(stream, self.rules).select(
            "user_id", stage_label().alias("stage")
        )
        new_user_stages = deduplicate_keys(user_stages, ["user_id", "stage"])
        return [self._commit_batches(new_user_stages, self.table, self._publish)]

    def read(self) -> DataFrame:
        return _aggregate_funnel(self._latest())

    def _latest(self) -> DataFrame:
        versions = self.table.versions()
        snapshot = self.table.written(versions[-1]) if versions else self.table.read()
        return snapshot.select("stage", "users")

    def _publish(self, new_user_stages: DataFrame, batch_id: int) -> None:
        user_counts = new_user_stages.select(
            "stage", lit(1).alias("users")
        ).unionByName(self._latest())
        self.table.commit(
            batch_id,
            _aggregate_funnel(user_counts).withColumn(CHANGE_COLUMN, lit(REPLACE)),
        )


def _aggregate_funnel(user_counts: DataFrame) -> DataFrame:
    """Sum partial user counts per stage into a funnel that includes every stage."""
    stage_totals = [
        zeroifnull(F.sum(when(col("stage") == stage.label, col("users")))).alias(
            f"{stage.stem}_users"
        )
        for stage in FUNNEL_STAGES
    ]
    return funnel_from_counts(user_counts.agg(*stage_totals)).drop("step_rate_pct")


class CartConversions(StreamJob):
    """Joins cart additions to the user's purchases of that item within the session timeout.

    Either event may arrive first. The join key includes the time slot, so a hot user-item key
    is matched only against nearby events, and is spread across tasks.
    """

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        gap, event_ts = self.rules.gap, col("timestamp")
        candidate_slots = array_distinct(
            array(slot_start(event_ts, gap), slot_start(event_ts + gap, gap))
        )
        carts = timely_events(stream.filter(is_behavior("cart")), self.rules)
        carts = carts.withColumn("slot", explode(candidate_slots)).alias("cart")
        buys = timely_events(stream.filter(is_behavior("buy")), self.rules)
        buys = buys.withColumn("slot", slot_start(event_ts, gap)).alias("buy")

        key_conditions = [
            col(f"cart.{name}") == col(f"buy.{name}")
            for name in ("user_id", "item_id", "slot")
        ]
        cart_time = col(f"cart.{EVENT_TIME}")
        buy_time = col(f"buy.{EVENT_TIME}")
        within_timeout = buy_time.between(
            cart_time, cart_time + expr(f"INTERVAL {gap} SECONDS")
        )
        conversions = (
            carts.join(buys, [*key_conditions, within_timeout])
            .select(
                "cart.user_id",
                "cart.item_id",
                col("cart.timestamp").alias("cart_ts"),
                col("buy.timestamp").alias("buy_ts"),
            )
            .withColumn("seconds_to_buy", col("buy_ts") - col("cart_ts"))
        )
        return [self._append_to_files(conversions, "conversions")]

    def read(self) -> DataFrame:
        return self.spark.read.schema(_CONVERSION_SCHEMA).parquet(
            f"{self.path}/conversions"
        )
