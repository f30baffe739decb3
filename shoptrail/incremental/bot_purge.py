"""An event table that excludes bots, retroactively purging those detected in later batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from shoptrail.incremental.deliveries import (
    DATE_USER_COLUMNS,
    DATED_EVENTS_SCHEMA,
    EventBatch,
    require_previous_batch_complete,
)
from shoptrail.incremental.sessions import SessionTable
from shoptrail.operators.bots import is_abnormal
from shoptrail.operators.grids import single_row
from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.change_table import CHANGE_COLUMN, DELETE, INSERT, ChangeTable
from shoptrail.sources.scratch import Stored, as_materialized, materialize

_HISTORY_SCHEMA = (
    "delivery_no INT, newly_flagged BIGINT, "
    "purged_rows BIGINT, added_rows BIGINT, final_rows BIGINT"
)


class BotFreeEvents:
    """Events of users who have not been flagged as bots in any batch so far.

    New events can only extend sessions, so flags are permanent. A flagged user's later rows are
    dropped on ingestion, and only sessions changed by a batch can produce new flags.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        # Keyed by user so that a single delete record removes all of a user's earlier events.
        self.events = ChangeTable(
            spark, f"{path}/events", DATED_EVENTS_SCHEMA, ["user_id"], DATE_USER_COLUMNS
        )
        self.flagged = ChangeTable(spark, f"{path}/flagged_users", "user_id BIGINT")
        self.sessions = SessionTable(
            spark, f"{path}/sessions", rules.detection_keys, rules.gap, ["behavior_num"]
        )
        self.history = ChangeTable(spark, f"{path}/history", _HISTORY_SCHEMA)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Flag newly detected bots, delete their events and insert other users' new events."""
        if self.history.has(batch_id):
            return
        require_previous_batch_complete(batch_id, self.sessions, self.history.has)
        if self.flagged.versions(before=batch_id):
            known_bots = as_materialized(self.flagged.read(before=batch_id))
            batch_df = join_lookup(batch_df, known_bots, ["user_id"], "left_anti")
        batch = EventBatch(batch_id, batch_df, self.rules)
        new_events = materialize(
            batch.unseen(self.events).sortWithinPartitions(*DATE_USER_COLUMNS), "unseen"
        ).frame

        self.sessions.add(batch_id, new_events, behavior_num=count("*"))
        abnormal_sessions = self.sessions.written(batch_id).filter(
            is_abnormal(self.rules)
        )
        self.flagged.commit(batch_id, abnormal_sessions.select("user_id").distinct())

        new_bots = as_materialized(self.flagged.written(batch_id))
        inserts = join_lookup(new_events, new_bots, ["user_id"], "left_anti")
        changes = inserts.withColumn(CHANGE_COLUMN, lit(INSERT)).unionByName(
            new_bots.frame.withColumn(CHANGE_COLUMN, lit(DELETE)),
            allowMissingColumns=True,
        )
        is_partitioned = batch.is_first(self.events) and fits_broadcast(new_bots)
        self.events.commit(batch_id, changes, is_partitioned)
        self.history.commit(batch_id, self._tally(batch_id, new_bots))

    def _tally(self, batch_id: int, new_bots: Stored) -> DataFrame:
        """Build the batch's history row from earlier history, without scanning old events."""
        net_rows = F.sum(col("added_rows") - col("purged_rows"))
        previous_count = self.history.read().agg(zeroifnull(net_rows)).first()[0]
        added_count = self.events.written(batch_id).count()
        purged_count = 0
        if new_bots.rows:
            sessions = join_lookup(
                self.sessions.read(batch_id), new_bots, ["user_id"], "left_semi"
            )
            purged_count = sessions.agg(zeroifnull(F.sum("behavior_num"))).first()[0]
        history_row = single_row(
            self.events.spark,
            newly_flagged=new_bots.rows,
            purged_rows=purged_count,
            added_rows=added_count,
            final_rows=previous_count - purged_count + added_count,
        )
        return history_row.withColumn("delivery_no", lit(batch_id))

    def erase_purged(self) -> list[str]:
        """Rewrite the table to physically delete purged events; see ``ChangeTable.vacuum``.

        This requires a full table scan, so call it only as often as the retention policy requires.
        """
        next_batch_id = max(self.sessions.versions(), default=0) + 1
        require_previous_batch_complete(next_batch_id, self.sessions, self.history.has)
        return self.events.vacuum()

    def read(self) -> DataFrame:
        """Return the events of unflagged users."""
        return self.events.read().drop("event_date")
