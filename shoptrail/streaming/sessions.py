"""Streaming sessionization and alerts for abnormally long sessions."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.incremental.sessions import SessionTable
from shoptrail.operators.bots import is_too_long
from shoptrail.operators.cleaning import clean
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import top_per_group
from shoptrail.operators.sessions import slot_start
from shoptrail.schemas import EVENT_KEY
from shoptrail.sources.change_table import CHANGE_COLUMN, REPLACE, ChangeTable
from shoptrail.sources.scratch import Stored, materialize
from shoptrail.streaming.feed import OnTimeFeedJob, timely_events
from shoptrail.streaming.job import StreamJob

_USER_BEHAVIOR_KEY = ["user_id", "behavior_type"]


class StreamingSessions(OnTimeFeedJob):
    """Updates a table of the feed's sessions, including open ones, after every batch.

    Spark's session windows would emit a session only once it has closed, and would send each
    user's events to one task. Here each batch's spans are merged into the stored sessions instead.
    """

    @cached_property
    def table(self) -> SessionTable:
        """The stored sessions."""
        path = f"{self.path}/sessions"
        return SessionTable(
            self.spark, path, ["user_id"], self.rules.gap, ["behavior_num"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.add(batch_id, batch_df, behavior_num=count("*"))

        events = timely_events(stream, self.rules)
        return [
            self._commit_batches(events, self.table, merge_batch),
            self._set_aside(stream),
        ]

    def read(self) -> DataFrame:
        return self.table.read()


class AbnormalAlerts(StreamJob):
    """Stores, per user and behavior, when the earliest abnormal session began and became abnormal.

    Lateness is unbounded. A late message can move a session's start or merge two old sessions at any
    time, which no watermark could cover, so events and sessions are kept in tables rather than
    in the state store. Events are reread only around the start of a changed, over-long session.
    """

    @cached_property
    def events(self) -> ChangeTable:
        """The table of all valid events, including duplicates."""
        schema = (
            "user_id BIGINT, item_id BIGINT, behavior_type STRING, timestamp BIGINT"
        )
        return ChangeTable(self.spark, f"{self.path}/events", schema)

    @cached_property
    def sessions(self) -> SessionTable:
        """The start and end times of every single-behavior session."""
        return SessionTable(
            self.spark, f"{self.path}/sessions", _USER_BEHAVIOR_KEY, self.rules.gap
        )

    @cached_property
    def table(self) -> ChangeTable:
        """The alerts table. Each version holds the alerts upserted by that batch."""
        schema = "user_id BIGINT, behavior_type STRING, session_start BIGINT, crossed_ts BIGINT"
        return ChangeTable(
            self.spark, f"{self.path}/alerts", schema, key=_USER_BEHAVIOR_KEY
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        events = clean(stream, self.rules).select(EVENT_KEY)
        return [self._commit_batches(events, self.table, self._update)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.commit(batch_id, batch_df.sortWithinPartitions("timestamp"))
        self.sessions.add(batch_id, self.events.written(batch_id))
        existing_alerts = self.table.read()
        crossings = self._crossings(self._slots_to_check(batch_id, existing_alerts))
        changed_alerts = crossings.join(
            existing_alerts, existing_alerts.columns, "left_anti"
        )
        self.table.commit(
            batch_id, changed_alerts.withColumn(CHANGE_COLUMN, lit(REPLACE))
        )

    def _slots_to_check(self, batch_id: int, alerts: DataFrame) -> Stored:
        """Return slots where the batch's sessions may cross the threshold before any existing alert.

        A session that is only extended after its alert is not rechecked.
        """
        rules, start = self.rules, col("session_start")
        # A session's events are at most one gap apart, which bounds when it crosses the threshold.
        max_crossing_ts = start + max(
            rules.max_duration + rules.gap, (rules.min_events - 1) * rules.gap
        )
        slots = sequence(
            slot_start(start, rules.gap),
            slot_start(least("session_end", max_crossing_ts), rules.gap),
            lit(rules.gap + 1).cast("bigint"),
        )
        min_relevant_ts = start + (
            rules.max_duration + 1 if rules.duration_implies_events else 0
        )
        new_events = join_lookup(
            self.events.written(batch_id),
            materialize(alerts, "alerts"),
            _USER_BEHAVIOR_KEY,
        )
        earlier_events = new_events.filter(
            col("timestamp").between(min_relevant_ts, col("crossed_ts") - 1)
        )
        unaffected_alerts = alerts.join(
            earlier_events.select(_USER_BEHAVIOR_KEY).distinct(),
            _USER_BEHAVIOR_KEY,
            "left_anti",
        )
        candidate_slots = (
            self.sessions.written(batch_id)
            .filter(is_too_long(rules))
            .join(
                unaffected_alerts.select(
                    *_USER_BEHAVIOR_KEY, start.alias("alerted_start")
                ),
                _USER_BEHAVIOR_KEY,
                "left",
            )
            .filter(coalesce(start < col("alerted_start"), lit(True)))
            .select(
                *_USER_BEHAVIOR_KEY,
                "session_start",
                "session_end",
                explode(slots).alias("slot"),
            )
        )
        bounds = {
            "earliest": F.min("session_start"),
            "latest": F.max("slot") + rules.gap,
        }
        return materialize(candidate_slots, "slots-to-check", **bounds)

    def _crossings(self, slots: Stored) -> DataFrame:
        """Return the first abnormal candidate session and its crossing time per user and behavior."""
        rules = self.rules
        event_ts = col("timestamp")
        session_key = [*_USER_BEHAVIOR_KEY, "session_start"]
        bounds = (lit(slots.measured[name]) for name in ("earliest", "latest"))
        events_in_range = self.events.read().filter(event_ts.between(*bounds))
        events = join_lookup(
            events_in_range.withColumn("slot", slot_start(event_ts, rules.gap)),
            slots,
            [*_USER_BEHAVIOR_KEY, "slot"],
        ).filter(event_ts.between(col("session_start"), col("session_end")))

        events_past_limit = events.filter(
            event_ts - col("session_start") > rules.max_duration
        )
        crossings = events_past_limit.groupBy(session_key).agg(
            F.min(event_ts).alias("crossed_ts")
        )
        if not rules.duration_implies_events:
            first_events = top_per_group(
                events.distinct(), session_key, [event_ts], rules.min_events, "place"
            )
            nth_events = first_events.filter(col("place") == rules.min_events)
            crossings = crossings.join(nth_events, session_key).withColumn(
                "crossed_ts", greatest("crossed_ts", event_ts)
            )
        return crossings.groupBy(_USER_BEHAVIOR_KEY).agg(
            F.min("session_start").alias("session_start"),
            F.min("crossed_ts").alias("crossed_ts"),
        )
