"""Incremental sessionization: new and late-arriving events extend, create and merge sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    when,
)

from shoptrail.incremental.deliveries import (
    DATE_USER_COLUMNS,
    DATED_EVENTS_SCHEMA,
    EventBatch,
    require_previous_batch_complete,
)
from shoptrail.operators.joins import fits_broadcast
from shoptrail.operators.sessions import (
    build_activity_spans,
    merge_spans,
    assign_session_seq,
    build_session_table,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.change_table import CHANGE_COLUMN, DELETE, INSERT, ChangeTable
from shoptrail.sources.scratch import Stored, materialize

_KEY_TYPES = {"user_id": "BIGINT", "behavior_type": "STRING"}


class SessionTable(ChangeTable):
    """Sessions with additive aggregates, merged from activity spans without rereading old events.

    Args:
        keys: The columns to sessionize by.
        gap: The inactivity timeout. A longer gap starts a new session.
        sum_columns: The names of the additive aggregates stored with each session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        gap: int,
        sum_columns: Sequence[str] = (),
    ) -> None:
        self.keys = list(keys)
        self.gap = gap
        self.sums = list(sum_columns)
        self.columns = [*keys, "session_start", "session_end", *sum_columns]
        schema = ", ".join(
            f"{name} {_KEY_TYPES.get(name, 'BIGINT')}" for name in self.columns
        )
        super().__init__(spark, path, schema, key=[*keys, "session_start"])

    def add(self, version: int, events: DataFrame, **aggregates: Column) -> None:
        """Commit sessions created or updated by ``events``. ``aggregates`` compute the ``sums``."""
        if self.has(version):
            return
        spans = build_activity_spans(events, self.keys, self.gap, **aggregates).select(
            self.columns
        )
        if self.versions():
            new_spans = materialize(spans, "new-spans", earliest=F.min("session_start"))
            changes = self._changes(new_spans.frame, self._nearby(new_spans))
        else:
            changes = merge_spans(spans, self.keys, self.gap, self.sums).select(
                self.columns
            )
        self.commit(version, changes)

    def _nearby(self, spans: Stored) -> DataFrame:
        """Return stored sessions that end late enough to merge with a new span for the same key."""
        cutoff = (F.min("session_start") - self.gap).alias("reach")
        key_cutoffs = spans.frame.groupBy(self.keys).agg(cutoff)
        is_recent = col("session_end") >= lit(spans.measured["earliest"]) - self.gap
        return (
            self.read()
            .filter(is_recent)
            .join(
                broadcast(key_cutoffs) if fits_broadcast(spans) else key_cutoffs,
                self.keys,
            )
            .filter(col("session_end") >= col("reach"))
            .select(self.columns)
        )

    def _changes(self, spans: DataFrame, stored: DataFrame) -> DataFrame:
        """Build inserts for sessions with new spans and deletes for the sessions they replace."""
        all_spans = spans.unionByName(
            stored.withColumn("stored_start", col("session_start")),
            allowMissingColumns=True,
        )
        changed_sessions = (
            assign_session_seq(all_spans, self.keys, self.gap)
            .groupBy(*self.keys, "session_seq")
            .agg(
                F.min("session_start").alias("merged_start"),
                F.max("session_end").alias("session_end"),
                # Stored sessions are more than one gap apart, so the time range bounds this list.
                collect_list("stored_start").alias("absorbed"),
                bool_or(col("stored_start").isNull()).alias("has_new_span"),
                *(F.sum(name).alias(name) for name in self.sums),
            )
            .filter("has_new_span")
        )
        starts = posexplode(array_prepend("absorbed", col("merged_start")))
        change_type = when(col("place") == 0, INSERT).otherwise(DELETE)
        exploded = changed_sessions.select("*", starts.alias("place", "session_start"))
        return exploded.select(*self.columns, change_type.alias(CHANGE_COLUMN))


class MergedSessions:
    """Sessions across all batches so far, identical to the result of a full recompute.

    ``log_sessions`` is the number of batch 0 sessions that a session contains: zero if it is new,
    or more than one if late-arriving events merged them.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.events = ChangeTable(
            spark, f"{path}/events", DATED_EVENTS_SCHEMA, layout=DATE_USER_COLUMNS
        )
        self.sessions = SessionTable(
            spark,
            f"{path}/sessions",
            ["user_id"],
            rules.gap,
            ["behavior_num", "log_sessions"],
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Store the batch's new events and merge them into the session table."""
        require_previous_batch_complete(batch_id, self.events, self.sessions.has)
        if not self.events.has(batch_id):
            batch = EventBatch(batch_id, batch_df, self.rules)
            new_events = batch.unseen(self.events)
            self.events.commit(
                batch_id, new_events, arranged=batch.is_first(self.events)
            )
        events = self.events.written(batch_id)
        count = F.count("*")
        if batch_id == 0:
            sessions = build_session_table(
                events, ["user_id"], self.rules.gap, behavior_num=count
            )
            sessions = sessions.withColumn("log_sessions", lit(1).cast("bigint"))
            self.sessions.commit(batch_id, sessions.select(self.sessions.columns))
        else:
            zero = lit(0).cast("bigint")
            self.sessions.add(batch_id, events, behavior_num=count, log_sessions=zero)

    def read(self) -> DataFrame:
        """Return the merged sessions."""
        return self.sessions.read()
