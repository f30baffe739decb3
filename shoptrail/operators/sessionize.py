"""Event-level sessionization: add the time since the previous event and a global session ID.

Events are shuffled once, by user and slot, and a single sort both deduplicates them and finds each
event's predecessor. Values that cross slot boundaries come from a much smaller session index.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
)

from shoptrail.operators.cleaning import deduplicate
from shoptrail.operators.joins import get_hot_key_threshold, join_lookup
from shoptrail.operators.ordered import (
    running_sum,
    top_per_group,
    with_running_aggregates,
    with_quantile_bucket,
    drop_consecutive_duplicates,
)
from shoptrail.operators.sessions import (
    build_activity_spans,
    is_session_start,
    slot_start,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.scratch import Stored, materialize

_SLOT_KEY = ["user_id", "slot"]
_SECOND_KEY = ["user_id", "timestamp"]
_TIEBREAK_COLUMNS = ["behavior_type", "item_id"]


def sessionize(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate valid ``events`` and add ``timediff``, ``is_new_session`` and ``session_id``.

    Sessions are numbered consecutively from 1, by user and then time. Events in the same second are
    ordered by behavior type and item, and the first holds the time since the previous event.
    """
    gap = rules.gap
    threshold = get_hot_key_threshold(events.sparkSession)
    is_hot = col("size") > threshold
    spans = build_activity_spans(events, ["user_id"], gap, size=count("*"))
    spans = materialize(spans, "spans", flooded=count_if(is_hot))
    index = _build_session_index(spans, gap)
    events = _with_slot(events, gap)
    if not spans.measured["flooded"]:
        return _sessionize_by_sorting(events, index, gap)

    # In slots too large for one task, only the first event of each second needs to be sorted.
    hot_slots = materialize(
        index.filter(is_hot).select(*_SLOT_KEY, "session_number"), "flooded-slots"
    )
    first_events, remaining = _split_first_event_per_second(
        join_lookup(events, hot_slots, _SLOT_KEY, "left_semi"), gap
    )
    to_sort = join_lookup(events, hot_slots, _SLOT_KEY, "left_anti").unionByName(
        first_events
    )
    same_second_events = _select_session_columns(
        join_lookup(remaining, hot_slots, _SLOT_KEY), lit(0).cast("bigint"), gap
    )
    return _sessionize_by_sorting(to_sort, index, gap).unionByName(same_second_events)


def _with_slot(events: DataFrame, gap: int) -> DataFrame:
    return events.select(
        *EVENT_COLUMNS, slot_start(col("timestamp"), gap).alias("slot")
    )


def _build_session_index(spans: Stored, gap: int) -> DataFrame:
    """Add the user's ``previous_end`` and a global ``session_number`` to each span.

    Users are bucketed into ordered ranges. Sessions are counted within each range in parallel, then
    offset by the total of the preceding ranges.
    """
    bucketed = with_quantile_bucket(spans, "user_id", "user_range").repartition(
        "user_range"
    )
    user_window = Window.partitionBy("user_id", "user_range").orderBy("session_start")
    is_new_session = is_session_start(col("session_start") - col("previous_end"), gap)
    return with_running_aggregates(
        bucketed.withColumn("previous_end", lag("session_end").over(user_window)),
        keys=[],
        order=["user_id", "session_start"],
        block="user_range",
        session_number=running_sum(is_new_session.cast("bigint")),
    )


def _sessionize_by_sorting(events: DataFrame, index: DataFrame, gap: int) -> DataFrame:
    """Sort and deduplicate each slot, keeping the lowest category ID, and add session columns."""
    dedup_cols = ["timestamp", *_TIEBREAK_COLUMNS]
    slot_window = Window.partitionBy(_SLOT_KEY).orderBy(
        *dedup_cols, asc_nulls_last("category_id")
    )
    lagged = events.withColumn("last_timestamp", lag("timestamp").over(slot_window))
    # The events are already sorted by slot, so a sort-merge join needs no extra sort on that side.
    slot_lookup = index.select(*_SLOT_KEY, "previous_end", "session_number").hint(
        "merge"
    )
    joined = drop_consecutive_duplicates(lagged, dedup_cols, slot_window).join(
        slot_lookup, _SLOT_KEY
    )
    return _select_session_columns(
        joined, col("timestamp") - coalesce("last_timestamp", "previous_end"), gap
    )


def _split_first_event_per_second(
    events: DataFrame, gap: int
) -> tuple[DataFrame, DataFrame]:
    """Split events into the first per user and second, and the rest, without a full slot sort."""
    deduplicated = materialize(deduplicate(events), "flooded-events").frame
    first_events = materialize(
        top_per_group(deduplicated, _SECOND_KEY, _TIEBREAK_COLUMNS, 1, "place"),
        "first-events",
    )
    tiebreak_key = struct(_TIEBREAK_COLUMNS)
    joined = join_lookup(
        deduplicated,
        first_events.select(*_SECOND_KEY, tiebreak_key.alias("first")),
        _SECOND_KEY,
    )
    return _with_slot(first_events.frame, gap), _with_slot(
        joined.filter(tiebreak_key != col("first")), gap
    )


def _select_session_columns(events: DataFrame, timediff: Column, gap: int) -> DataFrame:
    return events.select(
        *EVENT_COLUMNS,
        timediff.alias("timediff"),
        is_session_start(timediff, gap).alias("is_new_session"),
        col("session_number").cast("string").alias("session_id"),
    )
