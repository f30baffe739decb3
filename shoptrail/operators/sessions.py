"""Skew-tolerant sessionization that never sorts a high-volume user's full history in one task.

Time is divided into slots of ``gap + 1`` seconds. Two events in one slot are at most ``gap`` apart,
so a slot never contains a session boundary and can be reduced to its first and last timestamp (its
*span*). Spans are computed with map-side partial aggregation, and only spans go through the
per-user window: at most 17,520 a year at the default gap, whether the user is a shopper or a
crawler that accounts for a third of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    struct,
)

from shoptrail.functions.clock import floor_to_multiple
from shoptrail.operators.joins import apply_per_key, split_hot_keys
from shoptrail.runtime import estimate_num_partitions
from shoptrail.schemas import EVENT_KEY


def slot_start(timestamp: Column, gap: int) -> Column:
    """Return the start of the slot containing ``timestamp``, in seconds."""
    return floor_to_multiple(timestamp, gap + 1)


def is_session_start(timediff: Column, gap: int) -> Column:
    """Return whether an event starts a session: ``timediff`` is null (first event) or > ``gap``."""
    return coalesce(timediff > gap, lit(True))


def build_activity_spans(
    rows: DataFrame, keys: Sequence[str], gap: int, **aggregates: Column
) -> DataFrame:
    """Compute ``session_start``, ``session_end`` and ``aggregates`` per key and ``slot``."""
    return _aggregate_spans(
        rows.withColumn("slot", slot_start(col("timestamp"), gap)), keys, aggregates
    )


def build_deduplicated_spans(
    rows: DataFrame, keys: Sequence[str], gap: int, **aggregates: Column
) -> DataFrame:
    """Build activity spans from the distinct events in valid ``rows``, partitioned by user.

    A single shuffle deduplicates events and aggregates the spans. The partition count scales with
    the input, which keeps task size constant here and in all downstream per-user steps.
    """
    num_partitions = estimate_num_partitions(rows.sparkSession, rows.count())
    slotted = rows.select(*EVENT_KEY, slot_start(col("timestamp"), gap).alias("slot"))
    spans = apply_per_key(
        slotted,
        ["user_id", "slot"],
        lambda df: _aggregate_spans(df.distinct(), keys, aggregates),
        num_partitions,
    )
    return spans.repartition(num_partitions, "user_id")


def _aggregate_spans(
    slotted: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return slotted.groupBy(*keys, "slot").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def _timeline_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("session_start", "session_end")


def _with_previous_end(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding_spans = _timeline_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("previous_end", F.max("session_end").over(preceding_spans))


def _session_seq(keys: Sequence[str], gap: int) -> Column:
    is_new_session = is_session_start(col("session_start") - col("previous_end"), gap)
    return count_if(is_new_session).over(_timeline_window(keys))


def assign_session_seq(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``session_seq`` (1-based per key) and ``previous_end``. Spans may overlap."""
    return _with_previous_end(spans, keys).withColumn(
        "session_seq", _session_seq(keys, gap)
    )


def _aggregate_sessions(
    numbered_spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    return (
        numbered_spans.groupBy(*keys, "session_seq")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumn("session_duration", col("session_end") - col("session_start"))
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge spans that are at most ``gap`` apart into sessions, summing ``sum_cols``."""
    return _aggregate_sessions(assign_session_seq(spans, keys, gap), keys, sum_cols)


def sessions_by_gap(
    spans: DataFrame,
    keys: Sequence[str],
    gaps: Sequence[int],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Build sessions for each of ``gaps`` with one sort. ``spans`` must use the smallest gap."""
    seq_structs = [
        struct(lit(gap).alias("gap"), _session_seq(keys, gap).alias("session_seq"))
        for gap in gaps
    ]
    numbered_spans = _with_previous_end(spans, keys).withColumn(
        "numberings", array(*seq_structs)
    )
    return _aggregate_sessions(
        numbered_spans.select("*", inline("numberings")), [*keys, "gap"], sum_cols
    )


def build_session_table(
    rows: DataFrame, keys: Sequence[str], gap: int, **aggregates: Column
) -> DataFrame:
    """Return one row per session with its number, start, end, duration and additive ``aggregates``.

    Duplicates do not affect session boundaries, so deduplicate only if an aggregate counts events.
    """
    return merge_spans(
        build_activity_spans(rows, keys, gap, **aggregates), keys, gap, list(aggregates)
    )


def build_slot_session_lookup(
    rows: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Return ``session_seq`` and ``previous_end`` per non-empty slot, for joining to events."""
    numbered_spans = assign_session_seq(
        build_activity_spans(rows, keys, gap), keys, gap
    )
    return numbered_spans.select(*keys, "slot", "session_seq", "previous_end")


def distinct_session_values(
    rows: DataFrame, value: Column, output_col: str, gap: int
) -> DataFrame:
    """Return distinct non-null values per session as ``user_id``, ``session_seq``, ``output_col``.

    All rows determine session boundaries, including those with a null value. Values are never
    collected per session. Users that fit in one task need a single shuffle; hot users are assigned
    sessions per slot, and slots with very many values are split by the AQE skew join.
    """
    rows = rows.select("user_id", "timestamp", value.alias(output_col))
    regular_rows, hot_rows = split_hot_keys(rows, ["user_id"])
    user_window = Window.partitionBy("user_id").orderBy("timestamp")
    timediff = col("timestamp") - lag("timestamp").over(user_window)
    values = (
        regular_rows.repartition(
            estimate_num_partitions(rows.sparkSession, rows.count()), "user_id"
        )
        .withColumn("opens", is_session_start(timediff, gap))
        .select(
            "user_id",
            count_if("opens").over(user_window).alias("session_seq"),
            output_col,
        )
        .dropna()
        .distinct()
    )
    if hot_rows is None:
        return values
    slot = slot_start(col("timestamp"), gap).alias("slot")
    slot_values = hot_rows.select("user_id", slot, output_col).dropna().distinct()
    hot_values = slot_values.join(
        build_slot_session_lookup(hot_rows, ["user_id"], gap), ["user_id", "slot"]
    )
    return values.union(hot_values.select(values.columns).distinct())
