"""Per-user timing and behavior features for bot detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log

from shoptrail.functions.clock import local_hour
from shoptrail.functions.events import is_behavior
from shoptrail.mining.rings import shared_actions
from shoptrail.operators.ordered import hour_block, previous, with_previous
from shoptrail.rules import Rules

BEHAVIOR_FEATURES = [
    "volume",
    "rapid_fire",
    "steady_beat",
    "slow_drip",
    "session_starts",
    "night_activity",
    "non_views",
    "purchases",
    "behavior_switches",
    "category_switches",
    "item_returns",
    "lockstep",
]

# Pseudocount added to the denominator of every rate, so that users with very few events do not
# get extreme values.
SMOOTHING_EVENTS = 5

RAPID_GAP_SECONDS = 2
SLOW_GAP_SECONDS = 300
INTERVAL_TOLERANCE = 0.05
NIGHT_HOURS = (1, 6)


def build_user_features(df: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate cleaned events into one row per user with the ``BEHAVIOR_FEATURES`` columns.

    ``volume`` is the log of the event count; the other features are smoothed per-event rates.
    """
    events = with_previous(
        df,
        keys=["user_id"],
        order=["timestamp", "behavior_type", "item_id"],
        block=hour_block(),
        carry=["timestamp", "behavior_type", "category_id", "item_id"],
        depth=2,
    )
    indicators = _event_indicators(rules)
    event_flags = events.withColumns(indicators).select(
        "user_id", lit(True).alias("events"), *indicators
    )
    lockstep_flags = shared_actions(df).select("user_id", lit(True).alias("lockstep"))

    total = count_if("events")
    return (
        event_flags.unionByName(lockstep_flags, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            log(total).alias("volume"),
            *(
                (count_if(name) / (total + SMOOTHING_EVENTS)).alias(name)
                for name in BEHAVIOR_FEATURES[1:]
            ),
        )
    )


def _event_indicators(rules: Rules) -> dict[str, Column]:
    """Build boolean indicator columns from each event and the two preceding it."""
    gap = col("timestamp") - previous("timestamp")
    previous_gap = previous("timestamp") - previous("timestamp", 2)
    item = col("item_id")
    return {
        "rapid_fire": gap <= RAPID_GAP_SECONDS,
        "steady_beat": (gap > 0)
        & (F.abs(gap - previous_gap) <= INTERVAL_TOLERANCE * gap),
        "slow_drip": gap.between(SLOW_GAP_SECONDS, rules.gap),
        "session_starts": gap > rules.gap,
        "night_activity": local_hour(col("timestamp"), rules).between(*NIGHT_HOURS),
        "non_views": ~is_behavior("pv"),
        "purchases": is_behavior("buy"),
        "behavior_switches": col("behavior_type") != previous("behavior_type"),
        "category_switches": col("category_id") != previous("category_id"),
        "item_returns": (item == previous("item_id"))
        | (item == previous("item_id", 2)),
    }
