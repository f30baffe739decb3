"""Row-level predicates and labels for the behavior log."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, get, lit, when

from shoptrail.rules import FUNNEL_STAGES, Rules, Stage


def is_behavior(*names: str) -> Column:
    """Check whether the row's behavior is in ``names``, without trimming or case folding."""
    return col("behavior_type").isin(*names)


def has_valid_user() -> Column:
    """Check whether the row has a valid (positive) user ID."""
    return col("user_id") > 0


def has_valid_time(rules: Rules) -> Column:
    """Check whether the row's timestamp is within the valid range, inclusive."""
    return col("timestamp").between(rules.ts_min, rules.ts_max)


def is_valid(rules: Rules) -> Column:
    """Check whether the row is valid. Null inputs can yield null, which filters treat as false."""
    return has_valid_user() & has_valid_time(rules) & is_behavior(*rules.behaviors)


def equi_join_condition(
    left: str, right: str, join_keys: Sequence[str]
) -> list[Column]:
    """Build an equi-join condition between two aliased DataFrames of valid rows.

    Only ``item_id`` is compared null-safely. No other key can be null, and joins on plain equality
    are much faster.
    """
    key_pairs = (
        (name, col(f"{left}.{name}"), col(f"{right}.{name}")) for name in join_keys
    )
    return [
        a.eqNullSafe(b) if name == "item_id" else a == b for name, a, b in key_pairs
    ]


def behavior_rank(rules: Rules) -> Column:
    """Return the behavior's 0-based index in ``rules.behaviors``, used to break timestamp ties."""
    return coalesce(
        *(when(is_behavior(name), rank) for rank, name in enumerate(rules.behaviors))
    )


def behavior_name(rank: Column, rules: Rules) -> Column:
    """Return the behavior name for a rank; the inverse of ``behavior_rank``."""
    return get(lit(list(rules.behaviors)), rank.cast("int"))


def stage_label(stages: Sequence[Stage] = FUNNEL_STAGES) -> Column:
    """Return the funnel stage label for the row's behavior, or null if no stage matches."""
    return coalesce(
        *(when(is_behavior(*stage.behaviors), stage.label) for stage in stages)
    )


def behavior_counts(rules: Rules, suffix: str) -> list[Column]:
    """Build one row count aggregate per behavior, named like ``pv_<suffix>``."""
    return [
        count_if(is_behavior(name)).alias(f"{name}_{suffix}")
        for name in rules.behaviors
    ]
