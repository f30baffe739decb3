"""Conversion funnel in which each stage is counted independently.

A buyer who never viewed still counts as a buyer, so rates can exceed 100%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, struct

from shoptrail.functions.events import is_behavior
from shoptrail.functions.metrics import format_fixed_point, percentage
from shoptrail.rules import FUNNEL_STAGES, Stage


def stages_reached(stages: Sequence[Stage] = FUNNEL_STAGES) -> list[Column]:
    """Build a ``has_<stem>`` aggregate per stage, true if any row in the group matches it."""
    return [
        bool_or(is_behavior(*stage.behaviors)).alias(f"has_{stage.stem}")
        for stage in stages
    ]


def stage_flags(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    stages: Sequence[Stage] = FUNNEL_STAGES,
) -> DataFrame:
    """Return one row per group and user, with a ``has_<stem>`` flag for each stage."""
    return df.groupBy(*group_cols, "user_id").agg(*stages_reached(stages))


def count_stage_users(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    stages: Sequence[Stage] = FUNNEL_STAGES,
) -> DataFrame:
    """Return one row per group, with each stage's exact distinct user count in ``<stem>_users``."""
    return (
        stage_flags(df, group_cols, stages)
        .groupBy(*group_cols)
        .agg(*_user_counts(stages))
    )


def _user_counts(stages: Sequence[Stage]) -> list[Column]:
    return [
        count_if(f"has_{stage.stem}").alias(f"{stage.stem}_users") for stage in stages
    ]


def funnel_from_counts(
    counts: DataFrame, stages: Sequence[Stage] = FUNNEL_STAGES
) -> DataFrame:
    """Unpivot one row of ``count_stage_users`` into a row per stage, with unrounded rates.

    The step rate is relative to the previous stage; the overall rate is relative to the first.
    """
    user_counts = [col(f"{stage.stem}_users") for stage in stages]

    def conversion_rate(index: int, base_index: int):
        return (
            percentage(user_counts[index], user_counts[base_index])
            if index
            else lit(100.0)
        )

    stage_structs = [
        struct(
            lit(index + 1).alias("stage_order"),
            lit(stage.label).alias("stage"),
            user_counts[index].alias("users"),
            conversion_rate(index, index - 1).alias("step_rate_pct"),
            conversion_rate(index, 0).alias("overall_rate_pct"),
        )
        for index, stage in enumerate(stages)
    ]
    return counts.select(inline(array(*stage_structs)))


def funnel(df: DataFrame, stages: Sequence[Stage] = FUNNEL_STAGES) -> DataFrame:
    """Build the funnel report from cleaned events, with rates as four-decimal strings."""
    return funnel_from_user_flags(stage_flags(df, stages=stages), stages)


def funnel_from_user_flags(
    users: DataFrame, stages: Sequence[Stage] = FUNNEL_STAGES
) -> DataFrame:
    """Build the funnel report from one row per user with the ``stages_reached`` columns."""
    return funnel_from_counts(users.agg(*_user_counts(stages)), stages).withColumns(
        {
            name: format_fixed_point(col(name), 4)
            for name in ("step_rate_pct", "overall_rate_pct")
        }
    )
