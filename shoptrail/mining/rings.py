"""Detect rings of accounts that act in lockstep, which per-user rules cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.operators.cleaning import clean
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    LargeGroupOverlaps,
    symmetrize_pairs,
    build_cohort_edges,
    compute_overlaps,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import materialize

# Events count as the same action if they match on item, behavior and timestamp (in seconds).
ACTION_KEYS = ["item_id", "behavior_type", "timestamp"]


def shared_actions(events: DataFrame) -> DataFrame:
    """Return each user's distinct actions that another user also took. This drops most actions."""
    actions = events.select("user_id", *ACTION_KEYS).dropna()
    has_multiple_users = F.min("user_id") < F.max("user_id")
    shared_keys = (
        actions.groupBy(ACTION_KEYS)
        .agg(has_multiple_users.alias("shared"))
        .filter("shared")
    )
    lookup = materialize(shared_keys.select(ACTION_KEYS), "shared-actions")
    return join_lookup(actions, lookup, ACTION_KEYS, "left_semi").distinct()


def lockstep_rings(
    log: DataFrame,
    min_shared: int = 3,
    rules: Rules = DEFAULT_RULES,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return each linked user's ring id (the ring's smallest user id), ring size and degree.

    Two users are linked when they share at least ``min_shared`` actions, and a ring is a connected
    component of the link graph. Counts are exact; ``small_group`` only selects the counting strategy.
    """
    actions = shared_actions(clean(log, rules)).withColumnRenamed("user_id", "member")
    overlaps = compute_overlaps(actions, ACTION_KEYS, small_group)

    # Avoid double counting: pairs linked by large groups alone are counted per cohort below.
    is_linked = (col("shared") >= min_shared) & (col("shared_crowds") < min_shared)
    edges = materialize(
        overlaps.pairs.filter(is_linked).select("member", "other"), "links"
    ).frame
    link_counts = symmetrize_pairs(edges, "member", "other").select(
        "member", lit(1).alias("links")
    )
    if overlaps.crowds:
        large_group_edges, large_group_counts = _large_group_links(
            overlaps.crowds, min_shared
        )
        edges = edges.union(large_group_edges)
        link_counts = link_counts.union(large_group_counts)

    rings = connected_components(edges.toDF("a", "b")).select(
        col("node").alias("user_id"),
        col("component").alias("ring_id"),
        col("component_size").alias("ring_size"),
    )
    degrees = link_counts.groupBy(col("member").alias("user_id")).agg(
        F.sum("links").alias("links")
    )
    return rings.join(degrees, "user_id")


def _large_group_links(
    large_groups: LargeGroupOverlaps, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return spanning edges for the users linked by large groups, and each such user's link count."""
    cohort_edges = materialize(
        build_cohort_edges(large_groups, min_shared), "cohort-edges"
    ).frame
    # A linked cohort is always linked to itself, so subtract one to exclude the user's self-link.
    cohort_degrees = cohort_edges.groupBy("cohort").agg(
        (F.sum("partners") - 1).alias("links")
    )
    members = join_lookup(
        large_groups.cohorts.frame,
        materialize(cohort_degrees.filter("links > 0"), "cohort-links"),
        ["cohort"],
    )
    cross_cohort_edges = cohort_edges.filter(col("cohort") != col("root")).select(
        "cohort", "root"
    )
    return members.select("member", "cohort").union(cross_cohort_edges), members.select(
        "member", "links"
    )
