"""Exact counts of the groups that two members share, without a pair explosion in large groups.

Pairs are generated only within *small* groups, where the number of pairs per member is bounded.
Members of exactly the same *large* groups (called ``crowd`` in column and field names) form a
*cohort*, and shared large groups are counted once per pair of cohorts. A scraper that views the
whole catalog every day, or a million accounts that click in the same second, yield a single cohort.
Cohort pairs are never fully expanded into rows: tasks count them with tiled matrix multiplication
and emit only a few rows per cohort. No groups are truncated or dropped.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.joins import join_lookup, apply_per_key
from shoptrail.operators.ordered import top_per_group
from shoptrail.runtime import get_shuffle_partitions, estimate_num_partitions
from shoptrail.sources.scratch import Stored, materialize

MAX_SMALL_GROUP_SIZE = 256

# Approximate number of cohorts on each side of a tile, and the number of large groups per batch.
TILE_SIZE = 2048

# This many pairs packed in arrays use about as much memory as one aggregated and ranked pair.
_SENT_PER_HELD = 16


class LargeGroupOverlaps(NamedTuple):
    """Cohort tables that describe how members overlap in large groups.

    Attributes:
        cohorts: Each ``member`` of a large group, with its ``cohort`` ID (the smallest member of
            the cohort) and its number of large groups (``crowds``).
        sizes: Each ``cohort`` with its number of ``members``.
        present: One row per ``cohort`` and large group (``crowd``) it belongs to, with the cohort's
            number of ``members``.
    """

    cohorts: Stored
    sizes: Stored
    present: Stored


class Overlaps(NamedTuple):
    """Member overlaps across both small and large groups.

    Attributes:
        pairs: Pairs that co-occur in a small group, as ``member`` < ``other``, with their total
            number of ``shared`` groups and how many of those are large (``shared_crowds``).
        crowds: Covers members that co-occur only in large groups. None if no group is large.
    """

    pairs: DataFrame
    crowds: LargeGroupOverlaps | None


def compute_overlaps(
    memberships: DataFrame,
    group_cols: Sequence[str],
    small_group: int = MAX_SMALL_GROUP_SIZE,
    limit: int | None = None,
) -> Overlaps:
    """Count shared groups, given distinct rows of ``member`` and non-null ``group_cols``.

    With a ``limit``, every pair is still counted, but ``pairs`` holds only the candidates for each
    member's top ``limit`` matches, and ``other`` may be greater or smaller than ``member``. A pair
    that also shares large groups may then appear a second time, with only its small-group count.
    """
    group_cols = list(group_cols)
    df = materialize(memberships, "memberships").frame
    large_groups = df.groupBy(group_cols).count().filter(col("count") > small_group)
    group_id = monotonically_increasing_id().alias("crowd")
    large_groups = materialize(large_groups.select(*group_cols, group_id), "crowds")
    if not large_groups.rows:
        pairs = (
            _count_small_group_overlaps(df, group_cols)
            if limit is None
            else _top_small_group_overlaps(df, group_cols, limit)
        )
        return Overlaps(pairs.withColumn("shared_crowds", lit(0)), None)

    large_overlaps = _build_cohorts(
        join_lookup(df, large_groups, group_cols).select("member", "crowd")
    )
    small_group_rows = join_lookup(df, large_groups, group_cols, "left_anti")
    if limit is None:
        return Overlaps(
            _add_large_group_overlaps(
                _count_small_group_overlaps(small_group_rows, group_cols),
                large_overlaps,
            ),
            large_overlaps,
        )

    # A pair can overtake the top small-group pairs only if both members belong to a large group.
    candidate_rows = join_lookup(
        small_group_rows,
        large_overlaps.cohorts.select("member"),
        ["member"],
        "left_semi",
    )
    candidate_pairs = symmetrize_pairs(
        _add_large_group_overlaps(
            _count_small_group_overlaps(candidate_rows, group_cols), large_overlaps
        ),
        "member",
        "other",
    )
    top_pairs = _top_small_group_overlaps(
        small_group_rows, group_cols, limit
    ).withColumn("shared_crowds", lit(0))
    return Overlaps(top_pairs.unionByName(candidate_pairs), large_overlaps)


def top_overlapping_cohorts(
    large_overlaps: LargeGroupOverlaps, limit: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return candidate pairs of ``cohort`` and ``other_cohort`` with their ``shared`` count.

    The result includes at least each cohort's top ``limit`` matches by shared large groups,
    counting the cohort itself. Ties are broken by the smaller cohort ID.
    """

    def select_top_matches(
        left: np.ndarray, right: np.ndarray, _: np.ndarray, shared: np.ndarray
    ) -> list:
        top_indices = np.argsort(-shared, axis=1, kind="stable")[:, :limit]
        rows, ranks = np.nonzero(np.take_along_axis(shared, top_indices, axis=1))
        return [
            left[rows],
            right[top_indices[rows, ranks]],
            shared[rows, top_indices[rows, ranks]],
        ]

    return _summarize_tiles(
        large_overlaps, tile, select_top_matches, ["cohort", "other_cohort", "shared"]
    )


def build_cohort_edges(
    large_overlaps: LargeGroupOverlaps, min_shared: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Build edges that connect all cohorts sharing at least ``min_shared`` large groups.

    Each edge runs from ``cohort`` to ``root``. Summing a cohort's ``partners`` gives the total
    number of members in the cohorts it is linked to, including itself.
    """

    def build_spanning_forest(
        left: np.ndarray, right: np.ndarray, sizes: np.ndarray, shared: np.ndarray
    ) -> list:
        adjacency = shared >= min_shared
        cohort_ids = np.concatenate([left, right])
        roots = cohort_ids.copy()
        for row in np.flatnonzero(adjacency.any(axis=1)):
            linked_roots = np.unique(
                np.append(roots[len(left) :][adjacency[row]], roots[row])
            )
            if len(linked_roots) > 1:
                roots[np.isin(roots, linked_roots)] = linked_roots[0]
        partner_counts = np.pad(adjacency @ sizes, (0, len(right)))
        has_edge = np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])
        return [column[has_edge] for column in (cohort_ids, roots, partner_counts)]

    edges = _summarize_tiles(
        large_overlaps, tile, build_spanning_forest, ["cohort", "root", "partners"]
    )
    return edges.groupBy("cohort", "root").agg(F.sum("partners").alias("partners"))


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each pair in both directions in a single pass."""
    both_directions = stack(lit(2), col(left), col(right), col(right), col(left))
    other_cols = [name for name in pairs.columns if name not in (left, right)]
    return pairs.select(both_directions.alias(left, right), *other_cols)


def _count_small_group_overlaps(
    memberships: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count the groups shared by each pair of members. All groups must be small."""
    later_members = F.slice("members", col("place") + 2, F.size("members"))
    return (
        memberships.groupBy(group_cols)
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("members", posexplode("members").alias("place", "member"))
        .select("member", explode(later_members).alias("other"))
        .groupBy("member", "other")
        .agg(count("*").alias("shared"))
    )


def _top_small_group_overlaps(
    memberships: DataFrame, group_cols: list[str], limit: int
) -> DataFrame:
    """Return each member's top ``limit`` matches by shared groups. All groups must be small.

    Each group is shuffled as one array per member. Pairs are then generated, counted and ranked
    within the member's partition, so the pairs themselves are never shuffled.
    """

    def select_top_matches(df: DataFrame) -> DataFrame:
        pairs = (
            df.select("member", explode("members").alias("other"))
            .filter(col("member") != col("other"))
            .groupBy("member", "other")
            .agg(count("*").alias("shared"))
        )
        return top_per_group(
            pairs, ["member"], [desc("shared"), "other"], limit, "rank"
        )

    size = F.size("members").cast("bigint")
    groups = memberships.groupBy(group_cols).agg(
        sort_array(collect_list("member")).alias("members")
    )
    pair_count_expr = zeroifnull(F.sum(size * (size - 1)))
    groups = materialize(
        groups.select("members").filter(size > 1), "small-groups", pairs=pair_count_expr
    )
    spark = memberships.sparkSession
    num_pairs = groups.measured["pairs"]
    # The stored arrays are far smaller than the exploded data, so file splits give too few tasks.
    repartitioned = groups.frame.repartition(
        estimate_num_partitions(spark, num_pairs // _SENT_PER_HELD)
    )
    exploded = repartitioned.select(
        explode("members").alias("member"), "members", size.alias("size")
    )
    num_partitions = estimate_num_partitions(spark, num_pairs)
    return apply_per_key(
        exploded, ["member"], select_top_matches, num_partitions, weight="size"
    ).drop("rank")


def _add_large_group_overlaps(
    pairs: DataFrame, large_overlaps: LargeGroupOverlaps
) -> DataFrame:
    """Compute ``shared_crowds`` for each pair and add it to the small-group ``shared`` count."""
    pairs = materialize(pairs, "small-pairs").frame
    joined = pairs.join(
        _count_shared_large_groups(pairs, large_overlaps), ["member", "other"], "left"
    )
    large_group_count = zeroifnull("shared_crowds")
    totals = (col("shared") + large_group_count).alias(
        "shared"
    ), large_group_count.alias("shared_crowds")
    return joined.select("member", "other", *totals)


def _build_cohorts(memberships: DataFrame) -> LargeGroupOverlaps:
    """Build cohorts from large-group memberships, given as ``member`` and ``crowd`` rows."""
    # Identify each member's set of large groups by a 128-bit digest to avoid collecting the set.
    digest = {f"digest{seed}": bit_xor(xxhash64(lit(seed), "crowd")) for seed in (1, 2)}
    member_digests = memberships.groupBy("member").agg(
        count("*").alias("crowds"),
        *(value.alias(name) for name, value in digest.items()),
    )
    member_digests = materialize(member_digests, "crowd-digests").frame
    cohort_lookup = member_digests.groupBy(*digest).agg(
        F.min("member").alias("cohort"), count("*").alias("members")
    )
    cohort_lookup = materialize(cohort_lookup, "cohort-names")
    cohorts = join_lookup(member_digests, cohort_lookup, list(digest)).select(
        "member", "cohort", "crowds"
    )
    sizes = cohort_lookup.select("cohort", "members")
    cohort_groups = join_lookup(
        memberships.withColumnRenamed("member", "cohort"), sizes, ["cohort"]
    )
    return LargeGroupOverlaps(
        materialize(cohorts, "cohorts"),
        sizes,
        materialize(cohort_groups, "crowd-cohorts"),
    )


def _count_shared_large_groups(
    pairs: DataFrame, large_overlaps: LargeGroupOverlaps
) -> DataFrame:
    """Count the large groups each pair shares, probing from the member that belongs to fewer."""
    other_cohorts = large_overlaps.cohorts.renamed(
        member="other", cohort="other_cohort", crowds="other_crowds"
    )
    enriched = join_lookup(
        join_lookup(pairs, large_overlaps.cohorts, ["member"]), other_cohorts, ["other"]
    )
    cohort = col("cohort")
    other_cohort = col("other_cohort")
    has_fewer = expr("crowds < other_crowds")
    enriched = enriched.select(
        "member",
        "other",
        when(has_fewer, cohort).otherwise(other_cohort).alias("asker"),
        when(has_fewer, other_cohort).otherwise(cohort).alias("cohort"),
    )
    cohort_groups = large_overlaps.present.select("cohort", "crowd")
    probe_rows = join_lookup(enriched, cohort_groups.renamed(cohort="asker"), ["asker"])
    shared_groups = join_lookup(
        probe_rows, cohort_groups, ["cohort", "crowd"], "left_semi"
    )
    return shared_groups.groupBy("member", "other").agg(
        count("*").alias("shared_crowds")
    )


def _summarize_tiles(
    large_overlaps: LargeGroupOverlaps,
    tile: int,
    summarize: Callable[..., list],
    columns: list[str],
) -> DataFrame:
    """Hash cohorts into buckets and summarize each ordered bucket pair that shares a large group.

    ``summarize`` receives the sorted cohort IDs of both buckets, the cohort sizes of the second and
    the matrix of shared large-group counts. It must return one array for each of ``columns``.
    """

    def process_tile(table: pa.Table) -> pa.Table:
        group_idx = np.unique(table["crowd"].to_numpy(), return_inverse=True)[1]
        side_masks = table["is_left"].to_numpy(), ~table["is_left"].to_numpy()
        cohort_ids, cohort_indices = zip(
            *(
                np.unique(table["cohort"].to_numpy()[mask], return_inverse=True)
                for mask in side_masks
            )
        )
        shared = np.zeros((len(cohort_ids[0]), len(cohort_ids[1])), np.int64)
        for start in range(0, group_idx.max() + 1, tile):
            width = min(tile, group_idx.max() + 1 - start)
            left, right = matrices = [
                np.zeros((len(ids), width), np.float32) for ids in cohort_ids
            ]
            for matrix, mask, cohort_idx in zip(matrices, side_masks, cohort_indices):
                in_batch = group_idx[mask] // tile == start // tile
                matrix[cohort_idx[in_batch], group_idx[mask][in_batch] - start] = 1
            shared += (left @ right.T).astype(np.int64)
        sizes = np.zeros(len(cohort_ids[1]), np.int64)
        sizes[cohort_indices[1]] = table["members"].to_numpy()[side_masks[1]]
        return pa.table(summarize(*cohort_ids, sizes, shared), names=columns)

    bucket = pmod(F.hash("cohort"), lit(large_overlaps.sizes.rows // tile + 1))
    bucketed = large_overlaps.present.frame.withColumn("strip", bucket)
    group_buckets = materialize(
        bucketed.select("crowd", col("strip").alias("met")).distinct(), "crowd-strips"
    )
    tile_assignments = expr(
        "stack(2, strip, met, true, met, strip, false) AS (down, across, is_left)"
    )
    return (
        join_lookup(bucketed, group_buckets, ["crowd"])
        .select("crowd", "cohort", "members", tile_assignments)
        .repartition(get_shuffle_partitions(bucketed.sparkSession), "down", "across")
        .groupBy("down", "across")
        .applyInArrow(process_tile, ", ".join(f"{name} long" for name in columns))
    )
