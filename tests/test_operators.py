"""Tests comparing skew-safe operators with standard windows, joins and brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, row_number, zeroifnull

from shoptrail.functions.clock import floor_to_multiple
from shoptrail.operators import ordered
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import join_lookup, exclude_users
from shoptrail.operators.overlap import (
    top_overlapping_cohorts,
    build_cohort_edges,
    compute_overlaps,
)
from shoptrail.sources.scratch import materialize
from tests.datasets import BOUNDARY_LOG
from tests.support import assert_rows_equal, frame, collect_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return a time series with three keys (one hot), tied timestamps, gaps and null values."""
    rng = random.Random(0)
    keys = [1, 1, 1, 1, 2, 3]
    values = [None, *range(9)]
    rows = [
        (rng.choice(keys), int(rng.expovariate(0.02)), n, rng.choice(values))
        for n in range(400)
    ]
    df = frame(spark, rows, "key BIGINT, time BIGINT, id BIGINT, value BIGINT")
    return df.withColumn("block", floor_to_multiple(col("time"), 10))


@pytest.mark.parametrize("flooded", [False, True])
@pytest.mark.parametrize("depth", [1, 4])
def test_with_previous_matches_lag_over_deduplicated_rows(
    series, depth, flooded, request
):
    if flooded:
        request.getfixturevalue("as_if_large")
    order_cols = ["time", "id"]
    duplicated_df = series.union(series.withColumn("value", lit(None)))
    actual_df = ordered.with_previous(
        duplicated_df, ["key"], order_cols, col("block"), ["value"], depth
    )
    window = Window.partitionBy("key").orderBy(*order_cols)
    offsets = range(1, depth + 1)
    expected_df = series.select(
        "id", *(lag("value", offset).over(window) for offset in offsets)
    )
    assert_rows_equal(
        actual_df.select(
            "id", *(ordered.previous("value", offset) for offset in offsets)
        ),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_cumulative_window(series, descending):
    value = col("value")
    actual_df = ordered.with_running_aggregates(
        series,
        ["key"],
        ["time"],
        "block",
        descending,
        total=ordered.running_sum(value),
        least=ordered.running_min(value),
        most=ordered.running_max(value),
    )
    window = Window.partitionBy("key").orderBy(desc("time") if descending else "time")
    sum_col, min_col, max_col = (
        agg_fn(value).over(window) for agg_fn in (F.sum, F.min, F.max)
    )
    assert_rows_equal(
        actual_df,
        collect_rows(series.select("*", zeroifnull(sum_col), min_col, max_col)),
    )


def test_global_row_number_matches_window_row_number(series):
    order_cols = [desc("key"), "id"]
    expected_df = series.withColumn(
        "position", row_number().over(Window.orderBy(*order_cols))
    )
    assert_rows_equal(
        ordered.with_global_row_number(series, order_cols), collect_rows(expected_df)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, series, how, capsys):
    lookup_df = frame(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "value BIGINT, name STRING"
    )
    actual_df = join_lookup(series, materialize(lookup_df, "lookup"), ["value"], how)
    assert_rows_equal(actual_df, collect_rows(series.join(lookup_df, "value", how)))
    actual_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_empty_exclusion_list_keeps_all_rows(spark):
    empty_users_df = frame(spark, [], "user_id BIGINT")
    assert_rows_equal(
        exclude_users(frame(spark, BOUNDARY_LOG), empty_users_df), BOUNDARY_LOG
    )


def test_overlaps_count_all_shared_groups(spark):
    rng = random.Random(1)
    groups = [
        rng.sample(range(40), size) for size in [1, 2, 3, 4] * 10 + [5, 12, 25, 40, 40]
    ]
    expected = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    overlaps = compute_overlaps(
        frame(spark, rows, "member BIGINT, team BIGINT"), ["team"], small_group=4
    )

    cohort_by_member = dict(collect_rows(overlaps.crowds.cohorts.frame.drop("crowds")))
    cohort_pairs = collect_rows(
        top_overlapping_cohorts(overlaps.crowds, limit=40, tile=2)
    )
    cohort_overlaps = {(a, b): shared for a, b, shared in cohort_pairs}
    counts = {
        (a, b): cohort_overlaps[cohort_by_member[a], cohort_by_member[b]]
        for a, b in combinations(range(40), 2)
    }
    counts |= {(a, b): shared for a, b, shared, _ in collect_rows(overlaps.pairs)}
    assert counts == expected

    partner_counts_df = (
        build_cohort_edges(overlaps.crowds, 4, tile=2).groupBy("cohort").sum("partners")
    )
    edge_sources = (
        a
        for a in set(cohort_by_member.values())
        for b in cohort_by_member.values()
        if cohort_overlaps[a, b] >= 4
    )
    assert dict(collect_rows(partner_counts_df)) == Counter(edge_sources)


def test_output_rows_per_member_are_bounded_with_many_distinct_cohorts(spark):
    memberships_df = spark.range(16 * 1200).selectExpr(
        "id div 16 AS member", "id % 16 AS team"
    )
    large_groups = compute_overlaps(
        memberships_df.filter("hash(member, team) > 0"), ["team"]
    ).crowds
    assert large_groups.sizes.rows > 1100
    assert build_cohort_edges(large_groups, min_shared=3).count() <= 1200
    assert top_overlapping_cohorts(large_groups, limit=6).count() <= 6 * 1200


def test_identical_large_groups_produce_no_member_pairs(spark):
    memberships_df = spark.range(300_000).selectExpr(
        "id % 100000 AS member", "id div 100000 AS team"
    )
    overlaps = compute_overlaps(memberships_df, ["team"])
    assert overlaps.pairs.isEmpty()
    assert collect_rows(top_overlapping_cohorts(overlaps.crowds, limit=5)) == [
        (0, 0, 3)
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(1, 40)]
        + [(150, n) for n in range(100, 120)]
        + [(201, 200)]
    )
    expected = [(n, 1, 40) for n in range(1, 41)] + [
        (n, 100, 21) for n in (*range(100, 120), 150)
    ]
    expected += [(200, 200, 2), (201, 200, 2)]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a BIGINT, b BIGINT")), expected
    )
