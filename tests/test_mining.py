"""Tests comparing the mining jobs' small- and large-data paths with brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shoptrail.mining import baskets, purchase_chance, rings
from shoptrail.sources import tables
from shoptrail.specs import load_spec_sql
from tests.datasets import T, make_random_log, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    reference_sessions,
)


def test_co_viewed_items_are_exact_for_large_sessions(spark, awkward_dir):
    actual_df = baskets.co_viewed_items(
        tables.behavior_log(spark, awkward_dir), small_group=6
    )
    assert_matches_sql(
        actual_df, awkward_dir, load_spec_sql("mining", "co_viewed_items")
    )


def test_lockstep_rings_are_exact_when_many_users_share_an_action(spark, tmp_path):
    rng = random.Random(0)
    large_group = range(1, 80)
    lockstep_users = range(1, 13)
    overlapping_users = range(10, 20)
    user_groups = [
        large_group,
        *[lockstep_users] * 3,
        *[overlapping_users] * 2,
        *[[90, 91]] * 3,
        *[[91, 92]] * 3,
    ]
    user_groups += [rng.sample(range(1, 60), 4) for _ in range(40)]
    events = [
        (user, 1, 1, "pv", T + i)
        for i, users in enumerate(user_groups)
        for user in users
    ]
    events += [(user, None, 1, "pv", T + i) for i in range(3) for user in (95, 96)]
    write_tables(tmp_path, {"behavior_log": events + events[:50]})

    actual_df = rings.lockstep_rings(
        tables.behavior_log(spark, str(tmp_path)), small_group=5
    )
    assert_matches_sql(
        actual_df, str(tmp_path), load_spec_sql("mining", "lockstep_account_rings")
    )


def reference_pagerank(weights: Counter, iterations: int) -> list[tuple]:
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    return list(zip(nodes, scores.tolist()))


def reference_purchase_probabilities(rows) -> list[tuple]:
    transitions = Counter()
    for (user,), sessions in reference_sessions(rows).items():
        for times in sessions:
            session_rows = [
                row
                for row in rows
                if row[0] == user and times[0] <= row[4] <= times[-1]
            ]
            purchase_times = [row[4] for row in session_rows if row[3] == "buy"]
            browse_events = {
                (row[4], row[2])
                for row in session_rows
                if row[3] != "buy" and row[2] is not None
            }
            path = [
                c
                for ts, c in sorted(browse_events)
                if ts <= min(purchase_times, default=ts)
            ]
            transitions.update(
                itertools.pairwise([*path, "purchase" if purchase_times else "exit"])
            )
    visits = Counter(source for source, _ in transitions.elements())
    probabilities = Counter({"purchase": 1.0})
    for _ in range(2000):
        for source in visits:
            weighted_sum = sum(
                n * probabilities[target]
                for (s, target), n in transitions.items()
                if s == source
            )
            probabilities[source] = weighted_sum / visits[source]
    return [
        (category, count, probabilities[category]) for category, count in visits.items()
    ]


def test_purchase_probability_matches_reference(spark):
    rows = make_random_log(seed=2) + [(1, 1, 77, "pv", T)]
    actual_df = purchase_chance.category_purchase_chance(frame(spark, rows))
    assert_rows_equal(actual_df, reference_purchase_probabilities(rows))


def test_purchase_probability_is_exact_across_blocks_of_large_catalog(spark):
    paths = [
        [1, 1, 2, 3, "buy"],
        [1, 3],
        [2, 2, 2, "buy"],
        [1, 2, 4],
        [3, 4, "buy"],
        [5],
    ]
    rows = [
        (
            user,
            1,
            None if step == "buy" else step,
            "buy" if step == "buy" else "pv",
            T + index,
        )
        for user, path in enumerate(paths, 1)
        for index, step in enumerate(path)
    ]
    # Make 600 disjoint copies of the five categories so that every copy spans a block boundary.
    offsets = range(0, 6000, 10)
    events = [
        (u + offset, i, c and c + offset, *rest)
        for offset in offsets
        for u, i, c, *rest in rows
    ]
    expected = [
        (c + offset, *rest)
        for c, *rest in reference_purchase_probabilities(rows)
        for offset in offsets
    ]
    assert_rows_equal(
        purchase_chance.category_purchase_chance(frame(spark, events)), expected
    )
