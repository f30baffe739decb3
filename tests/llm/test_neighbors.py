import itertools
from unittest.mock import patch

import numpy as np
import pytest

from shoptrail.llm.neighbors import CollisionIndex, LshConfig, nearest_neighbors
from shoptrail.llm.vectors import normalize_rows
from tests.llm.support import VECTORS_SCHEMA, DEGENERATE_VECTORS, table
from tests.support import assert_rows_equal


@pytest.mark.parametrize("dimensions", [8, 64, 300])
def test_index_achieves_high_recall_with_few_candidates(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = (
        rng.normal(size=(3000, min(dimensions, 48)))
        @ np.eye(48, dimensions)[:dimensions]
    )
    index = CollisionIndex(np.arange(3000), vectors, LshConfig())
    unit_vectors = normalize_rows(vectors)
    num_hits = num_candidates = 0
    for query in range(40):
        ids, _ = index.candidates(query, vectors[query], 5)
        num_hits += len(
            set(ids[:5]) & set(np.argsort(-unit_vectors @ unit_vectors[query])[1:6])
        )
        num_candidates += len(ids)
    assert num_hits / (40 * 5) >= 0.9
    assert num_candidates / (40 * 3000) < 0.15


def test_search_skips_radii_that_are_too_small():
    vectors = np.random.default_rng(0).normal(size=(2000, 64))
    index = CollisionIndex(np.arange(2000), vectors, LshConfig())
    with patch.object(index, "_collisions", wraps=index._collisions) as collisions_spy:
        for query in range(100):
            index.candidates(query, vectors[query], 5)
    assert collisions_spy.call_count <= 3 * 100


@pytest.mark.parametrize("dimensions", [1, 3, 64])
def test_search_results_are_independent_of_previous_queries(dimensions):
    rng = np.random.default_rng(dimensions)
    noise_scales = np.repeat([0, 0.05, 0.3, 1, 9, 9], 20)[:, None]
    vectors = np.repeat(rng.normal(size=(6, dimensions)), 20, axis=0)
    vectors += noise_scales * rng.normal(size=vectors.shape)
    ids = np.arange(len(vectors))
    reused_index = CollisionIndex(ids, vectors, LshConfig())
    for query, k in zip(rng.permutation(ids), itertools.cycle([len(ids), 5, 1, 30])):
        fresh_index = CollisionIndex(ids, vectors, LshConfig())
        expected = fresh_index.candidates(query, vectors[query], k)
        np.testing.assert_equal(
            reused_index.candidates(query, vectors[query], k), expected
        )


def test_blocks_are_merged_into_one_ranking_with_exact_scores(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 16))
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = nearest_neighbors(
        df.filter("vec_id < 100"), df, k=3, block_rows=64
    ).collect()

    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    exact_neighbors = np.argsort(-cosines, axis=1)
    assert sorted(row[:2] for row in actual) == list(
        itertools.product(range(100), [1, 2, 3])
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id]) for row in actual
    )
    assert (
        np.mean(
            [exact_neighbors[row.query_id, row.rank] == row.vec_id for row in actual]
        )
        >= 0.95
    )


def test_handles_ties_duplicates_and_degenerate_vectors(spark):
    pos_x = [3.0, 0.0, 0.0, 0.0]
    neg_x = [-1.0, 0.0, 0.0, 0.0]
    rows = [
        (0, pos_x),
        (0, pos_x),
        (9, pos_x),
        (4, pos_x),
        (4, pos_x),
        (2, neg_x),
        (None, pos_x),
    ]
    rows += [(50, [1.0, 0.0]), *zip(itertools.count(100, 50), DEGENERATE_VECTORS)]
    rows = table(spark, rows, VECTORS_SCHEMA)
    actual = nearest_neighbors(rows.filter("vec_id % 50 = 0"), rows)
    assert_rows_equal(actual, [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 2, -1.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(nearest_neighbors(empty_df, empty_df), [])
