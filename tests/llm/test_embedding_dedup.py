import itertools
import math

import numpy as np
import pytest

from shoptrail.llm.embedding_dedup import assign_cells, near_duplicate_vectors
from shoptrail.llm.vectors import normalize_rows
from tests.llm.support import (
    VECTORS_SCHEMA,
    DEGENERATE_VECTORS,
    reference_connected_components,
    table,
)
from tests.support import assert_rows_equal


def brute_force_dedup(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= min_cosine
    ids = range(len(vectors))
    component_ids = reference_connected_components(
        ids, np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]


@pytest.mark.parametrize("dimensions", [2, 4, 16])
def test_assign_cells_colocates_similar_pairs_with_limited_replication(dimensions):
    rng = np.random.default_rng(dimensions)
    centers = normalize_rows(rng.normal(size=(40, dimensions)))
    noise = rng.normal(0, 0.2 / math.sqrt(dimensions), (800, dimensions))
    points = normalize_rows(np.repeat(centers, 20, axis=0) + noise)
    cell_ids, replicas = assign_cells(points, points[::25], radius=math.sqrt(0.1))
    for a, b in np.argwhere(points @ points.T >= 0.95):
        assert (
            cell_ids[a] == cell_ids[b]
            or replicas[a, cell_ids[b]]
            or replicas[b, cell_ids[a]]
        )
    assert replicas.mean() < 0.3


def test_edges_across_cells_and_tiles_are_counted_once(spark):
    rng = np.random.default_rng(1)
    cluster = [1, 1, 0, 0, 0] + rng.normal(0, 0.1, (150, 5))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(350, 5)), cluster, cluster[[0] * 100]])
    )
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_rows_equal(
        near_duplicate_vectors(df, block_rows=32), brute_force_dedup(vectors, 0.95)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    def make_vector(cosine, scale=1.0):
        return [scale * cosine, scale * math.sqrt(1 - cosine**2)]

    rows = [
        *zip(itertools.count(20), DEGENERATE_VECTORS * 2),
        (1, [1e-200, 0.0]),
        (2, make_vector(0.95 + 1e-12, scale=1e200)),
        (3, [1.0, 0.0, 0.0]),
        (4, [*make_vector(0.95 - 1e-12), 0.0]),
        *[(5, [-1.0])] * 2,
        (None, [-2.0]),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    expected += [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]
    expected += [(i, 0, i, True) for i in range(20, 32)]
    assert_rows_equal(
        near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA), block_rows=4),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)), [])
