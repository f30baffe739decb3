"""Approximate nearest neighbors by collision counting (Huang et al., "QALSH", VLDB 2015).

Each hash function is a random projection stored as a sorted array. A bucket is a window centered
on the query's projection, so increasing the search radius widens the windows without rebuilding
the index. Vectors that fall into enough windows become candidates and are scored exactly.
"""

import functools
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, size
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.vectors import is_finite_nonzero, norms, to_matrix, normalize_rows
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.ordered import top_per_group
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import Stored, materialize

# Upper bound on the distance between two unit vectors or their projections.
_UNIT_SPHERE_DIAMETER = 2.0
_CALIBRATION_OFFSETS = 2000
_NEIGHBORS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    Attributes:
        projections: Number of random projections, each stored as a sorted array.
        window: Window half-width, in standard deviations of a projected radius-length offset.
        miss_rate: Probability that a vector exactly at the search radius has too few collisions.
        first_radius: Initial search radius, as a distance between unit vectors.
        growth: Maximum factor by which the radius grows per step.
    """

    projections: int = 128
    window: float = 1.3
    miss_rate: float = 0.05
    first_radius: float = 0.25
    growth: float = 1.15
    seed: int = 0


@functools.lru_cache(maxsize=8)
def _hash_family(hashing: LshConfig, dimensions: int) -> tuple[np.ndarray, float, int]:
    """Return the directions, the window half-width per unit radius and the collision threshold."""
    rng = np.random.default_rng(hashing.seed)
    shape = dimensions, min(dimensions, hashing.projections)
    n_bases = math.ceil(hashing.projections / dimensions)
    # Collision counts estimate distance better with orthogonal directions than independent ones.
    directions = np.hstack(
        [np.linalg.qr(rng.normal(size=shape))[0] for _ in range(n_bases)]
    )
    directions = directions[:, : hashing.projections]
    half_width = hashing.window / math.sqrt(dimensions)
    offsets = normalize_rows(rng.normal(size=(_CALIBRATION_OFFSETS, dimensions)))
    collisions = (np.abs(offsets @ directions) <= half_width).sum(axis=1)
    return (
        directions,
        half_width,
        max(1, int(np.quantile(collisions, hashing.miss_rate))),
    )


class CollisionIndex:
    """LSH index holding the sorted projections of one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norms = norms(vectors)
        self._hashing = hashing
        self._directions, self._reach, self._needed = _hash_family(
            hashing, vectors.shape[1]
        )
        projected = self._directions.T @ normalize_rows(vectors).T
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint ranges and concatenate them, so one search covers them all.
        self._shifts = 4 * _UNIT_SPHERE_DIAMETER * np.arange(hashing.projections)
        self._values = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), 1)
        # Histogram of the distances at which searches ended, rounded down to a radius step.
        self._last_steps: Counter[float] = Counter()

    def candidates(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate ids and exact cosine similarities at the final radius, nearest first.

        The search stops once ``k`` candidates are within the radius or the windows cover all rows.

        Narrower windows yield a subset of the candidates, so a search from ``first_radius`` would
        visit every radius step up to the ``k``-th distance found. The search therefore warm-starts
        at the most common final step and backtracks if it overshoots, with the same result.
        """
        query_norm = norms(query[None])[0]
        centers = query / query_norm @ self._directions + self._shifts
        not_query = self._ids != query_id
        scores = np.full(len(self._ids), np.nan)
        radius = max(
            self._last_steps,
            key=self._last_steps.get,
            default=self._hashing.first_radius,
        )
        is_warm_start = radius > self._hashing.first_radius
        while True:
            half_width = min(radius * self._reach, 2 * _UNIT_SPHERE_DIAMETER)
            collisions = self._collisions(centers - half_width, centers + half_width)
            hits = np.flatnonzero(not_query & (collisions >= self._needed))
            unscored = hits[np.isnan(scores[hits])]
            scores[unscored] = self._cosines(unscored, query, query_norm)

            kth_distance = math.inf
            if len(hits) >= k:
                kth_distance = math.sqrt(
                    max(0.0, 2 - 2 * np.partition(scores[hits], -k)[-k])
                )
            if is_warm_start and kth_distance < radius:
                radius = self._step_within(kth_distance)
            elif kth_distance > radius and half_width <= _UNIT_SPHERE_DIAMETER:
                radius = min(radius * self._hashing.growth, kth_distance)
            else:
                break
            is_warm_start = False
        self._last_steps[self._step_within(min(kth_distance, radius))] += 1
        hits = hits[np.lexsort((self._ids[hits], -scores[hits]))]
        return self._ids[hits], scores[hits]

    def _step_within(self, distance: float) -> float:
        """Round ``distance`` down to a radius step, with ``first_radius`` as the minimum."""
        radius = self._hashing.first_radius
        while radius < radius * self._hashing.growth <= distance:
            radius *= self._hashing.growth
        return radius

    def _cosines(
        self, indices: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        products = self._vectors.take(indices, axis=0)
        products *= query
        return products.sum(axis=1) / (self._norms[indices] * query_norm)

    def _collisions(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Count the projection windows that contain each vector."""
        starts = np.searchsorted(self._values, lower_bounds)
        widths = np.searchsorted(self._values, upper_bounds, "right") - starts
        starts -= len(self._ids) * np.arange(len(starts))
        starts, widths = (
            arr.astype(self._ranks.dtype)[:, None] for arr in (starts, widths)
        )
        # Unsigned subtraction wraps for ranks before a window, so one comparison checks both ends.
        in_window = self._ranks - starts < widths
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    hashing: LshConfig = LshConfig(),
    block_rows: int = 8192,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbors by cosine similarity, excluding itself.

    The corpus is indexed in blocks of about ``block_rows`` rows, and each query block searches
    every corpus block. Rows with a null id or a null, zero or non-finite vector are skipped, and
    vectors of different dimensions are never compared. Duplicate ids are deduplicated to their
    lexicographically smallest vector. Ties go to the smaller id. Other columns are ignored, and
    the result is empty if either input is empty.

    Returns:
        ``query_id``, 1-based ``rank``, the neighbor's id and ``score`` (exact cosine similarity).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(corpus.sparkSession)
    query_side, index_side = (
        _distinct_vectors(df, id_col, vector_col) for df in (queries, corpus)
    )
    n_query_blocks, n_row_blocks = (
        side.rows // block_rows + 1 for side in (query_side, index_side)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(F.hash("id"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def assign_tiles(side: Stored, query_block: Column, row_block: Column) -> DataFrame:
        is_query = lit(side is query_side).alias("is_query")
        return side.frame.select(
            "*",
            is_query,
            query_block.alias("query_block"),
            row_block.alias("row_block"),
        )

    tile_cols = ["length", "query_block", "row_block"]
    candidates = (
        assign_tiles(
            query_side, hash_to_block(n_query_blocks), explode_blocks(n_row_blocks)
        )
        .unionByName(
            assign_tiles(
                index_side, explode_blocks(n_query_blocks), hash_to_block(n_row_blocks)
            )
        )
        .repartition(get_shuffle_partitions(corpus.sparkSession), *tile_cols)
        .groupBy(tile_cols)
        .applyInArrow(
            lambda tile: _search_tile(tile, k, hashing),
            from_arrow_schema(_NEIGHBORS_SCHEMA),
        )
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


def _distinct_vectors(df: DataFrame, id_col: str, vector_col: str) -> Stored:
    valid = df.where(col(id_col).isNotNull() & is_finite_nonzero(col(vector_col)))
    vectors = valid.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("length", size("vector")), "vectors")


def _search_tile(tile: pa.Table, k: int, hashing: LshConfig) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    corpus = tile.filter(pc.invert(tile["is_query"]))
    neighbors = {"query_id": [], "id": [], "score": []}
    if len(queries) and len(corpus):
        index = CollisionIndex(
            corpus["id"].to_numpy(), to_matrix(corpus["vector"]), hashing
        )
        for query_id, query in zip(
            queries["id"].to_pylist(), to_matrix(queries["vector"])
        ):
            ids, scores = index.candidates(query_id, query, k)
            neighbors["query_id"] += [query_id] * len(ids[:k])
            neighbors["id"] += ids[:k].tolist()
            neighbors["score"] += scores[:k].tolist()
    return pa.table(neighbors, schema=_NEIGHBORS_SCHEMA)
