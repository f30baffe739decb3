"""Near-duplicate vector detection using an exact range join over unit vectors.

Each vector is assigned to the Voronoi cell of its nearest pivot. If two vectors in different cells
are within the radius, the segment between them crosses the cell boundary, so by the triangle
inequality one of them is within half the radius of it. Replicating such vectors across the boundary
lets each cell be joined independently (see Das Sarma, He and Chaudhuri, "ClusterJoin", VLDB 2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count_if,
    explode,
    lit,
    size,
    when,
    zeroifnull,
)

from shoptrail.llm.arrays import min_by_label, lengths_to_offsets
from shoptrail.llm.columns import fingerprint
from shoptrail.llm.copies import collapse_exact_duplicates, label_duplicates
from shoptrail.llm.tiles import to_tiles
from shoptrail.llm.vectors import is_finite_nonzero, norms, to_matrix, normalize_rows
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.components import component_labels
from shoptrail.operators.joins import join_lookup
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import Stored, materialize

# Relax bounds by this tolerance so that rounding errors never exclude a matching pair.
_ROUNDING_TOLERANCE = 1e-9

# Number of vectors per chunk when computing distance matrices.
_CHUNK_ROWS = 256


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.95,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link all vector pairs whose double-precision cosine similarity is at least ``min_cosine``.

    Only finite, nonzero vectors of the same dimension can be linked. Duplicate rows link to each
    other and are all returned. A row with a null id is linked as usual but never kept. Other
    columns are ignored. Empty input produces empty output.

    Args:
        block_rows: Approximate block size. Larger cells are joined in tiles of two blocks.
        max_pivots: Maximum number of pivots sent to each task. Neither setting affects the result.

    Returns:
        For each row, its id, ``n_links`` (number of directly linked rows), ``component_id`` (the
        smallest id in its connected component) and ``kept`` (whether the row has that id).
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    prepare_workers(df.sparkSession)
    vector = col(vector_col)
    keyed_df = df.select(
        col(id_col).alias("id"),
        fingerprint(vector).alias("content"),
        vector.alias("vector"),
    )
    is_valid = is_finite_nonzero(col("vector"))
    nodes = collapse_exact_duplicates(keyed_df.filter(is_valid))
    pivots = _choose_pivots(nodes, min(max_pivots, 1 + 2 * nodes.rows // block_rows))
    assigned_df = _with_cells(nodes.frame, pivots, math.sqrt(2 - 2 * min_cosine))
    links = materialize(
        _find_links_in_cells(assigned_df, min_cosine, block_rows), "links"
    ).frame

    edges = links.select(col("node").alias("a"), col("root").alias("b")).distinct()
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degrees = nodes.frame.join(degrees, "node", "left").withColumn(
        "n_links", zeroifnull("links") + col("copies") - 1
    )
    valid_df = keyed_df.filter(is_valid).drop("vector")
    labeled_df = label_duplicates(
        valid_df, nodes_with_degrees, component_labels(edges), "n_links"
    )
    invalid_df = keyed_df.filter(~is_valid).select(
        "id", lit(0), "id", col("id").isNotNull()
    )
    output_cols = col("id").alias(id_col), "n_links", "component_id", "kept"
    return labeled_df.select(*output_cols).union(invalid_df)


def _choose_pivots(nodes: Stored, count: int) -> np.ndarray:
    """Sample pivots deterministically, then normalize and zero-pad them to a common dimension."""
    sample = [
        row.vector
        for row in nodes.frame.orderBy("content").select("vector").take(count)
    ]
    pivots = np.zeros((len(sample), max(map(len, sample), default=0)))
    for pivot, vector in zip(pivots, sample):
        pivot[: len(vector)] = normalize_rows(to_matrix(pa.array([vector])))[0]
    return pivots


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a boolean mask of the other cells it is replicated to."""
    sq_norms = (pivots * pivots).sum(axis=1)
    relative_sq_dists = sq_norms - 2 * points @ pivots.T
    home = relative_sq_dists.argmin(axis=1)
    spacing = np.sqrt(
        np.maximum(sq_norms[home, None] + sq_norms - 2 * pivots[home] @ pivots.T, 0)
    )
    # The distance to a boundary is the excess squared distance divided by twice the pivot spacing.
    excess = relative_sq_dists - relative_sq_dists.min(axis=1, keepdims=True)
    is_replica = (
        excess
        <= radius * (spacing + math.sqrt(_ROUNDING_TOLERANCE)) + _ROUNDING_TOLERANCE
    )
    is_replica[np.arange(len(points)), home] = False
    return home, is_replica


def _with_cells(nodes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Materialize the vectors with their ``home`` cell and their replica cells (``visits``)."""

    def assign_batch_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["length"]).to_pylist():
                dim_batch = batch.filter(pc.equal(batch["length"], dim))
                resized_pivots = np.pad(pivots, ((0, 0), (0, dim)))[:, :dim]
                for start in range(0, len(dim_batch), _CHUNK_ROWS):
                    chunk = dim_batch[start : start + _CHUNK_ROWS]
                    home, is_replica = assign_cells(
                        normalize_rows(to_matrix(chunk["vector"])),
                        resized_pivots,
                        radius,
                    )
                    cells = pa.array(np.nonzero(is_replica)[1], pa.int32())
                    cell_lists = pa.ListArray.from_arrays(
                        lengths_to_offsets(is_replica.sum(axis=1)), cells
                    )
                    chunk = chunk.append_column("home", pa.array(home, pa.int32()))
                    yield chunk.append_column("visits", cell_lists)

    vectors = nodes.select("node", "copies", size("vector").alias("length"), "vector")
    schema = f"{vectors.schema.toDDL()}, home int, visits array<int>"
    return materialize(vectors.mapInArrow(assign_batch_cells, schema), "routed").frame


def _find_links_in_cells(
    assigned_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the link count (``links``) and component ``root`` of each ``node`` per tile."""
    is_host = col("cell") == col("home")
    members = assigned_df.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    members = members.withColumns(
        {"is_host": is_host, "visits": when(is_host, col("visits"))}
    )
    cell_keys = ["length", "cell"]
    block_counts = members.groupBy(cell_keys).agg(
        ceil(count_if(is_host) / block_rows).alias("host_blocks"),
        ceil(count_if(~is_host) / block_rows).alias("guest_blocks"),
    )
    tile_keys = [*cell_keys, "tile_a", "tile_b"]
    return (
        to_tiles(join_lookup(members, materialize(block_counts, "cells"), cell_keys))
        .repartition(get_shuffle_partitions(assigned_df.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: _find_links_in_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )


def _find_links_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    copy_counts = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for source, neighbors in _iter_linked_rows(tile, min_cosine):
        link_counts[source] += copy_counts[neighbors].sum()
        link_counts[neighbors] += copy_counts[source]
        if (roots[neighbors] != roots[source]).any():
            roots[np.isin(roots, roots[neighbors])] = roots[source]
    result = pa.table(
        {"node": nodes, "links": link_counts, "root": min_by_label(nodes, roots)}
    )
    return result.filter(link_counts > 0)


def _iter_linked_rows(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield block A row indices with their neighbors. Each link occurs once across all tiles."""
    vectors = to_matrix(tile["vector"])
    l2_norms = norms(vectors)
    points = normalize_rows(vectors)
    in_a = tile["in_a"].to_numpy()
    home = tile["home"].to_numpy()
    is_diagonal = tile["tile_a"][0] == tile["tile_b"][0]
    sources = np.flatnonzero(in_a)
    targets = sources if is_diagonal else np.flatnonzero(~in_a)
    target_points = points[targets].T
    for start in range(0, len(sources), _CHUNK_ROWS):
        chunk = sources[start : start + _CHUNK_ROWS]
        is_candidate = points[chunk] @ target_points >= min_cosine - _ROUNDING_TOLERANCE
        for row in np.flatnonzero(is_candidate.sum(axis=1) > is_diagonal):
            source = chunk[row]
            neighbors = targets[is_candidate[row]]
            if is_diagonal:
                neighbors = neighbors[neighbors > source]
            else:
                # Mutually replicated pairs appear twice; count them in the lower-numbered cell.
                is_mutual = np.isin(home[neighbors], tile["visits"][source].as_py())
                neighbors = neighbors[~is_mutual | (home[neighbors] > home[source])]
            dots = (vectors[neighbors] * vectors[source]).sum(axis=1)
            yield source, neighbors[
                dots / (l2_norms[neighbors] * l2_norms[source]) >= min_cosine
            ]
