"""Connected components of similar pairs within candidate groups, without materializing the pairs.

Each task compares pairs and keeps only a spanning forest. Pairs that are already connected are
skipped, so a group of near-duplicates costs about one comparison per member.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import SLICE_BYTES, min_by_label, release_memory
from shoptrail.llm.tiles import to_tiles
from shoptrail.operators.components import component_labels
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import top_per_group
from shoptrail.sources.scratch import materialize

# Takes two arrays of row indices and returns a boolean mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Number of members of an oversized group replicated to each of its blocks to connect the blocks.
NUM_ANCHORS = 8

_TILE_KEYS = ("group", "tile_a", "tile_b")


def connect_within_groups(
    members: DataFrame,
    payload: DataFrame,
    make_test: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Compute the exact connected components of the graph of linked pairs that share a group.

    Groups too large for one task are split into blocks, which are first processed independently.
    After that, only members outside the group's largest component are compared with the rest.

    Args:
        members: Rows with ``group``, ``node`` and ``load``, the fraction of a block the node fills.
        payload: One row per ``node``, with the columns that the predicate reads.
        make_test: Builds the pair predicate for a table of payload rows.

    Returns:
        The ``component`` of each ``node`` that has at least one link.
    """

    def build_forest(tiles: DataFrame) -> DataFrame:
        rows = tiles.select(*_TILE_KEYS, "in_a", "node", "known").join(payload, "node")
        sorted_df = rows.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, desc("in_a"), "known"
        )
        edges = sorted_df.mapInArrow(
            functools.partial(_build_spanning_forests, make_test), "a long, b long"
        )
        return edges.distinct()

    block_counts = members.groupBy("group").agg(
        _count_blocks(lit(True)).alias("blocks")
    )
    oversized_groups = materialize(block_counts.filter(col("blocks") > 1), "crowds")
    sized_df = join_lookup(members, oversized_groups, ["group"], "left").fillna(
        {"blocks": 1}
    )
    blocked_df = sized_df.withColumn("block", pmod(xxhash64("node"), col("blocks")))
    if not oversized_groups.rows:
        return component_labels(build_forest(_build_diagonal_tiles(blocked_df)))

    oversized_df = sized_df.filter(col("blocks") > 1)
    anchors = top_per_group(
        oversized_df, ["group"], ["node"], NUM_ANCHORS, "rank"
    ).drop("rank")
    anchors = anchors.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    initial_labels = component_labels(
        build_forest(_build_diagonal_tiles(blocked_df.unionByName(anchors)))
    )
    known = initial_labels.select("node", col("component").alias("known"))
    edges = build_forest(_build_remaining_tiles(oversized_df, known)).union(known)
    return component_labels(edges)


def _count_blocks(condition: Column) -> Column:
    return ceil(F.sum(when(condition, least("load", lit(1.0))).otherwise(0.0)))


def _build_diagonal_tiles(rows: DataFrame) -> DataFrame:
    block = col("block")
    return rows.withColumns(
        {"tile_a": block, "tile_b": block, "in_a": lit(True), "known": col("node")}
    )


def _build_remaining_tiles(df: DataFrame, known: DataFrame) -> DataFrame:
    """Build tiles comparing members outside a group's largest component with the whole group."""
    labeled_df = df.join(known, "node", "left").withColumn(
        "known", coalesce("known", "node")
    )
    labeled_df = materialize(labeled_df, "crowded").frame
    sizes = labeled_df.groupBy("group", "known").count()
    largest_components = sizes.groupBy("group").agg(
        max_by("known", "count").alias("core")
    )
    flagged_df = join_lookup(
        labeled_df, materialize(largest_components, "cores"), ["group"]
    )
    flagged_df = flagged_df.withColumn("is_host", col("known") != col("core"))
    block_counts = flagged_df.groupBy("group").agg(
        _count_blocks(col("is_host")).alias("host_blocks"),
        _count_blocks(~col("is_host")).alias("guest_blocks"),
    )
    return to_tiles(
        join_lookup(flagged_df, materialize(block_counts, "shapes"), ["group"])
    )


def _build_spanning_forests(
    make_test: Callable[[pa.Table], PairPredicate], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(_split_large_batches(batches)):
        nodes = table["node"].to_numpy()
        roots = min_by_label(nodes, _find_component_roots(table, make_test(table)))
        is_non_root = nodes != roots
        yield pa.record_batch({"a": nodes[is_non_root], "b": roots[is_non_root]})
    release_memory()


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by byte size, as a predicate may need many times its input size in memory."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch[start : start + rows_per_slice]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        last_tile_start = _run_starts(table, _TILE_KEYS)[-1]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:]
    if pending:
        yield pending


def _run_starts(table: pa.Table, names: Iterable[str]) -> np.ndarray:
    """Return, for each row, the start index of its run of equal values in the given columns."""
    is_run_start = np.zeros(len(table), bool)
    for name in names:
        values = table[name].to_numpy()
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(is_run_start, np.arange(len(table)), 0))


def _find_component_roots(table: pa.Table, are_linked: PairPredicate) -> np.ndarray:
    """Return the root index of each row's component within its tile, using union-find.

    Vectorized across tiles: step ``t`` compares row ``t`` of each tile with the rows after it.
    """
    tile_start = _run_starts(table, _TILE_KEYS)
    in_a = table["in_a"].to_numpy()
    is_target = ~in_a | (table["tile_a"].to_numpy() == table["tile_b"].to_numpy())
    parent = _run_starts(table, (*_TILE_KEYS, "known"))
    last_active_step = np.full(len(table), -1)
    rows = np.arange(len(table))
    for step in itertools.count():
        rows = rows[rows > tile_start[rows] + step]
        rows = rows[in_a[tile_start[rows] + step]]
        if not len(rows):
            break
        pivots = tile_start[rows] + step
        candidates = np.flatnonzero((parent[rows] != parent[pivots]) & is_target[rows])
        matches = candidates[are_linked(pivots[candidates], rows[candidates])]
        parent[parent[rows[matches]]] = parent[pivots[matches]]
        parent[rows] = parent[parent[rows]]
        last_active_step[tile_start[rows[parent[rows] != parent[pivots]]]] = step
        rows = rows[last_active_step[tile_start[rows]] == step]
    while not np.array_equal(parent, parent[parent]):
        parent = parent[parent]
    return parent
