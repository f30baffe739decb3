"""Lag, running totals and ranks over groups that may be too large for one task.

A standard window sends an entire group to one task. These operators split each group into ordered
blocks, process the blocks in parallel, and pass only a few rows per block through a second, small
window that handles block boundaries. The results match those of a standard window.

In every function, ``block`` must be non-decreasing in the sort order, and keys must not be null.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    zeroifnull,
)

from shoptrail.functions.clock import HOUR, floor_to_multiple
from shoptrail.operators.joins import get_hot_key_threshold, hot_keys, join_lookup
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import Stored, new_scratch_path
from shoptrail.sources.sorted_files import read_with_position, write_sorted

# Use many more ranges than tasks so that hash partitioning distributes them evenly.
RANGES_PER_TASK = 16
MAX_RANGES = 50_000
SAMPLED_ROWS_PER_RANGE = 100


def hour_block() -> Column:
    """Return the standard block key for events: the timestamp truncated to the hour."""
    return floor_to_multiple(col("timestamp"), HOUR)


def previous(name: str, offset: int = 1) -> Column:
    """Return the column added by ``with_previous`` for ``name`` lagged by ``offset`` rows."""
    return col(_previous_name(name, offset))


def _previous_name(name: str, offset: int) -> str:
    return f"previous{offset}_{name}"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add lags 1 through ``depth`` of the ``carry`` columns within each group.

    Access the lagged columns with ``previous``. Rows that tie in ``order`` are treated as
    duplicates, and only the one that sorts first by the remaining columns is kept, so deduplication
    needs no separate shuffle.
    """

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            _previous_name(name, offset): lag(name, offset).over(window)
            for name in carry
            for offset in range(1, depth + 1)
        }

    tiebreak = [
        asc_nulls_last(name) for name in df.columns if name not in (*keys, *order)
    ]
    chunked = _split_oversized_blocks(
        df.withColumn("_block", block), keys, order, tiebreak
    )
    chunk_window = Window.partitionBy(*keys, "_block", "_piece").orderBy(
        *order, *tiebreak
    )
    lagged = drop_consecutive_duplicates(chunked, order, chunk_window).withColumns(
        {
            "_head": lag("_block", depth).over(chunk_window).isNull(),
            "_tail": lead("_block", depth).over(chunk_window).isNull(),
            **build_lags(chunk_window),
        }
    )
    boundary_rows = lagged.filter(col("_head") | col("_tail"))
    head_rows = boundary_rows.withColumns(
        build_lags(Window.partitionBy(*keys).orderBy(*order))
    ).filter("_head")
    combined = lagged.filter(~col("_head")).unionByName(head_rows)
    return combined.drop("_block", "_piece", "_head", "_tail")


def drop_consecutive_duplicates(
    df: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Drop rows that match the previous row on ``columns``, which must not all be null."""
    matches = (col(name).eqNullSafe(lag(name).over(window)) for name in columns)
    flagged = df.withColumn("_repeat", functools.reduce(operator.and_, matches))
    return flagged.filter(~col("_repeat")).drop("_repeat")


def _split_oversized_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tiebreak: list[Column]
) -> DataFrame:
    """Add ``_piece``, which splits blocks too large for one task into ordered chunks."""
    block_key = [*keys, "_block"]
    hot_blocks = hot_keys(df, block_key).select(*block_key)
    if not hot_blocks.rows:
        return df.withColumn("_piece", lit(0))

    hot_rows = join_lookup(df, hot_blocks, block_key, "left_semi")
    deduplicated = top_per_group(
        hot_rows, [*keys, *order], ["_block", *tiebreak], 1, "_copy"
    )
    chunk_id = floor_to_multiple(
        col("position"), get_hot_key_threshold(df.sparkSession)
    )
    chunked = with_global_row_number(deduplicated, [*keys, *order]).select(
        *df.columns, chunk_id.alias("_piece")
    )
    regular_rows = join_lookup(df, hot_blocks, block_key, "left_anti")
    return regular_rows.withColumn("_piece", lit(0)).unionByName(chunked)


class RunningAggregate(NamedTuple):
    """A cumulative aggregate: ``fold`` aggregates ``value``, ``combine`` merges partial results."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum, which is 0 until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add cumulative aggregates per group, up to the current row and including ties in ``order``.

    ``block`` is the name of a column in ``df``. The cross-block window processes one row per block.
    """
    block_key = [*keys, block]
    direction = desc if descending else asc
    cross_block_window = Window.partitionBy(*keys).orderBy(direction(block))
    preceding_blocks = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = (
        df.groupBy(block_key)
        .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
        .select(
            *block_key,
            *(
                agg.fold(col(name)).over(preceding_blocks).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    block_window = Window.partitionBy(block_key).orderBy(*map(direction, order))
    block_aggs = {
        name: agg.fold(agg.value).over(block_window) for name, agg in aggregates.items()
    }
    combined_aggs = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    joined = df.withColumns(block_aggs).join(prefix_aggs, block_key)
    return joined.withColumns(combined_aggs).select(*df.columns, *aggregates)


def with_quantile_bucket(table: Stored, input_col: str, output_col: str) -> DataFrame:
    """Add a bucket number that splits a numeric column into ascending ranges of similar row count.

    The boundaries are quantiles of a sample. They affect load balancing, not results.
    """
    num_ranges = min(
        get_shuffle_partitions(table.frame.sparkSession) * RANGES_PER_TASK, MAX_RANGES
    )
    fraction = min(1.0, num_ranges * SAMPLED_ROWS_PER_RANGE / max(table.rows, 1))
    sampled = table.frame.select(input_col).sample(fraction, seed=0)
    quantiles = sampled.approxQuantile(
        input_col, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=input_col, outputCol=output_col)
    return bucketizer.transform(table.frame).withColumn(
        output_col, col(output_col).cast("int")
    )


def with_global_row_number(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add ``position``, a 1-based global row number by ``order``, using a distributed sort."""
    path = new_scratch_path(df.sparkSession, "sorted")
    write_sorted(df, path, order)
    return read_with_position(df.sparkSession, path, df.schema)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 on the map side, so large groups are pruned before
    the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)
