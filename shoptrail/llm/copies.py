"""Collapse exact duplicates into one node before a similarity join, and label them afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import Stored, materialize


def collapse_exact_duplicates(df: DataFrame) -> Stored:
    """Deduplicate by ``content`` and materialize the result. Requires an ``id`` column.

    Each output row has a generated ``node`` id, the smallest id as ``first_id``, the row count as
    ``copies``, and the remaining columns, which must be functionally dependent on ``content``.
    """
    other_aggs = [
        first(name).alias(name) for name in df.columns if name not in ("id", "content")
    ]
    distinct_df = df.groupBy("content").agg(
        F.min("id").alias("first_id"), count("*").alias("copies"), *other_aggs
    )
    return materialize(
        distinct_df.withColumn("node", monotonically_increasing_id()), "distinct"
    )


def label_duplicates(
    df: DataFrame, nodes: DataFrame, components: DataFrame, *extra_cols: str
) -> DataFrame:
    """Label each row with the smallest id in its component, and mark rows with that id as kept.

    Args:
        df: Rows with ``id`` and ``content``. A row with no matching node is its own component.
        nodes: The result of ``collapse_exact_duplicates``.
        components: The ``component`` of each ``node`` that is linked to another.
        extra_cols: Additional columns of ``nodes`` to include in the output.

    Returns:
        The input rows with ``component_id``, ``kept`` and the extra columns.
    """
    labels = components.select("node", "component")
    lookup = nodes.select("node", "content", "first_id", *extra_cols).join(
        labels, "node", "left"
    )
    lookup = materialize(lookup, "placed")
    min_ids = (
        lookup.frame.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    joined_df = join_lookup(
        df, lookup, ["content"], "left", cells_per_row=5 + len(extra_cols)
    )
    # Salt unlinked rows with join keys that never match; null keys would skew the join.
    salted_key = -1 - shiftrightunsigned(xxhash64("id", "content"), 1)
    joined_df = joined_df.withColumn("component", coalesce("component", salted_key))
    joined_df = join_lookup(
        joined_df, materialize(min_ids, "smallest"), ["component"], "left"
    )
    component_id = coalesce("smallest_id", "first_id", "id")
    is_kept = coalesce(col("id") == component_id, lit(False))
    return joined_df.select(
        *df.columns,
        *extra_cols,
        component_id.alias("component_id"),
        is_kept.alias("kept")
    )
