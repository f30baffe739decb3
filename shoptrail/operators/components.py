"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.operators.overlap import symmetrize_pairs
from shoptrail.sources.scratch import Stored, materialize

# The first iterations order by node ID, which contracts a star around its minimum node in one step.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its component.

    Returns:
        ``node``, ``component`` (its smallest node) and ``component_size``.
    """
    labels = component_labels(edges).withColumnRenamed("component", "label")
    summary = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(labels, materialize(summary, "components"), ["label"]).drop(
        "label"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    In each iteration, every node chooses the minimum-hash node among itself and its neighbors as
    its representative, and nodes with the same representative merge. Any graph shrinks by a
    constant factor in expectation, so a path takes O(log n) iterations and a clique takes one.
    """
    graph = materialize(edges.select("a", "b"), "edges")
    labels = graph.frame.toDF("node", "component")
    for iteration in itertools.count():
        if not graph.rows:
            return labels
        mapping = materialize(_choose_representatives(graph.frame, iteration), "picks")
        if not iteration:
            labels = mapping.frame.withColumnRenamed("pick", "component")
        elif fits_broadcast(mapping) and iteration < _ORDERED_PASSES:
            labels = _map_to_representatives(labels, "component", mapping)
        else:
            labels = materialize(
                _map_to_representatives(labels, "component", mapping), "labels"
            ).frame
        contracted = _map_to_representatives(
            _map_to_representatives(graph.frame, "a", mapping), "b", mapping
        )
        graph = materialize(contracted.filter(col("a") != col("b")).distinct(), "edges")


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    sort_key = (
        col("option")
        if iteration < _ORDERED_PASSES
        else xxhash64(lit(iteration), "option")
    )
    return (
        symmetrize_pairs(edges, "a", "b")
        .select(col("a").alias("node"), explode(array("a", "b")).alias("option"))
        .groupBy("node")
        .agg(min_by("option", sort_key).alias("pick"))
    )


def _map_to_representatives(df: DataFrame, column: str, mapping: Stored) -> DataFrame:
    """Map nodes in ``column`` to representatives, leaving fully contracted components unchanged."""
    joined = join_lookup(df, mapping.renamed(node=column), [column], "left")
    return joined.withColumn(column, coalesce("pick", column)).select(df.columns)
