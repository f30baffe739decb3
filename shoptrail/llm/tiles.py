"""Partition each group's pairwise comparisons into tiles, so large groups do not cause task skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile of its group that includes its block.

    Host rows are compared with all other rows in the group, while guest rows are compared only with
    hosts. Both are hash-partitioned into blocks, and a tile pairs a host block with a host or guest
    block. Every required pair is compared in exactly one tile.

    Args:
        df: Rows with ``node``, ``is_host``, and the group's ``host_blocks`` and ``guest_blocks``.

    Returns:
        The rows with the tile's block ids ``tile_a <= tile_b`` and an ``in_a`` flag. If the ids are
        equal, all pairs are to be compared; otherwise only ``in_a`` rows against the rest.
    """
    host_blocks = col("host_blocks")
    guest_blocks = col("guest_blocks")
    is_host = col("is_host")
    node_hash = xxhash64("node")
    block = when(is_host, pmod(node_hash, host_blocks)).otherwise(
        host_blocks + pmod(node_hash, guest_blocks)
    )
    other_blocks = sequence(
        lit(0), when(is_host, host_blocks + guest_blocks).otherwise(host_blocks) - 1
    )
    exploded = df.filter(host_blocks > 0).withColumns(
        {"own": block, "other": explode(other_blocks)}
    )
    tile_cols = {
        "tile_a": least("own", "other"),
        "tile_b": greatest("own", "other"),
        "in_a": col("own") <= col("other"),
    }
    return exploded.withColumns(tile_cols).drop(
        "own", "other", "is_host", "host_blocks", "guest_blocks"
    )
