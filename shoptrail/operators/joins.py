"""Joins of a large, possibly skewed table with a lookup table of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.sources.scratch import Stored, materialize

# A lookup table is broadcast only if its cell count (rows x columns) is within this threshold.
BROADCAST_CONFIG_KEY = "spark.shoptrail.broadcastCells"
DEFAULT_BROADCAST_CELLS = 2_000_000

# A key with more rows than this threshold is spread over several tasks.
HOT_KEY_ROWS_CONFIG_KEY = "spark.shoptrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# The hot key list is capped because it is broadcast. Omitted keys have under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
SAMPLED_ROWS_PER_TASK = 1_000

# A stream's keys cannot be counted in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 64


def fits_broadcast(table: Stored, cells_per_row: int | None = None) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    limit = table.frame.sparkSession.conf.get(
        BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_CELLS)
    )
    return table.rows * (cells_per_row or len(table.frame.columns)) <= int(limit)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONFIG_KEY, str(DEFAULT_HOT_KEY_ROWS)))


def join_lookup(
    df: DataFrame,
    lookup: Stored,
    on: Sequence[str],
    how: str = "inner",
    cells_per_row: int | None = None,
) -> DataFrame:
    """Join ``df`` with a lookup table that has few rows per key, handling skewed join keys.

    A small lookup table is broadcast, so ``df`` is not shuffled. Otherwise the hot keys of ``df``
    are salted and only their lookup rows are replicated. Identical rows get the same salt, so skew
    from duplicates is left to the skew join in adaptive query execution (AQE).

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        cells_per_row: The width of ``lookup`` in 64-bit values, if it holds arrays.
    """
    keys = list(on)
    if fits_broadcast(lookup, cells_per_row):
        return df.join(broadcast(lookup.frame), keys, how)

    sides = df, lookup.frame
    if df.isStreaming:
        left, right = (
            side.withColumn("_tasks", lit(STREAM_SALT_BUCKETS)) for side in sides
        )
    else:
        skewed_keys = hot_keys(df, keys)
        if not skewed_keys.rows:
            return df.join(lookup.frame, keys, how)
        left, right = (
            side.join(broadcast(skewed_keys.frame), keys, "left").fillna({"_tasks": 1})
            for side in sides
        )
    salted = left.withColumn("_salt", pmod(F.hash(*df.columns), col("_tasks")))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), col("_tasks") - 1)))
    return (
        salted.drop("_tasks")
        .join(replicated.drop("_tasks"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def hot_keys(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> Stored:
    """Find up to ``MAX_HOT_KEYS`` keys too large for one task, and the ``_tasks`` each needs.

    Row counts are estimated from a sample. They affect only partitioning, never the results.
    ``weight`` names a column with the number of rows that each row represents.
    """
    rows_per_task = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    skewed_keys = (
        df.select(*keys, (col(weight) if weight else lit(1)).alias("_rows"))
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            ceil(F.sum("_rows") / fraction / rows_per_task).cast("int").alias("_tasks")
        )
        .filter(col("_tasks") > 1)
        .orderBy(desc("_tasks"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(skewed_keys, "hot-keys")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot-key rows (None if no key is hot). Keys may be null."""
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    skewed_keys = hot_keys(hashed_df, ["_key_hash"], weight)
    if not skewed_keys.rows:
        return df, None
    regular_df, skewed_df = (
        hashed_df.join(broadcast(skewed_keys.frame), "_key_hash", how).select(
            df.columns
        )
        for how in ("left_anti", "left_semi")
    )
    return regular_df, skewed_df


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    num_partitions: int,
    weight: str | None = None,
) -> DataFrame:
    """Repartition once by ``keys`` and apply ``transform``, whose groupings must all include them.

    Hot-key rows are transformed separately, so they are partially aggregated before each shuffle.
    """
    regular_df, skewed_df = split_hot_keys(df, keys, weight)
    result = transform(regular_df.repartition(num_partitions, *keys))
    return result if skewed_df is None else result.unionByName(transform(skewed_df))


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop all rows of the given users. ``users`` may contain null, duplicate or unknown IDs."""
    excluded_ids = materialize(
        users.select("user_id").dropna().distinct(), "listed-users"
    )
    return join_lookup(df, excluded_ids, ["user_id"], "left_anti").select(df.columns)
