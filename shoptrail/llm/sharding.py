"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned in descending order of size, each to the least-loaded shard. Groups of equal
size are interchangeable, so the algorithm iterates over a size histogram instead of the groups.
Sizes that sum to ``T`` have fewer than ``sqrt(2T)`` distinct values, regardless of the row count.
The resulting shard loads are identical to those of sequential LPT.
"""

import functools
import heapq
import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shoptrail.llm.columns import fingerprint, unique_column_name
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.joins import join_lookup
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

_QUOTAS_SCHEMA = pa.schema(
    {"load": pa.int64(), "shards": pa.list_(pa.int32()), "bounds": pa.list_(pa.int64())}
)


def assign_shards(
    df: DataFrame, shards: int, *, group: Column, size: Column
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``group``, including null, share a shard. So do duplicate rows, each with its
    own slot. Shard sizes differ by at most the size of the largest group. Ties go to the lower
    shard id, and slots are ordered by row hash. A null or negative size counts as 0. Existing
    ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.

    The input is materialized and shuffled once with all its columns, so select only those you need.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(df.sparkSession)
    keyed = df.select(
        fingerprint(group).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    keyed = materialize(keyed, "sized").frame
    groups = materialize(
        keyed.groupBy("group").agg(F.sum("size").alias("load")), "groups"
    ).frame
    histogram = (
        groups.groupBy("load").count().repartition(1).sortWithinPartitions(desc("load"))
    )
    quotas = histogram.mapInArrow(
        functools.partial(_compute_quotas, shards),
        "load long, shards array<int>, bounds array<long>",
    )

    ranked = _with_row_number(groups, "load", col("group.high"), "rank")
    ranked = join_lookup(
        ranked, materialize(quotas, "quotas"), ["load"], cells_per_row=3 + 2 * shards
    )
    quota_index = F.size(F.filter("bounds", lambda bound: bound <= col("rank")))
    assignments = materialize(
        ranked.select("group", get("shards", quota_index).alias("shard")), "homes"
    )

    with_shard = join_lookup(keyed, assignments, ["group"], cells_per_row=3)
    with_slot = _with_row_number(
        with_shard, "shard", xxhash64(col("row").cast("string")), "slot"
    )
    temp_col = unique_column_name(df, "place")
    flattened = with_slot.select("row.*", struct("shard", "slot").alias(temp_col))
    return flattened.withColumns(
        {name: col(temp_col)[name] for name in ("shard", "slot")}
    ).drop(temp_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard.

    Reading a shard's files in name order gives its rows in slot order. Many tasks write each shard.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def allocate_groups(heap: list[tuple[int, int]], size: int, count: int) -> Counter[int]:
    """Allocate ``count`` groups of equal size to the shards in a min-heap of ``(load, shard)``.

    Shards within ``size`` of the minimum load are filled round-robin until they reach the next
    shard's load, so full rounds are allocated in bulk. Returns the number of groups per shard.
    """
    allocations: Counter[int] = Counter()
    while count:
        active = [heapq.heappop(heap)]
        updated_min = active[0][0] + size, active[0][1]
        while heap and len(active) < count and (heap[0] < updated_min or not size):
            active.append(heapq.heappop(heap))
        rounds = count // len(active)
        if heap and size:
            rounds = min(rounds, max(1, (heap[0][0] - active[-1][0]) // size))
        for load, shard in active:
            heapq.heappush(heap, (load + rounds * size, shard))
            allocations[shard] += rounds
        count -= rounds * len(active)
    return allocations


def _compute_quotas(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the target shards and their exclusive upper rank bounds for each group size."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        quotas = []
        for load, count in zip(batch["load"].to_pylist(), batch["count"].to_pylist()):
            allocations = allocate_groups(heap, load, count)
            bounds = list(itertools.accumulate(allocations.values()))
            quotas.append({"load": load, "shards": list(allocations), "bounds": bounds})
        yield pa.RecordBatch.from_pylist(quotas, schema=_QUOTAS_SCHEMA)


def _with_row_number(
    df: DataFrame, key: str, row_hash: Column, output_col: str
) -> DataFrame:
    """Number each key's rows from 0 in 64-bit hash order, bucketing each key across many tasks."""
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumn("hashed", row_hash)
    bucketed = bucketed.withColumn("stripe", shiftright("hashed", 64 - bucket_bits))
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("stripe"))
    counts = bucketed.groupBy(key, "stripe").count()
    offsets = counts.select(
        key, "stripe", (running_count - col("count")).alias("start")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(key, "stripe").orderBy("hashed")
    )
    joined = bucketed.join(offsets.hint("shuffle_hash"), [key, "stripe"])
    return joined.select(
        *df.columns, (col("start") + rank_in_bucket - 1).alias(output_col)
    )
