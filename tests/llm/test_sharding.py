import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length

from shoptrail.llm.sharding import assign_shards, allocate_groups, write_shards
from tests.llm.support import table


def greedy_shard_loads(sizes, num_shards) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def shard_by_text(docs, num_shards):
    return assign_shards(docs, num_shards, group=col("text"), size=octet_length("text"))


def test_batched_allocation_matches_greedy_reference():
    rng = random.Random(0)
    for _ in range(300):
        sizes = [
            rng.choice([0, 1, 2, 3, 7, 7, 40, 500]) for _ in range(rng.randrange(200))
        ]
        heap = [(0, shard) for shard in range(rng.randint(1, 9))]
        for size, count in sorted(Counter(sizes).items(), reverse=True):
            assert allocate_groups(heap, size, count).total() == count
        loads = [load for load, _ in sorted(heap, key=lambda entry: entry[1])]
        assert loads == greedy_shard_loads(sizes, len(heap))


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_colocated_and_shard_loads_match_greedy_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = [f"{i:03}" + "é" * rng.randrange(9) for i in range(200)]
    texts += ["hot"] * 100 + [None, None, "", "x" * 900]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = table(spark, rows).withColumn("shard", lit("stale"))
    write_shards(shard_by_text(docs, 5), str(tmp_path / "shards"))

    text_to_shards, loads = defaultdict(set), []
    for shard in range(5):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert all(row["group"] == row["size"] == row["a.b"] == 7 for row in shard_rows)
        loads.append(sum(len((row["text"] or "").encode()) for row in shard_rows))
        for row in shard_rows:
            text_to_shards[row["text"]].add(shard)
            rows.remove((row["doc_id"], row["text"]))

    text_counts = Counter([*texts, texts[0], "no id"])
    assert not rows
    assert all(len(shards) == 1 for shards in text_to_shards.values())
    assert loads == greedy_shard_loads(
        [len((t or "").encode()) * n for t, n in text_counts.items()], 5
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(table(spark, []), 3).collect() == []
