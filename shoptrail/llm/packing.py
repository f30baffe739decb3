"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Chunks are hash-partitioned into pools. Each pool is a random sample of the chunk lengths, so
packing pools independently wastes little more than one partially filled sequence per pool.
"""

import functools
import string
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from shoptrail.llm import bin_completion
from shoptrail.llm.arrays import (
    byte_lookup_table,
    from_bytes,
    lengths_to_offsets,
    positions_within_segments,
    to_bytes_and_offsets,
)
from shoptrail.llm.columns import decodable_text
from shoptrail.llm.segments import ID_TYPE, SegmentEncoder, pack_ids
from shoptrail.llm.workers import prepare_workers
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

# Detects tokenizers whose tokens span word boundaries: they encode this differently in segments.
_PROBE_TEXT = (
    "One of the words, e.g. a.com,\nand  then\n\nthe end.\n (It's 1,024.) New York"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into chunks of ``capacity`` tokens.

    Only a document's last chunk may be shorter. A null or empty text produces one chunk containing
    only ``end_id``. Rows are processed independently, even with null or duplicate ids. Other
    columns are ignored, and empty input produces empty output.

    Returns:
        The document id, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
        ``length`` and the packed token ``ids``.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    prepare_workers(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    chunk_bytes = capacity * ID_TYPE.itemsize

    @arrow_udf("array<binary>")
    def encode_chunks(texts: pa.Array) -> pa.Array:
        ids_with_eos = pc.binary_join_element_wise(
            _build_encoder(definition)(texts), pack_ids([end_id]), b""
        )
        data, offsets = to_bytes_and_offsets(ids_with_eos)
        counts = -(-np.diff(offsets) // chunk_bytes)
        starts = (
            np.repeat(offsets[:-1], counts)
            + positions_within_segments(counts) * chunk_bytes
        )
        chunks = from_bytes(data, np.append(starts, len(data)))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), chunks)

    chunked = docs.select(
        id_col,
        posexplode(encode_chunks(decodable_text(text_col))).alias("piece", "ids"),
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return chunked.select(
        id_col, "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    *,
    pool_rows: int = 16384,
    steps_per_chunk: int = 20,
) -> DataFrame:
    """Bin-pack chunks by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Duplicate rows are packed individually. A row hash breaks ties, so the result is independent of
    input order. Existing ``sequence_id`` and ``offset`` columns are replaced; others pass through.
    Empty input produces empty output. A null length or one outside 1 to ``capacity`` fails the job.

    Args:
        pool_rows: Approximate number of chunks packed together in one task.
        steps_per_chunk: Search budget. Once it is exhausted, remaining chunks use best-fit packing.
    """
    prepare_workers(chunks.sparkSession)
    materialized = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    pooled = (
        materialized.frame.select(struct("*").alias("row"), "length")
        .withColumn("order", xxhash64(col("row").cast("string")))
        .withColumn("pool", pmod("order", lit(materialized.rows // pool_rows + 1)))
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        lengths = table["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every length must be from 1 to {capacity}")
        sequence_ids, offsets = _pack_pool(
            lengths, capacity, steps_per_chunk * pool_rows
        )
        sequence_ids += table["pool"][0].as_py() << 32
        return pa.table(
            {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = f"{pooled.select('row').schema.toNullable().toDDL()}, sequence_id long, offset long"
    return (
        pooled.repartition(get_shuffle_partitions(chunks.sparkSession), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with packed ``ids`` and ``documents`` (offset and id)."""
    chunks = array_sort(collect_list(struct("offset", id_col, "ids")))
    grouped = packed.groupBy("sequence_id").agg(chunks.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    documents = transform("parts", lambda chunk: chunk.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), documents.alias("documents"))


def _pack_pool(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each chunk in one pool."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, chunk_lengths in enumerate(
        bin_completion.pack(lengths, capacity, max_steps)
    ):
        offset = 0
        for length in chunk_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return sequence_ids, offsets


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> SegmentEncoder:
    """Build a per-word encoder if the tokenizer supports it, otherwise a whole-text encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segment: str) -> list[int]:
        return tokenizer.encode(segment, add_special_tokens=False).ids

    is_letter = byte_lookup_table(string.ascii_letters.encode())
    is_visible = byte_lookup_table(bytes(range(0x21, 0x7F)))
    if not encode(" \n"):
        is_visible[:] = True
    word_boundaries = np.outer(is_visible, byte_lookup_table(b" \n")) | np.outer(
        is_letter, byte_lookup_table(b".,")
    )
    word_encoder = SegmentEncoder(word_boundaries, encode)
    if word_encoder(pa.array([_PROBE_TEXT]))[0].as_py() == pack_ids(
        encode(_PROBE_TEXT)
    ):
        return word_encoder
    return SegmentEncoder(np.zeros_like(word_boundaries), encode)
