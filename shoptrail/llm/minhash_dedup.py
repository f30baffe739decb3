"""Near-duplicate text detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps 8 bits (one symbol) of each minimum hash (Li and König, WWW 2010), and the
Hamming distance counts differing symbols. Signatures are split into chunks. By the pigeonhole
principle, two signatures within the distance threshold have a chunk with only a few mismatches, so
masking every combination of mismatch positions gives them a common join key (Norouzi, Punjani and
Fleet, CVPR 2012). Candidate pairs within the threshold are verified on their full shingle sets.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import ASCII_SPACE, slice_by_bytes, split_words
from shoptrail.llm.columns import (
    add_lookup_column,
    fingerprint,
    text_or_empty,
    unique_column_name,
)
from shoptrail.llm.copies import collapse_exact_duplicates, label_duplicates
from shoptrail.llm.linking import PairPredicate, connect_within_groups
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.joins import hot_keys, join_lookup
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

# Each chunk is stored as a 64-bit integer with one symbol per byte.
_MAX_WIDTH = 8

# Odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hash the shingles of long texts in batches that fit in the CPU cache.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class Signatures:
    """Signature shape: ``chunks`` of ``width`` symbols, each allowing ``errors`` mismatches."""

    chunks: int
    width: int
    errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.errors < self.width <= _MAX_WIDTH:
            raise ValueError(
                f"a chunk needs more symbols than errors, and at most {_MAX_WIDTH}"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5, max_symbols: int = 192
    ) -> "Signatures":
        """Return the most selective shape that meets ``miss_rate`` at the given similarity."""
        for width in range(_MAX_WIDTH, 1, -1):
            for chunks in range(1, max_symbols // width + 1):
                if cls(chunks, width).miss_rate(similarity) <= miss_rate:
                    return cls(chunks, width)
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {similarity}"
        )

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees a chunk within ``errors`` mismatches."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability of exceeding ``max_distance`` at the given Jaccard similarity."""
        n_symbols = self.chunks * self.width
        p_mismatch = (1 - similarity) * 255 / 256
        return sum(
            math.comb(n_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (n_symbols - k)
            for k in range(self.max_distance + 1, n_symbols + 1)
        )

    def masks(self) -> list[int]:
        """Return one bit mask for each combination of mismatch positions in a chunk."""
        masks = []
        for positions in itertools.combinations(range(self.width), self.errors):
            mask_bytes = bytes(0 if i in positions else 0xFF for i in range(_MAX_WIDTH))
            masks.append(int.from_bytes(mask_bytes, "little", signed=True))
        return masks


@dataclass(frozen=True)
class BlockSizes:
    """Block sizes for splitting large groups of similar texts. They do not affect the results."""

    rows: int = 4096
    shingles: int = 400_000


def near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shape: Signatures | None = None,
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Cluster documents whose word shingle sets meet a Jaccard similarity threshold.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with too few words forms
    a single shingle; a null or blank text has no shingles and matches nothing. Every match is
    verified exactly. By default, the false negative rate is below 1 in 100,000 at
    ``min_similarity`` and much lower for more similar pairs. Duplicate rows are all returned. Rows
    with a null id are matched as usual but never kept. Other columns are ignored, and empty input
    produces empty output.

    Returns:
        One row per input row with its id, ``n_shingles``, ``component_id`` (the smallest id in its
        connected component) and ``kept`` (whether its id equals ``component_id``).
    """
    texts = docs.select(
        *_id_and_fingerprint_columns(id_col, text_col),
        _text_as_binary(text_col).alias("text"),
    )
    labeled = _label_texts(texts, shingle_words, min_similarity, shape, blocks)
    return labeled.select(col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_texts`` keeps for each cluster, with all columns.

    Rows sharing the kept id and text are deduplicated to one. All null or blank texts are retained,
    as are the distinct texts of a cluster in which every id is null.
    """
    key_cols = _id_and_fingerprint_columns(id_col, text_col)
    texts = docs.select(*key_cols, _text_as_binary(text_col).alias("text"))
    labeled = _label_texts(texts, shingle_words, min_similarity, None, BlockSizes())
    is_canonical = col("id").eqNullSafe(col("component_id"))
    duplicates = (
        labeled.filter(col("n_shingles") > 0)
        .groupBy(struct("id", "content").alias("key"), is_canonical.alias("value"))
        .count()
        .filter(~col("value") | (col("count") > 1))
    )
    duplicates = materialize(duplicates, "duplicates", repeats=count_if("value"))
    keep_one_col = unique_column_name(docs, "stays_once")
    marked = add_lookup_column(
        docs, struct(*key_cols), duplicates, keep_one_col, cells_per_row=4
    )
    deduplicated = marked.filter(col(keep_one_col).isNull())
    if duplicates.measured["repeats"]:
        first_rows = (
            marked.filter(keep_one_col)
            .groupBy(*key_cols)
            .agg(first(struct("*")).alias("row"))
        )
        deduplicated = deduplicated.union(first_rows.select("row.*"))
    return deduplicated.drop(keep_one_col)


def _text_as_binary(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary")


def _id_and_fingerprint_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        col(id_col).alias("id"),
        fingerprint(text_or_empty(text_col)).alias("content"),
    ]


def _label_texts(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    shape: Signatures | None,
    blocks: BlockSizes,
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    prepare_workers(texts.sparkSession)
    shape = shape or Signatures.for_similarity(min_similarity)
    schema = (
        f"{texts.drop('text').schema.toDDL()}, n_shingles long, signature array<long>"
    )
    signatures = texts.mapInArrow(
        functools.partial(_compute_signatures, shingle_words, shape), schema
    )
    signatures = materialize(signatures, "signatures").frame
    nodes = collapse_exact_duplicates(signatures.filter(col("n_shingles") > 0)).frame

    candidate_groups = hamming_components(
        nodes.select("node", "signature"), shape, blocks.rows
    )
    candidates = materialize(nodes.join(candidate_groups, "node"), "suspects")
    load = greatest(col("n_shingles") / blocks.shingles, lit(1 / blocks.rows))
    members = candidates.frame.select(
        col("component").alias("group"), "node", load.alias("load")
    )

    # Fetch one copy of each candidate's text, so that no other text is shuffled.
    key = struct("id", "content").alias("key")
    keyed = texts.select(key, "text")
    lookup = candidates.renamed(first_id="id").select(key, "node")
    candidate_texts = join_lookup(
        keyed, lookup, ["key"], cells_per_row=4
    ).dropDuplicates(["node"])
    payload = candidate_texts.drop("key").join(
        candidates.frame.select("node", "signature"), "node"
    )
    bound = Fraction(str(min_similarity))
    predicate_factory = functools.partial(
        _make_jaccard_predicate, shingle_words, bound, shape
    )
    components = connect_within_groups(members, payload, predicate_factory)
    return label_duplicates(signatures.drop("signature"), nodes, components)


def hamming_components(
    nodes: DataFrame, shape: Signatures, block_rows: int
) -> DataFrame:
    """Find connected components, linking nodes whose signatures are within the Hamming threshold.

    Returns:
        The ``component`` of each ``node`` that has at least one match.
    """
    masks = array(*(lit(mask).cast("long") for mask in shape.masks()))
    key = xxhash64("chunk_no", "mask", col("chunk").bitwiseAND(col("mask")))
    keys = (
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
        .select("node", posexplode("signature").alias("chunk_no", "chunk"))
        .withColumn("mask", explode(masks))
        .select(key.alias("group"), "node")
    )
    # Most keys belong to a single node, so filter those out before joining the signatures.
    skewed_keys = broadcast(hot_keys(keys, ["group"]).frame)
    salted = keys.join(skewed_keys, "group", "left").select(
        "group", "node", pmod(F.hash("node"), col("_tasks")).alias("salt")
    )
    counted = salted.withColumn(
        "nodes", count("*").over(Window.partitionBy("group", "salt"))
    )
    shared_keys = counted.filter((col("nodes") > 1) | col("salt").isNotNull())
    members = materialize(shared_keys.select("group", "node"), "shared-keys").frame
    members = members.withColumn("load", lit(1 / block_rows))
    return connect_within_groups(
        members, nodes, functools.partial(_make_hamming_predicate, shape)
    )


def _compute_signatures(
    shingle_words: int, shape: Signatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its distinct shingle count and MinHash signature."""
    n_symbols = shape.chunks * shape.width
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=(n_symbols, 1), dtype=np.uint32)
        | 1
    )
    for batch in batches:
        n_shingles = np.zeros(len(batch), np.int64)
        minhashes = np.full((len(batch), n_symbols), 2**32 - 1, np.uint32)
        for row, hashes in enumerate(_shingle_hashes(batch["text"], shingle_words)):
            ordered = np.sort(hashes)
            n_shingles[row] = len(ordered) - np.count_nonzero(
                ordered[1:] == ordered[:-1]
            )
            odd_hashes = (ordered >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _CHUNK_SIZE):
                permuted = multipliers * odd_hashes[start : start + _CHUNK_SIZE]
                np.minimum(minhashes[row], permuted.min(axis=1), out=minhashes[row])
        packed = np.zeros((len(batch), shape.chunks, _MAX_WIDTH), np.uint8)
        packed[:, :, : shape.width] = (minhashes >> 1 & 0xFF).reshape(
            -1, shape.chunks, shape.width
        )
        offsets = np.arange(len(batch) + 1) * shape.chunks
        signatures = pa.ListArray.from_arrays(offsets, packed.view("<i8").ravel())
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(n_shingles)
        )
        yield with_counts.append_column("signature", signatures)


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield an array of 64-bit shingle hashes for each text."""
    for batch in slice_by_bytes(texts):
        words = split_words(batch, ASCII_SPACE)
        lowercased = map(bytes.lower, words.distinct.to_numpy(zero_copy_only=False))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64)[
            words.codes
        ]
        for start, stop in itertools.pairwise(words.offsets.tolist()):
            width = max(1, min(shingle_words, stop - start))
            shingles = np.zeros(stop - start - width + 1, np.uint64)
            for offset in range(start, start + width):
                shingles ^= shingles >> 32 ^ hashes[offset : offset + len(shingles)]
                shingles *= _HASH_MULTIPLIER
            yield shingles


def _make_hamming_predicate(shape: Signatures, table: pa.Table) -> PairPredicate:
    symbols = (
        pc.list_flatten(table["signature"])
        .to_numpy()
        .view(np.uint8)
        .reshape(len(table), -1)
    )

    def within_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = (symbols[left] != symbols[right]).view(np.uint64)
        return np.bitwise_count(mismatches).sum(axis=1) <= shape.max_distance

    return within_threshold


def _make_jaccard_predicate(
    shingle_words: int, bound: Fraction, shape: Signatures, table: pa.Table
) -> PairPredicate:
    within_threshold = _make_hamming_predicate(shape, table)
    groups = table["group"].to_pylist()
    vocab_by_group: dict[int, dict[bytes, int]] = {}
    id_counter = itertools.count()

    @functools.cache
    def get_shingle_ids(row: int) -> np.ndarray:
        """Return the row's distinct shingles as sorted ids, comparable only within its group."""
        words = table["text"][row].as_py().lower().split()
        ngrams = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        vocab = vocab_by_group.setdefault(groups[row], {})
        shingle_ids = set(map(vocab.setdefault, map(b" ".join, ngrams), id_counter))
        return np.sort(np.fromiter(shingle_ids, np.int32))

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return (
            n_common * bound.denominator
            >= (len(left) + len(right) - n_common) * bound.numerator
        )

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = within_threshold(left, right)
        pairs = zip(left[is_match].tolist(), right[is_match].tolist())
        is_match[np.flatnonzero(is_match)] = [
            is_similar(get_shingle_ids(a), get_shingle_ids(b)) for a, b in pairs
        ]
        return is_match

    return are_near_duplicates
