"""Validate queries on the sample tables against SQL, tokenizer libraries or held-out labels."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.segments import pack_ids
from shoptrail.llm.vectors import to_matrix, normalize_rows
from shoptrail.llm.workers import tokenizer_path
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_sharding import greedy_shard_loads
from tests.support import assert_matches_sql, assert_rows_equal

SQL_SPEC_NAMES = {
    queries.text_duplicates: "text_duplicates",
    queries.embedding_duplicates: "embedding_duplicates",
    queries.common_line_removal: "common_line_removal",
    queries.archive_round_trip: "archived_pages",
}
WITHOUT_SQL = [
    queries.balanced_shards,
    queries.embedding_neighbors,
    queries.piece_round_trip,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.packed_sequences,
]


@pytest.fixture(scope="module")
def result_of(spark, shop_dir):
    """Run the queries concurrently, since on small tables each spends most of its time waiting."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(lambda query=query: query(spark, shop_dir).toArrow())
            for query in [*SQL_SPEC_NAMES, *WITHOUT_SQL]
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(shop_dir) -> dict[int, str]:
    rows = pq.read_table(f"{shop_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("query", SQL_SPEC_NAMES)
def test_query_matches_reference_sql(result_of, shop_dir, query):
    assert_matches_sql(
        result_of(query), shop_dir, queries.load_reference_sql(SQL_SPEC_NAMES[query])
    )


def test_shard_loads_match_greedy_reference(result_of, texts):
    loads = [0] * 16
    for row in result_of(queries.balanced_shards).to_pylist():
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        loads[row["shard"]] += row["size"]
    sizes = [
        (len(text.encode()) + 1) * count
        for text, count in Counter(texts.values()).items()
    ]
    assert loads == greedy_shard_loads(sizes, 16)


def test_neighbor_recall_is_at_least_90_percent(result_of, shop_dir):
    embeddings = pq.read_table(f"{shop_dir}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    unit_vectors = normalize_rows(to_matrix(embeddings["embedding"]))
    ground_truth = {
        (ids[query], neighbor)
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbor in ids[np.argsort(-unit_vectors @ unit_vectors[query])[1:6]]
    }
    actual = result_of(queries.embedding_neighbors).to_pylist()
    assert len(actual) == len(ground_truth)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in ground_truth for row in actual])
        >= 0.9
    )


def test_round_trip_digests_match_sentencepiece(result_of, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_path(queries.PIECE_MODEL))
    )
    encoded = tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    expected = [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(tokenizer.decode(ids)))
        for doc_id, ids in zip(texts, encoded)
    ]
    assert_rows_equal(result_of(queries.piece_round_trip), expected)


def test_toxicity_model_beats_all_negative_baseline_with_few_positives(
    result_of, shop_dir, texts
):
    scores = result_of(queries.toxicity_scores)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    assert_rows_equal(scores.select(["doc_id", "held_out"]), expected_split)
    labels = pq.read_table(f"{shop_dir}/labels.parquet")
    held_out = (
        scores.filter(scores["held_out"])
        .join(labels, "doc_id", join_type="inner")
        .to_pydict()
    )
    assert np.not_equal(held_out["predicted"], held_out["toxic"]).sum() <= 0.6 * sum(
        held_out["toxic"]
    )


def test_secret_digests_match_reference_scan(result_of, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized),
            )
        )
    assert_rows_equal(result_of(queries.secret_spans).select(range(5)), expected)


def test_packing_uses_minimum_number_of_sequences(result_of, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.WORD_TOKENIZER)))
    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            chunk_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start // 2048,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(pack_ids(chunk_tokens)),
                )
            )
    chunks = result_of(queries.packed_sequences)
    sequence_lengths = Counter()
    assert_rows_equal(chunks.select(range(5)), expected)
    for chunk in chunks.sort_by("offset").to_pylist():
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) == -(-sequence_lengths.total() // 2048)
