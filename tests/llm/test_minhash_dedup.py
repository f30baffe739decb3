import itertools
import random

import numpy as np
import pytest

from shoptrail.llm.minhash_dedup import (
    BlockSizes,
    Signatures,
    hamming_components,
    near_duplicate_texts,
)
from tests.llm.support import random_words, reference_connected_components, table
from tests.support import assert_rows_equal


def shingles(text, width=3) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def apply_random_edits(rng, words, num_edits) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 0.95, 1.0])
def test_default_signatures_have_low_false_negative_rate_at_threshold(similarity):
    assert Signatures.for_similarity(similarity).miss_rate(similarity) <= 1e-5


@pytest.mark.usefixtures("as_if_large")
def test_finds_exactly_the_pairs_within_max_hamming_distance(spark):
    config, rng, rows = (
        Signatures(chunks=4, width=8, errors=2),
        np.random.default_rng(0),
        [],
    )
    for pair in range(60):
        symbols = rng.integers(256, size=(4, 8), dtype=np.uint8)
        mutated = symbols.copy()
        # Even pairs spread their mismatches as evenly as possible. Odd pairs are false-positive
        # candidates: one chunk matches exactly, but the total distance exceeds the threshold.
        for chunk, errors in enumerate(
            rng.permutation([0, 4, 4, 4] if pair % 2 else [2, 3, 3, 3])
        ):
            mutated[chunk, rng.permutation(8)[:errors]] ^= 0x81
        rows += [(2 * pair, symbols), (2 * pair + 1, mutated)]
    rows += [(node, rows[0][1]) for node in range(200, 220)]
    nodes = spark.createDataFrame(
        [(node, symbols.view("<i8").ravel().tolist()) for node, symbols in rows],
        "node BIGINT, signature ARRAY<BIGINT>",
    )
    expected = [(node, node - node % 2) for node in range(120) if node % 4 < 2]
    expected += [(node, 0) for node in range(200, 220)]
    assert config.max_distance == 11
    assert_rows_equal(
        hamming_components(nodes.coalesce(1), config, block_rows=100), expected
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    original = random_words(rng, 150)
    long_doc = random_words(rng, 60_000)
    short_doc = [f"w{i}" for i in range(22)]
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 2, 3, 4, 6]))
        for _ in range(90)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda acc, _: apply_random_edits(rng, acc, 2),
        initial=long_doc[:120],
    )
    # Long texts that differ only in their suffixes, then pairs with Jaccard similarity exactly at
    # the 85% threshold (17 of 20 shingles) and just below it (16 of 19).
    texts += [
        long_doc,
        long_doc[:-50],
        long_doc[:40_000] + random_words(rng, 20_000),
        short_doc,
        short_doc[:19],
    ]
    texts += [short_doc[:0:-1], short_doc[:3:-1]]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    texts += [
        None,
        None,
        "",
        " \t\n",
        " \t\n",
        "One two",
        "one\x0bTWO\r\n",
        "one",
        "É",
        "é",
    ]
    texts += ["a\xa0b", "a b", "la la la la", "la la la"]

    docs = table(spark, enumerate(texts))
    actual = near_duplicate_texts(
        docs, 3, 0.85, blocks=BlockSizes(rows=24, shingles=50_000)
    )
    assert_rows_equal(actual, brute_force_dedup(texts))


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (3, "a b c"),
        (3, "a b c"),
        (3, "d e f"),
        (1, "D E F"),
        (None, "g"),
    ]
    expected = [(None, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True), (3, 1, 1, False)]
    expected += [(1, 1, 1, True), (None, 1, None, False)]
    assert_rows_equal(near_duplicate_texts(table(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(near_duplicate_texts(table(spark, [])), [])
