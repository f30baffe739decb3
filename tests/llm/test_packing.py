import functools
import random

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shoptrail.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from shoptrail.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from shoptrail.llm.queries import WORD_TOKENIZER
from shoptrail.llm.segments import pack_ids
from shoptrail.llm.workers import tokenizer_path
from tests.llm.support import random_words, table
from tests.support import assert_rows_equal, collect_rows


def optimal_bin_count(sizes, capacity) -> int:
    @functools.cache
    def search(index: int, residuals: tuple) -> int:
        if index == len(sizes):
            return len(residuals)
        size = sizes[index]
        next_states = [
            (*residuals[:i], residual - size, *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
        ]
        next_states.append((*residuals, capacity - size))
        return min(
            search(index + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return search(0, ())


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)


def test_pack_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(500):
        low, high = rng.choice([(1, 20), (3, 10), (4, 9), (5, 11)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(11))]
        bins = pack(sizes, 20, max_steps=100_000)
        assert_valid_packing(bins, sizes, 20)
        assert lower_bound(sizes, 20) <= len(bins) == optimal_bin_count(sizes, 20)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 20))
    assert num_improved > 5


@pytest.mark.parametrize("max_steps", [0, 1, 50, 2000, 100_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    bins = pack(sizes, 2048, max_steps)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (max_steps == 100_000)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(2)
    fragments = [
        *" \n\t.,'-1\xa0\x85\x1cΣİé́\U0001f600",
        "  ",
        "'s",
        "It",
        "ab",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        None,
        "",
        " ".join("a" * 15),
        " ".join("a" * 16),
        " ".join(random_words(rng, 20_000)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]

    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 16):
            chunk = ids[start : start + 16]
            expected.append((doc_id, start // 16, start, len(chunk), pack_ids(chunk)))
    assert_rows_equal(
        tokenize_and_chunk(table(spark, rows), tokenizer_path(name), capacity=16),
        expected,
    )


def test_sequences_are_contiguous_and_independent_of_row_order(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 32) for _ in range(300)]
    rows = [
        (doc_id, length, pack_ids([doc_id] * length))
        for doc_id, length in enumerate(lengths)
    ]
    rows += rows[:1] * 3
    chunks = table(spark, rows, "doc_id BIGINT, length BIGINT, ids BINARY")
    packed = pack_chunks(chunks, 32, pool_rows=110)
    assert collect_rows(packed) == collect_rows(
        pack_chunks(chunks.repartition(3), 32, pool_rows=110)
    )

    sequences = assemble_sequences(packed).collect()
    assert sum(len(sequence.documents) for sequence in sequences) == len(rows)
    assert len(sequences) < 1.08 * len(
        best_fit_decreasing([row[1] for row in rows], 32)
    )
    for sequence in sequences:
        assert len(sequence.ids) <= 4 * 32
        for offset, doc_id in sequence.documents:
            assert sequence.ids[4 * offset :].startswith(rows[doc_id][2])


def test_invalid_chunk_length_raises(spark):
    with pytest.raises(PythonException, match="every length"):
        pack_chunks(table(spark, [(33,), (None,)], "length BIGINT"), 32).collect()


def test_empty_input_returns_no_chunks(spark):
    assert_rows_equal(
        pack_chunks(
            tokenize_and_chunk(table(spark, []), tokenizer_path(WORD_TOKENIZER))
        ),
        [],
    )
