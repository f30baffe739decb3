import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.arrays import byte_lookup_table
from shoptrail.llm.segments import SegmentEncoder, pack_ids
from tests.llm.support import random_words


@pytest.mark.parametrize("cache_bytes", [0, 2000, 1 << 20])
def test_cache_avoids_reencoding_without_changing_ids(cache_bytes):
    rng, cache_misses = random.Random(0), []

    def encode_code_points(segment):
        cache_misses.append(segment)
        return list(map(ord, segment))

    encoder = SegmentEncoder(
        np.tile(byte_lookup_table(b" "), (256, 1)), encode_code_points, cache_bytes
    )
    for num_words in (0, 300, 300, 0, 300):
        texts = ["", " ".join(random_words(rng, num_words))] * 2
        expected = [pack_ids(list(map(ord, text))) for text in texts]
        assert encoder(pa.array(texts)).to_pylist() == expected
    assert (len(cache_misses) == len(set(cache_misses))) == (cache_bytes == 1 << 20)


def test_full_cache_respects_size_limit_and_admits_new_entries():
    cache_misses = []

    def encode_length(segment):
        cache_misses.append(segment)
        return [len(segment)]

    encoder = SegmentEncoder(
        np.tile(byte_lookup_table(b" "), (256, 1)), encode_length, cache_bytes=20_000
    )
    for start in range(0, 5000, 20):
        texts = pa.array(["".join(f" word{i}" for i in range(start, start + 20))])
        assert encoder(texts) == encoder(texts)
        assert encoder.cached_bytes <= 20_000
    assert len(cache_misses) == 5000 and encoder.cached_bytes > 18_000
