import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import linking


@pytest.mark.parametrize("slice_bytes, most_rows", [(1, 7), (1000, 28), (1 << 20, 700)])
def test_batch_slicing_does_not_split_tiles(monkeypatch, slice_bytes, most_rows):
    monkeypatch.setattr(linking, "SLICE_BYTES", slice_bytes)
    nodes, slice_sizes = np.arange(700), []
    tiles = {
        "group": nodes // 7,
        "tile_a": [0] * 700,
        "tile_b": [0] * 700,
        "in_a": [True] * 700,
    }
    batch = pa.record_batch({**tiles, "node": nodes, "known": nodes})

    def link_all(table):
        slice_sizes.append(len(table))
        return lambda left, right: np.ones(len(left), bool)

    edges = pa.Table.from_batches(
        linking._build_spanning_forests(link_all, [batch[:0], batch[:100], batch[100:]])
    )
    expected = [{"a": node, "b": node - node % 7} for node in range(700) if node % 7]
    assert edges.to_pylist() == expected
    assert max(slice_sizes) <= most_rows
