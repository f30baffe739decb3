"""Batch tokenization: split texts at safe token boundaries and encode each distinct segment once.

Token ids are packed as little-endian unsigned 32-bit integers, the format that trainers read.
Unpack them in NumPy with ``np.frombuffer(ids, ID_TYPE)``.
"""

import struct
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import from_bytes, slice_by_bytes, to_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

# Size of the Arrow cache that each worker reuses across tasks: about 800,000 words and their ids.
CACHE_BYTES = 24 << 20

# Entries are added and evicted in pages to avoid copying the whole cache.
_CACHE_PAGES = 32
_CACHE_PAGE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.binary()})


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class SegmentEncoder:
    """Encodes Arrow arrays of texts using a per-segment encoding function and a cache.

    Args:
        boundary_mask: 256 x 256 mask of the byte pairs that always have a token boundary between.
        encode: Function that returns the token ids of one segment.
        cache_bytes: Maximum cache size. Above it, the oldest segments are evicted first (FIFO).
    """

    def __init__(
        self,
        boundary_mask: np.ndarray,
        encode: Callable[[str], Sequence[int]],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._cuts = boundary_mask.ravel()
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._pages: deque[pa.RecordBatch] = deque()

    @property
    def cached_bytes(self) -> int:
        """The size in bytes of the cached segments and their ids."""
        return sum(page.nbytes for page in self._pages)

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        chunks = [self._encode_slice(chunk) for chunk in slice_by_bytes(texts)]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _encode_slice(self, texts: pa.Array) -> pa.BinaryArray:
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return from_bytes(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of distinct segments, encoding only the cache misses."""
        cache = pa.Table.from_batches(self._pages, _CACHE_PAGE_SCHEMA)
        indices = pc.index_in(cache["segment"], segments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        uncached = segments.take(misses)
        new_ids = [
            pack_ids(self._encode(segment.decode())) for segment in uncached.to_pylist()
        ]
        page = pa.record_batch([uncached, new_ids], schema=_CACHE_PAGE_SCHEMA)
        self._remember(page)
        id_chunks = [*cache["ids"].filter(indices.is_valid()).chunks, page["ids"]]
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, page: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < self._cache_bytes // _CACHE_PAGES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)
        while self.cached_bytes > self._cache_bytes:
            self._pages.popleft()
