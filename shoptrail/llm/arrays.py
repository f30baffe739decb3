"""Helpers for vectorized batch processing of Arrow columns as NumPy arrays."""

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_SPACE = b" \t\n\x0b\x0c\r"

# Processing a text takes about 20 times its size in memory, so batches are handled in slices.
SLICE_BYTES = 3 << 20

# glibc retains freed memory between live allocations until malloc_trim is called.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data_buffer = values.buffers()
    stop = values.offset + len(values) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, stop)
    offsets = offsets[values.offset :].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and its byte offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices 0 to ``length - 1`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def min_by_label(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each value's group minimum. A group's label is the index of one of its members."""
    minimums = values.copy()
    np.minimum.at(minimums, labels, values)
    return minimums[labels]


def slice_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array by ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = to_bytes_and_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values[start:stop]
        start = stop
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS so that a long-lived process does not stay at peak usage.

    Arrow has its own allocator. NumPy and the tokenizers use the system allocator, which is trimmed
    directly: PyArrow's ``release_unused`` acts on the default pool, whichever pool it is called on.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize texts into maximal runs of bytes that are not among the ASCII ``separators``."""
    data, offsets = to_bytes_and_offsets(texts)
    is_word_byte = (~byte_lookup_table(separators))[data]
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = data[is_word_byte]
    words = from_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)
