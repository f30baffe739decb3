"""Read a ZIP file's central directory and members using byte-range reads, with ZIP64 support.

Record layouts follow section 4.3 of the ZIP specification (APPNOTE).
"""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<4x HH 2x H II H")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x 4x Q 4x")
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<4x 12x II 8x QQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4x 4x HH 8x II HHH 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x 22x HH")

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """An archive is truncated, malformed, or uses a feature that prevents range reads."""


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List a ZIP file's members by reading the central directory at the end of the file."""
    entry_count, size, offset = _locate_directory(file)
    directory = io.BufferedReader(ChunkStream(read_range(file, offset, size)))
    return [_read_entry(directory) for _ in range(entry_count)]


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = file.read_at(_LOCAL_HEADER[1].size, member.header_offset)
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def read_range(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """Read a byte range of a file in chunks."""
    if offset < 0 or offset + length > file.size():
        raise CorruptArchiveError("a byte range lies outside the file")
    for start in range(offset, offset + length, _READ_CHUNK_BYTES):
        yield file.read_at(min(_READ_CHUNK_BYTES, offset + length - start), start)


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Read the uncompressed content of a stored or deflated member in chunks."""
    chunks = read_range(file, data_offset(file, member), member.stored_bytes)
    if member.method == STORED:
        return chunks
    if member.method == DEFLATED:
        return map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, chunks)
    raise CorruptArchiveError(
        f"{member.name} uses the unknown compression method {member.method}"
    )


class ChunkStream(io.RawIOBase):
    """A readable file-like object backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(remaining))
        buffer[:count], self._rest = remaining[:count], remaining[count:]
        return count


def _unpack(layout: tuple[bytes, struct.Struct], record: bytes) -> tuple[int, ...]:
    signature, fields = layout
    if len(record) < fields.size or not record.startswith(signature):
        raise CorruptArchiveError(
            f"expected a ZIP record that begins with {signature!r}"
        )
    return fields.unpack_from(record)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _END_OF_CENTRAL_DIR[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    eocd_pos = tail.rfind(
        _END_OF_CENTRAL_DIR[0],
        0,
        max(0, tail_size - eocd_size + len(_END_OF_CENTRAL_DIR[0])),
    )
    while (
        eocd_pos >= 0
        and eocd_pos + eocd_size + _unpack(_END_OF_CENTRAL_DIR, tail[eocd_pos:])[-1]
        != tail_size
    ):
        eocd_pos = tail.rfind(_END_OF_CENTRAL_DIR[0], 0, eocd_pos)
    if eocd_pos < 0:
        raise CorruptArchiveError("the file has no end of a ZIP directory")

    disk, directory_disk, entry_count, size, offset, _ = _unpack(
        _END_OF_CENTRAL_DIR, tail[eocd_pos:]
    )
    locator = tail[max(0, eocd_pos - locator_size) : eocd_pos]
    if locator.startswith(_ZIP64_LOCATOR[0]):
        record = file.read_at(
            _ZIP64_END_OF_CENTRAL_DIR[1].size, *_unpack(_ZIP64_LOCATOR, locator)
        )
        disk, directory_disk, entry_count, size, offset = _unpack(
            _ZIP64_END_OF_CENTRAL_DIR, record
        )
    if disk or directory_disk:
        raise CorruptArchiveError("the archive spans several files")
    return entry_count, size, offset


def _read_entry(directory: io.BufferedReader) -> Member:
    header = _unpack(_CENTRAL_HEADER, directory.read(_CENTRAL_HEADER[1].size))
    flags, method, compressed_size, uncompressed_size, *lengths, offset = header
    raw_name, extra, _ = map(directory.read, lengths)
    name = raw_name.decode("utf-8" if flags & _UTF8_FLAG else "cp437")
    if flags & _ENCRYPTED_FLAG:
        raise CorruptArchiveError(f"{name} is encrypted")

    values = [uncompressed_size, compressed_size, offset]
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            values = [
                next(zip64_values, value) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    return Member(name, method, header_offset=values[2], stored_bytes=values[1])
