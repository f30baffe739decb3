"""Tests for web archive I/O. All pages are synthetic; some archives are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shoptrail.llm import warc_records, zip_directory
from shoptrail.llm.web_archives import (
    page_digests,
    read_index,
    read_records,
    write_archives,
)
from shoptrail.llm.zip_directory import CorruptArchiveError
from tests.llm.support import table
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_zip_archive(members: dict, comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name.endswith("j") else None
            )
    return buffer.getvalue()


def record(payload: bytes) -> bytes:
    return warc_records.format_record(
        1, "http://a.test", "2020-01-01T00:00:00Z", payload, "", None
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_via_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    members = {
        "a.warc": b"PK\x01\x02" * 50,
        "é.cdxj": b"line\n" * 99,
        "tiny": b"x",
        "empty": b"",
    }
    content = make_zip_archive(members, comment=b"PK\x05\x06" + bytes(30))
    file = pa.BufferReader(content)
    actual = {
        member.name: b"".join(zip_directory.read_member(file, member))
        for member in zip_directory.read_directory(file)
    }
    assert (b"PK\x06\x06" in content) == zip64
    assert actual == members


@pytest.mark.parametrize(
    "damaged", [b"", b"not an archive", make_zip_archive({"a": b"b"})[:-1]]
)
def test_missing_or_truncated_central_directory_raises(damaged):
    with pytest.raises(CorruptArchiveError):
        zip_directory.read_directory(pa.BufferReader(damaged))


def test_truncated_record_raises():
    with pytest.raises(CorruptArchiveError):
        list(warc_records.parse_records(io.BytesIO(record(b"payload")[:-6])))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    html_100_bytes = "é" * 50
    long_html = "".join(f"<p>{i}</p>" for i in range(400_000))
    cases = [
        (5, "http://a.test/", html_100_bytes, 2),
        *[(2, None, html_100_bytes, None)] * 2,
        (None, "http://b.test/é x\r\nWARC-Type: fake", html_100_bytes, 2),
        *[(page_id, "", "x" * 99, None) for page_id in (6, 7)],
        (8, "http://c.test", None, None),
        (9, "http://c.test", "", None),
        (10, "http://d.test", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0", None),
        (11, "http://e.test", long_html, None),
        (12, "http://f.test", long_html, 11),
    ]
    archive_dir = tmp_path / "my archives"
    pages = table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    write_stats = write_archives(pages, str(archive_dir), member_records=2)
    assert sum(row.records for row in write_stats.collect()) == len(cases)
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in archive_dir.glob("*.wacz")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir))

    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    ranges = read_index(spark, str(archive_dir))
    assert_rows_equal(page_digests(read_records(ranges, split_bytes=500)), expected)


def test_reads_only_selected_byte_ranges_from_third_party_archive(spark, tmp_path):
    parts = {"broken": b"no gzip here", "wanted": gzip.compress(record(b"indexed"))}
    index = [
        {
            "url": url,
            "filename": "a.warc.gz",
            "offset": str(offset),
            "length": str(len(parts[url])),
        }
        for url, offset in (("wanted", len(parts["broken"])), ("broken", 0))
    ]
    members = {
        "indexes/index.cdxj": "".join(
            f"key 2020 {json.dumps(entry)}\n" for entry in index
        ),
        "archive/a.warc.gz": b"".join(parts.values()),
        "archive/b.warc": record(b"one") + record(b"two"),
    }
    (tmp_path / "foreign.zip").write_bytes(make_zip_archive(members))
    ranges = read_index(spark, str(tmp_path))
    actual = read_records(ranges.filter("url IS DISTINCT FROM 'broken'"))
    assert_rows_equal(actual.select("payload"), [(b"indexed",), (b"one",), (b"two",)])
    with pytest.raises(PythonException, match="foreign.zip"):
        read_records(ranges).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, [], PAGES_SCHEMA), archive_dir)
    assert_rows_equal(page_digests(read_records(read_index(spark, archive_dir))), [])
