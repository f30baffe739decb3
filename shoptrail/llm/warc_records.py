"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from shoptrail.llm.zip_directory import CorruptArchiveError

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_URI_PARTS = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)([^#]*)")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")


class Record(NamedTuple):
    """A parsed record: header fields with lowercase names, and the block without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def index_key(uri: str) -> str:
    """Return a SURT-style index key, with the host reversed so a site's pages sort together."""
    match = _URI_PARTS.match(uri.lower())
    if not match:
        return uri.lower()
    return f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"


def format_record(
    page_id: int | None,
    uri: str,
    date: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``original_id`` is set."""

    def make_record_id(page: int | None) -> str:
        name = f"{uri if page is None else page} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream positioned at a record boundary. Payloads are not decoded."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"expected a WARC record, found {version_line[:40]!r}"
            )
        fields = _parse_fields(stream)
        length = fields.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or len(block) < int(length):
            raise CorruptArchiveError("a WARC record has no length or is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            block = block[_END_OF_HTTP_HEAD.search(block).end() :]
        yield Record(fields, block)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
