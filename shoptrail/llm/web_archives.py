"""Read and write web pages in ZIP-packaged WARC archives that follow the WACZ layout.

An archive contains WARC files as stored ZIP members, with each record compressed individually, and
CDXJ indexes with the byte range of every record. Reading takes two steps and needs no extraction:
``read_index`` builds a filterable DataFrame of byte ranges from the central directories and indexes,
and ``read_records`` fetches only those ranges. Many tasks can thus read one large archive in parallel.

Tasks open archives through Arrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import functools
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    make_valid_utf8,
    nullif,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm import warc_records, zip_directory
from shoptrail.llm.columns import text_or_empty
from shoptrail.llm.workers import prepare_workers
from shoptrail.llm.zip_directory import ChunkStream, CorruptArchiveError, Member
from shoptrail.operators.joins import join_lookup
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources import filesystem
from shoptrail.sources.scratch import materialize

RowDict = dict[str, Any]

_ARCHIVES_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_RANGES_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
    member_records: int = 50_000,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    response record, and the others get revisit records that refer to it. A null html becomes an
    empty payload, and a null url becomes ``about:blank``. A page with a null id is never the target
    of a revisit. Duplicate rows are all written, with the same record type. Other columns are
    ignored, and empty input produces no archives.

    Each task writes one archive to a temporary file and renames it when complete, so retries are safe.

    Returns:
        One row per ``archive``, with its number of ``records``.

    Raises:
        FileExistsError: If the folder already exists.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    prepare_workers(spark)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    records = join_lookup(
        hashed_pages,
        materialize(originals, "originals"),
        ["digest"],
        "left",
        cells_per_row=10,
    )
    records = records.withColumn("original_id", nullif("original_id", "page_id"))
    write_partition = functools.partial(
        _write_archive,
        filesystem.to_uri(spark, folder),
        (captured or datetime.now(UTC)).astimezone(UTC),
        member_records,
    )
    archives = materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_ARCHIVES_SCHEMA)),
        "archives",
    )
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return archives.frame


def read_index(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List the byte ranges of the records in a folder's archives.

    Returns:
        ``archive``, ``member``, ``url``, and the ``offset`` and ``length`` within the archive. An
        unindexed WARC member is returned as a single range with a null url.
    """
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            entry
            for file in _rows(batches)
            for entry in _read_archive_ranges(file["file_path"])
        )
        return _to_record_batches(ranges, _RANGES_SCHEMA)

    return files.select("_metadata.file_path").mapInArrow(
        list_ranges, from_arrow_schema(_RANGES_SCHEMA)
    )


def read_records(ranges: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records in the byte ranges from ``read_index``, coalescing adjacent ranges.

    A corrupt archive fails the job with an error that names it, so no records are silently dropped.

    Returns:
        ``archive``, ``fields`` (the WARC header, with lowercase names) and ``payload``.
    """
    prepare_workers(ranges.sparkSession)
    split_id = floor(col("offset") / split_bytes)
    return (
        ranges.select("archive", "member", "offset", "length")
        .repartition(get_shuffle_partitions(ranges.sparkSession), "archive", split_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORDS_SCHEMA))
    )


def page_digests(records: DataFrame) -> DataFrame:
    """Compute the size and digest of each page's payload as read, resolving revisits to originals.

    Returns:
        ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and, for a
        revisit, the page it ``refers_to``. Size and digest are null if the original is missing.
    """
    fields = col("fields")
    digests = records.select(
        fields[warc_records.PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
    )
    digests = materialize(digests, "records").frame
    responses = digests.where(col("record_type") == "response")
    payload_cols = ["payload_bytes", "payload_digest"]
    revisits = digests.where(col("record_type") == "revisit").drop(*payload_cols)
    originals = (
        responses.join(revisits.select("holder").distinct(), "holder")
        .select("holder", *payload_cols, col("page_id").alias("refers_to"))
        .distinct()
    )
    originals_lookup = materialize(originals, "revisited")
    resolved_revisits = join_lookup(
        revisits, originals_lookup, ["holder"], "left", cells_per_row=18
    )
    all_pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_pages.select("page_id", *payload_cols, "record_type", "refers_to")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[RowDict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch[start : start + _BATCH_ROWS].to_pylist()


def _to_record_batches(
    rows: Iterable[RowDict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if len(buffered_rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _write_archive(
    folder: str,
    captured: datetime,
    member_records: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = _rows(batches)
    first_page = next(pages, None)
    if first_page is None:
        return
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    name = f"pages-{TaskContext.get().partitionId():06}.wacz"
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    resources, record_count = [], 0
    with fs.open_output_stream(temp_path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as archive:
        while first_page:
            stem, index_lines = f"data-{len(resources) // 2:05}", []
            member_pages = itertools.chain(
                [first_page], itertools.islice(pages, member_records - 1)
            )
            content = _compress_records(
                member_pages, f"{stem}.warc.gz", captured, index_lines
            )
            resources.append(_add_member(archive, f"archive/{stem}.warc.gz", content))
            resources.append(
                _add_member(archive, f"indexes/{stem}.cdxj", sorted(index_lines))
            )
            record_count += len(index_lines)
            first_page = next(pages, None)
        manifest = {"profile": "data-package", "resources": resources}
        _add_member(archive, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, f"{root}/{name}")
    yield from _to_record_batches(
        [{"archive": f"{folder}/{name}", "records": record_count}], _ARCHIVES_SCHEMA
    )


def _compress_records(
    pages: Iterable[RowDict],
    file_name: str,
    captured: datetime,
    index_lines: list[bytes],
) -> Iterator[bytes]:
    """Yield each page as a separate gzip member, appending its CDXJ entry to ``index_lines``."""
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    offset = 0
    for page in pages:
        uri = warc_records.target_uri(page.pop("url"))
        record = warc_records.format_record(uri=uri, date=date, **page)
        record = gzip.compress(record, compresslevel=3, mtime=0)
        entry = {
            "url": uri,
            "filename": file_name,
            "offset": offset,
            "length": len(record),
        }
        index_lines.append(
            f"{warc_records.index_key(uri)} {timestamp} {json.dumps(entry)}\n".encode()
        )
        offset += len(record)
        yield record


def _add_member(
    archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> RowDict:
    """Write a member, using ZIP64 to allow any size, and return its manifest entry."""
    digest = hashlib.sha256()
    with archive.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": archive.getinfo(path).file_size,
    }


def _open_archive(archive: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(archive)
    return fs.open_input_file(path)


def _open_decompressed(chunks: Iterator[bytes], name: str) -> io.BufferedReader:
    stream = io.BufferedReader(ChunkStream(chunks))
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=stream))
        if name.endswith(".gz")
        else stream
    )


def _read_archive_ranges(archive: str) -> Iterator[RowDict]:
    try:
        with _open_archive(archive) as file:
            for member, *location in _locate_records(file):
                yield dict(zip(_RANGES_SCHEMA.names, (archive, member.name, *location)))
    except (ValueError, KeyError, OSError, EOFError) as error:
        raise CorruptArchiveError(f"cannot list {archive}: {error!r}") from error


def _locate_records(
    file: pa.NativeFile,
) -> Iterator[tuple[Member, str | None, int, int]]:
    members = zip_directory.read_directory(file)
    data_offsets = {}
    for member in members:
        if member.name.endswith(_WARC_SUFFIXES):
            if member.method != zip_directory.STORED:
                raise CorruptArchiveError(
                    f"{member.name} is compressed as a whole, not stored"
                )
            data_offsets[member] = zip_directory.data_offset(file, member)

    members_by_name = {
        posixpath.basename(member.name): member for member in data_offsets
    }
    unindexed = dict(data_offsets)
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for line in _open_decompressed(
            zip_directory.read_member(file, index), index.name
        ):
            json_block = line.split(b" ", 2)[-1]
            if json_block.startswith(b"{") and not line.startswith(b"!"):
                entry = json.loads(json_block)
                member = members_by_name[posixpath.basename(entry["filename"])]
                offset = int(entry["offset"])
                length = int(entry["length"])
                if not 0 <= offset < offset + length <= member.stored_bytes:
                    raise CorruptArchiveError(
                        f"{index.name} points outside {member.name}"
                    )
                unindexed.pop(member, None)
                yield member, entry.get("url"), data_offsets[member] + offset, length
    for member, start in unindexed.items():
        yield member, None, start, member.stored_bytes


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, ranges in itertools.groupby(
        _rows(batches), lambda row: row["archive"]
    ):
        try:
            with _open_archive(archive) as file:
                yield from _to_record_batches(
                    _read_range_records(file, _coalesce_ranges(ranges)), _RECORDS_SCHEMA
                )
        except (ValueError, OSError, EOFError) as error:
            raise CorruptArchiveError(f"cannot read {archive}: {error!r}") from error


def _coalesce_ranges(ranges: Iterator[RowDict]) -> Iterator[RowDict]:
    """Merge adjacent or overlapping byte ranges. The input must be sorted by offset."""
    current_range = next(ranges)
    for next_range in ranges:
        relative_offset = next_range["offset"] - current_range["offset"]
        if relative_offset > current_range["length"]:
            yield current_range
            current_range = next_range
        else:
            current_range["length"] = max(
                current_range["length"], relative_offset + next_range["length"]
            )
    yield current_range


def _read_range_records(
    file: pa.NativeFile, ranges: Iterable[RowDict]
) -> Iterator[RowDict]:
    for byte_range in ranges:
        chunks = zip_directory.read_range(
            file, byte_range["offset"], byte_range["length"]
        )
        for record in warc_records.parse_records(
            _open_decompressed(chunks, byte_range["member"])
        ):
            yield {"archive": byte_range["archive"], **record._asdict()}
