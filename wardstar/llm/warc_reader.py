"""Read ZIP-packaged web archives (WACZ) without extracting them.

`read_index` parses each package's ZIP directory and indexes into a DataFrame with one row per
record, including its byte range in the package. After any filtering, `read_records` fetches only
the selected ranges, so a large package can be read by many tasks in parallel.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardstar.files import Folder
from wardstar.llm import arrays, zip_directory
from wardstar.llm import warc_records as warc
from wardstar.llm.corpus import get_shuffle_partitions
from wardstar.llm.warc_writer import MANIFEST_NAME
from wardstar.llm.zip_directory import CorruptArchiveError

INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "digest": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
GZIP_MAGIC = b"\x1f\x8b"

# Packages are split into chunks of this size; records starting in the same chunk go to one task.
READ_CHUNK_BYTES = arrays.MEGABYTE
BATCH_BYTES = 4 * arrays.MEGABYTE
BATCH_ROWS = 4096


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List `package` paths from the folder's manifest, falling back to all its WACZ files."""
    if Folder(spark, folder).has(MANIFEST_NAME):
        return spark.read.parquet(f"{folder}/{MANIFEST_NAME}").select("package")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of each `package`, skipping null and duplicate paths.

    Each `offset` is relative to the start of the package. If a package is corrupt, has no index or
    applies ZIP compression to its archives, the job fails with an error that includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        return _batch_rows(
            (entry for path in paths for entry in _read_index_entries(path)),
            INDEX_SCHEMA,
        )

    paths = packages.select("package").dropna()
    paths = paths.repartition(
        get_shuffle_partitions(paths.sparkSession), "package"
    ).distinct()
    return paths.mapInArrow(read_partition, from_arrow_schema(INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each index entry, including all its WARC header `fields`.

    A response's `payload` is validated against its SHA-1 digest. A revisit has no payload, but
    reports the size and digest of the original. `page_id` and `refers_to` are null for archives
    written by other tools.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        return _batch_rows(_fetch_records(entries), RECORDS_SCHEMA)

    # Index rows are small but expensive to process, so Spark must not coalesce the partitions.
    chunk_id = F.floor(F.col("offset") / READ_CHUNK_BYTES)
    return (
        index.select("package", "offset", "length")
        .repartition(get_shuffle_partitions(index.sparkSession), "package", chunk_id)
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
    )


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = warc.resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _read_index_entries(path: str) -> Iterator[dict]:
    with _open_package(path) as file:
        members = zip_directory.read_directory(file)
        archives = {
            name.removeprefix("archive/"): (
                zip_directory.data_offset(file, member),
                member,
            )
            for name, member in members.items()
            if name.startswith("archive/") and member.method == zip_directory.STORED
        }
        indexes = [
            n
            for n in members
            if n.startswith("indexes/") and n.endswith(INDEX_SUFFIXES)
        ]
        if not indexes:
            raise CorruptArchiveError("there is no index")
        for name in indexes:
            chunks = zip_directory.stream_member(file, members[name])
            for line in _iter_lines(
                _decompress_gzip(chunks) if name.endswith(".gz") else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield {"package": path, **_parse_index_entry(line, archives)}


def _parse_index_entry(
    line: bytes, archives: dict[str, tuple[int, zip_directory.Member]]
) -> dict:
    _, timestamp, entry_json = line.decode().split(" ", 2)
    entry = json.loads(entry_json)
    if entry["filename"] not in archives:
        raise CorruptArchiveError(f"{entry['filename']} is not a stored member")
    start, member = archives[entry["filename"]]
    offset = int(entry["offset"])
    length = int(entry["length"])
    if not 0 <= offset <= offset + length <= member.stored_size:
        raise CorruptArchiveError(f"an index entry lies outside {member.name}")
    metadata = {name: entry.get(name) for name in ("url", "mime", "digest")}
    return metadata | {
        "offset": start + offset,
        "length": length,
        "timestamp": timestamp,
    }


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for path, package_entries in groupby(entries, itemgetter("package")):
        with _open_package(path) as file:
            for entry in package_entries:
                data = zip_directory.read_range(file, entry["offset"], entry["length"])
                is_gzipped = data.startswith(GZIP_MAGIC)
                yield _record_to_row(
                    warc.parse_record(gzip.decompress(data) if is_gzipped else data)
                )


def _record_to_row(record: warc.WarcRecord) -> dict:
    fields, http_fields, payload = record
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = header_digest or None
    else:
        size = len(payload)
        digest = warc.payload_digest(payload)
        is_comparable = algorithm == "sha1" and len(header_digest) == len(digest)
        if (
            is_comparable
            and header_digest.upper() != digest
            and "transfer-encoding" not in http_fields
        ):
            raise CorruptArchiveError(
                f"the payload of {fields.get('warc-record-id')} has changed"
            )
    return {
        "page_id": _parse_int(fields.get(warc.PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get(warc.REFERS_TO_PAGE_ID.lower())),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": fields,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more concatenated gzip members."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("a compressed index is cut short")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"")
        if size >= BATCH_BYTES or len(batch) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
