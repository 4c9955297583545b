"""Write pages as ZIP-packaged web archives (WACZ), deduplicating payloads with revisit records."""

from __future__ import annotations

import gzip
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm import arrays
from wardstar.llm import warc_records as warc
from wardstar.operators.joins import lookup
from wardstar.scratch import materialize, scratch_scope

MANIFEST_NAME = "packages.parquet"
MANIFEST_SCHEMA = "package string, records long"
ARCHIVE_NAME = "data.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Each package's index is sorted in memory, so limit the record count as well as the byte size.
MAX_PACKAGE_RECORDS = 200_000
GZIP_LEVEL = 1


def write_packages(
    pages: DataFrame,
    target: str,
    *,
    captured_at: datetime = datetime(2025, 2, 28),
    min_revisit_bytes: int = 0,
    package_bytes: int = 1024 * arrays.MEGABYTE,
) -> DataFrame:
    """Archive rows of `page_id`, `url` and `html` in a new folder, and return its manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is
    written as a response and the rest as revisits. `captured_at` is in UTC. Each task writes its
    own uniquely named packages. The manifest lists a `package` only if its task succeeded, so
    orphaned files from a lost executor are never read.

    Null `html` is treated as empty, and a missing URL is replaced with a `urn:page:` URI. Every
    row produces a record. Rows with a null ID, or the same ID as the original response, are
    written as responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = arrays.rebatch_by_size(batches, "payload", arrays.MEGABYTE)
        rows = (row for batch in resized_batches for row in batch.to_pylist())
        for first_row in rows:
            path = f"{target}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                path, chain([first_row], rows), date, package_bytes
            )
            yield pa.record_batch({"package": [path], "records": [record_count]})

    with scratch_scope(spark):
        revisits = _find_revisits(
            pages.filter(F.length("payload") >= min_revisit_bytes)
        )
        joined = pages.join(revisits, ["page_id", "content"], "left")
        joined.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{target}/{MANIFEST_NAME}"
        )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/{MANIFEST_NAME}")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate page to the ID and URL of its `original`, without shuffling payloads."""
    keys = materialize(pages.filter(F.col("page_id").isNotNull()).drop("payload"))
    originals = keys.groupBy("content").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = lookup(
        keys.drop("url"), originals.filter("copies > 1").drop("copies"), "content"
    )
    return materialize(duplicates.filter("page_id != original.page_id").distinct())


def _write_package(
    path: str, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write pages up to the package's size or record limit, and return the number written."""
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"}) + "\n"]
    timestamp = "".join(filter(str.isdigit, date))

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            fields, block = _build_record(page, date)
            compressed = gzip.compress(
                warc.format_record(fields, block), GZIP_LEVEL, mtime=0
            )
            url = fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": "200",
                "digest": fields["WARC-Payload-Digest"],
                "offset": offset,
                "length": len(compressed),
                "filename": ARCHIVE_NAME,
            }
            index_lines.append(
                f"{_build_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
            )
            page_lines.append(json.dumps({"url": url, "ts": date}) + "\n")
            offset += len(compressed)
            yield compressed
            if offset >= package_bytes or len(index_lines) >= MAX_PACKAGE_RECORDS:
                return

    file_system, fs_path = warc.resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    with (
        file_system.open_output_stream(fs_path, buffer_size=arrays.MEGABYTE) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package,
    ):
        resources = [
            _add_member(package, f"archive/{ARCHIVE_NAME}", generate_records()),
            _add_member(
                package, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
            ),
            _add_member(package, "pages/pages.jsonl", ["".join(page_lines).encode()]),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for `datapackage.json`."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's WARC fields and content block. Revisits keep the HTTP header but no body."""
    payload = page["payload"]
    original = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc.format_head("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _generate_record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc.payload_digest(payload)}",
        warc.PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _generate_record_id(original, page["content"]),
        "WARC-Refers-To-Target-URI": _build_target_uri(original),
        "WARC-Refers-To-Date": date,
        warc.REFERS_TO_PAGE_ID: original["page_id"],
    }
    return fields | revisit_fields, http_header


def _build_target_uri(page: dict) -> str:
    """Percent-encode whitespace and other URL characters that would break a header or index line."""
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _generate_record_id(page: dict, content_hash: bytes) -> str:
    name = f"{page['page_id']} {page['url']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_surt_key(url: str) -> str:
    """Build a SURT key, reversing the host labels so a site's pages sort together in the index."""
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
