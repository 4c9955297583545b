"""Format and parse WARC 1.1 records (ISO 28500), and resolve archive paths to file systems."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import fs

from wardstar.llm.zip_directory import CorruptArchiveError

# Extension fields for a record's page ID and, on a revisit, the page ID of the original response.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record with lowercase header field names."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse a WARC record. For HTTP messages, the payload is the raw body as transferred."""
    if not data.startswith(b"WARC/"):
        raise CorruptArchiveError("expected a WARC record")
    fields, body = _parse_head(data)
    length = fields.get("content-length", "")
    if not length.isdigit() or int(length) > len(body):
        raise CorruptArchiveError("a record is shorter than its header says")
    block = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, *_parse_head(block))
    return WarcRecord(fields, {}, block)


def _parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
