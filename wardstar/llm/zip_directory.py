"""Locate the members of a ZIP file from its central directory, using only range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# ZIP record signatures and struct layouts. Fields that the reader does not need are skipped.
END_OF_CENTRAL_DIRECTORY = (b"PK\x05\x06", "<6xHIIH")
ZIP64_LOCATOR = (b"PK\x06\x07", "<4xQ4x")
ZIP64_END = (b"PK\x06\x06", "<28xQQQ")
CENTRAL_HEADER = (b"PK\x01\x02", "<4xHH8xIIHHH8xI")
LOCAL_HEADER = (b"PK\x03\x04", "<22xHH")
ZIP64_EXTRA, IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8
MAX_COMMENT = 0xFFFF

READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or inconsistent with its directory or index."""


class Member(NamedTuple):
    name: str
    method: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return its members keyed by name."""
    count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    position = 0
    members = {}
    for _ in range(count):
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _unpack(CENTRAL_HEADER, directory, position)
        )
        name_start = position + _record_size(CENTRAL_HEADER)
        extra_start = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, stored_size, header_offset], extra
        )
        members[name] = Member(name, method, stored_size, header_offset)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = read_range(file, member.header_offset, _record_size(LOCAL_HEADER))
    return member.header_offset + len(header) + sum(_unpack(LOCAL_HEADER, header))


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.stored_size, READ_BYTES):
        chunk = read_range(
            file, start + bytes_read, min(READ_BYTES, member.stored_size - bytes_read)
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or offset + length > file.size():
        raise CorruptArchiveError(
            f"bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the directory's entry count, size and offset, using the ZIP64 record if present."""
    tail_size = min(
        file.size(),
        _record_size(ZIP64_LOCATOR)
        + _record_size(END_OF_CENTRAL_DIRECTORY)
        + MAX_COMMENT,
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also appear in the ZIP comment, so check that the comment ends at EOF.
    eocd_offset = len(tail)
    while (eocd_offset := tail.rfind(END_OF_CENTRAL_DIRECTORY[0], 0, eocd_offset)) >= 0:
        comment_length = (
            len(tail) - eocd_offset - _record_size(END_OF_CENTRAL_DIRECTORY)
        )
        if (
            comment_length >= 0
            and _unpack(END_OF_CENTRAL_DIRECTORY, tail, eocd_offset)[-1]
            == comment_length
        ):
            break
    else:
        raise CorruptArchiveError("there is no end of central directory")

    locator_offset = eocd_offset - _record_size(ZIP64_LOCATOR)
    if locator_offset < 0 or not tail.startswith(ZIP64_LOCATOR[0], locator_offset):
        return _unpack(END_OF_CENTRAL_DIRECTORY, tail, eocd_offset)[:3]
    (offset,) = _unpack(ZIP64_LOCATOR, tail, locator_offset)
    return _unpack(ZIP64_END, read_range(file, offset, _record_size(ZIP64_END)))


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, in order."""
    overflow_count = values.count(IN_ZIP64_EXTRA)
    position = 0
    while overflow_count and position + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, position)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == IN_ZIP64_EXTRA else value
                for value in values
            ]
        position += 4 + size
    return values


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _unpack(record_spec: tuple[bytes, str], data: bytes, position: int = 0) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, position) or position + _record_size(
        record_spec
    ) > len(data):
        raise CorruptArchiveError(f"expected the ZIP record {signature!r}")
    return struct.unpack_from(layout, data, position + len(signature))
