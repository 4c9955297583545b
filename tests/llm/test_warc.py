"""Test that web archives round-trip exactly and that the reader handles third-party packages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import shutil
import zipfile
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text
from wardstar.llm import zip_directory
from wardstar.llm.warc_reader import list_packages, read_index, read_records
from wardstar.llm.warc_writer import write_packages

COMPARED_COLUMNS = [
    "page_id",
    "record_type",
    "refers_to",
    "payload",
    "payload_bytes",
    "payload_digest",
]


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(dict.fromkeys(["payload", "content", "original"], F.lit("x")))


def read_archived_records(spark, folder):
    return read_records(read_index(list_packages(spark, str(folder))))


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        } - {None}
        if (
            page_id is not None
            and page_id > min(matching_ids)
            and len(payload) >= min_revisit_bytes
        ):
            yield page_id, "revisit", min(matching_ids), None, len(
                payload
            ), sha1_base32(payload)
        else:
            yield page_id, "response", None, payload, len(payload), sha1_base32(payload)


def write_third_party_package(path, payloads, archive_compression=zipfile.ZIP_STORED):
    """Write a WACZ package with a plain WARC file and a deflated, multi-member gzip index."""
    archive, index = b"", b""
    for number, payload in enumerate(payloads):
        header = (
            f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:test:{number}\r\n"
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}\r\nContent-Length: {len(payload)}"
        )
        record = b"\r\n\r\n".join([header.encode(), payload, b""])
        entry = {
            "url": f"/{number}",
            "offset": str(len(archive)),
            "length": len(record),
        }
        index += gzip.compress(
            f"key 2020 {json.dumps(entry | {'filename': 'é.warc'})}\n".encode()
        )
        archive += record
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/é.warc", archive, archive_compression)
        package.comment = b"PK\x05\x06 is not the end of the directory"


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_with_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    # Synthetic page content that mimics WARC headers and ZIP signatures.
    adversarial_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
    rows = [
        (1, None, None),
        (2, "", ""),
        (-3, "http://a.example/ü b\r\nX: y", adversarial_html),
    ]
    rows += [
        (4, "x", adversarial_html),
        (4, "x", adversarial_html),
        (5, "x", "é"),
        (5, "x", "é"),
        (5, "y", adversarial_html),
    ]
    rows += [
        (None, None, adversarial_html),
        (6, "http://www.a.example/long", generate_text(6, 300_000)),
    ]
    output_dir = tmp_path / "two words"
    write_packages(
        create_pages_df(spark, rows),
        str(output_dir),
        min_revisit_bytes=min_revisit_bytes,
    )
    records_df = read_archived_records(spark, output_dir).select(COMPARED_COLUMNS)
    assert_same_rows(records_df, expected_records(rows, min_revisit_bytes))


def test_round_trip_with_duplicate_payload_across_packages(
    spark, tmp_path, either_plan
):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n if n % 3 else 0, 50))
        for n in range(300)
    ]
    manifest_df = write_packages(
        create_pages_df(spark, rows), tmp_path.as_uri(), package_bytes=10_000
    )
    package_paths = list(tmp_path.glob("*.wacz"))
    assert len(package_paths) == manifest_df.count() > 10
    with zipfile.ZipFile(package_paths[0]) as package:
        assert package.testzip() is None
        for member in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                member["hash"][7:]
                == hashlib.sha256(package.read(member["path"])).hexdigest()
            )

    shutil.copy(package_paths[0], tmp_path / "left-by-a-lost-task.wacz")
    assert_same_rows(
        read_archived_records(spark, tmp_path).select(COMPARED_COLUMNS),
        expected_records(rows),
    )


def test_empty_input(spark, tmp_path):
    assert read_archived_records(spark, tmp_path).collect() == []
    write_packages(create_pages_df(spark, []), str(tmp_path))
    assert read_archived_records(spark, tmp_path).collect() == []


def test_reads_selected_records_from_third_party_zip64_package(spark, tmp_path):
    path = tmp_path / "other writer.wacz"
    with patch.multiple(zipfile, ZIP64_LIMIT=10):
        write_third_party_package(path, [b"first", b"", b"third"])
    assert zip_directory.ZIP64_END[0] in path.read_bytes()
    index_df = read_index(list_packages(spark, str(tmp_path)))
    records_df = read_records(index_df.filter("url != '/0'")).select(
        "url", "page_id", "payload"
    )
    assert_same_rows(
        records_df, [("urn:test:1", None, b""), ("urn:test:2", None, b"third")]
    )


@pytest.mark.parametrize("kept", [slice(0), slice(-60), slice(9, None)])
def test_rejects_corrupt_zip_directory(tmp_path, kept):
    write_third_party_package(tmp_path / "a.wacz", [b"first"])
    # Deliberately corrupt the package by keeping only a slice of its bytes.
    corrupt_file = pa.BufferReader((tmp_path / "a.wacz").read_bytes()[kept])
    with pytest.raises(zip_directory.CorruptArchiveError):
        zip_directory.read_directory(corrupt_file)


def test_rejects_corrupt_payloads_and_deflated_archives(spark, tmp_path):
    path = tmp_path / "a.wacz"
    write_third_party_package(path, [b"first"])
    # Deliberately corrupt the payload so it no longer matches its digest.
    path.write_bytes(path.read_bytes().replace(b"first", b"frist"))
    with pytest.raises(PythonException, match="a.wacz: the payload"):
        read_archived_records(spark, tmp_path).collect()
    write_third_party_package(path, [b"first"], zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="not a stored member"):
        read_archived_records(spark, tmp_path).collect()
