"""Test full-table jobs on the generated corpus against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import (
    test_bpe,
    test_jaccard_join,
    test_packing,
    test_substring_dedup,
    test_warc,
)
from tests.llm.test_pii import find_reference_spans
from wardstar.definitions import load_definition
from wardstar.llm import bpe, jobs


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return [
        (doc_id, text or "")
        for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text")
    ]


def read_table_rows(folder, table, *columns):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.nearest_vectors])
def test_jobs_match_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        assert_same_rows(
            job(spark, folder), connection.sql(load_definition(job.__name__)).fetchall()
        )


def test_near_duplicates(spark, folder, texts):
    assert_same_rows(
        jobs.near_duplicates(spark, folder),
        test_jaccard_join.brute_force_jaccard_join(texts),
    )


def test_packed_sequences(spark, folder, texts):
    pieces = jobs.packed_sequences(spark, folder).collect()
    expected = test_packing.expected_pieces(texts, jobs.PACKING_TOKENIZER, 1024)
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*span, zlib.crc32(ids), token_count) for *span, token_count, ids in expected],
    )
    token_counts = test_packing.check_sequence_lengths(pieces)
    assert (
        max(token_counts.values()) == 1024
        and token_counts.total() / (1024 * len(token_counts)) > 0.99
    )


def test_repeated_passages(spark, folder, texts):
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in test_substring_dedup.brute_force_substring_dedup(
            texts, 100
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, folder), expected)


def test_archived_pages(spark, folder):
    records = test_warc.expected_records(
        read_table_rows(folder, "pages", "page_id", "url", "html")
    )
    expected = [
        (page_id, size, digest, kind, refers_to)
        for page_id, kind, refers_to, _, size, digest in records
    ]
    assert_same_rows(jobs.archived_pages(spark, folder), expected)


def test_token_round_trip(spark, folder, texts):
    vocabulary = bpe.Vocabulary.from_rank_file(
        jobs.get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    encoded = test_bpe.build_reference_encoder(vocabulary).encode_ordinary_batch(
        [row[1] for row in texts]
    )
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(texts, encoded)
    ]
    assert_same_rows(jobs.token_round_trip(spark, folder), expected)


def test_personal_data(spark, folder, texts):
    result_df = jobs.personal_data(spark, folder)
    assert len(re.findall(r"spans\(", get_physical_plan(result_df))) == 1
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in texts:
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in jobs.BASE_PII_KINDS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert rows_by_id[doc_id][1:-1] == (*counts, sha256(serialized_spans))
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)


def test_toxicity_scores_on_held_out_documents(spark, test_data):
    folder = str(test_data / "sf0.1")
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, folder, tmp_path
):
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    flipped_label_expr = (
        "IF(crc32(CAST(doc_id AS string)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(jobs.toxicity_scores(spark, path) for path in (str(tmp_path), folder))
    )


def test_shuffled_shards(spark, folder, texts):
    rows = jobs.shuffled_shards(spark, folder).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for n, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    positions = [
        (shard, slot, None) for shard in range(8) for slot in range(len(texts) // 8)
    ]
    assert_same_rows([row[4:] for row in rows], positions)
