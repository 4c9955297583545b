"""Test Grace hash deduplication against an in-memory reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm import exact_dedup
from wardstar.llm.exact_dedup import find_exact_duplicates, find_first_occurrences


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    ]


def test_hash_collisions_do_not_merge_distinct_values():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b"], [7] * 5).tolist() == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a b ",
        " a b",
        "  a b",
        "A b",
        "a b",
        "ab",
        " ",
        " ",
    ]
    rows = list(enumerate(reversed(texts)))
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows, 1)),
        brute_force_exact_dedup(rows),
    )


def test_whitespace_normalization_can_be_disabled(spark):
    documents_df = create_documents_df(spark, [(1, "a b"), (2, "a  b"), (3, "a b")])
    result_df = find_exact_duplicates(documents_df, collapse_white_space=False)
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_edge_case_rows(spark):
    rows = make_edge_case_documents()
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows)),
        brute_force_exact_dedup(rows),
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_oversized_buckets_are_repartitioned(spark):
    rows = [(n, generate_text(0 if n % 3 == 0 else n % 250, 40)) for n in range(900)]
    rows += [
        (n, generate_text(1_000, 2_000)) for n in range(900, 930)
    ] + make_edge_case_documents()
    with patch.object(exact_dedup, "_settle", wraps=exact_dedup._settle) as spy:
        result_df = find_exact_duplicates(
            create_documents_df(spark, rows), bucket_bytes=4_000
        )
    assert spy.call_count >= 2
    assert_same_rows(result_df, brute_force_exact_dedup(rows))
