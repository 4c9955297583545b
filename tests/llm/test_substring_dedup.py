"""Repeated passages and the suffix array, against brute force."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm import substring_dedup
from wardstar.llm.corpus import select_id_and_text
from wardstar.llm.substring_dedup import WindowPartitioner, remove_repeated_passages
from wardstar.llm.suffix_array import sort_suffixes


def brute_force_substring_dedup(rows, length):
    seen, result = set(), []
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    for doc_id, data in texts:
        spans = []
        for start in range(len(data) - length + 1):
            if data[start : start + length] not in seen:
                seen.add(data[start : start + length])
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        edges = [0, *(edge for span in spans for edge in span), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        result.append((doc_id, len(data), spans, kept))
    return result


def assert_matches_brute_force(spark, rows, length=100):
    found = remove_repeated_passages(
        create_documents_df(spark, rows), min_bytes=length
    ).collect()
    plain = [
        (a, b, [tuple(span) for span in spans], bytes(kept))
        for a, b, spans, kept in found
    ]
    assert_same_rows(plain, brute_force_substring_dedup(rows, length))


def generate_overlapping_documents(seed, count):
    """Documents sewn from overlapping cuts of a few passages, periodic text and their own words."""
    draw = random.Random(seed)
    passages = [generate_text(number, 90) for number in range(6)] + [
        "ab" * 200,
        "xyz-" * 100,
    ]

    def patch_of_text():
        start = draw.randrange(150)
        cut = draw.choice(passages)[start : start + draw.randrange(300)]
        return cut + generate_text(draw.getrandbits(40), draw.randrange(8))

    return [
        (n, "".join(patch_of_text() for _ in range(draw.randrange(5))))
        for n in range(count)
    ]


@given(st.lists(st.integers(0, 2), max_size=120), st.integers(1, 40))
def test_suffixes_are_sorted_and_share_a_pointer_only_if_equal(values, depth):
    data = bytes(values)
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(data)))
    whole = [start for start in suffixes if start + depth <= len(data)]
    prefixes = [data[start : start + depth] for start in whole]
    assert prefixes == sorted(prefixes)
    assert (
        len({*zip(prefixes, pointers[whole])})
        == len({*prefixes})
        == len({*pointers[whole]})
    )


@pytest.mark.parametrize("length", [2, 7, 30, 100])
def test_overlapping_repeats(spark, length):
    assert_matches_brute_force(
        spark, generate_overlapping_documents(length, 200), length
    )


def test_a_repeat_of_99_bytes_stays_and_one_of_100_goes(spark):
    passage = random.Random(0).randbytes(50).hex()
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage[:99]})"),
        (3, f"[{passage}]"),
        (4, "z" * 101),
    ]
    cleaned = remove_repeated_passages(create_documents_df(spark, rows))
    kept = {row.doc_id: row.kept_bytes for row in cleaned.collect()}
    assert kept == {1: rows[0][1].encode(), 2: rows[1][1].encode(), 3: b"[]", 4: b"z"}


def test_matches_do_not_cross_documents(spark):
    passage = random.Random(1).randbytes(80).hex()
    assert_matches_brute_force(
        spark, [(1, passage[:80]), (2, passage[80:]), (3, passage)]
    )


def test_odd_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


def test_a_single_byte_is_no_passage(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_passages(create_documents_df(spark, []), min_bytes=1)


def test_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_crowded_buckets_and_tiny_blocks_change_nothing(spark):
    line = generate_text(-1, 12)
    rows = generate_overlapping_documents(3, 100)
    rows += [
        (n, f"{generate_text(n, 15)} {line} {generate_text(n % 9, 15)}")
        for n in range(100, 300)
    ]
    tiny = {
        "BLOCK_BYTES": 4_000,
        "SLAB_WINDOWS": 300,
        "FOLDED_RUNS": 50,
        "SORTED_BYTES": 2_000,
    }
    with patch.multiple(substring_dedup, CROWD_SAMPLE=1.0, **tiny):
        texts = select_id_and_text(create_documents_df(spark, rows), "doc_id", "text")
        assert substring_dedup._find_skewed_buckets(texts, WindowPartitioner(100))
        assert_matches_brute_force(spark, rows)
