"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm import similarity_tiles
from wardstar.llm.jaccard_join import ChosenPathConfig, jaccard_join


def brute_force_jaccard_join(rows, threshold=0.8, shingle_words=5):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts[a] += 1
            link_counts[b] += 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles]


def assign_doc_ids(texts):
    ids = random.Random(0).sample(range(10**12), len(texts))
    return list(zip(ids, texts))


def test_clusters_transitive_chains_and_threshold_boundary(spark):
    texts = [
        replace_random_words(generate_text(n % 30, 150), n, n % 6) for n in range(150)
    ]
    texts += [
        generate_text(0, 150).upper().replace(" ", "\n "),
        *(generate_text(n, 90) for n in range(200, 260)),
    ]
    chain_words = generate_text(500, 400).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    # These pairs share 80 and 79 of 100 shingles: at the threshold and just below it.
    texts += [
        generate_text(600, 104),
        generate_text(600, 84),
        generate_text(601, 104),
        generate_text(601, 83),
    ]
    rows = assign_doc_ids(texts)
    expected = brute_force_jaccard_join(rows)
    assert [link_count for *_, link_count in expected[-4:]] == [1, 1, 0, 0]
    assert_same_rows(jaccard_join(create_documents_df(spark, rows)), expected)


def test_large_clusters_and_shared_passage_with_small_tiles_and_buckets(spark):
    texts = [
        replace_random_words(generate_text(1, 120), n, 1 + n % 3) for n in range(200)
    ] + [generate_text(1, 120)] * 150
    texts += [
        f"{generate_text(2, 60)} {generate_text(n // 2, 70)} {n}"
        for n in range(300, 500)
    ]
    rows = assign_doc_ids(texts)
    with patch.multiple(similarity_tiles, BLOCK_SETS=24):
        result_df = jaccard_join(
            create_documents_df(spark, rows), ChosenPathConfig(bucket_limit=6)
        )
    assert_same_rows(result_df, brute_force_jaccard_join(rows))


def test_disabling_link_counts_preserves_large_clusters_with_outliers_and_chains(spark):
    texts = [
        replace_random_words(generate_text(1, 120), n, 1 + n % 4) for n in range(150)
    ]
    chain_words = generate_text(2, 500).split()
    texts += [
        " ".join(chain_words[start : start + 104])
        for start in range(0, 390, 10)
        if start != 200
    ]
    rows = assign_doc_ids(
        texts + [generate_text(3, 100), generate_text(3, 99), generate_text(4, 100)]
    )
    with patch.multiple(similarity_tiles, BLOCK_SETS=16):
        result_df = jaccard_join(create_documents_df(spark, rows), count_links=False)
    assert_same_rows(result_df, [row[:2] for row in brute_force_jaccard_join(rows)])


def test_custom_threshold_and_shingle_length(spark):
    rows = assign_doc_ids(
        [replace_random_words(generate_text(n % 20, 60), n, n % 12) for n in range(120)]
    )
    result_df = jaccard_join(
        create_documents_df(spark, rows),
        ChosenPathConfig(threshold=0.5, shingle_words=2),
    )
    assert_same_rows(result_df, brute_force_jaccard_join(rows, 0.5, 2))


def test_edge_case_rows(spark):
    rows = make_edge_case_documents() + [
        (7, "two words"),
        (8, "Two  words"),
        (9, "two"),
    ]
    rows.append((10, generate_text(4, 59_000)))
    rows_with_id = [row for row in rows if row[0] is not None]
    assert_same_rows(
        jaccard_join(create_documents_df(spark, rows)),
        brute_force_jaccard_join(rows_with_id),
    )


def test_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_run_count_increases_with_depth_and_recall():
    default_config = ChosenPathConfig()
    assert (
        default_config.runs_for(1)
        < default_config.runs_for(7)
        < ChosenPathConfig(recall=0.9999).runs_for(7)
    )
    assert ChosenPathConfig(threshold=1).runs_for(20) == 1
    with pytest.raises(ValueError, match="too low"):
        ChosenPathConfig(threshold=0.01)
