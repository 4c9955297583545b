"""Test that sequence packing preserves all tokens and matches naive first-fit decreasing."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm.jobs import get_tokenizer_path
from wardstar.llm.packing import (
    TextEncoder,
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, tokenizer_name, sequence_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), sequence_length):
            piece = ids[start : start + sequence_length]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


def generate_short_documents(count):
    return [
        (n, generate_text(n, random.Random(n).randrange(120))) for n in range(count)
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, name):
    rows = make_edge_case_documents() + generate_short_documents(100)
    pieces_df = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(name), group_bytes=50_000
    )
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"), expected_pieces(rows, name, 1024)
    )
    assert max(check_sequence_lengths(pieces_df.collect()).values()) == 1024


def test_packing_is_dense_and_independent_of_input_partitioning(spark):
    def run_packing(num_partitions):
        documents_df = create_documents_df(
            spark, generate_short_documents(2_000), num_partitions
        )
        return pack_documents(
            documents_df, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), group_bytes=300_000
        ).collect()

    pieces = run_packing(2)
    assert_same_rows(pieces, run_packing(7))
    token_counts = check_sequence_lengths(pieces)
    assert token_counts.total() / (1024 * len(token_counts)) > 0.98


def test_sequences_are_assembled_and_padded(spark):
    documents_df = create_documents_df(spark, [(1, "a b c d"), (2, None), (3, "a b c")])
    pieces_df = pack_documents(
        documents_df, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), sequence_length=6
    )
    sequences_df = assemble_sequences(pieces_df, sequence_length=6, pad_id=9).orderBy(
        "sequence_id"
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.lengths)
        for row in sequences_df.collect()
    ]
    assert actual == [
        ([64, 275, 269, 288, 0, 0], [5, 1]),
        ([64, 275, 269, 0, 9, 9], [4]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_missing_text(spark, rows):
    pieces_df = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"),
        expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 1024),
    )


def test_repeated_word_is_tokenized_once_regardless_of_punctuation():
    encoder = TextEncoder(
        Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER)).to_str()
    )
    with patch.object(encoder, "_ids", side_effect=encoder._ids) as spy:
        encoder.encode(pa.array(["a ward ward, ward. ward!\nNext ward?"]))
    assert "".join(call.args[0] for call in spy.call_args_list).count("ward") == 1


def test_word_splitting_preserves_token_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer.to_str())
    # Build synthetic fuzz input from the characters that determine split boundaries.
    parts = [*"   \n\n\n\t\r\x1c\xa0''.,(@[`{_1sdtZé中", "ll", "re", "the"]
    for _ in range(300):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(40)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
