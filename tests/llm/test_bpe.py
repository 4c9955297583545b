"""Test BPE encoding against tiktoken and check that decoding round-trips exactly."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from wardstar.llm import bpe
from wardstar.llm.jobs import get_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return bpe.Vocabulary.from_rank_file(get_tokenizer_path(request.param))


def build_reference_encoder(vocabulary, pattern=bpe.SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, rows, vocabulary, **options):
    reference = build_reference_encoder(
        vocabulary, options.get("pattern", bpe.SPLIT_PATTERN)
    )
    encoded_df = bpe.encode(create_documents_df(spark, rows), vocabulary, **options)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    decoded_df = (
        encoded_df if options.get("round_trip") else bpe.decode(encoded_df, vocabulary)
    )
    assert_same_rows(decoded_df, expected)


def generate_edge_case_texts(count):
    rng = random.Random(0)
    parts = [
        *" \n\t\x1c\x85 　'.=-07aeßж語🙂",
        " ",
        " ",
        "'s",
        "'ll",
        "the",
        "aaaa",
        "٣",
    ]
    return [(n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(count)]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_replay_merges_matches_tiktoken_for_arbitrary_rank_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    vocabulary = bpe.Vocabulary(ranks)
    expected = list(map(build_reference_encoder(vocabulary).encode_ordinary, words))
    assert (
        bpe.replay_merges(vocabulary, pa.array(words, pa.string())).to_pylist()
        == expected
    )


def test_round_trip_with_edge_case_rows_and_whitespace(spark, vocabulary):
    assert_round_trip(
        spark, make_edge_case_documents() + generate_edge_case_texts(3_000), vocabulary
    )


def test_round_trip_with_small_blocks_or_custom_pattern(spark, vocabulary):
    assert_round_trip(
        spark,
        generate_edge_case_texts(200),
        vocabulary,
        block_bytes=500,
        round_trip=True,
    )
    assert_round_trip(
        spark, generate_edge_case_texts(200), vocabulary, pattern=r"(\S+) ?|\s"
    )


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(spark):
    # A character's last byte merges with the next letter, digit or symbol in the same regex match.
    pairs = [
        bytes([byte, next_byte]) for byte in range(0x80, 0xC0) for next_byte in b"a1!"
    ]
    vocabulary = bpe.Vocabulary(
        BYTE_RANKS | {pair: 256 + n for n, pair in enumerate(pairs)}
    )
    code_points = [
        *range(0x80, 0x2000),
        *range(0x10000, 0x12000),
        *range(0x12000, 0x110000, 997),
    ]
    rows = [
        (code_point, "{0}a {0}1 {0}!".format(chr(code_point)))
        for code_point in code_points
    ]
    assert_round_trip(spark, rows, vocabulary, round_trip=True)


def test_empty_input(spark, vocabulary):
    assert_round_trip(spark, [], vocabulary)


def test_decode_returns_null_for_invalid_token_ids(spark):
    rows = [
        (1, [104, 105]),
        (2, None),
        (3, [104, None]),
        (4, [256]),
        (5, [-1]),
        (6, []),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = bpe.decode(encoded_df, bpe.Vocabulary(BYTE_RANKS)).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        decoded_df, [(1, b"hi"), (2, None), (3, None), (4, None), (5, None), (6, b"")]
    )
