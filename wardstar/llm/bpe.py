"""Byte-level BPE that vectorises merges across a corpus instead of encoding word by word.

Each task takes a large block of the corpus and concatenates its distinct words into one linked
list of bytes. An inverted index maps each mergeable token pair to the positions where it occurs.
Merges are applied in rank order, each to all its positions at once, and only the pairs adjacent to
a merged position are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from wardstar.llm import arrays
from wardstar.llm.chunks import tokenize_chunks, tokenize_distinct
from wardstar.llm.corpus import select_id_and_text

# Standard byte-level pre-tokenizer pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, decoded binary"

NO_TOKEN = -1
DECODE_BATCH_ROWS = 256


class Vocabulary:
    """BPE tokens indexed by rank. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = np.append(self._pair_keys(left, right), np.iinfo(np.int64).max)
        self._merged = np.append(merged, np.int32(NO_TOKEN))
        self.part_of_earlier_token = {*left[merged < left], *right[merged < right]}

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NO_TOKEN` if the pair cannot merge."""
        keys = self._pair_keys(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], NO_TOKEN)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    block_bytes: int = 8 * arrays.MEGABYTE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, encoding each match of `pattern` separately.

    No special tokens are used. Null or empty text yields no ids. Null and duplicate document ids
    pass through, and other columns are ignored. `block_bytes` limits memory use without affecting
    the result. With `round_trip`, the same tasks also `decode` the ids, which avoids a second
    Python worker.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = partial(
            _encode_texts, broadcast_vocab.value, _build_pre_tokenizer(pattern)
        )
        for block in arrays.rebatch_by_size(batches, "text", block_bytes):
            texts = block["text"]
            ids = (
                tokenize_chunks(texts, tokenize)
                if pattern == SPLIT_PATTERN
                else tokenize(texts)
            )
            encoded = pa.record_batch({"doc_id": block["doc_id"], "ids": ids})
            yield from (
                _decode_batches(broadcast_vocab.value.tokens, [encoded])
                if round_trip
                else [encoded]
            )

    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(
        encode_blocks, DECODED_SCHEMA if round_trip else ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, returning `doc_id`, `ids` and `decoded`.

    `decoded` is null if `ids` is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    token_ids = encoded.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<int>)")
    return token_ids.mapInArrow(
        lambda batches: _decode_batches(broadcast_tokens.value, batches), DECODED_SCHEMA
    )


def replay_merges(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Encode non-empty words as token ids. Words already in the vocabulary skip merging."""
    data, offsets = arrays.flatten_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    word_ids = (
        pc.index_in(words.view(pa.binary()), vocabulary.tokens)
        .fill_null(NO_TOKEN)
        .to_numpy()
    )
    in_vocab = word_ids != NO_TOKEN

    # A sentinel node with no token precedes and follows every word in the linked list.
    sentinel = len(data)
    tokens = np.append(vocabulary.byte_ids[data], np.int32(NO_TOKEN))
    tokens[arrays.spread(starts[in_vocab], lengths[in_vocab])] = NO_TOKEN
    tokens[starts[in_vocab]] = word_ids[in_vocab]
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = next_pos[sentinel] = prev_pos[starts] = sentinel

    index = _PairIndex(sentinel + 1)

    def index_pairs(positions: np.ndarray) -> None:
        index.put(
            positions, vocabulary.merged(tokens[positions], tokens[next_pos[positions]])
        )

    for start in range(0, sentinel, arrays.MEGABYTE):
        index_pairs(
            np.arange(start, min(start + arrays.MEGABYTE, sentinel), dtype=np.int32)
        )
    for rank, candidates in index.in_rank_order():
        if rank in vocabulary.part_of_earlier_token:
            # This may enable a lower-rank merge, which must run before the word's next candidate.
            should_merge = arrays.is_run_start(
                offsets.searchsorted(candidates, "right")
            )
            index_pairs(candidates[~should_merge])
        else:
            should_merge = _select_non_overlapping_pairs(candidates, next_pos)
        left = candidates[should_merge]
        right = next_pos[left]
        tokens[left], tokens[right] = rank, NO_TOKEN
        index.discard(right)
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        index_pairs(np.concatenate([prev_pos[left], left]))

    remaining = np.flatnonzero(tokens != NO_TOKEN)
    return arrays.build_list_array(tokens[remaining], remaining.searchsorted(offsets))


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped on read."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, NO_TOKEN, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = np.flatnonzero(ranks != NO_TOKEN)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(arrays.is_run_start(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._pending, rank)
            self._postings[rank].append(positions[start:end])

    def discard(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_TOKEN

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the index is empty."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[arrays.is_run_start(positions)]


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs to merge: in overlaps like "aaaa", the first, third and so on."""
    indices = np.arange(len(positions))
    chain_starts = indices.copy()
    chain_starts[1:][next_pos[positions[:-1]] == positions[1:]] = 0
    return (indices - np.maximum.accumulate(chain_starts)) % 2 == 0


def _build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that finds the same matches of `pattern` as the tokenizer libraries.

    `regex` recognises letters and digits that are newer than those libraries' Unicode tables.
    Characters missing from the tables are therefore matched as U+10FFFF, which is never assigned.
    """
    compiled = regex.compile(pattern)
    mask_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), "\U0010ffff").normalize_str

    def split(text: str) -> list[str]:
        is_assigned = text.isascii() or text.isprintable()
        # `findall` is much faster, but returns capture groups, if any, instead of full matches.
        if is_assigned and not compiled.groups:
            return compiled.findall(text)
        matches = compiled.finditer(text if is_assigned else mask_unassigned(text))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _encode_texts(
    vocabulary: Vocabulary, split: Callable[[str], list[str]], texts: pa.Array
) -> pa.ListArray:
    words, offsets = [], [0]
    for text in texts.to_pylist():
        words += filter(None, split(text))
        offsets.append(len(words))
    encode_words = partial(replay_merges, vocabulary)
    return tokenize_distinct(
        pa.array(words, pa.string()), np.array(offsets), encode_words
    )


def _decode_batches(
    tokens: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DECODE_BATCH_ROWS):
            rows = batch.slice(start, DECODE_BATCH_ROWS)
            yield rows.append_column("decoded", _decode_lists(tokens, rows["ids"]))


def _decode_lists(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    decoded = pc.binary_join(arrays.build_list_array(token_bytes, offsets), b"")
    return pc.if_else(id_lists.is_valid(), decoded, None)
