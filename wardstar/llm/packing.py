"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A single shuffle distributes documents into random groups of bounded size. Each group is then
tokenised and packed independently, using a tournament tree to find the first sequence with enough
capacity in logarithmic time (Johnson, "Fast Algorithms for Bin Packing", 1974).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardstar.llm import arrays
from wardstar.llm.chunks import tokenize_chunks, safe_cuts, word_cuts
from wardstar.llm.corpus import select_id_and_text

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
TOKEN_ID_BYTES = 4

# A lane is one shuffle partition. It holds one group, or several once MAX_LANES is reached.
MAX_LANES = 1 << 17
SEQUENCES_PER_LANE = 1 << 40
LANE_FILL_FACTOR = 0.85

CHUNKS_PER_CALL = 100


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    sequence_length: int = 1024,
    eos_id: int = 0,
    group_bytes: int = 16 * arrays.MEGABYTE,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append `eos_id` to each, and pack their pieces into sequences.

    Documents are split only at multiples of `sequence_length`. Returns one row per piece:
    `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, its `sequence_id`
    and `offset` in that sequence, and its token `ids` as little-endian 32-bit integers. Sequence
    ids are not contiguous. The result depends on the rows and the seed, not on input partitioning.

    Null or empty text produces a single `eos_id` token. Rows with null or duplicate ids are still
    packed. Special token strings are encoded as ordinary text. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = select_id_and_text(documents, id_column, text_column)
    definition = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(definition.value)
        total_sequences = 0
        for group in arrays.rebatch_by_size(batches, "text", group_bytes):
            base_seq_id = (
                group["lane"][0].as_py() * SEQUENCES_PER_LANE + total_sequences
            )
            token_lists = encoder.encode(group["text"])
            pieces, num_sequences = _pack_group(
                group["doc_id"], token_lists, sequence_length, eos_id, base_seq_id
            )
            total_sequences += num_sequences
            yield pieces

    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + arrays.ROW_BYTES)).first()[0] or 1
    )
    num_partitions = min(
        math.ceil(total_bytes / (LANE_FILL_FACTOR * group_bytes)), MAX_LANES
    )
    return (
        texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("lane", F.pmod("draw", F.lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions("draw", "doc_id")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded `ids` and piece `lengths` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, sequence_length * TOKEN_ID_BYTES, padding).alias("ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are packed in input order.

    Each leaf of the tournament tree stores a bin's remaining capacity, and each internal node
    stores the maximum of its children, so one descent from the root finds the first bin that fits.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


class TextEncoder:
    """Encode text with a `tokenizers` definition, deduplicating words for byte-level tokenizers."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._is_byte_level:
            return tokenize_chunks(texts, self._encode_chunks)
        return pa.array(
            [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return tokenize_chunks(chunks, self._encode_words, word_cuts)

    def _encode_words(self, chunks: pa.Array) -> pa.ListArray:
        # Concatenate chunks where safe: the tokenizer is fastest with many chunks in one string.
        data, offsets = arrays.flatten_bytes(chunks)
        is_split_point = ~safe_cuts(data)[offsets]
        is_split_point[::CHUNKS_PER_CALL] = True
        # Split before one-byte chunks: a single space would lose the context needed to join safely.
        is_split_point[:-1] |= np.diff(offsets) == 1
        merged_chunks = arrays.build_binary_array(data, offsets[is_split_point]).view(
            pa.string()
        )
        token_ids = np.concatenate(
            [self._ids(text) for text in merged_chunks.to_pylist() or [""]]
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[token_ids])
        return arrays.build_list_array(token_ids, token_offsets.searchsorted(offsets))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return an encoder shared by a Python worker's tasks, since parsing a definition is slow."""
    return TextEncoder(definition)


def _pack_group(
    doc_ids: pa.Array,
    token_lists: pa.ListArray,
    capacity: int,
    eos_id: int,
    base_seq_id: int,
) -> tuple[pa.RecordBatch, int]:
    """Pack one group of documents and return its pieces and the number of sequences used."""
    token_ids, offsets = arrays.flatten_lists(token_lists)
    token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<i4", copy=False)
    token_counts = np.diff(offsets) + 1

    piece_offsets = arrays.lengths_to_offsets(-(-token_counts // capacity))
    doc_indices = arrays.offsets_to_parent_indices(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    seq_indices, seq_offsets = first_fit_decreasing(lengths, capacity)
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "sequence_id": base_seq_id + seq_indices,
        "offset": seq_offsets,
        "ids": arrays.build_binary_array(
            token_ids.view(np.uint8),
            arrays.lengths_to_offsets(lengths) * TOKEN_ID_BYTES,
        ),
    }
    return pa.record_batch(pieces), int(seq_indices.max()) + 1
