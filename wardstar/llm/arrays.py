"""Executor-side helpers shared by the operators: size-bounded batches and flat Arrow views."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MEGABYTE = 1 << 20

# Fixed per-row overhead, so that a block of empty texts is still bounded in size.
ROW_BYTES = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, emitting each block once it reaches or exceeds `block_bytes`."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                np.diff(flatten_bytes(batch[column])[1]) + ROW_BYTES
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                block = _concat_batches(buffered)
                buffered = []
                remaining_bytes = block_bytes
                yield block
    if buffered:
        yield _concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine pairs into order-dependent 64-bit hashes. The odd multiplier is 2^64 / golden ratio."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
