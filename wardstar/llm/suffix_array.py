"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from wardstar.llm import arrays

# The initial buckets group suffixes by their first machine word.
WORD_BYTES = 8


def compute_prefix_keys(data: np.ndarray, num_bytes: int) -> np.ndarray:
    """Encode the first `num_bytes` (at most 8) of each suffix as an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return words >> np.uint64(8 * (WORD_BYTES - num_bytes))


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` bytes, and each suffix's bucket pointer.

    A pointer is the suffix array index at which the suffix's bucket starts. Two suffixes of at
    least `depth` bytes have the same pointer if and only if their first `depth` bytes are equal.

    Each unresolved bucket is sorted by the pointers of the suffixes at a later offset, and split
    where they differ. Those pointers reflect all earlier refinement, so each pass doubles the
    sorted depth. Singleton buckets are fully resolved and are skipped in later passes.
    """
    suffixes = np.arange(len(data))
    pointers = np.full(len(data) + depth, -1)
    sorted_depth = min(WORD_BYTES, depth)
    unresolved = _refine_buckets(
        suffixes, pointers, suffixes.copy(), compute_prefix_keys(data, sorted_depth)
    )
    while sorted_depth < depth and len(unresolved):
        offset = min(sorted_depth, depth - sorted_depth)
        suffix_starts = suffixes[unresolved]
        keys = (
            pointers[suffix_starts] * (len(data) + 1) + pointers[suffix_starts + offset]
        )
        unresolved = _refine_buckets(suffixes, pointers, unresolved, keys)
        sorted_depth += offset
    return suffixes, pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at `indices` into one bucket per key and return the unresolved indices."""
    order = keys.argsort()
    sorted_suffixes = suffixes[indices[order]]
    is_bucket_start = arrays.is_run_start(keys[order])
    suffixes[indices] = sorted_suffixes
    pointers[sorted_suffixes] = np.maximum.accumulate(indices * is_bucket_start)
    return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]
