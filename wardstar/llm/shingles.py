"""Task-local helpers for word shingling, MinHash, Jaccard similarity and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardstar.llm import arrays

SIGNATURE_LENGTH = 128

# Multiplying by an odd number permutes the 32-bit integers; each multiplier gives one MinHash.
PERMUTATIONS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)
MATRIX_COLUMNS = 2048


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams, where n is `words`.

    Text is lowercased and split on whitespace. A text with fewer than `words` words, including an
    empty one, produces a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts)))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    lengths = word_lists.value_lengths().to_numpy()
    starts = arrays.lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.spread(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = padded
    for shift in range(1, words):
        hashes = arrays.combine_hashes(hashes[:-1], padded[shift:])

    ends = starts[:-1] + np.maximum(lengths - words + 1, 1)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[arrays.is_run_start(shingles)] for shingles in sorted_hashes]


def compute_minhash_signature(
    shingles: np.ndarray, length: int = SIGNATURE_LENGTH
) -> np.ndarray:
    """Return the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    batch_minima = [
        np.outer(PERMUTATIONS[:length], hashes[start : start + MATRIX_COLUMNS]).min(
            axis=1
        )
        for start in range(0, len(hashes), MATRIX_COLUMNS)
    ]
    return np.minimum.reduce(batch_minima)


def compute_jaccard_matrix(
    left: list[np.ndarray], right: list[np.ndarray] | None = None
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the left and right sets.

    If `right` is omitted, the left sets are compared with one another and the diagonal is 0.
    """
    shingle_sets = left + (right or [])
    left_slice = slice(len(left))
    right_slice = slice(len(left) if right else 0, None)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    order = hashes.argsort()
    is_run_start = arrays.is_run_start(hashes[order])
    # Only shingles that occur in multiple sets need a column in the incidence matrix.
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(sizes))[
        order[is_shared]
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sizes[left_slice]), len(sizes[right_slice])))
    for first_column in range(0, columns.max(initial=-1) + 1, MATRIX_COLUMNS):
        start, end = columns.searchsorted([first_column, first_column + MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        intersections += incidence[left_slice] @ incidence[right_slice].T
    if not right:
        np.fill_diagonal(intersections, 0)
    return intersections / (
        sizes[left_slice, None] + sizes[right_slice] - intersections
    )


def find_component_min_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, given edges as row index pairs."""
    unique_ids, row_to_node = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = row_to_node[left]
    right = row_to_node[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return unique_ids[roots[row_to_node]]
