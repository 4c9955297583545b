"""Tokenise a block of texts, processing each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wardstar.llm.arrays import build_binary_array, flatten_bytes, build_list_array


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets in UTF-8: before a space adjacent to printable ASCII.

    No match of the standard byte-level split pattern crosses such a boundary, so splitting each
    side separately gives the same result as splitting the whole text.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-2] = (data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    return is_safe


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of additional safe split offsets between words and punctuation or newlines.

    These boundaries fall between an ASCII letter and a following ASCII non-letter, and after a
    newline that has printable ASCII on both sides.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_printable = (data > 0x20) & (data < 0x7F)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_safe[2:-1] |= (data[1:-1] == 0x0A) & is_printable[:-2] & is_printable[2:]
    return is_safe


def tokenize_chunks(
    texts: pa.Array,
    tokenize: Callable[[pa.Array], pa.ListArray],
    find_boundaries: Callable[[np.ndarray], np.ndarray] = safe_cuts,
) -> pa.ListArray:
    """Split each text at safe boundaries, tokenise the chunks and concatenate their tokens."""
    data, offsets = flatten_bytes(texts)
    is_boundary = find_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = build_binary_array(data, boundaries).view(pa.string())
    return tokenize_distinct(chunks, np.searchsorted(boundaries, offsets), tokenize)


def tokenize_distinct(
    chunks: pa.Array, offsets: np.ndarray, tokenize: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Tokenise each distinct chunk once, then concatenate the tokens within each offset range."""
    encoded = chunks.dictionary_encode()
    tokens = tokenize(encoded.dictionary).take(encoded.indices)
    return build_list_array(tokens.values, tokens.offsets.to_numpy()[offsets])
