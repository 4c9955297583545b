"""Exact substring deduplication using a suffix array built per bucket.

A *window* is the first `min_bytes` bytes of a suffix. Its initial bucket is its minimizer, the
n-gram with the smallest hash. Identical windows therefore share a bucket, as does a *run* of dozens
of consecutive windows, which is shuffled as a single row (Roberts et al., "Reducing Storage
Requirements for Biological Sequence Comparison", 2004).

1. Shuffle runs by bucket without their text. A run alone in its bucket needs no further work.
2. Shuffle the remaining runs with their bytes, and refine their buckets with `suffix_array` until
   each contains only identical windows. The earliest window in each is the first occurrence.
3. In each document, remove the windows from step 2 that are not first occurrences.

Hashes are only used for partitioning; equality is checked on bytes. Texts are shuffled once, by id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm import arrays
from wardstar.llm.corpus import get_shuffle_partitions, select_id_and_text
from wardstar.llm.suffix_array import WORD_BYTES, compute_prefix_keys, sort_suffixes

CONTEXTS_SCHEMA = "bucket long, doc_id long, start long, text binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"

NGRAM_BYTES = 24
# Runs are packed into one long for the shuffle: start in the high bits, window count in the low.
RUN_BITS = 16

# Per-task batch sizes: text read, windows hashed, runs deduplicated and bytes sorted at a time.
BLOCK_BYTES = 8 * arrays.MEGABYTE
SLAB_WINDOWS = 1 << 15
FOLDED_RUNS = 1 << 17
SORTED_BYTES = 1 << 18

# A bucket is skewed if its distinct runs would make up this fraction of a task in step 2.
SKEW_THRESHOLD_FRACTION = 0.02
CROWD_SAMPLE = 0.02
MIN_SAMPLED_RUNS = 16


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by position. Matches never span documents. Each input
    row yields `doc_id`, `n_bytes`, the maximal `removed` spans (UTF-8 byte offsets, end exclusive)
    and `kept_bytes`, which may be cut in the middle of a multi-byte character.

    Null text is treated as empty, and rows with a null id are dropped. Rows with the same id are
    treated as separate documents, ordered by text. Other columns are ignored.
    """
    if not 2 <= min_bytes < 1 << RUN_BITS:
        raise ValueError(f"min_bytes must be from 2 to {(1 << RUN_BITS) - 1}")
    texts = select_id_and_text(documents, id_column, text_column).filter(
        F.col("doc_id").isNotNull()
    )
    windows = WindowPartitioner(min_bytes)
    windows = replace(windows, crowded=_find_skewed_buckets(texts, windows))

    # Offsets accumulate across rows with the same id, so (id, position) uniquely identifies a byte.
    id_spec = (
        Window.partitionBy("doc_id")
        .orderBy("text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.octet_length("text")
    texts = texts.withColumn("start", F.sum(size).over(id_spec) - size)

    shared_runs = (
        texts.mapInArrow(
            partial(_list_runs, windows),
            "bucket long, run long, doc_id long, is_shared boolean",
        )
        .withColumn("bucket_runs", F.count("*").over(Window.partitionBy("bucket")))
        .filter(F.col("is_shared") | (F.col("bucket_runs") > 1))
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("shared"))
    )
    texts = texts.join(shared_runs, "doc_id", "left")
    first_occurrences = (
        texts.mapInArrow(partial(_extract_shared_contexts, windows), CONTEXTS_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_first_occurrences, min_bytes), "doc_id long, run long"
        )
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("originals"))
    )
    return texts.join(first_occurrences, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_windows, min_bytes), RESULT_SCHEMA
    )


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a start position, window count and bucket."""

    starts: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray

    def take(self, mask: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[mask] for column in self))

    @staticmethod
    def joined(parts: Iterable[WindowRuns]) -> WindowRuns:
        return WindowRuns(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns windows to their initial buckets based only on their content.

    `crowded` lists the skewed buckets, such as one for a line found in a third of all documents.
    Their windows are assigned individually, by a hash of the whole window.
    """

    length: int
    crowded: tuple[int, ...] = ()

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[WindowRuns]:
        """Yield the runs of the texts delimited by `offsets`, in batches of bounded size.

        All windows in a run share the same occurrence of their minimizer, so they are all distinct.
        """
        parts, num_buffered = [], 0
        for chunk_start in range(0, len(data) - self.length + 1, SLAB_WINDOWS):
            chunk = data[chunk_start : chunk_start + SLAB_WINDOWS + self.length - 1]
            low, high = offsets.searchsorted(
                [chunk_start, chunk_start + len(chunk)], "right"
            )
            runs = self._slab_runs(
                chunk, np.append(offsets[low:high] - chunk_start, len(chunk))
            )
            parts.append(runs._replace(starts=runs.starts + chunk_start))
            num_buffered += len(runs.starts)
            if num_buffered >= FOLDED_RUNS:
                yield WindowRuns.joined(parts)
                parts, num_buffered = [], 0
        if num_buffered:
            yield WindowRuns.joined(parts)

    def _slab_runs(self, chunk: np.ndarray, text_ends: np.ndarray) -> WindowRuns:
        ngram_bytes = min(NGRAM_BYTES, (self.length + 1) // 2)
        hashes = _hash_ngrams(chunk, ngram_bytes)
        minimizer_positions = _sliding_argmin(hashes, self.length - ngram_bytes + 1)

        is_start = arrays.is_run_start(minimizer_positions)
        boundaries = np.concatenate([text_ends, text_ends - self.length + 1])
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        buckets = hashes[minimizer_positions[starts]].view(np.int64)
        runs = WindowRuns(starts, np.diff(starts, append=len(is_start)), buckets)
        runs = runs.take(
            starts + self.length <= text_ends[text_ends.searchsorted(starts, "right")]
        )

        is_skewed = np.isin(runs.buckets, np.array(self.crowded, np.int64))
        if not is_skewed.any():
            return runs
        skewed_starts = arrays.spread(runs.starts[is_skewed], runs.counts[is_skewed])
        rehashed = _hash_ngrams(chunk, self.length)[skewed_starts].view(np.int64)
        return WindowRuns.joined(
            [
                runs.take(~is_skewed),
                WindowRuns(skewed_starts, np.ones_like(skewed_starts), rehashed),
            ]
        )


def _hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of `size` bytes."""
    span = min(size, WORD_BYTES)
    words = compute_prefix_keys(data, span)[: len(data) - span + 1]
    hashes = arrays.combine_hashes(words, np.uint64(1))
    while span < size:
        step = min(span, size - span)
        hashes = arrays.combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every `width` consecutive hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & index_mask).view(np.int64)


def _find_skewed_buckets(
    texts: DataFrame, windows: WindowPartitioner
) -> tuple[int, ...]:
    """Find buckets with too many distinct runs for one task. This only affects performance.

    Each must make up a fixed fraction of a sample partition, which bounds the number collected.
    """
    sample = texts.sample(CROWD_SAMPLE, seed=0).withColumn(
        "start", F.lit(0).cast("long")
    )

    def list_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
            yield from _extract_contexts(windows, block)

    max_buckets = int(
        get_shuffle_partitions(texts.sparkSession) / SKEW_THRESHOLD_FRACTION
    )
    # The rollup adds a grand total row with a null bucket.
    sizes = dict(
        sample.mapInArrow(list_contexts, CONTEXTS_SCHEMA)
        .rollup("bucket")
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_RUNS)
        .orderBy(F.desc("count"))
        .take(max_buckets + 1)
    )
    total = sizes.pop(None, 0)
    return tuple(
        sorted(bucket for bucket, size in sizes.items() if size * max_buckets >= total)
    )


def _list_runs(
    windows: WindowPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every run with its bucket.

    Runs that share a bucket within a block are flagged before the shuffle. One keeps the bucket key
    so that runs from other blocks can match it; the rest are rehashed by position to avoid skew.
    """
    for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        for runs in windows.runs(data, offsets):
            doc_ids, starts = _to_document_positions(block, offsets, runs.starts)
            _, first_indices, inverse, bucket_sizes = np.unique_all(runs.buckets)
            buckets = arrays.combine_hashes(
                doc_ids.view(np.uint64), starts.view(np.uint64)
            )
            buckets = buckets.view(np.int64)
            buckets[first_indices] = runs.buckets[first_indices]
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "run": starts << RUN_BITS | runs.counts,
                    "doc_id": doc_ids,
                    "is_shared": bucket_sizes[inverse] > 1,
                }
            )


def _extract_shared_contexts(
    windows: WindowPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs that share a bucket with another run, along with their bytes."""
    for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        range_starts, range_ends = _mask_to_ranges(
            _build_window_mask(block, offsets, "shared")
        )
        doc_ids, starts = _to_document_positions(block, offsets, range_starts)
        passages = _slice_bytes(data, range_starts, range_ends + windows.length - 1)
        yield from _extract_contexts(
            windows,
            pa.record_batch({"doc_id": doc_ids, "start": starts, "text": passages}),
        )


def _extract_contexts(
    windows: WindowPartitioner, passages: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the runs in `passages` with the bytes their windows cover, deduplicated per batch."""
    data, offsets = arrays.flatten_bytes(passages["text"])
    for runs in windows.runs(data, offsets):
        doc_ids, starts = _to_document_positions(passages, offsets, runs.starts)
        texts = _slice_bytes(
            data, runs.starts, runs.starts + runs.counts + windows.length - 1
        )
        contexts = {
            "bucket": runs.buckets,
            "doc_id": doc_ids,
            "start": starts,
            "text": texts,
        }
        yield _deduplicate_contexts(pa.record_batch(contexts))


def _deduplicate_contexts(contexts: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first run per text, in corpus order. Later copies contain no first occurrences."""
    contexts = contexts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = contexts["text"].dictionary_encode().indices.to_numpy()
    return contexts.filter(arrays.is_run_start(np.maximum.accumulate(codes)))


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find first occurrences in runs sorted by bucket, a few complete buckets at a time."""
    pending: list[pa.RecordBatch] = []
    for block in arrays.rebatch_by_size(batches, "text", SORTED_BYTES):
        contexts = _deduplicate_contexts(pa.concat_batches([*pending, block]))
        in_last_bucket = contexts["bucket"].to_numpy() == block["bucket"][-1].as_py()
        pending = [contexts.filter(in_last_bucket)]
        yield from _find_first_occurrence_runs(length, contexts.filter(~in_last_bucket))
    for contexts in pending:
        yield from _find_first_occurrence_runs(length, contexts)


def _find_first_occurrence_runs(
    length: int, contexts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows, given complete buckets in corpus order."""
    _, _, inverse, bucket_sizes = np.unique_all(contexts["bucket"].to_numpy())
    for needs_sorting in (False, True):
        subset = contexts.filter((bucket_sizes[inverse] > 1) == needs_sorting)
        if not subset.num_rows:
            continue
        data, offsets = arrays.flatten_bytes(subset["text"])
        run_starts = offsets[:-1]
        counts = np.diff(offsets) - length + 1
        if needs_sorting:
            positions = arrays.spread(run_starts, counts)
            pointers = sort_suffixes(data, length)[1][positions]
            min_positions = np.full(len(data), len(data))
            np.minimum.at(min_positions, pointers, positions)
            first_seen = positions[min_positions[pointers] == positions]
            # Merge consecutive first occurrences within a context into one run.
            run_ids = (
                first_seen
                - np.arange(len(first_seen))
                + offsets.searchsorted(first_seen, "right")
            )
            run_offsets = np.flatnonzero(arrays.is_run_start(run_ids))
            run_starts = first_seen[run_offsets]
            counts = np.diff(run_offsets, append=len(first_seen))
        doc_ids, starts = _to_document_positions(subset, offsets, run_starts)
        yield pa.record_batch({"doc_id": doc_ids, "run": starts << RUN_BITS | counts})


def _remove_duplicate_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove windows that share a bucket and are not first occurrences."""
    for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        is_duplicate = _build_window_mask(block, offsets, "shared")
        is_duplicate &= ~_build_window_mask(block, offsets, "originals")
        starts, ends = _mask_to_ranges(is_duplicate)
        ends = ends + length - 1
        rows = offsets.searchsorted(starts, "right") - 1

        is_start = arrays.is_run_start(rows)
        is_start[1:] |= starts[1:] > ends[:-1]
        rows = rows[is_start]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        span_offsets = rows.searchsorted(np.arange(len(offsets)))
        removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        kept_bytes = data[~_ranges_to_mask(len(data), starts, ends)]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.build_list_array(spans, span_offsets),
                "kept_bytes": arrays.build_binary_array(
                    kept_bytes, offsets - removed_before
                ),
            }
        )


def _to_document_positions(
    block: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in the block's concatenated text to document ids and in-document positions."""
    row = offsets.searchsorted(positions, "right") - 1
    return (
        block["doc_id"].to_numpy()[row],
        block["start"].to_numpy()[row] + positions - offsets[row],
    )


def _build_window_mask(
    block: pa.RecordBatch, offsets: np.ndarray, column: str
) -> np.ndarray:
    """Return a mask over the block's concatenated text, true within the runs listed in `column`."""
    runs, list_offsets = arrays.flatten_lists(block[column])
    row = arrays.offsets_to_parent_indices(list_offsets)
    starts = (runs >> RUN_BITS) - block["start"].to_numpy()[row] + offsets[row]
    ends = starts + runs % (1 << RUN_BITS)
    in_row_bounds = (starts >= offsets[row]) & (starts < offsets[row + 1])
    return _ranges_to_mask(offsets[-1], starts[in_row_bounds], ends[in_row_bounds])


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert disjoint ranges to a boolean mask of length `size`."""
    edges = np.sort(np.concatenate([[0], starts, ends, [size]]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _mask_to_ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal true ranges in a boolean mask."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    view = memoryview(data)
    return pa.array(
        [bytes(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )
