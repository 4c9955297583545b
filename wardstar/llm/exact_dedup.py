"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Records are spilled to shared scratch storage and partitioned into buckets by content hash. Buckets
that fit in memory are deduplicated with an open-addressing hash table. Oversized buckets are
spilled again and repartitioned with a new hash until all fit. Hashes only select buckets and slots:
equality is always confirmed by a full byte comparison.

Duplicates within a block are pre-aggregated into one record before each spill. This handles skew:
even a text that makes up a third of the corpus is reduced at every level, and its document ids are
never collected in a single task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm import arrays
from wardstar.llm.corpus import (
    filter_and_deduplicate,
    get_shuffle_partitions,
    select_id_and_text,
    materialize_and_clean_up,
)
from wardstar.operators.joins import lookup
from wardstar.scratch import materialize

# `members` holds the ids of the documents, or previous-level records, aggregated into a record.
PARTIAL_GROUPS_SCHEMA = "members array<long>, first_id long, copies long, content binary, hash long, size long"
DEDUP_RESULT_SCHEMA = (
    "member long, keep_id long, group_size long, kept boolean, text_sha256 string"
)

# Matches runs of ASCII whitespace that are not already a single space.
COLLAPSIBLE_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Buckets are sized to be half full, and always fit a few records regardless of record size, so
# that every recursion level makes progress.
BUCKET_FILL_FACTOR = 0.5
MIN_BUCKET_RECORDS = 8
BUCKETS_PER_PARTITION = 4


def find_exact_duplicates(
    documents: DataFrame,
    *,
    collapse_white_space: bool = True,
    bucket_bytes: int = 16 * arrays.MEGABYTE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find groups of documents with identical text.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    By default, runs of ASCII whitespace are collapsed to one space before comparing and hashing.
    Null text is treated as empty. Exactly one row per group is kept, even among identical rows: the
    one with the smallest id, with nulls sorted last. Other columns are ignored.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_size(batches, "text", bucket_bytes):
            texts = block["text"]
            records = {
                "member": block["doc_id"],
                "first_id": block["doc_id"],
                "copies": np.ones(block.num_rows, np.int64),
                "content": (
                    _collapse_whitespace(texts)
                    if collapse_white_space
                    else texts.cast(pa.binary())
                ),
            }
            yield from _aggregate_duplicates(pa.table(records), level=0).to_batches()

    partial_groups = select_id_and_text(documents, id_column, text_column).mapInArrow(
        pre_aggregate, PARTIAL_GROUPS_SCHEMA
    )
    results = materialize_and_clean_up(
        partial_groups.sparkSession, lambda: _settle(partial_groups, 0, bucket_bytes)
    )
    return results.withColumnRenamed("member", "doc_id")


def drop_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their columns unchanged.

    Each row is compared on its own text, even if its id is null or duplicated. Among duplicates
    that also share an id, an arbitrary one is kept.
    """
    results = find_exact_duplicates(
        documents, id_column=id_column, text_column=text_column
    )
    keys_to_keep = results.filter("kept").select("doc_id", "text_sha256")
    normalized_text = F.regexp_replace(
        F.coalesce(documents[text_column], F.lit("")),
        COLLAPSIBLE_WHITESPACE_PATTERN,
        " ",
    )
    key_columns = [documents[id_column].cast("long"), F.sha2(normalized_text, 256)]
    return filter_and_deduplicate(documents, key_columns, keys_to_keep, "left_semi")


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    mask = (2 << len(contents).bit_length()) - 1
    slots: list[int | None] = [None] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, content_hash) in enumerate(zip(contents, hashes)):
        slot = content_hash & mask
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _settle(folded: DataFrame, level: int, bucket_bytes: int) -> DataFrame:
    """Spill and recursively deduplicate pre-aggregated records, returning one result per member."""
    # Materialise the generated ids before using them, so that a task retry cannot change them.
    spilled = materialize(folded.withColumn("member", F.monotonically_increasing_id()))
    record_bytes = F.least(
        F.col("size") + arrays.ROW_BYTES, F.lit(bucket_bytes / MIN_BUCKET_RECORDS)
    )

    def assign_bucket(key: str, total_bytes: float, min_buckets: int = 1) -> Column:
        num_buckets = max(
            math.ceil(total_bytes / (BUCKET_FILL_FACTOR * bucket_bytes)), min_buckets
        )
        return F.pmod(F.xxhash64(key), F.lit(num_buckets))

    total_bytes = spilled.agg(F.sum(record_bytes)).first()[0] or 0
    min_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(folded.sparkSession)
    records = spilled.withColumn(
        "bucket", assign_bucket("hash", total_bytes, min_buckets)
    )
    records = records.drop("members")
    bucket_sizes = records.groupBy("bucket").agg(F.sum(record_bytes).alias("load"))
    oversized_buckets = bucket_sizes.filter(F.col("load") > bucket_bytes)

    if oversized_bytes := oversized_buckets.agg(F.sum("load")).first()[0]:
        oversized_buckets = materialize(oversized_buckets.select("bucket"))
        # A content hash cannot split up duplicates, so pre-aggregate them in random blocks first.
        reaggregated = (
            lookup(records, oversized_buckets, "bucket", "left_semi")
            .withColumn("bucket", assign_bucket("member", oversized_bytes))
            .groupBy("bucket")
            .applyInArrow(
                lambda block: _aggregate_duplicates(block, level + 1),
                PARTIAL_GROUPS_SCHEMA,
            )
        )
        small_bucket_records = lookup(records, oversized_buckets, "bucket", "left_anti")
        results = small_bucket_records.groupBy("bucket").applyInArrow(
            _resolve_bucket, DEDUP_RESULT_SCHEMA
        )
        results = results.unionByName(_settle(reaggregated, level + 1, bucket_bytes))
    else:
        results = records.groupBy("bucket").applyInArrow(
            _resolve_bucket, DEDUP_RESULT_SCHEMA
        )

    resolved = (
        spilled.select("member", "members").join(results, "member").drop("member")
    )
    return resolved.select(
        "*", F.posexplode("members").alias("place", "member")
    ).select(
        "member",
        "keep_id",
        "group_size",
        (F.col("kept") & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
    )


def _aggregate_duplicates(records: pa.Table, level: int) -> pa.Table:
    """Aggregate a block to one record per distinct content, with members ordered by `first_id`."""
    records = records.sort_by("first_id")
    contents = records["content"].to_pylist()
    hashes = [
        xxhash.xxh3_64_intdigest(content, seed=level) >> 1 for content in contents
    ]
    first_indices = find_first_occurrences(contents, hashes)
    order = np.argsort(first_indices, kind="stable")
    starts = np.flatnonzero(arrays.is_run_start(first_indices[order]))
    unique_indices = order[starts]
    members = records["member"].take(order).combine_chunks()
    aggregated = {
        "members": arrays.build_list_array(members, np.append(starts, len(order))),
        "first_id": records["first_id"].take(unique_indices),
        "copies": np.add.reduceat(records["copies"].to_numpy()[order], starts),
        "content": records["content"].take(unique_indices),
        "hash": np.array(hashes, np.int64)[unique_indices],
        "size": np.array([len(contents[index]) for index in unique_indices], np.int64),
    }
    return pa.table(aggregated)


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    """Return each record's deduplication result. The bucket must hold all of its duplicates."""
    bucket = bucket.sort_by([("first_id", "ascending"), ("member", "ascending")])
    contents = bucket["content"].to_pylist()
    first_indices = find_first_occurrences(contents, bucket["hash"].to_pylist())
    group_sizes = np.zeros(len(first_indices), np.int64)
    np.add.at(group_sizes, first_indices, bucket["copies"].to_numpy())
    results = {
        "member": bucket["member"],
        "keep_id": bucket["first_id"].take(first_indices),
        "group_size": group_sizes[first_indices],
        "kept": first_indices == np.arange(len(first_indices)),
        "text_sha256": [hashlib.sha256(content).hexdigest() for content in contents],
    }
    return pa.table(results)


def _collapse_whitespace(texts: pa.Array) -> pa.BinaryArray:
    """Replace each run of ASCII whitespace with a single space."""
    data, offsets = arrays.flatten_bytes(texts)
    data = np.where((data >= 0x09) & (data <= 0x0D), np.uint8(0x20), data)
    is_space = data == 0x20
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    removed_before = np.flatnonzero(is_extra_space).searchsorted(offsets)
    return arrays.build_binary_array(
        data[~is_extra_space[:-1]], offsets - removed_before
    )
