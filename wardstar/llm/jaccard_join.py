"""Jaccard similarity self-join over word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Each run starts with all sets in one bucket. A bucket is partitioned on sampled MinHash tokens,
   with enough branches that a similar pair shares one child bucket on average. Small buckets are
   compared by brute force on sketches, and large ones are split again. Runs are repeated until the
   target recall is reached.
3. Candidates are grouped into connected components, where `similarity_tiles` verifies them exactly.

The full set of pairs is never materialised: tasks return only spanning links and counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm import arrays, shingles
from wardstar.llm.corpus import (
    disable_broadcast,
    filter_and_deduplicate,
    select_id_and_text,
    materialize_and_clean_up,
)
from wardstar.llm.shingles import SIGNATURE_LENGTH
from wardstar.llm.similarity_tiles import all_links, spanning_links
from wardstar.operators.graphs import connected_components
from wardstar.operators.joins import lookup, union_all
from wardstar.scratch import materialize

SKETCH_SCHEMA = "doc_id long, variant long, digest binary, size int, sketch binary"
BLOCK_BYTES = 4 * arrays.MEGABYTE
PAIR_BATCH_SIZE = 1 << 18

# Each split requires a shuffle, so partition on several tokens at once.
SPLIT_TOKENS = 4
PLANNED_SPLITS = 2
# Fraction of the false negative budget allocated to sketch comparison.
SKETCH_FALSE_NEGATIVE_RATE = 0.001


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join configuration and the probabilities derived from it.

    `recall` applies to the worst case: a pair exactly at the threshold, at the maximum split depth.
    Pairs that are more similar, or whose first buckets are already small, are missed far less
    often. A bucket of up to `bucket_limit` sets is cheaper to brute-force than to shuffle again.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_limit: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), shingle_words over 0"
            )
        if self.min_agreement == 0:
            raise ValueError(
                "the threshold is too low for sketches to reach that recall"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a pair to be verified exactly."""
        max_miss_prob = (1 - self.recall) * SKETCH_FALSE_NEGATIVE_RATE
        return sum(
            miss_prob <= max_miss_prob
            for miss_prob in accumulate(self._agreement_chances())
        )

    def runs_for(self, num_splits: int) -> int:
        """Return the number of runs needed to reach the target recall at the given split depth."""
        similarity = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        branches, extra_branch_prob = divmod(self.threshold**-SPLIT_TOKENS, 1)
        miss_prob = np.zeros_like(similarity)
        for _ in range(num_splits):
            branch_miss_prob = 1 - similarity**SPLIT_TOKENS * (1 - miss_prob)
            miss_prob = branch_miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        miss_prob[: self.min_agreement] = 1
        pmf = self._agreement_chances()
        return next(
            runs for runs in count(1) if pmf @ miss_prob**runs <= 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def jaccard_join(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    *,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` for each.

    Two documents are linked if the similarity of their shingle sets (see `compute_shingle_sets`)
    meets the threshold. `n_links` counts all linked documents, including exact duplicates.
    `class_id` is the smallest id in the connected component. There are no false positive links.
    Counting links is quadratic in the number of distinct texts in a cluster; disabling
    `count_links` produces the same clusters at much lower cost.

    Null text is treated as empty, and texts without words are duplicates of each other. Rows with
    a null id are excluded. Rows that share an id are treated as one document, using the text with
    the smallest hash. Other columns are ignored.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    return _materialize_clusters(texts, config, count_links).drop("variant")


def drop_near_duplicates(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, with all its columns.

    Only confirmed near duplicates are dropped, so rows excluded from the join are retained: those
    with a null id, and additional texts under a duplicate id. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    clusters = _materialize_clusters(
        select_id_and_text(documents, id_column, text_column), config, count_links=False
    )
    duplicate_keys = clusters.filter("doc_id != class_id").select("doc_id", "variant")
    text_hash = F.xxhash64(F.coalesce(documents[text_column], F.lit("")))
    key_columns = [documents[id_column].cast("long"), text_hash]
    return filter_and_deduplicate(documents, key_columns, duplicate_keys, "left_anti")


def _materialize_clusters(
    texts: DataFrame, config: ChosenPathConfig, count_links: bool
) -> DataFrame:
    """Materialise the join result. `variant` is the hash of the text compared for each id."""
    texts = texts.filter(F.col("doc_id").isNotNull()).withColumn(
        "variant", F.xxhash64("text")
    )
    return materialize_and_clean_up(
        texts.sparkSession, lambda: _compute_clusters(texts, config, count_links)
    )


def _compute_clusters(
    texts: DataFrame, config: ChosenPathConfig, count_links: bool
) -> DataFrame:
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, config.shingle_words), SKETCH_SCHEMA
        )
    )
    documents = _keep_first_variant(signatures.drop("sketch"))
    distinct_sets = materialize(
        documents.groupBy("digest", "size").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    sketches = signatures.join(
        disable_broadcast(distinct_sets), ["doc_id", "digest"], "left_semi"
    )
    sketches = sketches.select("doc_id", "digest", "sketch").distinct().drop("digest")

    components = connected_components(
        _find_candidate_links(materialize(sketches), config)
    )
    roots = components.select("component", "component").distinct()
    members = (
        components.union(roots)
        .toDF("doc_id", "group")
        .join(distinct_sets.drop("digest"), "doc_id")
    )
    members = _keep_first_variant(texts.join(disable_broadcast(members), "doc_id"))
    members = materialize(members.drop("variant"))

    verify_candidates = all_links if count_links else spanning_links
    links = verify_candidates(members, config.shingle_words, config.threshold)
    clusters = connected_components(links.select("doc_id", "linked_id")).toDF(
        "doc_id", "class_id"
    )
    results = distinct_sets.join(clusters, "doc_id", "left")
    output_columns = ["digest", F.coalesce("class_id", "doc_id").alias("class_id")]
    if count_links:
        link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        results = results.join(link_counts, "doc_id", "left")
        output_columns.append(
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    results = results.select(*output_columns)
    return lookup(documents.drop("size"), results, "digest").drop("digest")


def _keep_first_variant(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _compute_sketches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build sketches from one byte of each MinHash token. Collisions only add extra candidates."""
    for block in arrays.rebatch_by_size(batches, "text", BLOCK_BYTES):
        shingle_sets = shingles.compute_shingle_sets(block["text"], words)
        tokens = np.concatenate(
            [
                shingles.compute_minhash_signature(shingle_set)
                for shingle_set in shingle_sets
            ]
        ).astype(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "variant": block["variant"],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "size": np.array(
                    [len(shingle_set) for shingle_set in shingle_sets], np.int32
                ),
                "sketch": arrays.build_binary_array(
                    tokens, np.arange(len(shingle_sets) + 1) * SIGNATURE_LENGTH
                ),
            }
        )


def _find_candidate_links(sketches: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return links spanning all candidate pairs, adding runs if splits go deeper than planned."""
    leaves = []
    completed_runs = 0
    max_depth = PLANNED_SPLITS
    while completed_runs < (required_runs := config.runs_for(max_depth)):
        new_leaves, depth = _split_into_leaves(
            sketches, range(completed_runs, required_runs), config
        )
        leaves.append(new_leaves)
        completed_runs = required_runs
        max_depth = max(max_depth, depth)

    is_small = F.col("members") <= config.bucket_limit
    small_buckets = (
        lookup(
            union_all(leaves).filter(is_small).select("path", "doc_id"),
            sketches,
            "doc_id",
        )
        .groupBy("path")
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    )
    compare_sketches = partial(_compare_within_buckets, config.min_agreement)
    # Most members of a dense bucket are similar, so send them all to exact verification.
    dense_links = union_all(leaves).filter(~is_small).select("doc_id", "first_id")
    return small_buckets.mapInArrow(
        compare_sketches, "doc_id long, linked_id long"
    ).union(dense_links)


def _split_into_leaves(
    sketches: DataFrame, runs: range, config: ChosenPathConfig
) -> tuple[DataFrame, int]:
    """Return the leaf bucket members for the given runs, and the maximum split depth reached.

    A bucket is a leaf if it is small or dense, meaning its sets collided at the rate expected of
    similar sets. Every other bucket shrinks by a constant factor, so the depth is logarithmic.
    """
    nodes = sketches.select("*", F.explode(F.lit(list(runs))).alias("path"))
    nodes = nodes.withColumn("dense_from", F.lit(math.inf))
    leaves = []
    while True:
        nodes = materialize(_split_buckets(nodes, config))
        buckets = materialize(
            nodes.groupBy("path")
            .agg(F.count("*").alias("members"), F.min("doc_id").alias("first_id"))
            .filter("members > 1")
        )
        bucketed_nodes = materialize(lookup(nodes, buckets, "path"))
        bucket_size = F.col("members")
        is_leaf = (bucket_size <= config.bucket_limit) | (
            bucket_size >= F.col("dense_from")
        )
        leaves.append(bucketed_nodes.filter(is_leaf))
        if bucketed_nodes.filter(~is_leaf).isEmpty():
            return union_all(leaves), len(leaves)
        min_dense_size = (bucket_size * config.threshold**SPLIT_TOKENS).alias(
            "dense_from"
        )
        nodes_to_split = bucketed_nodes.filter(~is_leaf).select(
            "doc_id", "path", min_dense_size
        )
        nodes = sketches.join(disable_broadcast(nodes_to_split), "doc_id")


def _split_buckets(nodes: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to one child bucket per branch, keyed on that branch's sampled tokens."""
    path_hash = F.xxhash64(F.lit(config.seed), "path")
    branches = F.floor(
        config.threshold**-SPLIT_TOKENS + F.pmod(path_hash, F.lit(2**32)) / 2**32
    )
    nodes = nodes.withColumn("branch", F.explode(F.sequence(F.lit(1), branches)))
    sample_hashes = (
        F.xxhash64(path_hash, "branch", F.lit(i)) for i in range(SPLIT_TOKENS)
    )
    positions = (
        F.pmod(sample_hash, SIGNATURE_LENGTH).cast("int") + 1
        for sample_hash in sample_hashes
    )
    sampled_tokens = (F.substring("sketch", position, 1) for position in positions)
    return nodes.select(
        "doc_id",
        F.xxhash64(path_hash, "branch", *sampled_tokens).alias("path"),
        "dense_from",
    )


def _compare_within_buckets(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs within each small bucket, in one vectorised pass per row distance."""
    for batch in batches:
        cumulative_pairs = np.cumsum(
            batch["members"].value_lengths().to_numpy() ** 2 // 2
        )
        boundaries = np.flatnonzero(
            arrays.is_run_start(cumulative_pairs // PAIR_BATCH_SIZE)
        )
        for start, end in pairwise([*boundaries, batch.num_rows]):
            buckets = batch["members"][start:end]
            ids, sketches = buckets.flatten().flatten()
            sketches = arrays.flatten_bytes(sketches)[0].reshape(-1, SIGNATURE_LENGTH)
            offsets = arrays.lengths_to_offsets(buckets.value_lengths().to_numpy())
            remaining_in_bucket = (
                offsets[1:][arrays.offsets_to_parent_indices(offsets)]
                - np.arange(len(ids))
                - 1
            )
            left, right = [], []
            for distance in range(1, remaining_in_bucket.max() + 1):
                rows = np.flatnonzero(remaining_in_bucket >= distance)
                agreement = np.count_nonzero(
                    sketches[rows] == sketches[rows + distance], axis=1
                )
                left.append(rows[agreement >= min_agreement])
                right.append(left[-1] + distance)
            linked_ids = shingles.find_component_min_ids(
                ids.to_numpy(), *map(np.concatenate, (left, right))
            )
            yield pa.record_batch({"doc_id": ids, "linked_id": linked_ids})
