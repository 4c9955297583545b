"""Compute exact similarities within candidate groups, in tiles of bounded size.

The input is a materialized DataFrame of `group`, `doc_id`, `text`, `size` (shingle count) and
`copies`. Each group is split into blocks, and a tile compares one pair of blocks. Instead of
matching pairs, tasks return each document's number of matches in the tile (`links`) and the minimum
id of its connected component within the tile (`linked_id`).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm import shingles
from wardstar.llm.corpus import disable_broadcast, get_shuffle_partitions
from wardstar.operators.graphs import connected_components
from wardstar.operators.joins import lookup
from wardstar.scratch import materialize

LINKS_SCHEMA = "doc_id long, linked_id long, links long"

# Maximum sets and shingles per block, and the minimum number of sets that justifies a new block.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 19
MIN_BLOCK_SETS = 128


def all_links(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Compare every pair of members in a group once. Runtime is quadratic in the group size."""
    blocked = _assign_blocks(members, _compute_block_counts(members))
    return _compare_tiles(
        blocked.withColumn("probes", F.col("blocks")), words, threshold
    )


def spanning_links(members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Return enough links to produce the same connected components as `all_links`.

    Runs in linear time when most members are near-duplicates. Every member is first compared with
    one probe block from its group. This merges most near-duplicates into one component, which needs
    no further internal comparisons. Only members outside the largest component are then compared
    with the whole group. Groups with up to about one tile per task are cheaper to compare
    exhaustively in a single pass.
    """
    block_counts = _compute_block_counts(members)
    blocked = _assign_blocks(members, block_counts)
    is_large = F.col("blocks") > math.ceil(
        math.sqrt(2 * get_shuffle_partitions(members.sparkSession))
    )
    with_probes = blocked.withColumn(
        "probes", F.when(is_large, 1).otherwise(F.col("blocks"))
    )
    links = _compare_tiles(with_probes, words, threshold).drop("links")
    if block_counts.filter(is_large).isEmpty():
        return links

    components = connected_components(links).toDF("doc_id", "class_id")
    labelled = materialize(
        blocked.filter(is_large)
        .join(disable_broadcast(components), "doc_id", "left")
        .select(*members.columns, F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    component_sizes = labelled.groupBy("group", "class_id").count()
    largest_component = F.max(F.struct("count", "class_id"))["class_id"].alias(
        "largest"
    )
    labelled = lookup(
        labelled,
        materialize(component_sizes.groupBy("group").agg(largest_component)),
        "group",
    )

    is_outside_largest = F.col("class_id") != F.col("largest")
    block_counts = labelled.groupBy("group").agg(
        _required_block_count(members, is_outside_largest).alias("probes"),
        _required_block_count(members, ~is_outside_largest).alias("inner"),
    )
    doc_hash = F.xxhash64("doc_id")
    num_probes = F.col("probes")
    block = F.when(is_outside_largest, F.pmod(doc_hash, num_probes)).otherwise(
        num_probes + F.pmod(doc_hash, "inner")
    )
    blocked = lookup(
        labelled, materialize(block_counts.filter(num_probes > 0)), "group"
    )
    blocked = blocked.withColumns(
        {"block": block, "blocks": num_probes + F.col("inner")}
    )
    return links.union(_compare_tiles(blocked, words, threshold).drop("links"))


def _required_block_count(members: DataFrame, condition: Column) -> Column:
    """Build a block count aggregate: enough to fit in memory or, if more, for one tile per task."""
    block_fraction = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    blocks_for_memory = F.sum(F.when(condition, F.least(block_fraction, F.lit(1))))
    num_partitions = get_shuffle_partitions(members.sparkSession)
    blocks_for_parallelism = F.least(
        F.count_if(condition) / MIN_BLOCK_SETS, F.lit(math.sqrt(2 * num_partitions))
    )
    return F.ceil(F.greatest(blocks_for_memory, blocks_for_parallelism))


def _compute_block_counts(members: DataFrame) -> DataFrame:
    num_blocks = _required_block_count(members, F.lit(True)).alias("blocks")
    return materialize(members.groupBy("group").agg(num_blocks))


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    return lookup(members, block_counts, "group").withColumn("block", block)


def _compare_tiles(blocked: DataFrame, words: int, threshold: float) -> DataFrame:
    """Compare each of a group's first `probes` blocks with every block in that group."""
    num_tiles = F.when(F.col("block") < F.col("probes"), F.col("blocks")).otherwise(
        F.col("probes")
    )
    # Tiles are CPU-heavy for their size, so assign each group's tiles to partitions round-robin.
    tile_index = F.expr("low * blocks - low * (low + 1) DIV 2 + high")
    num_partitions = get_shuffle_partitions(blocked.sparkSession)
    partition_id = (
        F.pmod(F.hash("group") + tile_index, F.lit(num_partitions))
        .cast("int")
        .alias("task")
    )
    tiles = (
        blocked.select(
            "*", F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            partition_id, "group", "low", "high", "block", "doc_id", "copies", "text"
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "group", "low", "high")
    )
    links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, words, threshold), LINKS_SCHEMA
    )
    return materialize(links)


def _compare_tile(tile: pa.Table, words: int, threshold: float) -> pa.Table:
    """Compare shingle sets pairwise, either within one block or across two blocks."""
    tile = tile.sort_by("block")
    doc_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    shingle_sets = shingles.compute_shingle_sets(tile["text"].combine_chunks(), words)
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    high_start = int(block_ids.searchsorted(high_block))
    if low_block == high_block:
        similarity = np.triu(shingles.compute_jaccard_matrix(shingle_sets))
    elif 0 < high_start < len(shingle_sets):
        similarity = shingles.compute_jaccard_matrix(
            shingle_sets[:high_start], shingle_sets[high_start:]
        )
    else:
        similarity = np.empty((0, 0))

    left, right = np.nonzero(similarity >= threshold)
    right = right + high_start
    link_counts = np.zeros(len(doc_ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    component_ids = shingles.find_component_min_ids(doc_ids, left, right)
    return pa.table(
        {"doc_id": doc_ids, "linked_id": component_ids, "links": link_counts}
    )
