"""Test that the external shuffle preserves all rows, balances shards and matches Fisher-Yates."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from wardstar.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)


def assert_evenly_sharded(documents, shuffled_df, num_shards):
    rows = shuffled_df.collect()
    assert_same_rows([row[:-2] for row in rows], documents)
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    counts = list(map(len, slots_by_shard))
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def run_shuffles(spark, num_streams, size):
    """Return the swap index of each step and the final position of each item, per stream."""
    items_df = spark.range(num_streams * size).selectExpr(
        f"id DIV {size} AS stream", f"id % {size} AS item", f"{size}L AS size"
    )
    swap_index = F.pmod(F.xxhash64("stream", "item"), F.col("item") + 1)
    position = fisher_yates_position("item", "size", "stream")
    outcomes_by_stream = defaultdict(list)
    for stream, _, *outcome in sorted(
        items_df.select("stream", "item", swap_index, position).collect()
    ):
        outcomes_by_stream[stream].append(outcome)
    return [tuple(zip(*outcomes)) for outcomes in outcomes_by_stream.values()]


def test_positions_match_in_memory_fisher_yates(spark):
    for swap_indices, positions in run_shuffles(spark, 20, 50):
        array = list(range(50))
        for step, swap_index in enumerate(swap_indices):
            array[step], array[swap_index] = array[swap_index], array[step]
        assert [array[position] for position in positions] == list(range(50))


def test_permutations_are_uniformly_distributed(spark):
    counts = Counter(positions for _, positions in run_shuffles(spark, 4_800, 4))
    assert len(counts) == 24 and all(140 < count < 260 for count in counts.values())


def test_order_depends_on_seed_not_input_partitioning(spark, either_plan):
    rows = [(n, "same") for n in range(2_003)]

    def shuffle_documents(num_partitions, seed):
        documents_df = create_documents_df(spark, rows, num_partitions).select(
            "doc_id", "text"
        )
        return shuffle_into_shards(documents_df, 8, seed=seed, bucket_rows=16)

    baseline_df = shuffle_documents(1, seed=0)
    assert_evenly_sharded(rows, baseline_df, 8)
    assert "Python" not in get_physical_plan(
        baseline_df
    ) and "Arrow" not in get_physical_plan(baseline_df)
    assert_same_rows(baseline_df, shuffle_documents(5, seed=0))
    assert (
        len(set(baseline_df.collect()) & set(shuffle_documents(1, seed=1).collect()))
        < 10
    )
    shuffled_ids = [
        row.doc_id for row in baseline_df.orderBy("shard", "slot").collect()
    ]
    assert abs(np.corrcoef(shuffled_ids, range(len(rows)))[0, 1]) < 0.1


def test_edge_case_rows_and_skewed_key(spark, tmp_path):
    documents_df = create_documents_df(
        spark, make_edge_case_documents() + [(7, "again")] * 500
    )
    shuffled_df = shuffle_into_shards(
        documents_df.withColumn("shard", F.lit("old")), 5, bucket_rows=16
    )
    assert_evenly_sharded(
        documents_df, write_shards(shuffled_df, str(tmp_path / "shards")), 5
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5


def test_empty_input_or_fewer_rows_than_shards(spark, tmp_path):
    for count in (0, 3):
        documents_df = create_documents_df(spark, [(n, "") for n in range(count)])
        written_df = write_shards(
            shuffle_into_shards(documents_df, 8), str(tmp_path / str(count))
        )
        assert_evenly_sharded(documents_df, written_df, 8)
