"""Shuffle a table into training shards with a two-pass external shuffle in pure DataFrame code.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Concatenating the buckets gives a uniform permutation of the
table (Sanders, "Random Permutations on Distributed, External and Hierarchical Memory", 1998),
which is split into equally sized shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.joins import lookup
from wardstar.operators.scans import ordered, running_total
from wardstar.scratch import materialize

# A bucket that exceeds its target row count by this factor indicates skew from duplicate keys.
BUCKET_OVERFLOW_FACTOR = 4


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    *,
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_rows: int = 256,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The order depends on `key_columns` and the seed, not on
    partitioning or retries. Rows with null or duplicate keys are all kept, but their relative order
    is nondeterministic. Existing `shard` and `slot` columns are replaced; all others are preserved.
    Shuffling a bucket costs O(`bucket_rows`) per row, so keep that value small.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    payload = F.struct(*(f"`{name}`" for name in df.drop("shard", "slot").columns))
    hashed = df.select(
        payload.alias("row"), F.xxhash64(F.lit(seed), *key_columns).alias("draw")
    )
    num_rows = hashed.count()
    bucket = F.pmod("draw", F.lit(max(math.ceil(num_rows / bucket_rows), 1))).alias(
        "bucket"
    )

    bucket_sizes = materialize(hashed.groupBy(bucket).agg(F.count("*").alias("size")))
    if not bucket_sizes.filter(
        F.col("size") > BUCKET_OVERFLOW_FACTOR * bucket_rows
    ).isEmpty():
        # Salt by input position to separate duplicate keys. Materialize to keep retries consistent.
        salted_hash = F.xxhash64("draw", F.monotonically_increasing_id())
        hashed = materialize(hashed.withColumn("draw", salted_hash))
        bucket_sizes = materialize(
            hashed.groupBy(bucket).agg(F.count("*").alias("size"))
        )
    rows_before = running_total("size", include_current=False)
    bucket_offsets = materialize(
        ordered(bucket_sizes, ["bucket"]).scan(rows_before=rows_before).rows
    )

    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    )
    shuffled = (
        lookup(hashed.select("*", bucket), bucket_offsets, "bucket")
        .withColumn("arrival", index_in_bucket.cast("long"))
        .withColumn("stream", F.xxhash64(F.lit(seed), "bucket"))
        .withColumn(
            "place",
            F.col("rows_before") + fisher_yates_position("arrival", "size", "stream"),
        )
        .withColumn("shard", F.expr(f"place * {shards} DIV {max(num_rows, 1)}"))
    )
    shard_start = F.expr(f"(shard * {num_rows} + {shards - 1}) DIV {shards}")
    slot = (F.col("place") - shard_start).alias("slot")
    return shuffled.select("row.*", F.col("shard").cast("int"), slot)


def fisher_yates_position(
    index_column: str, size_column: str, seed_column: str
) -> Column:
    """Return an item's position after a Fisher-Yates shuffle, given its index and the item count.

    Step i swaps item i with an item sampled uniformly from 0 to i. The swap index is a hash of
    `seed_column` and i, so each row can replay the same swaps independently and no bucket is ever
    collected into an array. Steps before an item's own index cannot move it and are skipped.
    """

    def apply_swap(position: Column, step: Column) -> Column:
        swap_index = F.pmod(F.xxhash64(F.col(seed_column), step), step + 1)
        return (
            F.when(position == step, swap_index)
            .when(position == swap_index, step)
            .otherwise(position)
        )

    return F.aggregate(
        F.sequence(F.col(index_column), F.col(size_column) - 1),
        F.col(index_column),
        apply_swap,
    )


def write_shards(shuffled: DataFrame, output_path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, and read it back.

    Buckets are written without repartitioning, and each file is sorted by slot.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    written = shuffled.sparkSession.read.schema(shuffled.schema).parquet(output_path)
    return written.select(*(f"`{name}`" for name in shuffled.columns))
