"""Size and skew checks used to choose between equivalent plans. They never affect results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.scratch import materialize

# Each split of a skewed group is about a quarter of a shuffle partition, with a minimum size.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 65_536
MIN_PIECE_ROWS = 10_000

HOT_KEY_SAMPLE = 0.01

# Number of narrow rows that one task can group, sort and join in a few hundred megabytes.
TASK_ROWS = 1_000_000


def is_small(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`.

    Spark estimates a join as the product of its inputs. The joins in this library are lookups,
    which cannot multiply rows, so the sum of the scanned inputs is a bound too.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    execution = rows._jdf.queryExecution()
    scans = execution.analyzed().collectLeaves()
    input_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    return (
        input_bytes <= threshold
        or execution.optimizedPlan().stats().sizeInBytes() <= threshold
    )


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse; leave a small one to be recomputed."""
    return rows if is_small(rows) else materialize(rows)


def gathered(totals: DataFrame) -> DataFrame:
    """Move aggregates bounded in size by the calendar and reference tables into one partition.

    They can then be regrouped and sorted without another shuffle or a sampling pass.
    """
    return totals.coalesce(1) if is_small(totals) else totals.repartition(1)


def tasks_needed(*tables: DataFrame) -> int:
    """Return the task count for the tables' combined rows, at `TASK_ROWS` rows per task."""
    return math.ceil(sum(table.count() for table in tables) / TASK_ROWS)


def task_count(*tables: DataFrame) -> int | None:
    """Return the task count for shuffling tables on a shared key, or None if all are small.

    Spark sizes tasks by compressed bytes, which are low for narrow rows, and never exceeds the
    session's shuffle partition count. By default, memory per task therefore grows with the tables.
    """
    if all(map(is_small, tables)):
        return None
    return max(
        tasks_needed(*tables), tables[0].sparkSession.sparkContext.defaultParallelism
    )


def join_tasks(*tables: DataFrame) -> int | None:
    """Return the task count for joining the tables, or None if Spark's default is enough."""
    if all(map(is_small, tables)):
        return None
    return _tasks_if_above_default(tables[0].sparkSession, tasks_needed(*tables))


def sort_tasks(spark: SparkSession, total_rows: int) -> int | None:
    """Return the task count for sorting a table's slices, or None if Spark's default is enough.

    Slices are hash-partitioned, so plan for one slice per task with headroom for several.
    """
    tasks = math.ceil(total_rows * SPLITS_PER_PARTITION / TASK_ROWS)
    return _tasks_if_above_default(spark, min(tasks, MAX_SPLITS))


def max_split_count(spark: SparkSession) -> int:
    """Return the maximum number of splits for a whole table."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions * SPLITS_PER_PARTITION, MAX_SPLITS)


def rows_per_split(
    spark: SparkSession, total_rows: float, tasks: int | None = None
) -> float:
    """Return the target row count per split, aiming for at least one split per task."""
    return max(total_rows / max(max_split_count(spark), tasks or 0), MIN_PIECE_ROWS)


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns to a long. Collisions only cause keys to be split the same way."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> dict[int, int]:
    """Map the `key_hash` of each key too frequent for one task to the number of splits it needs.

    A hot key fills at least two splits, so there are fewer hot keys than splits. Multiple keys,
    each a list of columns, are checked in a single pass.
    """
    if is_small(rows):
        return {}
    sample = rows.select(F.array(*map(key_hash, keys)).alias("keys")).sample(
        HOT_KEY_SAMPLE, seed=0
    )
    # The rollup adds the grand total under a null key; hashes are never null.
    estimates = dict(
        sample.select(F.explode("keys").alias("key"))
        .rollup("key")
        .agg((F.count("*") / HOT_KEY_SAMPLE).alias("rows"))
        .filter(F.col("rows") >= 2 * MIN_PIECE_ROWS)
        .orderBy(F.desc("rows"))
        .take(max_split_count(rows.sparkSession) * len(keys))
    )
    split_size = rows_per_split(rows.sparkSession, estimates.pop(None, 0) / len(keys))
    return {
        key: int(count / split_size)
        for key, count in estimates.items()
        if count >= 2 * split_size
    }


def _tasks_if_above_default(spark: SparkSession, tasks: int) -> int | None:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        tasks
        if tasks > min(partitions, spark.sparkContext.defaultParallelism)
        else None
    )
