"""Generate gapless surrogate keys in parallel, starting at `after` + 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName
from wardstar.operators.scans import ordered, running_count


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[ColumnOrName],
    *,
    after: int = 0,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Prepend a surrogate key column numbered in `order_by` order; see `ordered` for the arguments.

    Keys are deterministic, regardless of partitioning or task retries.
    """
    numbered = (
        ordered(df, order_by, sample_from=sample_from)
        .scan(**{key_col: running_count()})
        .rows
    )
    return numbered.select((F.col(key_col) + after).alias(key_col), *df.columns)


def assign_keys_by_slice(
    df: DataFrame,
    key_col: str,
    slice_by: Sequence[str],
    order_by: Sequence[str],
    *,
    after: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Prepend a surrogate key column using balanced, caller-defined slices instead of sampling.

    Keys are ordered by the non-null `slice_by` columns and then `order_by`, which must break all
    ties. Nothing is materialized, and the output is partitioned by slice, into `tasks` partitions
    if given. One row per slice passes through a single task and is broadcast, so size the slices
    with `rows_per_split`.
    """
    # This predicate prevents column pruning, so the count reads the same columns as the numbering.
    # Spark then computes and shuffles the rows once for both.
    always_true = F.pmod(F.hash(*df.columns), F.lit(2)) >= 0
    df = df.repartition(tasks, *slice_by) if tasks else df.repartition(*slice_by)
    slice_counts = df.groupBy(*slice_by).agg(F.count_if(always_true).alias("count"))
    rows_before = F.sum("count").over(Window.orderBy(*slice_by)) - F.col("count")
    offsets = F.broadcast(slice_counts.select(*slice_by, rows_before.alias("_offset")))
    slice_window = Window.partitionBy(*slice_by).orderBy(*order_by)
    numbered = df.withColumn(key_col, F.row_number().over(slice_window))
    key = F.col("_offset") + F.col(key_col) + after
    return numbered.join(offsets, list(slice_by), "left").select(
        key.alias(key_col), *df.columns
    )
