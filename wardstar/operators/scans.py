"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. Here a hot group is range-partitioned into slices
at sampled boundaries. The window runs on each slice and is then combined with the aggregate of the
preceding slices, as in a parallel prefix sum. Sampling affects only how balanced the slices are.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName, as_column, zero_if_null
from wardstar.operators.sizing import is_small, key_hash, rows_per_split, sort_tasks

SLICE = "_slice"
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` from the start of a scan up to each row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool
    depends_on_order: bool = False


def running_total(
    value: ColumnOrName, *, include_current: bool = True
) -> RunningAggregate:
    """Return the cumulative sum, or 0 if there are no values to sum."""

    def add(slice_sum: Column, prefix_sum: Column) -> Column:
        return zero_if_null(slice_sum) + zero_if_null(prefix_sum)

    return RunningAggregate(as_column(value), F.sum, add, include_current)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_total(F.lit(1))


def running_max(
    value: ColumnOrName, *, include_current: bool = True
) -> RunningAggregate:
    """Return the cumulative maximum, ignoring nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest, include_current)


def last_non_null(
    value: ColumnOrName, *, include_current: bool = True
) -> RunningAggregate:
    """Return the last non-null value scanned; without the current row, `lag` ignoring nulls."""

    def last(column: Column) -> Column:
        return F.last(column, ignorenulls=True)

    return RunningAggregate(
        as_column(value), last, F.coalesce, include_current, depends_on_order=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with group keys and a sort order. Scans can be chained; `rows` is the result."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    is_hot: Column | None = None
    tasks: int | None = None

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE)

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column per running aggregate, scanning each group from first row to last."""
        return self._scan(aggregates, backwards=False)

    def scan_backwards(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column per running aggregate, scanning each group from last row to first."""
        return self._scan(aggregates, backwards=True)

    def _scan(
        self, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> OrderedGroups:
        is_sliced = self.is_hot is not None
        partition_by = [*self.keys, SLICE] if is_sliced else self.keys

        def apply_window(agg: RunningAggregate) -> Column:
            window = _window(partition_by, self.order, backwards, agg.include_current)
            return agg.fold(agg.value).over(window)

        def combine_with_prefix(name: str) -> Column:
            prefix = F.col("_carried")[name] if is_sliced else F.lit(None)
            return aggregates[name].combine(F.col(name), prefix)

        df = (
            self.frame.repartition(self.tasks, *partition_by)
            if self.tasks
            else self.frame
        )
        df = df.withColumns(
            {name: apply_window(agg) for name, agg in aggregates.items()}
        )
        if is_sliced:
            # Safe to broadcast: at most two rows per boundary, whose count `rows_per_split` caps.
            prefixes = F.broadcast(self._earlier_slices(aggregates, backwards))
            df = df.withColumn("_part", F.struct(*partition_by)).join(
                prefixes, "_part", "left"
            )
        df = df.withColumns({name: combine_with_prefix(name) for name in aggregates})
        # The rows are already partitioned, so a chained scan does not need to repartition.
        return replace(self, frame=df.drop("_part", "_carried"), tasks=None)

    def _earlier_slices(
        self, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        """For each slice of a hot group, aggregate all slices that precede it in scan order."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.fold(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self.order))
            return (F.min_by if backwards else F.max_by)(agg.value, sort_key)

        slices = (
            self.frame.filter(self.is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        prefix_window = _window(
            self.keys, [F.col(SLICE)], backwards, include_current=False
        )
        prefix_cols = [
            agg.fold(F.col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return slices.select(
            F.struct(*self.keys, SLICE).alias("_part"),
            F.struct(*prefix_cols).alias("_carried"),
        )


def ordered(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
    *,
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Order rows within groups, or globally, for running aggregates.

    `order_by` is ascending with nulls first and must break all ties, so end it with an id. Large
    input is read more than once: pass a materialized DataFrame, or set `sample_from` to a
    materialized upstream table with the same order and group columns.
    """
    keys = tuple(partition_by)
    order = tuple(as_column(column) for column in order_by)
    sample_source = df if sample_from is None else sample_from
    if keys and is_small(sample_source):
        return OrderedGroups(df, keys, order)

    group_hash = key_hash(keys)
    sort_key = F.struct(
        group_hash.alias("group"),
        *(col.alias(f"by_{i}") for i, col in enumerate(order)),
    )
    total_rows = sample_source.count()
    tasks = sort_tasks(df.sparkSession, total_rows)
    boundaries = _sample_slice_boundaries(
        sample_source.select(sort_key.alias("place")), total_rows, tasks
    )
    if not boundaries:
        return OrderedGroups(df, keys, order, tasks=tasks if keys else None)
    is_hot = group_hash.isin(*{boundary["group"] for boundary in boundaries})
    sliced = _with_slice_number(df, F.when(is_hot, sort_key), boundaries)
    return OrderedGroups(sliced, keys, order, is_hot, tasks)


def _window(
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    backwards: bool,
    include_current: bool,
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*(column.desc() if backwards else column for column in order_by))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )


def _sample_slice_boundaries(
    sort_keys: DataFrame, total_rows: int, tasks: int | None
) -> list[dict]:
    """Return sorted boundaries that split the hot groups into roughly equal slices.

    The sample has a fixed expected size per slice. It is sorted in Spark and serialized as JSON,
    so values of any type keep Spark's sort order and can be turned back into literals.
    """
    rows_per_slice = rows_per_split(sort_keys.sparkSession, total_rows, tasks)
    if total_rows <= rows_per_slice:
        return []
    step = min(SAMPLES_PER_SLICE, int(rows_per_slice))
    sample = sort_keys.sample(step / rows_per_slice, seed=0)
    sorted_sample = json.loads(
        sample.agg(F.to_json(F.sort_array(F.collect_list("place")))).first()[0]
    )
    group_counts = Counter(sort_key["group"] for sort_key in sorted_sample)
    return [
        boundary
        for boundary in sorted_sample[step::step]
        if group_counts[boundary["group"]] > step
    ]


def _with_slice_number(
    df: DataFrame, sort_key: Column, boundaries: list[dict]
) -> DataFrame:
    """Add the slice number: the count of boundaries at or before `sort_key`, or 0 if it is null.

    This is a binary search with one projection per step, which supports code generation; a loop in
    `aggregate` would be interpreted and many times slower.
    """
    # This coalesce merges no partitions. It keeps the search out of the whole-stage codegen of
    # preceding joins, because the combined code takes the JIT compiler many seconds to optimise.
    df = df.coalesce(2**30)
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    df = df.withColumns({"_place": sort_key.cast(sort_key_type), SLICE: F.lit(0)})
    boundaries_type = f"array<{sort_key_type.simpleString()}>"
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 2**level
        midpoints = F.from_json(
            F.lit(json.dumps(boundaries[stride - 1 :: 2 * stride])), boundaries_type
        )
        in_upper_half = F.get(midpoints, SLICE) <= F.col("_place")
        df = df.withColumn(
            SLICE, F.col(SLICE) * 2 + F.when(in_upper_half, 1).otherwise(0)
        )
    return df.drop("_place")
