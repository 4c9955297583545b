"""Many-to-one joins that broadcast small tables and salt hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.columns import zero_if_null
from wardstar.operators.sizing import find_hot_keys, is_small, key_hash
from wardstar.scratch import materialize

SALT = "_salt"

# A batch's keys are grouped into buckets of adjacent ids, then merged into a few range predicates.
CELL_BITS = range(10, 64, 6)
MAX_CELLS = 4_096
MAX_RANGES = 32

# Bloom filter sizing, in 64-bit words. Once the size is capped, only the false positive rate grows.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 2**21


class Salting:
    """Salts the hot keys of a large table to distribute them across the tasks of a shuffle join.

    Join `spread(df)` to `copy(table)` on `join_keys`. Pass `hot_keys` if they are already known.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int] | None = None
    ):
        self._keys = list(keys)
        self._sampled = df
        self._hot = find_hot_keys(df, keys) if hot_keys is None else hot_keys
        self.join_keys = [*keys, SALT] if self._hot else self._keys

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt hashed from each row's content, so it is deterministic across task retries.

        Floating-point columns are excluded, as a recomputed sum can differ in its last digit.
        """
        if not self._hot:
            return df
        hash_cols = [
            name
            for name, dtype in df.dtypes
            if name in self._sampled.columns
            and "double" not in dtype
            and "float" not in dtype
        ]
        return df.withColumn(SALT, F.pmod(F.hash(*hash_cols), self._pieces()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self._hot:
            return table
        return table.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def join(
        self, df: DataFrame, table: DataFrame, how: str, tasks: int | None
    ) -> DataFrame:
        """Perform the salted join, using `tasks` partitions if given and Spark's choice if not."""
        df, table = self.spread(df), self.copy(table)
        if tasks:
            df, table = (
                side.repartition(tasks, *self.join_keys) for side in (df, table)
            )
        return df.join(table, self.join_keys, how).drop(SALT)

    def _pieces(self) -> Column:
        # Cast first: hashes depend on the data type, which can differ between the two join sides.
        dtypes = dict(self._sampled.dtypes)
        hashed_key = key_hash(
            [F.col(name).try_cast(dtypes[name]) for name in self._keys]
        )
        salt_counts = F.map_from_arrays(
            F.lit(list(self._hot)), F.lit(list(self._hot.values()))
        )
        return F.when(hashed_key.isin(*self._hot), salt_counts[hashed_key]).otherwise(1)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or a bounded number of rows, per key.

    The table is broadcast if it passes the size check. Otherwise the join shuffles, and the hot
    keys of `df`, including null, are salted; keep an id column in `df` so the salts are uniform.

    `how` is "inner", "left", "left_semi" or "left_anti". If `df` is expensive to compute, pass
    its upstream table as `sample_from` to sample that for hot keys instead. A shuffle join uses
    `tasks` partitions, if given; see `join_tasks`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return df.join(F.broadcast(table), keys, how)
    salting = Salting(df if sample_from is None else sample_from, keys)
    return salting.join(df, table, how, tasks)


def lookup_each(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Join each table on its key column, as `lookup` does, sampling once for all hot keys."""
    shuffle_cols = [column for column, table in tables.items() if not is_small(table)]
    hot_keys = find_hot_keys(df, *zip(shuffle_cols)) if shuffle_cols else {}
    joined = df
    for column, table in tables.items():
        if column in shuffle_cols:
            joined = Salting(df, [column], hot_keys).join(joined, table, how, tasks)
        else:
            joined = joined.join(F.broadcast(table), column, how)
    return joined


def count_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add each parent's child row count, or 0 if it has none. Aggregates before joining."""
    counts = aggregate_by_key(children, on, F.count("*").alias(name), tasks=tasks)
    return parents.join(counts, on, "left").withColumn(name, zero_if_null(name))


def aggregate_by_key(
    df: DataFrame, key: str, *agg_exprs: Column, tasks: int | None = None
) -> DataFrame:
    """Aggregate by `key`. `tasks` sets the partition count for this and later joins on the key."""

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(key).agg(*agg_exprs)

    return colocate(df, key, aggregate, tasks) if tasks else aggregate(df)


def colocate(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by `key` so that `aggregate` and later joins share one shuffle.

    If the key is skewed, aggregate first so that partial aggregation absorbs the skew.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, key) if tasks else df.repartition(key)

    return (
        repartition_by_key(aggregate(df))
        if find_hot_keys(df, [key])
        else aggregate(repartition_by_key(df))
    )


class BloomFilter:
    """A Bloom filter of integer keys that stays small enough to broadcast at any key count."""

    def __init__(self, batch: DataFrame, key: str):
        num_words = min(batch.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        hashed_key = F.xxhash64(F.col(key).cast("long"))
        positions = (
            F.shiftright(hashed_key, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
            for pos in positions
        )
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = F.pmod(
            F.shiftright(hashed_key, 6 * BITS_PER_KEY), F.lit(num_words)
        )
        by_word = batch.groupBy(self._word.alias("_word"))
        self._words = materialize(by_word.agg(F.bit_or(self._mask).alias("_bits")))

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `table` into possible matches and definite non-matches."""
        joined = table.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return tuple(
            joined.filter(cond).select(*table.columns)
            for cond in (might_match, ~might_match)
        )


class KeyFilter:
    """Filters tables by the integer keys of a change batch. The batch is read several times.

    Filtering preserves column order, so a table's primary key remains its first column.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._batch, self._key = batch, key
        self._keys = batch.select(key).distinct()

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch."""
        prefiltered = table if is_small(table) else self._narrowed(table)
        return lookup(prefiltered, self._keys, self._key, "left_semi").select(
            *table.columns
        )

    def candidates(self, table: DataFrame) -> DataFrame:
        """Return a superset of the matching rows, prefiltering large tables without a shuffle."""
        if is_small(table):
            return table
        return self.matching(table) if is_small(self._keys) else self._narrowed(table)

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the batch. Only possible matches are shuffled."""
        if is_small(table) or is_small(self._keys):
            return lookup(table, self._keys, self._key, "left_anti").select(
                *table.columns
            )
        possible_matches, non_matches = self._sieve.split(table)
        return non_matches.unionByName(
            lookup(possible_matches, self._keys, self._key, "left_anti")
        )

    def _narrowed(self, table: DataFrame) -> DataFrame:
        in_range = table.filter(self._in_range)
        return in_range if is_small(self._keys) else self._sieve.split(in_range)[0]

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self._batch, self._key)

    @cached_property
    def _in_range(self) -> Column:
        """A range predicate that is pushed down to skip row groups outside the batch's keys.

        The ranges exclude the widest gaps between keys, so one old key among recent ones adds only
        its own row group to the scan.
        """
        key = F.col(self._key)
        batch = self._batch.dropna(subset=self._key)
        for shift_bits in CELL_BITS:
            by_bucket = batch.groupBy(F.shiftright(key.cast("long"), shift_bits))
            bucket_bounds = by_bucket.agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            )
            buckets = bucket_bounds.orderBy("low").take(MAX_CELLS + 1)
            if len(buckets) <= MAX_CELLS:
                break
        if not buckets:
            return F.lit(False)
        gap_indices = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
        )
        ranges = pairwise([0, *sorted(gap_indices[: MAX_RANGES - 1]), len(buckets)])
        return reduce(
            or_,
            (
                key.between(buckets[start].low, buckets[end - 1].high)
                for start, end in ranges
            ),
        )


def sorted_copy(table: DataFrame, key: str) -> DataFrame:
    """Materialize a large table sorted by `key`, to speed up repeated `KeyFilter` lookups."""
    return (
        table if is_small(table) else materialize(table.orderBy(key, table.columns[0]))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
