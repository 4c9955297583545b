"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A release is a small JSON manifest that lists each table's
directories. Readers use the latest release, so they never see uncommitted data::

    releases/0000000002.json
    dim_specialty/load=<id>/part-*.parquet
    dim_patient/load=<id>/key_bucket=7/part-*.parquet
    fact_encounters/load=<id>/encounter_month=2024-12/part-*.parquet

Changes are copy-on-write at the partition level. Files are never overwritten or deleted, and
release manifests must be retained. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.files import Folder
from wardstar.functions.columns import null_safe_isin
from wardstar.functions.dates import month_label
from wardstar.operators.joins import KeyFilter, lookup, union_all
from wardstar.scratch import scratch_path

RELEASES = "releases"
DRAFTS = "drafts"
LAST_KEYS = "last_keys"

MONTH, BUCKET = "filed_month", "key_bucket"
BUCKET_ROWS = 2_000_000
# The partition name that Spark uses for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet v2 uses delta encoding, which stores sorted keys very compactly.
FILE_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order, which the store preserves across later writes.

    Tables are partitioned by one of: the `partition_by` column, the month of the `month_of` date,
    or a hash of the `bucket_by` key. The last two use a hidden partition column. There is roughly
    one bucket per `BUCKET_ROWS` rows. Each file is sorted by `sort_by` in ascending order.
    """

    partition_by: str | None = None
    month_of: str | None = None
    bucket_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def partition(self) -> str | None:
        return (
            BUCKET if self.bucket_by else MONTH if self.month_of else self.partition_by
        )

    @classmethod
    def keyed(cls, key: str) -> Layout:
        """Return a layout for upserts, bucketed and sorted by `key`."""
        return cls(bucket_by=key, sort_by=[key])


class Store:
    """The latest release under `root`, plus the changes staged through this instance.

    Other readers see staged changes only after `publish`; `has_changes` is true while there are
    unpublished writes. `state` holds small JSON values, such as a high-water mark, that are
    published with the tables. Without a root, the store uses a scratch directory that is cleaned
    up when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "store")).rstrip("/")
        self.release_number, release = self._read_last(RELEASES)
        self._tables: dict[str, dict[str, Any]] = release.get("tables", {})
        self.state: dict[str, Any] = release.get("state", {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self.has_changes = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.filed(name).drop(MONTH, BUCKET)

    def filed(self, name: str) -> DataFrame:
        """Return a table including its partition column, to allow partition pruning."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._scan(name, self._paths(name))

    def matching(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """Return the rows matching `keys`, using bucket pruning. `keys` should be materialized."""
        return self._matching(name, keys, key).drop(MONTH, BUCKET)

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, for use by external Parquet readers."""
        return [f"{self.root}/{name}/{path}" for path in self._paths(name)]

    def unused_folders(self) -> list[str]:
        """Return the data directories not referenced by any table in this release.

        They are safe to delete once there are no active writers or readers of older releases.
        """
        used = {
            (name, path.split("/")[0])
            for name in self._tables
            for path in self._paths(name)
        }
        return [
            f"{self.root}/{name}/{load_dir}"
            for name in Folder(self.spark, self.root).names()
            for load_dir in Folder(self.spark, f"{self.root}/{name}").names()
            if load_dir.startswith("load=") and (name, load_dir) not in used
        ]

    def row_counts(self, names: list[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each of the given tables."""
        return union_all(
            self[name].select(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        )

    def last_key(self, name: str, key: str) -> int:
        """Return the high-water mark of a table's surrogate key, or 0 if there is none.

        The value is saved in `state`, so keys of rows deleted later are not reused and the next
        scan skips all older row groups.
        """
        if name not in self:
            return 0
        saved_max = self.state.setdefault(LAST_KEYS, {}).get(name, 0)
        new_max = self[name].filter(F.col(key) > saved_max).agg(F.max(key)).first()[0]
        self.state[LAST_KEYS][name] = new_max or saved_max
        return new_max or saved_max

    def replace(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Replace the table's contents with `df` and return the rows read back from storage."""
        return self._write(name, df, layout, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = Layout(),
        *,
        clustered: bool = False,
    ) -> DataFrame:
        """Append `df` and read back only the appended rows. `layout` applies only to a new table.

        Set `clustered` to skip the shuffle when each task already holds few table partitions.
        """
        layout = self._layout(name) if name in self else layout
        return self._write(name, df, layout, self._paths(name), clustered)

    def append_missing(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose key is not yet in the table, making reruns idempotent."""
        if name in self:
            existing_keys = KeyFilter(df, key).candidates(self[name].select(key))
            df = df.join(existing_keys, key, "left_anti").select(*df.columns)
        return self.append(name, df, Layout(sort_by=[key]))

    def merge(
        self, name: str, df: DataFrame, key: str, *, keys: DataFrame | None = None
    ) -> None:
        """Upsert by deleting rows that match `keys` (default: the keys of `df`) and inserting `df`.

        A new table is bucketed by `key`. Both DataFrames are evaluated several times, so
        materialize them first.
        """
        keys = df if keys is None else keys
        if name not in self:
            self.replace(name, df, Layout.keyed(key))
            return
        key_filter = KeyFilter(keys, key)
        merged = self._rewrite(
            name, key, keys, lambda old: key_filter.others(old).unionByName(df)
        )
        if not merged and not df.isEmpty():
            self.append(name, df.select(*self[name].columns))
        num_buckets = self._tables[name].get("buckets")
        if num_buckets and self[name].count() > 2 * num_buckets * BUCKET_ROWS:
            self.compact(name)

    def update(self, name: str, df: DataFrame, key: str) -> None:
        """Update columns of existing rows. `df` must be materialized and unique on `key`."""
        columns = [column for column in df.columns if column != key]
        updates = df.select(key, F.struct(*columns).alias("_new"))
        new_row = F.col("_new")

        def apply_updates(old: DataFrame) -> DataFrame:
            return lookup(old, updates, key, "left").withColumns(
                {
                    c: F.when(new_row.isNotNull(), new_row[c]).otherwise(F.col(c))
                    for c in columns
                }
            )

        self._rewrite(name, key, df, apply_updates)

    def compact(self, name: str) -> None:
        """Rewrite a table into one directory, recomputing the bucket count for its current size."""
        self.replace(name, self[name], self._layout(name))

    def drop(self, *names: str) -> None:
        """Remove tables from the next release."""
        for name in names:
            self._tables.pop(name, None)
            self.state.get(LAST_KEYS, {}).pop(name, None)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published in the meantime."""
        self._write_numbered(RELEASES, self.release_number + 1)
        self.release_number += 1
        self.has_changes = False

    def save_draft(self, job: str) -> None:
        """Save unpublished progress so that `resume_draft` can restore it after a failure."""
        version, _ = self._read_last(DRAFTS)
        self._write_numbered(DRAFTS, version + 1, job=job, base=self.release_number)

    def resume_draft(self, job: str) -> bool:
        """Restore the latest draft if `job` saved it on this release; return True if restored."""
        _, draft = self._read_last(DRAFTS)
        if (draft.get("job"), draft.get("base")) != (job, self.release_number):
            return False
        self._tables, self.state = draft["tables"], draft["state"]
        return True

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        kept: list[str],
        clustered: bool = False,
    ) -> DataFrame:
        num_buckets = None
        if layout.bucket_by:
            num_buckets = (
                self._tables[name]["buckets"] if kept else df.count() // BUCKET_ROWS + 1
            )
            df = df.withColumn(BUCKET, _bucket(layout.bucket_by, num_buckets))
            df = df.hint("rebalance", BUCKET)
        elif layout.month_of:
            df = df.withColumn(MONTH, month_label(layout.month_of))
        if sort_columns := [*filter(None, [layout.partition]), *layout.sort_by]:
            if layout.partition and not (clustered or num_buckets):
                # Add a row hash so that range partitioning can split heavily skewed values.
                df = df.repartitionByRange(*sort_columns, F.hash(*df.columns))
            df = df.sortWithinPartitions(*sort_columns)

        load_dir = f"load={uuid4().hex}"
        writer = df.write.options(**FILE_FORMAT)
        writer.parquet(f"{self.root}/{name}/{load_dir}", partitionBy=layout.partition)
        self._tables[name] = {
            "schema": ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes),
            **asdict(layout),
            "buckets": num_buckets,
            "paths": [*kept, load_dir],
        }
        self.has_changes = True
        return self._scan(name, [load_dir]).drop(MONTH, BUCKET)

    def _rewrite(
        self,
        name: str,
        key: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Rewrite partitions containing any of `keys` with `transform`; return False if none do."""
        layout = self._layout(name)
        df = self.filed(name)
        kept = []
        matches = self._matching(name, keys, key)
        affected = _distinct_partition_values(
            matches, F.col(layout.partition) if layout.partition else F.lit(0)
        )
        if not affected:
            return False
        if layout.partition:
            df = df.filter(null_safe_isin(layout.partition, affected))
            excluded = {
                NULL_PARTITION if value is None else str(value) for value in affected
            }
            kept = [
                p
                for path in self._paths(name)
                for p in self._without(name, path, excluded)
            ]
        df = df.drop(MONTH, BUCKET)
        self._write(name, transform(df).select(*df.columns), layout, kept)
        return True

    def _without(self, name: str, path: str, excluded: set[str]) -> list[str]:
        """Return the paths covering a load or partition directory, minus `excluded` partitions."""
        partitions = [path]
        if "/" not in path:
            entries = Folder(self.spark, f"{self.root}/{name}/{path}").names()
            partitions = [f"{path}/{entry}" for entry in entries if "=" in entry]
        remaining = [
            p for p in partitions if unquote(p.rpartition("=")[2]) not in excluded
        ]
        return [path] if remaining and remaining == partitions else remaining

    def _matching(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        df = self.filed(name)
        num_buckets = self._tables[name].get("buckets")
        if self._layout(name).bucket_by == key and num_buckets > 1:
            df = df.filter(
                null_safe_isin(
                    BUCKET, _distinct_partition_values(keys, _bucket(key, num_buckets))
                )
            )
        return KeyFilter(keys, key).matching(df)

    def _layout(self, name: str) -> Layout:
        metadata = self._tables[name]
        return Layout(
            **{
                field: metadata[field]
                for field in asdict(Layout())
                if field in metadata
            }
        )

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given paths of a table. Files are immutable, so each file listing is cached."""
        if (name, *paths) not in self._scans:
            table_dir = f"{self.root}/{name}"
            schema = self._tables[name]["schema"]
            reader = self.spark.read.schema(f"{schema}, load string").option(
                "basePath", table_dir
            )
            df = reader.parquet(*(f"{table_dir}/{path}" for path in paths))
            self._scans[name, *paths] = df.drop("load")
        return self._scans[name, *paths]

    def _paths(self, name: str) -> list[str]:
        return self._tables[name]["paths"] if name in self else []

    def _read_last(self, subdir: str) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest.

        Versions are consecutive from 1, so an exponential search avoids listing the directory.
        """
        folder = Folder(self.spark, f"{self.root}/{subdir}")
        upper = 1
        while folder.has(_release_filename(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        latest = upper // 2 + bisect_left(
            candidates, True, key=lambda n: not folder.has(_release_filename(n))
        )
        return latest, (
            json.loads(folder.read_text(_release_filename(latest))) if latest else {}
        )

    def _write_numbered(self, subdir: str, version: int, **metadata: Any) -> None:
        content = json.dumps({"tables": self._tables, "state": self.state, **metadata})
        Folder(self.spark, f"{self.root}/{subdir}").create_text(
            _release_filename(version), content
        )


def _release_filename(version: int) -> str:
    return f"{version:010d}.json"


def _bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(num_buckets)).cast("int")


def _distinct_partition_values(df: DataFrame, partition_expr: Column) -> list:
    """Return the distinct partition values in `df`. There are few enough to collect safely."""
    return [value for (value,) in df.select(partition_expr).distinct().collect()]
