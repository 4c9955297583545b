"""Open a set of tables from a directory, store or catalog database."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardstar.files import Folder
from wardstar.schemas import TABLES
from wardstar.sources.catalog import current_database
from wardstar.sources.store import RELEASES, Store

CATALOG_PREFIX = "catalog:"


class Tables:
    """DataFrames keyed by table name, loaded lazily so a job opens only the tables it uses."""

    def __init__(self, read: Callable[[str], DataFrame], exists: Callable[[str], bool]):
        self._read = cache(read)
        self._exists = exists

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __contains__(self, name: str) -> bool:
        return self._exists(name)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create a table collection from existing DataFrames."""
        return cls(dataframes.__getitem__, dataframes.__contains__)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. encounters with a single batch."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            lambda name: name in overrides or name in self,
        )


Location = str | Tables | Store


def open_tables(spark: SparkSession, location: Location) -> Tables:
    """Open the tables at a location, which is one of:

    * a directory with a `<table>.parquet` file or subdirectory for each table, read with its
      declared schema;
    * the root directory of a published `Store`;
    * `catalog:<database>`, a database in the session catalog;
    * `catalog:<prefix>/source` or `/star`, from the latest completed `catalog_databases_load` run;
    * a `Tables` or `Store` object.
    """
    if isinstance(location, Tables):
        return location
    if isinstance(location, Store):
        return Tables(location.__getitem__, location.__contains__)
    if location.startswith(CATALOG_PREFIX):
        database, _, model = location.removeprefix(CATALOG_PREFIX).partition("/")
        database = current_database(spark, database, model) if model else database
        return Tables(
            lambda name: spark.table(f"{database}.{name}"),
            lambda name: spark.catalog.tableExists(f"{database}.{name}"),
        )
    folder = Folder(spark, location)
    if folder.has(RELEASES):
        return open_tables(spark, Store(spark, location))
    return Tables(
        lambda name: spark.read.schema(TABLES[name].schema).parquet(
            f"{location}/{name}.parquet"
        ),
        lambda name: folder.has(f"{name}.parquet"),
    )
