"""Parallel reads and writes of relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wardstar.session import is_single_process

SETTING_PREFIX = "spark.wardstar.jdbc."
INSERT_BATCH_ROWS = 1_000
FETCH_ROWS = 10_000
HISTOGRAM_BINS = 256


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as `user` and `password`.

    JDBC converts timestamps using the JVM's default time zone, so run the JVMs in UTC. The session
    time zone has no effect.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> Database | None:
        """Return the database at `url`, falling back to `spark.wardstar.jdbc.url`, then to None.

        The other settings under `spark.wardstar.jdbc.` are used as connection properties.
        """
        properties = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        configured_url = properties.pop("url", None)
        url = url or configured_url
        return cls(spark, url, properties) if url else None

    def insert(self, table: str, df: DataFrame, *, connections: int = 8) -> None:
        """Append rows in batches, creating the table if it does not exist."""
        writer = df.write.options(
            batchsize=INSERT_BATCH_ROWS, numPartitions=connections
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def read(self, table: str, key: str, *, ranges: int = 8) -> DataFrame:
        """Read a table, range-partitioned on an integer key into roughly equal row counts.

        The ranges are contiguous and the outer ones unbounded, so each row is read exactly once.
        """
        column = self._quoted(key)
        bounds = self._even_cuts(table, column, ranges)
        predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                f"{column} >= {bounds[-1]}",
            ]
        return self._reader().jdbc(
            self.url,
            table,
            predicates=predicates or None,
            properties=dict(self.properties),
        )

    @contextmanager
    def staging_table(self, prefix: str) -> Iterator[str]:
        """Yield a unique staging table name and drop the table on exit."""
        table = f"{prefix}_{uuid4().hex[:16]}"
        try:
            yield table
        finally:
            # The block may have failed before it created the table.
            with suppress(Py4JJavaError):
                self._execute(f"DROP TABLE {table}")

    def _even_cuts(self, table: str, column: str, ranges: int) -> list[int]:
        """Compute balanced partition bounds. IDs are clustered, so a fixed stride causes skew."""
        if ranges < 1:
            raise ValueError(f"at least one range is needed, not {ranges}")
        stats = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n"
        [(min_key, max_key, row_count)] = self._query(f"{stats} FROM {table}")
        if row_count == 0:
            return []
        rows_per_range = int(row_count) / ranges

        def split_bin(low: int, high: int, bin_rows: int) -> Iterator[tuple[int, int]]:
            if bin_rows <= max(rows_per_range / 4, 1) or low == high:
                yield low, bin_rows
                return
            width = (high - low) // HISTOGRAM_BINS + 1
            histogram = self._query(
                f"{stats} FROM (SELECT {column}, FLOOR(({column} - ({low})) / {width}) AS bin_no"
                f" FROM {table} WHERE {column} BETWEEN {low} AND {high}) binned GROUP BY bin_no"
            )
            for sub_bin in sorted(histogram):
                yield from split_bin(*map(int, sub_bin))

        bounds, cumulative_rows = [], 0
        for first_key, bin_rows in split_bin(
            int(min_key), int(max_key), int(row_count)
        ):
            if cumulative_rows >= rows_per_range * (len(bounds) + 1):
                bounds.append(first_key)
            cumulative_rows += bin_rows
        return bounds

    def _query(self, sql: str) -> list[tuple]:
        df = self._reader().jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )
        return [tuple(row) for row in df.collect()]

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(sql)
        finally:
            connection.close()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(preferTimestampNTZ=True, fetchsize=FETCH_ROWS)

    def _quoted(self, identifier: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote}{identifier}{quote}"


@contextmanager
def connect(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Yield the configured database, or an in-memory Derby database that is dropped on exit.

    Embedded Derby needs no server or port, but executors in other processes cannot access it.
    """
    configured_db = Database.configured(spark, url)
    if configured_db is not None:
        yield configured_db
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
