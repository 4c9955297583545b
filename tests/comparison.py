"""Comparing Spark results with DuckDB and with plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wardstar.definitions import load_definition
from wardstar.operators import sizing
from wardstar.schemas import INPUTS

SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """A connection with the folder's source tables and feeds as views."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_query(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(frame: DataFrame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Equal as multisets. Floats may differ by rounding; everything else must match exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    """The result has the columns, types and rows of the named SQL definition."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_definition(name))
        kinds = [str(kind).lower() for kind in expected.types]
        columns = list(
            zip(expected.columns, (SPARK_TYPE_NAMES.get(kind, kind) for kind in kinds))
        )
        assert result.dtypes == columns, (result.dtypes, columns)
        assert_same_rows(result, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Make nothing small enough to broadcast, and a few dozen rows enough to be a hot group."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(sizing, MIN_PIECE_ROWS=20, HOT_KEY_SAMPLE=0.5),
    ):
        yield


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """The usual case in production: a batch can be broadcast, but the table it meets cannot."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        yield


def get_physical_plan(frame: DataFrame) -> str:
    with settings(frame.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(collected: DataFrame) -> int:
    """How many rows the file scans of a DataFrame read when it was collected."""

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if kind == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
            return below(
                node.executedPlan() if kind.startswith("Adaptive") else node.plan()
            )
        return sum(
            below(node.children().apply(n)) for n in range(node.children().size())
        )

    return below(collected._jdf.queryExecution().executedPlan())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
