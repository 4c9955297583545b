from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparison import as_if_large, small_batches
from tests.hospital import generate_edge_case_tables, build_worked_example, write_tables
from wardstar import plans
from wardstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_dir = str(tmp_path_factory.mktemp("catalog"))
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": warehouse_dir,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the generated hospital dataset at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def tiny(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), **build_worked_example())


@pytest.fixture
def hospital(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows as source tables to a new directory."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Parametrize a test over the query plans for small input and for large, skewed input."""
    with as_if_large(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture(
    params=[nullcontext, small_batches, as_if_large], ids=["small", "mixed", "large"]
)
def any_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Like `either_plan`, but also cover the plans for joining a small batch to a large table."""
    with request.param(spark):
        yield
