"""Working folders under `spark.checkpoint.dir`, which outlive the loss of any executor."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardstar.files import Folder
from wardstar.session import is_single_process

_run_folders: dict[str, str] = {}
_run_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage like `checkpoint()`. Parquet also provides size statistics for join
    planning and allows column pruning on later reads.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint in shared storage; cheaper than `materialize` in tight loops."""
    sc = rows.sparkSession.sparkContext
    shared_dir = _shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in the block on exit. Required for long-running streams."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder = Folder(spark, scope_dir)
        folder.file_system.delete(folder.path, True)


def _run_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch directory under the shared directory."""
    with _run_folders_lock:
        shared_dir = _shared_folder(spark)
        if shared_dir not in _run_folders:
            run_dir = f"{shared_dir.rstrip('/')}/wardstar-{uuid4().hex}"
            folder = Folder(spark, run_dir)
            folder.make()
            folder.file_system.deleteOnExit(folder.path)
            _run_folders[shared_dir] = run_dir
        return _run_folders[shared_dir]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
    return sc.getCheckpointDir()
