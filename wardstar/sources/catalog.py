"""Publish tables to databases in the session catalog for SQL users.

A catalog cannot replace multiple tables atomically, so each load creates new databases. Once they
are complete, a single view is updated to point to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.session import map_concurrently

CURRENT_DATABASES_VIEW = "current_databases"


def create_database(
    spark: SparkSession,
    database: str,
    base_path: str,
    tables: Mapping[str, DataFrame],
    *,
    bucket_by: str,
    buckets: int,
) -> None:
    """Create a database of external Parquet tables at `<base_path>/<database>`.

    Tables with the column `bucket_by` are bucketed on it, so that joins between them avoid a
    shuffle.
    """
    spark.sql(
        f"CREATE DATABASE IDENTIFIER(?) {_location(base_path, database)}", [database]
    )

    def save_table(name: str) -> None:
        df = tables[name]
        if bucket_by in df.columns:
            # Rebalance to limit the buckets each task writes and to split skewed buckets.
            bucket_id = F.pmod(F.hash(bucket_by), F.lit(buckets))
            df = (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
            writer = df.write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        else:
            writer = df.write
        path = f"{base_path}/{database}/{name}"
        writer.saveAsTable(f"{database}.{name}", format="parquet", path=path)

    map_concurrently(spark, save_table, tables)


def set_current_databases(
    spark: SparkSession, index: str, base_path: str, databases: Mapping[str, str]
) -> None:
    """Point the view `<index>.current_databases` at a `database` for each `model`, in one step."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {_location(base_path, index)}",
        [index],
    )
    rows = ", ".join(
        f"({_quoted(model)}, {_quoted(name)})" for model, name in databases.items()
    )
    verb = (
        "ALTER"
        if spark.catalog.tableExists(f"{index}.{CURRENT_DATABASES_VIEW}")
        else "CREATE"
    )
    view = f"IDENTIFIER({_quoted(f'{index}.{CURRENT_DATABASES_VIEW}')})"
    spark.sql(
        f"{verb} VIEW {view} AS SELECT * FROM VALUES {rows} AS databases (model, database)"
    )


def current_database(spark: SparkSession, index: str, model: str) -> str:
    return dict(spark.table(f"{index}.{CURRENT_DATABASES_VIEW}").collect())[model]


def _location(base_path: str, database: str) -> str:
    return f"LOCATION {_quoted(f'{base_path}/{database}')}"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
