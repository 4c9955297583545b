"""Publish the source tables and the star schema as SQL databases for analysts."""

from __future__ import annotations

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.operators.joins import union_all
from wardstar.operators.sizing import tasks_needed
from wardstar.plans.refresh import refresh
from wardstar.schemas import SOURCE, STAR
from wardstar.scratch import scratch_path
from wardstar.sources.catalog import create_database, set_current_databases
from wardstar.sources.store import Store
from wardstar.sources.tables import CATALOG_PREFIX, Location, Tables, open_tables

MIN_BUCKETS = 8


def catalog_databases_load(
    spark: SparkSession,
    source: Location,
    folder: str | None = None,
    *,
    prefix: str | None = None,
    buckets: int | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the source tables and the star schema into two new catalog databases.

    The view `<prefix>.current_databases` points to them only once both are complete, so a failed
    load never exposes inconsistent keys. Previous databases remain until their owner drops them.
    The star schema is built from the source database. Tables are bucketed by encounter, with a
    default bucket count based on their size. Returns the row count of each table by `model`.
    """
    folder = folder or scratch_path(spark, "catalog")
    prefix = prefix or f"wardstar_{uuid4().hex[:12]}"
    inputs = open_tables(spark, source)
    staging = Store(spark)
    # A single task joins the matching bucket of all these tables, and a bucket cannot be split.
    bucketed = [
        inputs[name]
        for name, table in SOURCE.items()
        if "encounter_id" in table.columns
    ]
    buckets = buckets or max(tasks_needed(*bucketed), MIN_BUCKETS)
    version = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid4().hex[:6]}"
    databases = {model: f"{prefix}_{model}_{version}" for model in ("source", "star")}

    def load_database(model: str, tables: dict[str, DataFrame], key: str) -> Tables:
        create_database(
            spark, databases[model], folder, tables, bucket_by=key, buckets=buckets
        )
        return open_tables(spark, CATALOG_PREFIX + databases[model])

    source_db = load_database(
        "source", {name: inputs[name] for name in SOURCE}, "encounter_id"
    )
    refresh(staging, source_db, load_date)
    star_db = load_database(
        "star", {name: staging[name] for name in STAR}, "encounter_key"
    )
    set_current_databases(spark, prefix, folder, databases)
    return union_all(
        tables[name]
        .select(F.lit(model), F.lit(name), F.count("*"))
        .toDF("model", "table_name", "row_count")
        for model, tables, names in (
            ("source", source_db, SOURCE),
            ("star", star_db, STAR),
        )
        for name in names
    )
