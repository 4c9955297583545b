"""Streaming ingestion of encounters into the fact table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.operators.joins import sorted_copy
from wardstar.plans.dimensions import DIMENSIONS, extend_dimensions
from wardstar.plans.facts import (
    CHILDREN,
    FACT,
    FACT_DIMENSIONS,
    REJECTS,
    append_facts,
    rejected_encounters,
)
from wardstar.plans.incremental import add_encounters
from wardstar.plans.star import open_star
from wardstar.session import run_concurrently
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables
from wardstar.streaming.runner import (
    DEFAULT_DELIVERIES,
    no_rows,
    read_inbox,
    replay,
    start_stream,
)


def start_fact_append(
    warehouse: Store,
    source: Tables,
    inbox: str,
    *,
    load_date: date = DEFAULT_LOAD_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Append each encounter to the fact table exactly once, or quarantine it if a key is missing.

    All other tables come from the source as of stream startup. New encounter types are added to
    their dimension, and the date dimension and bridge tables are updated if they exist in the
    warehouse. A long-running stream sorts claims and codes by encounter once so that each
    micro-batch reads only the row groups containing its encounters.
    """
    if every is not None:
        source = source.replacing(
            **{n: sorted_copy(source[n], "encounter_id") for n in CHILDREN}
        )
    static_tables = source.replacing(encounters=no_rows(warehouse.spark, "encounters"))
    dimension_names = [
        name for name in DIMENSIONS if name in FACT_DIMENSIONS or name in warehouse
    ]
    if extend_dimensions(warehouse, static_tables, dimension_names, load_date):
        warehouse.publish()
    if FACT not in warehouse:
        append_facts(warehouse, static_tables)
        warehouse.publish()

    def process_batch(store: Store, batch: DataFrame) -> None:
        encounters = batch.distinct()
        tables = source.replacing(encounters=encounters, patients=store["dim_patient"])
        run_concurrently(
            store.spark,
            lambda: add_encounters(store, source, encounters, load_date),
            lambda: store.append_missing(
                REJECTS, rejected_encounters(tables), "encounter_id"
            ),
        )

    input_stream = read_inbox(warehouse.spark, inbox, "encounters")
    return start_stream(FACT, input_stream, warehouse, process_batch, every=every)


def stream_fact_append(
    spark: SparkSession, source: Location, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay source encounters through the fact stream and return the stored facts."""
    tables = open_tables(spark, source)
    store = Store(spark)
    replay(
        spark,
        tables,
        ["encounters"],
        partial(start_fact_append, store, tables),
        deliveries,
    )
    facts = open_star(spark, store.root).facts(
        "encounter_id",
        "patient_id",
        "encounter_type_name",
        "date_key",
        "diagnosis_count",
        "procedure_count",
        "total_allowed_amount",
    )
    return facts.withColumnRenamed("encounter_type_name", "encounter_type")
