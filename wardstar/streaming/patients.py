"""Maintain a table of current patient attributes from the change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.operators.changes import latest
from wardstar.plans.patients import (
    ATTRIBUTES,
    CHANGE_ORDER,
    patient_states,
    usable_updates,
)
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import Location, Tables, open_tables
from wardstar.streaming.runner import (
    DEFAULT_DELIVERIES,
    no_rows,
    read_inbox,
    replay,
    start_stream,
)

PATIENTS = "current_patients"


def start_patient_upsert(
    store: Store, source: Tables, inbox: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming patient updates into a table initialized from the source registrations.

    Spark's state store holds the latest change for each updated patient, so an out-of-order update
    never overwrites a newer one. Each micro-batch rewrites only buckets containing its patients.
    """
    if PATIENTS not in store:
        empty_updates = no_rows(store.spark, "patient_updates")
        initial_patients = patient_states(source["patients"], empty_updates)
        store.replace(PATIENTS, initial_patients, Layout.keyed("patient_id"))
        store.publish()
    updates = usable_updates(read_inbox(store.spark, inbox, "patient_updates"))
    latest_updates = latest(updates, ["patient_id"], CHANGE_ORDER)
    return start_stream(PATIENTS, latest_updates, store, _upsert, every=every)


def stream_patient_upsert(
    spark: SparkSession, source: Location, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the source patient feed through the upsert stream and return the current records."""
    tables = open_tables(spark, source)
    store = Store(spark)
    start_query = partial(start_patient_upsert, store, tables)
    replay(spark, tables, ["patient_updates"], start_query, deliveries)
    last_changed_at = F.col("changed_at").alias("last_changed_at")
    return Store(spark, store.root)[PATIENTS].select(
        "patient_id", *ATTRIBUTES, last_changed_at
    )


def _upsert(store: Store, winners: DataFrame) -> None:
    store.merge(PATIENTS, winners, "patient_id")
