"""Alerts for encounters that follow an inpatient discharge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.clinical import READMISSION_WINDOW_DAYS, is_inpatient
from wardstar.functions.dates import add_days, elapsed_seconds, time_literal
from wardstar.operators.changes import differences
from wardstar.operators.intervals import asof_join
from wardstar.operators.joins import lookup
from wardstar.operators.sizing import reusable
from wardstar.scratch import materialize
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import Location, open_tables
from wardstar.streaming.runner import (
    DEFAULT_DELIVERIES,
    no_rows,
    read_inbox,
    replay,
    start_stream,
)

ALERTS = "return_alerts"
TIMES = "encounter_times"


def start_return_alerts(
    store: Store,
    inbox: str,
    *,
    days: int = READMISSION_WINDOW_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per return visit, referencing the most recent prior inpatient stay.

    A late-arriving stay must still create or correct an alert, so all encounter timestamps are
    persisted in a table. Each micro-batch reprocesses only the patients and time range it can
    affect. New alerts are appended, and correcting an alert rewrites its bucket.
    """

    def select_times(encounters: DataFrame) -> DataFrame:
        stay_end = F.when(is_inpatient(), F.col("discharge_date")).alias("stay_end")
        valid_encounters = encounters.filter(F.col("patient_id").isNotNull())
        return valid_encounters.select(
            "encounter_id", "patient_id", "encounter_date", stay_end
        )

    if ALERTS not in store:
        empty_df = select_times(no_rows(store.spark, "encounters"))
        store.replace(
            ALERTS, _build_alerts(empty_df, empty_df, days), Layout.keyed("return_id")
        )
        store.publish()
    input_stream = select_times(read_inbox(store.spark, inbox, "encounters"))
    process_batch = partial(_update_alerts, days=days)
    return start_stream(ALERTS, input_stream, store, process_batch, every=every)


def stream_return_alerts(
    spark: SparkSession, source: Location, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay source encounters through the alert stream and return the stored alerts."""
    tables = open_tables(spark, source)
    store = Store(spark)
    replay(
        spark, tables, ["encounters"], partial(start_return_alerts, store), deliveries
    )
    return Store(spark, store.root)[ALERTS]


def _update_alerts(store: Store, batch: DataFrame, days: int) -> None:
    new_times = store.append_missing(TIMES, batch.distinct(), "encounter_id")
    since = F.min(F.least("encounter_date", "stay_end")).alias("since")
    until = F.max(F.greatest("encounter_date", add_days("stay_end", days))).alias(
        "until"
    )

    def build_filters(since: Column, until: Column) -> tuple[Column, Column]:
        """Return time-range predicates for candidate return visits and their prior stays."""
        visit_filter = F.col("encounter_date").between(since, until)
        return visit_filter, F.col("stay_end").between(add_days(since, -days), until)

    # Filter on the batch's overall time range so predicate pushdown can skip older files.
    visit_filter, stay_filter = build_filters(
        *map(time_literal, new_times.agg(since, until).first())
    )
    recent = store[TIMES].filter(visit_filter | stay_filter)
    bounds = new_times.groupBy("patient_id").agg(since, until)
    visit_filter, stay_filter = build_filters(F.col("since"), F.col("until"))
    candidates = reusable(
        lookup(recent, bounds, "patient_id").filter(visit_filter | stay_filter)
    )

    visits = candidates.filter(visit_filter)
    alerts = _build_alerts(visits, candidates.filter(stay_filter), days)
    existing = store.matching(
        ALERTS, visits.select("encounter_id").toDF("return_id"), "return_id"
    )
    changed_alerts = differences(alerts, existing, "return_id").drop("outcome")
    store.merge(ALERTS, materialize(changed_alerts), "return_id")


def _build_alerts(encounters: DataFrame, stays: DataFrame, days: int) -> DataFrame:
    matched = asof_join(
        encounters.select("encounter_id", "patient_id", "encounter_date"),
        stays.select("encounter_id", "patient_id", "stay_end"),
        key="patient_id",
        row_order=["encounter_date", "encounter_id"],
        # Break ties on discharge time by choosing the smallest encounter ID.
        other_order=["stay_end", F.bitwise_not("encounter_id")],
        name="stay",
        allow_equal=False,
    )
    return matched.filter(
        F.col("encounter_date") <= add_days("stay.stay_end", days)
    ).select(
        F.col("encounter_id").alias("return_id"),
        "patient_id",
        F.col("stay.encounter_id").alias("stay_id"),
        elapsed_seconds("stay.stay_end", "encounter_date").alias(
            "seconds_since_discharge"
        ),
    )
