"""Row-level queries: full table scans, point lookups and fact table filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import (
    DEFAULT_LOAD_DATE,
    DENIED,
    PAID,
    PENDING,
    has_claim_status,
)
from wardstar.functions.columns import first_matching_label
from wardstar.functions.dates import month_label
from wardstar.functions.money import as_total, total
from wardstar.plans.facts import FACT_PARTITION
from wardstar.plans.star import open_star, stored_facts
from wardstar.sources.tables import Location, open_tables


def scan_table(
    spark: SparkSession, source: Location, *, table: str = "encounters"
) -> DataFrame:
    """Read a full table from a source, a warehouse or any other store."""
    return open_tables(spark, source)[table]


def fact_lookup(
    spark: SparkSession, star: Location, *, encounter_id: int = 4
) -> DataFrame:
    """Look up an encounter in the stored fact table; return no rows if missing or rejected."""
    return (
        stored_facts(spark, star)
        .filter(F.col("encounter_id") == encounter_id)
        .select("encounter_id", "claim_date", "is_inpatient_flag")
    )


def facts_in_date_range(
    spark: SparkSession,
    star: Location,
    *,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 3, 31),
) -> DataFrame:
    """List stored facts with `encounter_date` in [start, end], pruning partitions by month."""
    partition_filter = F.col(FACT_PARTITION).between(
        month_label(F.lit(start)), month_label(F.lit(end))
    )
    date_cols = ["encounter_date", "discharge_date"]
    return (
        stored_facts(spark, star)
        .filter(partition_filter & F.col("encounter_date").between(start, end))
        .select("encounter_id", *date_cols, "length_of_stay", "total_allowed_amount")
    )


def complex_cases(
    spark: SparkSession,
    star: Location,
    *,
    min_diagnoses: int = 3,
    min_procedures: int = 2,
) -> DataFrame:
    """Filter facts by minimum diagnosis and procedure counts, without joining the bridge tables."""
    count_cols = ["diagnosis_count", "procedure_count"]
    return (
        open_star(spark, star)
        .facts("encounter_id", *count_cols, "length_of_stay", "is_inpatient_flag")
        .filter(F.col("diagnosis_count") >= min_diagnoses)
        .filter(F.col("procedure_count") >= min_procedures)
        .drop("encounter_key")
    )


def unpaid_encounters(
    spark: SparkSession, source: Location, *, as_of: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """List encounters without a dated payment, with billing state, days open and pending amount.

    `billing_state` is 'unbilled' if there are no claims. Otherwise it is the first matching state
    in priority order: 'paid_undated', 'pending', 'denied' or 'other'.
    """
    tables = open_tables(spark, source)
    status_by_state = {"paid_undated": PAID, "pending": PENDING, "denied": DENIED}
    conditions = {
        state: F.bool_or(has_claim_status(status))
        for state, status in status_by_state.items()
    }
    claims = (
        tables["billing"]
        .groupBy("encounter_id")
        .agg(
            F.max(F.when(has_claim_status(PAID), F.col("claim_date"))).alias("paid_on"),
            first_matching_label({**conditions, "other": F.lit(True)}).alias(
                "billing_state"
            ),
            total("claim_amount", where=has_claim_status(PENDING)).alias(
                "pending_amount"
            ),
        )
    )
    facts = open_star(spark, tables).facts("encounter_id", "encounter_date")
    return (
        facts.join(claims, "encounter_id", "left")
        .filter(F.col("paid_on").isNull())
        .select(
            "encounter_id",
            F.coalesce("billing_state", F.lit("unbilled")).alias("billing_state"),
            F.datediff(F.lit(as_of), "encounter_date").alias("days_open"),
            as_total("pending_amount").alias("pending_amount"),
        )
    )
