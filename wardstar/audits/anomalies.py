"""Audits for rows that pass all constraints but distort loads and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import PAID, has_claim_status, is_inpatient
from wardstar.functions.columns import integer_divide, zero_if_null
from wardstar.functions.dates import SECONDS_PER_DAY, add_days, as_date, elapsed_seconds
from wardstar.operators.constraints import find_duplicates
from wardstar.operators.joins import lookup, union_all
from wardstar.operators.scans import ordered, running_max
from wardstar.plans.facts import with_paid_totals
from wardstar.schemas import AMOUNT
from wardstar.sources.tables import Location, open_tables


def audit_date_order(spark: SparkSession, source: Location) -> DataFrame:
    """Find encounters, procedures and claims whose dates are out of chronological order."""
    tables = open_tables(spark, source)
    start = as_date("encounter_date")
    discharge = as_date("discharge_date")

    def days_before(date: Column, reference_date: Column) -> Column:
        return F.when(date < reference_date, F.datediff(reference_date, date))

    def unpivot_date_violations(
        df: DataFrame, id_column: str, **rules: Column
    ) -> DataFrame:
        rule_columns = [days.alias(rule_name) for rule_name, days in rules.items()]
        checks = df.unpivot(
            F.col(id_column).alias("row_id"), rule_columns, "rule_name", "days_off"
        )
        return checks.dropna(subset="days_off").select(
            "rule_name", "row_id", "days_off"
        )

    encounters = tables["encounters"].select(
        "encounter_id", "patient_id", "encounter_date", "discharge_date"
    )
    birth_dates = tables["patients"].select("patient_id", "date_of_birth")
    stays = encounters.select(
        "encounter_id", start.alias("start"), discharge.alias("end")
    )
    procedures = tables["encounter_procedures"].drop("procedure_id")
    claims = tables["billing"].select("billing_id", "encounter_id", "claim_date")
    ends_before_start = F.col("discharge_date") < F.col("encounter_date")
    return union_all(
        [
            unpivot_date_violations(
                lookup(encounters, birth_dates, "patient_id", "left"),
                "encounter_id",
                discharge_before_start=F.when(
                    ends_before_start, F.datediff(start, discharge)
                ),
                start_before_birth=days_before(start, F.col("date_of_birth")),
            ),
            unpivot_date_violations(
                lookup(procedures, stays, "encounter_id"),
                "encounter_procedure_id",
                procedure_before_start=days_before(
                    F.col("procedure_date"), F.col("start")
                ),
                procedure_after_discharge=days_before(
                    F.col("end"), F.col("procedure_date")
                ),
            ),
            unpivot_date_violations(
                lookup(claims, stays.drop("end"), "encounter_id"),
                "billing_id",
                claim_before_start=days_before(F.col("claim_date"), F.col("start")),
            ),
        ]
    )


def audit_backdated_encounters(spark: SparkSession, source: Location) -> DataFrame:
    """Find late-arriving encounters that a nightly load using a high-water mark would miss.

    IDs define insertion order. An encounter is late if it starts more than 24 hours before the
    latest start time among previously inserted encounters.
    """
    encounters = open_tables(spark, source)["encounters"].select(
        "encounter_id", "encounter_date"
    )
    scanned = ordered(encounters.dropna(), ["encounter_id"]).scan(
        high_water_mark=running_max("encounter_date", include_current=False)
    )
    seconds_late = elapsed_seconds("encounter_date", "high_water_mark")
    late = scanned.rows.filter(add_days("encounter_date", 1) < F.col("high_water_mark"))
    return late.withColumn(
        "days_late", integer_divide(seconds_late, SECONDS_PER_DAY).cast("int")
    )


def audit_duplicate_claims(spark: SparkSession, source: Location) -> DataFrame:
    """Find duplicates of earlier claims for the same encounter and their double-counted revenue."""
    claims = open_tables(spark, source)["billing"].filter(
        F.col("encounter_id").isNotNull()
    )
    excess = zero_if_null(F.when(has_claim_status(PAID), F.col("allowed_amount"))).cast(
        AMOUNT
    )
    return find_duplicates(claims, "billing_id", "original_billing_id").select(
        "billing_id",
        "original_billing_id",
        "encounter_id",
        excess.alias("excess_revenue"),
    )


def audit_duplicate_encounters(spark: SparkSession, source: Location) -> DataFrame:
    """Find encounters duplicated under a new ID and the paid revenue booked on each duplicate.

    A duplicate matches its original on every column except the ID. Encounters with a null patient
    or start time are excluded.
    """
    tables = open_tables(spark, source)
    encounters = tables["encounters"].dropna(subset=["patient_id", "encounter_date"])
    duplicates = find_duplicates(encounters, "encounter_id", "original_encounter_id")
    return with_paid_totals(duplicates, tables["billing"]).select(
        "encounter_id",
        "original_encounter_id",
        "patient_id",
        F.col("total_allowed_amount").alias("revenue_on_copy"),
    )


def audit_overlapping_stays(spark: SparkSession, source: Location) -> DataFrame:
    """Find inpatient stays that overlap an earlier stay for the same patient.

    Overlaps are double-counted in the census and in length of stay. `earlier_stay_id` identifies
    the earlier stay with the latest discharge. Only stays with a positive duration are compared.
    """
    start = F.col("encounter_date")
    discharge = F.col("discharge_date")
    stays = (
        open_tables(spark, source)["encounters"]
        .filter(is_inpatient() & F.col("patient_id").isNotNull() & (discharge > start))
        .select("encounter_id", "patient_id", start, discharge)
    )
    scanned = ordered(stays, [start, "encounter_id"], ["patient_id"]).scan(
        earlier=running_max(F.struct(discharge, "encounter_id"), include_current=False)
    )
    overlap_end = F.least(discharge, "earlier.discharge_date")
    return scanned.rows.filter(start < F.col("earlier.discharge_date")).select(
        "encounter_id",
        "patient_id",
        F.col("earlier.encounter_id").alias("earlier_stay_id"),
        elapsed_seconds(start, overlap_end).alias("overlap_seconds"),
    )
