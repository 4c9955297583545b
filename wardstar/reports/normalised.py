"""The four business reports, computed from the normalised source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_WINDOW_DAYS
from wardstar.functions.dates import month_label, month_of
from wardstar.operators.baskets import code_pair_counts, paired_code_counts
from wardstar.operators.sizing import gathered
from wardstar.reports.shared import (
    Readmissions,
    claims_with_specialty,
    encounter_codes,
    filter_known_encounters,
    with_specialty,
)
from wardstar.sources.tables import Location, open_tables


def source_monthly_encounters(spark: SparkSession, source: Location) -> DataFrame:
    """Count encounters and distinct patients by month, specialty and encounter type."""
    tables = open_tables(spark, source)
    return (
        with_specialty(
            tables["encounters"].drop("discharge_date", "department_id"), tables
        )
        .groupBy(
            month_of("encounter_date").alias("month"),
            "specialty_name",
            "encounter_type",
        )
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .transform(gathered)
        .orderBy("month", F.desc("specialty_name"), "encounter_type")
        .withColumn("month", month_label("month"))
    )


def source_diagnosis_procedure_pairs(
    spark: SparkSession, source: Location
) -> DataFrame:
    """Count diagnosis-procedure co-occurrences within encounters, most frequent first.

    Rows are counted, not encounters: a diagnosis entered twice counts twice with each procedure.
    """
    tables = open_tables(spark, source)
    count_col = "number_of_visits_with_this_pair"
    diagnoses, procedures = paired_code_counts(
        encounter_codes(tables, "icd10_code"), encounter_codes(tables, "cpt_code")
    )
    pairs = code_pair_counts(
        diagnoses, filter_known_encounters(procedures, tables), count_col
    )
    return pairs.orderBy(F.desc(count_col), "icd10_code", "cpt_code")


def source_readmission_rate(
    spark: SparkSession, source: Location, *, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Report readmissions within `days` of discharge per 100 inpatient stays, using timestamps.

    Any encounter type qualifies. It counts once for each specialty with a matching index stay.
    """
    return Readmissions.in_source(open_tables(spark, source), days).rates()


def source_revenue(spark: SparkSession, source: Location) -> DataFrame:
    """Report cash-basis revenue (allowed amounts of paid claims) by claim month and specialty."""
    return (
        claims_with_specialty(open_tables(spark, source), paid_only=True)
        .groupBy(month_of("claim_date").alias("month"), "specialty_name")
        .agg(F.sum("allowed_amount").alias("total_revenue"))
        .transform(gathered)
        .orderBy("month", F.desc("total_revenue"), "specialty_name")
        .withColumn("month", month_label("month"))
    )
