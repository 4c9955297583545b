"""The four business reports, computed from the star schema.

Monthly reports group by year and month but output only the month name, so a name can repeat across
years. `star` is either a warehouse or source tables from which the star is derived on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_WINDOW_DAYS
from wardstar.functions.dates import month_name, month_of
from wardstar.functions.money import total
from wardstar.operators.baskets import code_pair_counts, paired_code_counts
from wardstar.operators.joins import lookup
from wardstar.operators.sizing import gathered
from wardstar.plans.star import open_star
from wardstar.reports.shared import Readmissions
from wardstar.sources.tables import Location

LABELS = ("specialty_name", "encounter_type_name")


def star_monthly_encounters(spark: SparkSession, star: Location) -> DataFrame:
    """Count encounters and distinct patients by `encounter_date` month, specialty and type."""
    facts = open_star(spark, star).facts("encounter_date", "patient_key", *LABELS)
    return (
        gathered(
            _aggregate_encounter_volume(
                facts.withColumn("month", month_of("encounter_date")), "month"
            )
        )
        .orderBy("month", *LABELS)
        .select(month_name("month").alias("month_name"), "*")
        .drop("month")
    )


def star_monthly_encounters_calendar(spark: SparkSession, star: Location) -> DataFrame:
    """Count dated encounters and distinct patients by `dim_date` month, specialty and type."""
    facts = open_star(spark, star).facts(
        "year", "month", "month_name", "patient_key", *LABELS
    )
    return _aggregate_encounter_volume(facts, "year", "month", "month_name").drop(
        "year", "month"
    )


def star_diagnosis_procedure_pairs(spark: SparkSession, star: Location) -> DataFrame:
    """Count diagnosis-procedure co-occurrences within encounters, using only the bridge tables."""
    model = open_star(spark, star)
    diagnoses, procedures = paired_code_counts(
        model.diagnoses("icd10_code"), model.procedures("cpt_code")
    )
    pairs = code_pair_counts(diagnoses, model.of_facts(procedures), "overlap_count")
    return pairs.orderBy(F.desc("overlap_count"), "icd10_code", "cpt_code")


def star_readmission_rate(
    spark: SparkSession, star: Location, *, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Report readmissions 1 to `days` calendar days after discharge per 100 inpatient stays.

    The fact table stores dates, so the discharge day is excluded and the entire last day is
    included. `reconcile_readmissions` measures the difference from the source report.
    """
    return Readmissions.in_star(open_star(spark, star), days).rates()


def star_revenue(spark: SparkSession, star: Location) -> DataFrame:
    """Report cash-basis revenue by specialty and month of each encounter's latest paid claim."""
    model = open_star(spark, star)
    monthly_revenue = (
        model.facts("claim_date", "specialty_key", "total_allowed_amount")
        .filter(F.col("claim_date").isNotNull())
        .groupBy(month_of("claim_date").alias("month"), "specialty_key")
        .agg(F.sum("total_allowed_amount").alias("revenue"))
    )
    return (
        lookup(
            gathered(monthly_revenue), model.dimension("dim_specialty"), "specialty_key"
        )
        .groupBy("month", "specialty_name")
        .agg(total("revenue").alias("total_revenue"))
        .orderBy("month", F.desc("total_revenue"), "specialty_name")
        .select(
            month_name("month").alias("month_name"), "specialty_name", "total_revenue"
        )
    )


def _aggregate_encounter_volume(facts: DataFrame, *period_cols: str) -> DataFrame:
    return facts.groupBy(*period_cols, *LABELS).agg(
        F.count("*").alias("total_encounters"),
        F.count_distinct("patient_key").alias("unique_patients"),
    )
