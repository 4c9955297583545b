"""Patient journey reports: return visits, readmission chains, care episodes and referrals.

A shared walk-in patient ID can cause heavy data skew, so these reports avoid self-joining a
patient's encounters or processing them all in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import (
    EMERGENCY,
    INPATIENT,
    READMISSION_WINDOW_DAYS,
    is_inpatient,
)
from wardstar.functions.columns import zero_if_null
from wardstar.functions.dates import (
    add_days,
    as_date,
    elapsed_seconds,
    month_label,
    month_of,
)
from wardstar.functions.money import percentage
from wardstar.operators.graphs import resolve_chain_ends, page_rank
from wardstar.operators.intervals import asof_join, summarize_windows
from wardstar.operators.joins import lookup
from wardstar.operators.scans import last_non_null, ordered
from wardstar.plans.star import open_star
from wardstar.scratch import materialize
from wardstar.sources.tables import Location, open_tables

TIME_ORDER = ["encounter_date", "encounter_id"]


def returns_per_stay(
    stays: DataFrame,
    encounters: DataFrame,
    days: int,
    patient_col: str = "patient_id",
    encounter_col: str = "encounter_id",
) -> DataFrame:
    """For each stay, count the encounters within `days` after discharge and find the earliest."""
    return summarize_windows(
        stays,
        encounters,
        key=patient_col,
        row_id=encounter_col,
        window_time="discharge_date",
        event_time="encounter_date",
        days=days,
    )


def stay_returns(
    spark: SparkSession, source: Location, *, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """List inpatient stays with their return count, first return ID and time to first return."""
    encounters = open_tables(spark, source)["encounters"]
    return returns_per_stay(encounters.filter(is_inpatient()), encounters, days).select(
        "encounter_id",
        F.col("event_count").alias("return_count"),
        F.col("first_event.id").alias("first_return_id"),
        elapsed_seconds("discharge_date", "first_event.time").alias(
            "seconds_to_return"
        ),
    )


def readmission_by_diagnosis(
    spark: SparkSession, star: Location, *, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Compute the share of completed stays followed by a readmission, per primary diagnosis.

    A stay with multiple primary diagnoses is attributed to the lowest `diagnosis_id`.
    """
    model = open_star(spark, star)
    admissions = model.reusable(
        model.stays("patient_key", "encounter_date", "discharge_date")
    )
    stays = admissions.filter(F.col("discharge_date").isNotNull())
    readmissions = returns_per_stay(
        stays, admissions, days, "patient_key", "encounter_key"
    )

    primary_diagnoses = (
        model.diagnoses("diagnosis_id", "diagnosis_sequence")
        .filter(F.col("diagnosis_sequence") == 1)
        .groupBy("encounter_key")
        .agg(F.min("diagnosis_id").alias("diagnosis_id"))
    )
    codes = model.dimension("dim_diagnosis").select("diagnosis_id", "icd10_code")

    # A stay whose discharge date precedes its admission date can match its own window.
    self_match = (
        F.datediff("encounter_date", "discharge_date").between(1, days).cast("int")
    )
    readmitted_count = F.count_if(F.col("event_count") > zero_if_null(self_match))
    return (
        stays.join(readmissions.select("encounter_key", "event_count"), "encounter_key")
        .join(lookup(primary_diagnoses, codes, "diagnosis_id"), "encounter_key", "left")
        .groupBy("icd10_code")
        .agg(
            F.count("*").alias("stay_count"),
            readmitted_count.alias("readmitted_stays"),
            (readmitted_count / F.count("*")).alias("readmitted_share"),
        )
    )


def readmission_chains(
    spark: SparkSession, source: Location, *, days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Link each inpatient stay to its next readmission and to the last stay in its chain.

    Stays that end before they start are excluded, so every chain is in chronological order.
    """
    start = F.col("encounter_date")
    discharge = F.col("discharge_date")
    stays = _filter_dated_encounters(open_tables(spark, source)["encounters"]).filter(
        is_inpatient()
    )
    stays = stays.filter(discharge.isNull() | (discharge >= start))
    stays_with_next = asof_join(
        stays.select("patient_id", "discharge_date", "encounter_id"),
        stays.select("patient_id", *TIME_ORDER),
        key="patient_id",
        row_order=["discharge_date", "encounter_id"],
        other_order=TIME_ORDER,
        name="next",
        forward=True,
        allow_equal=False,
    )
    within_window = F.col("next.encounter_date") <= add_days(discharge, days)
    next_stay_id = F.when(within_window, F.col("next.encounter_id")).alias(
        "next_stay_id"
    )
    successors = materialize(stays_with_next.select("encounter_id", next_stay_id))
    chain_ends = resolve_chain_ends(successors.dropna()).withColumnRenamed(
        "node", "encounter_id"
    )
    return successors.join(chain_ends, "encounter_id", "left").select(
        "encounter_id",
        "next_stay_id",
        F.coalesce("end", "encounter_id").alias("last_stay_id"),
        zero_if_null("steps").alias("readmissions_ahead"),
    )


def emergency_outcomes(
    spark: SparkSession, source: Location, *, days: int = 3
) -> DataFrame:
    """Report admissions and revisits after emergency visits, by department and month.

    A visit is `admitted` or `revisited` if the patient's next inpatient or emergency encounter
    at or after discharge is of the respective type and starts within `days`. Only visits with a
    positive duration are included.
    """
    encounters = _filter_dated_encounters(open_tables(spark, source)["encounters"])
    encounter_type = F.col("encounter_type")
    discharge = F.col("discharge_date")
    visits = encounters.filter(
        (encounter_type == EMERGENCY) & (discharge > F.col("encounter_date"))
    )
    acute_encounters = encounters.filter(encounter_type.isin(EMERGENCY, INPATIENT))
    visits_with_next = asof_join(
        visits.drop("provider_id", "encounter_type"),
        acute_encounters.select("patient_id", encounter_type, *TIME_ORDER),
        key="patient_id",
        row_order=["discharge_date", "encounter_id"],
        other_order=TIME_ORDER,
        name="next",
        forward=True,
    )
    within_window = F.col("next.encounter_date") <= add_days(discharge, days)
    admitted_count, revisited_count = (
        F.count_if(within_window & (F.col("next.encounter_type") == next_type))
        for next_type in (INPATIENT, EMERGENCY)
    )
    return (
        visits_with_next.groupBy(
            "department_id", month_of("encounter_date").alias("month")
        )
        .agg(
            F.count("*").alias("visits"),
            admitted_count.alias("admitted"),
            revisited_count.alias("revisited"),
            percentage(admitted_count + revisited_count, F.count("*")).alias(
                "followed_rate"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def care_episodes(
    spark: SparkSession, source: Location, *, gap_days: int = 30
) -> DataFrame:
    """Sessionise each patient's encounters into episodes, splitting on gaps over `gap_days`.

    Encounters are pre-aggregated into time buckets of `gap_days`, since those starting in one
    bucket always share an episode. The number of buckets then bounds the rows per patient.
    """
    if gap_days < 0:
        raise ValueError(f"a gap cannot last {gap_days} days")
    start = F.col("encounter_date")
    time_bucket = F.floor(F.unix_date(as_date(start)) / gap_days) if gap_days else start
    patient_buckets = (
        _filter_dated_encounters(open_tables(spark, source)["encounters"])
        .groupBy("patient_id", time_bucket.alias("period"))
        .agg(
            F.min(start).alias("start"),
            F.max(F.greatest(start, "discharge_date")).alias("end"),
            F.count("*").alias("encounters"),
            F.count_if(is_inpatient()).alias("stays"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("period")
    last_contact = F.max("end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.when(
        F.col("start") <= add_days(last_contact, gap_days), 0
    ).otherwise(1)
    return (
        patient_buckets.withColumn("opens", is_new_episode)
        .withColumn("episode_number", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("patient_id", "episode_number")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("encounters").alias("encounter_count"),
            F.sum("stays").alias("inpatient_stays"),
        )
    )


def provider_referral_rank(
    spark: SparkSession,
    source: Location,
    *,
    days: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank providers by PageRank on the referral graph.

    A referral is two consecutive encounters of a patient with different providers that start at
    most `days` apart.
    """
    tables = open_tables(spark, source)
    providers = tables["providers"].select("provider_id")
    encounters = _filter_dated_encounters(tables["encounters"]).select(
        "patient_id", "provider_id", *TIME_ORDER
    )
    visit = F.struct("provider_id", "encounter_date")
    valid_encounters = lookup(encounters, providers, "provider_id", "left_semi")
    lagged = ordered(
        valid_encounters, TIME_ORDER, ["patient_id"], sample_from=encounters
    ).scan(before=last_non_null(visit, include_current=False))
    referrals = materialize(
        lagged.rows.filter(F.col("before.provider_id") != F.col("provider_id"))
        .filter(F.col("encounter_date") <= add_days("before.encounter_date", days))
        .groupBy(
            F.col("before.provider_id").alias("source"),
            F.col("provider_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    incoming = referrals.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return (
        page_rank(providers, referrals, iterations, damping)
        .join(incoming, "node", "left")
        .select("node", zero_if_null("weight"), "score")
        .toDF("provider_id", "referrals_in", "score")
    )


def _filter_dated_encounters(encounters: DataFrame) -> DataFrame:
    return encounters.filter(
        F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull()
    )
