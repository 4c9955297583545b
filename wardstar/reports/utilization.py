"""Hospital utilization reports: demographics, retention, activity, census and length of stay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE, is_inpatient
from wardstar.functions.columns import first_matching_label, zero_if_null
from wardstar.functions.dates import age_years, as_date, month_label, month_of
from wardstar.functions.money import total
from wardstar.operators.calendars import days_spanned
from wardstar.operators.joins import lookup
from wardstar.operators.sizing import reusable
from wardstar.plans.dimensions import calendar_rows
from wardstar.plans.star import open_star
from wardstar.sources.tables import Location, open_tables

# Holidays as MM-DD: New Year's Day, May Day and Christmas Day.
HOLIDAYS = ("01-01", "05-01", "12-25")
OLDEST_AGE_BAND = 90


def age_gender_utilization(
    spark: SparkSession, star: Location, *, as_of: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Aggregate patients, encounters and revenue by ten-year age band and gender."""
    model = open_star(spark, star)
    activity = (
        model.facts("patient_key", "is_inpatient_flag", "total_allowed_amount")
        .groupBy("patient_key")
        .agg(
            F.count("*").alias("facts"),
            F.sum("is_inpatient_flag").alias("stays"),
            F.sum("total_allowed_amount").alias("revenue"),
        )
    )
    age = age_years("dob", F.lit(as_of))
    age_band = F.when(
        F.col("dob") <= as_of, F.least(age - age % 10, F.lit(OLDEST_AGE_BAND))
    )
    return (
        model.dimension("dim_patient")
        .join(activity, "patient_key", "left")
        .groupBy(age_band.alias("age_band"), "gender")
        .agg(
            F.count("*").alias("patient_count"),
            F.count("facts").alias("active_patients"),
            zero_if_null(F.sum("facts")).alias("total_encounters"),
            zero_if_null(F.sum("stays")).alias("inpatient_stays"),
            total("revenue").alias("total_revenue"),
        )
    )


def patient_cohort_retention(spark: SparkSession, star: Location) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first encounter.

    This splits a month's distinct patients into new ones (`months_since` 0) and returning ones.
    """
    facts = open_star(spark, star).facts("patient_key", "encounter_date").dropna()
    # Each patient's set is bounded by the number of calendar months, regardless of fact row count.
    months = F.collect_set(month_of("encounter_date")).alias("months")
    active = F.col("active_patients")
    return (
        facts.groupBy("patient_key")
        .agg(months)
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_patients"))
        .select(
            month_label("cohort").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            active,
            (active / F.max(active).over(Window.partitionBy("cohort"))).alias(
                "retention"
            ),
        )
    )


def fiscal_quarter_activity(
    spark: SparkSession,
    star: Location,
    *,
    first_month: int = 7,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Compare encounters per day on holidays, weekends and workdays, by fiscal quarter.

    The fiscal year starts with `first_month` and is named after the calendar year it ends in.
    """
    if not 1 <= first_month <= 12:
        raise ValueError(f"a fiscal year starts with month 1 to 12, not {first_month}")
    facts = open_star(spark, star).facts("encounter_date")
    daily_counts = facts.groupBy("encounter_date").agg(F.count("*").alias("facts"))
    daily_counts = reusable(
        daily_counts.withColumnRenamed("encounter_date", "full_date")
    )
    # Shift each date forward so that its calendar year and quarter equal the fiscal ones.
    fiscal_date = F.add_months("full_date", (13 - first_month) % 12)
    holiday_keys = [int(holiday.replace("-", "")) for holiday in holidays]
    day_kind = first_matching_label(
        {
            "holiday": (F.col("date_key") % 10_000).isin(holiday_keys),
            "weekend": F.col("day_name").isin("Saturday", "Sunday"),
            "workday": F.lit(True),
        }
    )
    encounter_count = zero_if_null(F.sum("facts"))
    return (
        calendar_rows(days_spanned(daily_counts, "full_date"))
        .join(daily_counts, "full_date", "left")
        .groupBy(
            F.year(fiscal_date).alias("fiscal_year"),
            F.quarter(fiscal_date).alias("fiscal_quarter"),
            day_kind.alias("day_kind"),
        )
        .agg(
            F.count("*").alias("calendar_days"),
            encounter_count.alias("total_encounters"),
            (encounter_count / F.count("*")).alias("encounters_per_day"),
        )
    )


def department_daily_census(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each department's midnight inpatient census and flag days over capacity.

    Stays without a discharge are counted separately as `open_stays`. The census is a running total
    of admission and discharge events, so the cost does not depend on length of stay.
    """
    tables = open_tables(spark, source)
    departments = tables["departments"].select("department_id", "capacity")
    admission = F.col("encounter_date")
    discharge = F.col("discharge_date")
    stays = tables["encounters"].filter(is_inpatient() & admission.isNotNull())
    stays = lookup(stays, departments, "department_id", "left_semi")

    def build_event(
        event_time: Column, bed_delta: Column, open_delta: Column
    ) -> Column:
        past_midnight = event_time > as_date(event_time).cast("timestamp_ntz")
        census_date = F.date_add(as_date(event_time), past_midnight.cast("int"))
        return F.struct(
            census_date.alias("day"), bed_delta.alias("beds"), open_delta.alias("open")
        )

    occupies_bed = (discharge > admission).cast("int")
    admission_event = build_event(
        admission, occupies_bed, discharge.isNull().cast("int")
    )
    discharge_event = build_event(discharge, -occupies_bed, F.lit(0))
    daily_deltas = (
        stays.select(
            "department_id", F.inline(F.array(admission_event, discharge_event))
        )
        .groupBy("department_id", "day")
        .agg(F.sum("beds").alias("beds"), F.sum("open").alias("open"))
    )
    days = stays.agg(
        F.sequence(as_date(F.min(admission)), as_date(F.max(admission)))
    ).scalar()
    running_window = Window.partitionBy("department_id").orderBy("day")
    occupied_beds = zero_if_null(F.sum("beds").over(running_window))
    return (
        departments.withColumn("days", days)
        .withColumn("day", F.explode("days"))
        .join(daily_deltas, ["department_id", "day"], "left")
        .select(
            "department_id",
            F.col("day").alias("census_date"),
            occupied_beds.alias("occupied_beds"),
            zero_if_null(F.sum("open").over(running_window)).alias("open_stays"),
            (occupied_beds > F.col("capacity")).alias("over_capacity"),
        )
    )


def length_of_stay_profile(spark: SparkSession, star: Location) -> DataFrame:
    """Summarize length of stay for completed inpatient stays by specialty and admission year.

    Lengths are whole days, so exact percentiles can be computed from a small histogram.
    """
    date_columns = ["encounter_date", "discharge_date"]
    stays = open_star(spark, star).stays(
        "specialty_name", "length_of_stay", *date_columns
    )
    group_keys = ["specialty_name", "admission_year"]
    days = F.col("length_of_stay")
    histogram = (
        stays.dropna(subset=date_columns)
        .withColumn("admission_year", F.year("encounter_date"))
        .groupBy(*group_keys, days)
        .agg(F.count("*").alias("stays"))
        .withColumn(
            "so_far", F.sum("stays").over(Window.partitionBy(*group_keys).orderBy(days))
        )
        .withColumn("all_stays", F.sum("stays").over(Window.partitionBy(*group_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all_stays") * percent, days)
        )

    total_days = F.sum(days * F.col("stays"))
    return histogram.groupBy(*group_keys).agg(
        F.sum("stays").alias("stay_count"),
        total_days.alias("total_days"),
        (total_days / F.sum("stays")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
    )
