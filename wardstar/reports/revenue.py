"""Revenue and claims reports by day, accounting basis, diagnosis, provider and patient."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import (
    DEFAULT_LOAD_DATE,
    DENIED,
    PAID,
    PENDING,
    has_claim_status,
)
from wardstar.functions.columns import zero_if_null
from wardstar.functions.dates import month_label, month_of
from wardstar.functions.money import as_total, percentage, total
from wardstar.operators.baskets import ceil_share
from wardstar.operators.calendars import days_spanned
from wardstar.operators.scans import (
    last_non_null,
    ordered,
    running_count,
    running_max,
    running_total,
)
from wardstar.operators.sizing import reusable
from wardstar.plans.star import open_star
from wardstar.reports.shared import claims_with_specialty
from wardstar.scratch import materialize
from wardstar.sources.tables import Location, open_tables

OLDEST_CLAIM_BAND = 120


def cash_vs_accrual_revenue(spark: SparkSession, star: Location) -> DataFrame:
    """Compare paid revenue by payment month (cash basis) and service month (accrual basis)."""
    facts = open_star(spark, star).facts(
        "claim_date", "encounter_date", "specialty_name", "total_allowed_amount"
    )
    months = F.array(month_of("claim_date"), month_of("encounter_date"))
    is_cash = F.col("basis") == 0
    return (
        facts.filter(F.col("claim_date").isNotNull())
        .select("*", F.posexplode(months).alias("basis", "month"))
        .groupBy("month", "specialty_name")
        .agg(
            total("total_allowed_amount", where=is_cash).alias("cash_revenue"),
            total("total_allowed_amount", where=~is_cash).alias("accrual_revenue"),
        )
        .withColumn("month", month_label("month"))
        .withColumn(
            "difference", as_total(F.col("cash_revenue") - F.col("accrual_revenue"))
        )
    )


def daily_cash_flow(spark: SparkSession, source: Location) -> DataFrame:
    """Report daily paid revenue with rolling seven-day and year-to-date totals."""
    paid_claims = open_tables(spark, source)["billing"].filter(has_claim_status(PAID))
    daily_totals = paid_claims.groupBy(F.col("claim_date").alias("day")).agg(
        F.count("*").alias("claims"), F.sum("allowed_amount").alias("revenue")
    )
    # Copy each year's last six days into the next year's window partition for the rolling total.
    years = F.array_distinct(F.array(F.year("day"), F.year(F.date_add("day", 6))))
    in_partition_year = F.year("day") == F.col("year")
    year_window = Window.partitionBy("year").orderBy("day")
    return (
        days_spanned(paid_claims, "claim_date")
        .join(daily_totals, "day", "left")
        .withColumn("year", F.explode(years))
        .withColumn("week", F.sum("revenue").over(year_window.rowsBetween(-6, 0)))
        .withColumn(
            "so_far",
            F.sum(F.when(in_partition_year, F.col("revenue"))).over(year_window),
        )
        .filter(in_partition_year)
        .select(
            F.col("day").alias("cash_date"),
            zero_if_null("claims").alias("paid_claims"),
            as_total("revenue").alias("revenue"),
            as_total("week").alias("revenue_7_days"),
            as_total("so_far").alias("revenue_year_to_date"),
        )
    )


def claim_outcomes(spark: SparkSession, source: Location) -> DataFrame:
    """Count claims by outcome for each claim month and specialty, with the denial rate."""
    paid, pending, denied = (
        F.count_if(has_claim_status(status)) for status in (PAID, PENDING, DENIED)
    )
    return (
        claims_with_specialty(open_tables(spark, source))
        .groupBy(month_of("claim_date").alias("month"), "specialty_name")
        .agg(
            paid.alias("paid_claims"),
            pending.alias("pending_claims"),
            denied.alias("denied_claims"),
            (F.count("*") - paid - pending - denied).alias("other_claims"),
            total("claim_amount", where=has_claim_status(DENIED)).alias(
                "denied_amount"
            ),
            percentage(denied, paid + denied).alias("denial_rate"),
        )
        .withColumn("month", month_label("month"))
    )


def receivables_aging(
    spark: SparkSession, source: Location, *, as_of: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Aggregate pending claims and their expected revenue by specialty and age band.

    `age_band` is the claim age in days, rounded down to 0, 30, 60, 90 or 120; it is null for claims
    that are undated or dated after `as_of`. `expected_revenue` applies the specialty's historical
    collection rate: the allowed amount of paid claims / the billed amount of paid and denied claims.
    """
    age = F.datediff(F.lit(as_of), "claim_date")
    is_pending = has_claim_status(PENDING)
    age_band = F.when(
        is_pending & (age >= 0), F.least(age - age % 30, F.lit(OLDEST_CLAIM_BAND))
    )
    specialty_window = Window.partitionBy("specialty_name")
    collected = F.sum("collected").over(specialty_window).cast("double")
    adjudicated = F.sum(F.when(~is_pending, F.col("asked"))).over(specialty_window)
    return (
        claims_with_specialty(open_tables(spark, source))
        .filter(F.col("claim_status").isin(PAID, DENIED, PENDING))
        .groupBy("specialty_name", "claim_status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("claims"),
            total("claim_amount").alias("asked"),
            total("allowed_amount", where=has_claim_status(PAID)).alias("collected"),
        )
        .withColumn(
            "expected_revenue",
            F.when(adjudicated > 0, collected / adjudicated * F.col("asked")),
        )
        .filter(is_pending)
        .select("specialty_name", "age_band", "claims", "asked", "expected_revenue")
        .withColumnsRenamed({"claims": "pending_claims", "asked": "pending_amount"})
    )


def revenue_by_diagnosis(spark: SparkSession, star: Location) -> DataFrame:
    """Attribute revenue to diagnosis codes; encounters without a code are grouped under null.

    `touched_revenue` attributes an encounter's full revenue to each of its codes.
    `allocated_revenue` splits it evenly across them, so it sums to total revenue.
    """
    model = open_star(spark, star)
    codes_per_encounter = (
        model.diagnoses("icd10_code")
        .groupBy("encounter_key")
        .agg(F.collect_set("icd10_code").alias("codes"))
    )
    # Compute exact sums per code count before dividing, to avoid accumulating rounding errors.
    revenue_by_code_count = (
        model.facts("total_allowed_amount")
        .join(codes_per_encounter, "encounter_key", "left")
        .withColumn("shares", F.greatest(F.size("codes"), F.lit(1)))
        .withColumn("icd10_code", F.explode_outer("codes"))
        .groupBy("icd10_code", "shares")
        .agg(
            F.count("*").alias("facts"), F.sum("total_allowed_amount").alias("revenue")
        )
    )
    return revenue_by_code_count.groupBy("icd10_code").agg(
        F.sum("facts").alias("total_encounters"),
        total("revenue").alias("touched_revenue"),
        F.sum(F.col("revenue").cast("double") / F.col("shares")).alias(
            "allocated_revenue"
        ),
    )


def provider_scorecard(spark: SparkSession, star: Location) -> DataFrame:
    """Summarise encounters per provider and rank providers by revenue within their specialty."""
    model = open_star(spark, star)
    is_inpatient = F.col("is_inpatient_flag") == 1
    completed_los = F.when(
        is_inpatient & F.col("discharge_date").isNotNull(), F.col("length_of_stay")
    )
    stay_cols = ["is_inpatient_flag", "discharge_date", "length_of_stay"]
    provider_metrics = (
        model.facts("provider_key", "patient_key", *stay_cols, "total_allowed_amount")
        .groupBy("provider_key")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            F.count_if(is_inpatient).alias("inpatient_stays"),
            F.avg(completed_los).alias("mean_length_of_stay"),
            F.sum("total_allowed_amount").alias("total_revenue"),
        )
    )
    scorecards = (
        model.dimension("dim_provider")
        .join(provider_metrics, "provider_key", "left")
        .select("provider_id", "specialty_name", *provider_metrics.columns[1:])
        .fillna(0, ["total_encounters", "unique_patients", "inpatient_stays"])
        .withColumn("total_revenue", as_total("total_revenue"))
    )
    revenue = F.col("total_revenue")
    is_new_rank = ~revenue.eqNullSafe(F.col("next_higher"))
    ranked = (
        ordered(reusable(scorecards), [-revenue, "provider_id"], ["specialty_name"])
        .scan(
            position=running_count(),
            next_higher=last_non_null(revenue, include_current=False),
        )
        .scan(revenue_rank=running_max(F.when(is_new_rank, F.col("position"))))
    )
    return ranked.rows.select(*scorecards.columns, F.col("revenue_rank").cast("int"))


def high_cost_patients(
    spark: SparkSession, star: Location, *, percent: float = 1.0
) -> DataFrame:
    """List the top `percent` of patients by paid revenue, with a running revenue total."""
    patients = materialize(
        open_star(spark, star)
        .facts("patient_id", "total_allowed_amount")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("total_encounters"),
            total("total_allowed_amount").alias("total_revenue"),
        )
    )

    # Pre-filter on a quantile safely below the cutoff; rank all patients if too few remain.
    revenue, accuracy = F.col("total_revenue"), 1_000
    lower_bound = F.percentile_approx(
        revenue, max(1 - percent / 100 - 2 / accuracy, 0.0), accuracy
    )
    patient_count, revenue_threshold = patients.agg(
        F.count("*"), lower_bound - 1
    ).first()
    top_n = ceil_share(patient_count, Fraction(str(percent)) / 100)
    candidates = patients.filter(revenue >= revenue_threshold)
    if candidates.count() < top_n:
        candidates = patients
    ranked = ordered(candidates, [-revenue, "patient_id"]).scan(
        revenue_rank=running_count(), running_revenue=running_total(revenue)
    )
    return ranked.rows.filter(F.col("revenue_rank") <= top_n).select(
        "patient_id",
        "revenue_rank",
        "total_encounters",
        "total_revenue",
        as_total("running_revenue").alias("running_revenue"),
    )
