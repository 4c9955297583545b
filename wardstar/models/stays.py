"""Length-of-stay and readmission risk models for inpatient stays."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import READMISSION_WINDOW_DAYS, is_inpatient
from wardstar.functions.columns import zero_if_null
from wardstar.functions.dates import (
    SECONDS_PER_DAY,
    add_days,
    age_years,
    as_date,
    elapsed_seconds,
    time_literal,
)
from wardstar.models.training import (
    classifier_quality,
    fit_linear,
    probability,
    publish_quality,
    save_model,
)
from wardstar.operators.joins import lookup
from wardstar.plans.progress import latest_start
from wardstar.reports.journeys import returns_per_stay
from wardstar.scratch import materialize
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables

HISTORY_DAYS = 180
MAX_AGE = 110


def diagnosis_summary(source: Tables) -> DataFrame:
    """Return each encounter's `diagnoses` count and `primary_diagnosis` (lowest ID if several)."""
    primary = F.when(F.col("diagnosis_sequence") == 1, F.col("diagnosis_id"))
    return (
        source["encounter_diagnoses"]
        .groupBy("encounter_id")
        .agg(F.count("*").alias("diagnoses"), F.min(primary).alias("primary_diagnosis"))
    )


def readmission_risk_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    *,
    learn_before: date = date(2024, 8, 1),
    score_from: date = date(2024, 9, 1),
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Train a model of 30-day readmission risk at discharge, and score later stays.

    Fits a logistic regression on age, length of stay, diagnoses, specialty and the patient's visit
    count in the 180 days up to discharge. `learn_before` and `score_from` both apply to the
    discharge date. Evaluation uses only stays with a complete 30-day follow-up window.
    Ages above `max_age` are assumed to come from placeholder birth dates and treated as missing.
    """
    if (score_from - learn_before).days < READMISSION_WINDOW_DAYS:
        raise ValueError(
            "the outcomes learned from would reach into the period that is scored"
        )
    tables = open_tables(spark, source)
    store = Store(spark, target)
    name = "readmission_risk"
    encounters = tables["encounters"]
    stays = _completed_stays(tables).filter(F.col("patient_id").isNotNull())

    def count_visits(
        index_stays: DataFrame, window_days: int, output_col: str
    ) -> DataFrame:
        counts = returns_per_stay(index_stays, encounters, window_days)
        return counts.select("encounter_id", F.col("event_count").alias(output_col))

    lookback_stays = stays.withColumn(
        "discharge_date", add_days("discharge_date", -HISTORY_DAYS)
    )
    numeric_features = {
        "log_days": F.log1p("actual_days") - 1.5,
        "log_diagnoses": F.log1p(zero_if_null("diagnoses")) - 1.0,
        "log_visits": F.log1p("recent_visits") - 1.0,
    }
    categorical_features = ["specialty_id", "primary_diagnosis", "visit_band"]
    features_df = materialize(
        _with_admission_features(stays, tables, max_age)
        .join(count_visits(stays, READMISSION_WINDOW_DAYS, "returns"), "encounter_id")
        .join(
            count_visits(lookback_stays, HISTORY_DAYS, "recent_visits"), "encounter_id"
        )
        .withColumns(
            {**numeric_features, "visit_band": F.floor(F.log2("recent_visits"))}
        )
        .withColumn("returned", (F.col("returns") > 0).cast("int"))
        .select(
            "encounter_id",
            "discharge_date",
            "returned",
            "age",
            *numeric_features,
            *categorical_features,
        )
    )

    discharge_date = as_date("discharge_date")
    classifier = LogisticRegression(labelCol="returned", family="binomial")
    train_df = features_df.filter(discharge_date < learn_before)
    model = save_model(
        store,
        name,
        fit_linear(
            train_df, classifier, ["age", *numeric_features], categorical_features
        ),
    )
    scored = model.transform(features_df.filter(discharge_date >= score_from)).select(
        "encounter_id", "discharge_date", "returned", probability().alias("risk")
    )
    scored = store.replace(name, scored)
    has_full_followup = add_days(
        "discharge_date", READMISSION_WINDOW_DAYS
    ) <= time_literal(latest_start(encounters))
    publish_quality(
        store,
        name,
        classifier_quality(scored.filter(has_full_followup), "returned", "risk"),
    )
    return scored.drop("discharge_date")


def length_of_stay_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    *,
    score_from: date = date(2024, 9, 1),
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Predict length of stay for admissions on or after `score_from`.

    Fits a linear regression of log length of stay on age, specialty and primary diagnosis, using
    stays discharged before that date. It estimates the typical stay rather than the mean, which is
    skewed by a few very long stays.
    Ages above `max_age` are assumed to come from placeholder birth dates and treated as missing.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    name = "length_of_stay"
    categorical_features = ["specialty_id", "primary_diagnosis"]
    features_df = materialize(
        _with_admission_features(_completed_stays(tables), tables, max_age).select(
            "encounter_id",
            "encounter_date",
            "discharge_date",
            "actual_days",
            "age",
            *categorical_features,
        )
    )
    train_df = features_df.filter(as_date("discharge_date") < score_from)
    labelled = train_df.withColumn("label", F.log1p("actual_days"))
    regression = LinearRegression(solver="l-bfgs")
    model = save_model(
        store, name, fit_linear(labelled, regression, ["age"], categorical_features)
    )

    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    predictions = model.transform(
        features_df.filter(as_date("encounter_date") >= score_from)
    )
    scored = store.replace(
        name, predictions.select("encounter_id", "actual_days", predicted_days)
    )

    actual = F.col("actual_days")
    median = train_df.agg(F.percentile_approx(actual, 0.5)).first()[0]
    metrics = scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - median)).alias("error_of_median"),
    )
    publish_quality(store, name, metrics.first().asDict())
    return scored


def _completed_stays(source: Tables) -> DataFrame:
    has_valid_dates = F.col("discharge_date") >= F.col("encounter_date")
    days = elapsed_seconds("encounter_date", "discharge_date") / SECONDS_PER_DAY
    return (
        source["encounters"]
        .filter(is_inpatient() & has_valid_dates)
        .withColumn("actual_days", days)
    )


def _with_admission_features(
    stays: DataFrame, source: Tables, max_age: int
) -> DataFrame:
    """Add centered and scaled `age`, `specialty_id` and the diagnosis summary (null if unknown)."""
    providers = source["providers"].select("provider_id", "specialty_id")
    patients = source["patients"].select("patient_id", "date_of_birth")
    enriched = lookup(stays, providers, "provider_id", "left")
    enriched = lookup(enriched, patients, "patient_id", "left", sample_from=stays)
    years = age_years("date_of_birth", "encounter_date")
    scaled_age = F.when(years.between(0, max_age), (years - 50) / 25)
    return enriched.join(diagnosis_summary(source), "encounter_id", "left").withColumn(
        "age", scaled_age
    )
