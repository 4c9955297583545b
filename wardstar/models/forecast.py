"""Daily encounter volume forecast for staffing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import EMERGENCY, INPATIENT, OUTPATIENT
from wardstar.functions.columns import zero_if_null
from wardstar.functions.dates import as_date
from wardstar.models.training import publish_quality
from wardstar.operators.calendars import days_between
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, open_tables

FORECAST_TYPES = [OUTPATIENT, INPATIENT, EMERGENCY]
RECENT_DAYS = 28

# Pseudocount, in encounters, that shrinks the recent level toward the historical baseline.
LEVEL_PRIOR = 50


def encounter_volume_forecast(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    *,
    start: date = date(2025, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily encounters by type from `start` onward, using only earlier data.

    The forecast is the type's historical mean for that weekday, scaled by the ratio of observed to
    expected volume over the last four weeks. Its mean absolute error is stored alongside that of a
    baseline that predicts the type's overall mean.
    """
    encounters = open_tables(spark, source)["encounters"]
    encounters = encounters.filter(F.col("encounter_type").isin(FORECAST_TYPES))
    daily_counts = encounters.groupBy(
        "encounter_type", as_date("encounter_date").alias("day")
    ).count()
    first_day = encounters.agg(as_date(F.min("encounter_date"))).first()[0] or start
    series = (
        days_between(spark, min(first_day, start), start + timedelta(days=days - 1))
        .withColumn("encounter_type", F.explode(F.lit(FORECAST_TYPES)))
        .join(daily_counts, ["encounter_type", "day"], "left")
        .withColumn("actual_encounters", zero_if_null("count"))
    )

    actual = F.col("actual_encounters")
    is_historical = F.col("day") < start
    is_recent = is_historical & (F.col("day") >= start - timedelta(days=RECENT_DAYS))
    historical_mean = F.avg(F.when(is_historical, actual))
    type_window = Window.partitionBy("encounter_type")
    weekday_window = Window.partitionBy("encounter_type", F.dayofweek("day"))
    observed, expected = (
        zero_if_null(F.sum(F.when(is_recent, count)).over(type_window)) + LEVEL_PRIOR
        for count in (actual, F.col("usual"))
    )
    forecast = (
        series.withColumn("plain_mean", zero_if_null(historical_mean.over(type_window)))
        .withColumn(
            "usual", F.coalesce(historical_mean.over(weekday_window), "plain_mean")
        )
        .withColumn("forecast_encounters", F.col("usual") * observed / expected)
        .filter(~is_historical)
        .withColumnRenamed("day", "forecast_date")
        .select(
            "encounter_type",
            "forecast_date",
            actual,
            "forecast_encounters",
            "plain_mean",
        )
    )

    store = Store(spark, target)
    name = "volume_forecast"
    forecast = store.replace(name, forecast)
    metrics = forecast.agg(
        F.avg(F.abs(actual - F.col("forecast_encounters"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(actual - F.col("plain_mean"))).alias("error_of_mean"),
    )
    publish_quality(store, name, metrics.first().asDict())
    return forecast.drop("plain_mean")
