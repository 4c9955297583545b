"""Date spines: contiguous date ranges with one row per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName
from wardstar.functions.dates import as_date


def days_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per `day` from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the calendar would start on {start}, after its end on {end}")
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )


def days_spanned(
    df: DataFrame, time_col: ColumnOrName, *, whole_years: bool = False
) -> DataFrame:
    """Return one row per `day` from the min to the max of `time_col`; empty if all are null."""
    start = as_date(F.min(time_col))
    end = as_date(F.max(time_col))
    if whole_years:
        start = F.trunc(start, "year")
        end = F.make_date(F.year(end), F.lit(12), F.lit(31))
    return df.agg(F.sequence(start, end).alias("days")).select(
        F.explode("days").alias("day")
    )
