"""Data marts derived from the star schema for dashboards and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import month_label, month_of
from wardstar.functions.money import as_amount, total
from wardstar.plans.star import open_star
from wardstar.sources.store import Store
from wardstar.sources.tables import Location


def encounter_summary_load(
    spark: SparkSession, star: Location, target: str | None = None
) -> DataFrame:
    """Load a cube of encounters, patients and revenue by month, specialty and encounter type.

    Distinct patient counts are not additive, so each level is counted separately. `rollup_level`
    has bit 4, 2 or 1 set when month, specialty or type is rolled up rather than null in the data.
    """
    group_columns = ["specialty_name", "encounter_type_name"]
    facts = open_star(spark, star).facts(
        "encounter_date", *group_columns, "patient_key", "total_allowed_amount"
    )
    cube = (
        facts.withColumn("month", month_of("encounter_date"))
        .cube("month", *group_columns)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            total("total_allowed_amount").alias("total_allowed"),
        )
    )
    summary = cube.select(
        "rollup_level",
        month_label("month").alias("month"),
        "specialty_name",
        F.col("encounter_type_name").alias("encounter_type"),
        "total_encounters",
        "unique_patients",
        "total_allowed",
    )
    return _publish(Store(spark, target), "encounter_summary", summary)


def encounter_wide_export(
    spark: SparkSession, star: Location, target: str | None = None
) -> DataFrame:
    """Export one denormalized row per fact, with ordered code arrays to keep revenue additive."""
    model = open_star(spark, star)
    attributes = [
        "patient_id",
        "encounter_type_name",
        "specialty_name",
        "department_name",
    ]
    diagnoses = _code_lists(model.diagnoses("diagnosis_sequence", "icd10_code"))
    procedures = _code_lists(model.procedures("procedure_date_key", "cpt_code"))
    empty_array = F.array().cast("array<string>")
    export = (
        model.facts(
            "encounter_id", "encounter_date", "total_allowed_amount", *attributes
        )
        .join(diagnoses, "encounter_key", "left")
        .join(procedures, "encounter_key", "left")
        .select(
            "encounter_id",
            "patient_id",
            F.col("encounter_type_name").alias("encounter_type"),
            "encounter_date",
            "specialty_name",
            "department_name",
            F.coalesce("icd10_codes", empty_array).alias("icd10_codes"),
            F.coalesce("cpt_codes", empty_array).alias("cpt_codes"),
            as_amount("total_allowed_amount").alias("total_allowed_amount"),
        )
    )
    return _publish(Store(spark, target), "encounters_wide", export)


def _code_lists(links: DataFrame) -> DataFrame:
    """Collect each fact's non-null codes, sorted by position (nulls last) and then by code.

    Duplicates are shuffled as counts and expanded only in the final array.
    """
    _, position, code = links.columns
    entry = F.struct(F.col(position).isNull(), position, code, "repeats")

    def expand_duplicates(item: Column) -> Column:
        return F.array_repeat(item[code], item["repeats"])

    codes = F.flatten(
        F.transform(F.sort_array(F.collect_list(entry)), expand_duplicates)
    )
    return (
        links.filter(F.col(code).isNotNull())
        .groupBy("encounter_key", position, code)
        .agg(F.count("*").cast("int").alias("repeats"))
        .groupBy("encounter_key")
        .agg(codes.alias(f"{code}s"))
    )


def _publish(store: Store, name: str, df: DataFrame) -> DataFrame:
    stored = store.replace(name, df)
    store.publish()
    return stored
