"""Reports on the frequency, timing and co-occurrence of diagnosis and procedure codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import date_from_key
from wardstar.operators.baskets import ceil_share, frequent_sets, paired_code_counts
from wardstar.plans.star import open_star
from wardstar.reports.shared import encounter_codes, filter_known_encounters
from wardstar.scratch import materialize
from wardstar.sources.tables import Location, open_tables


def primary_diagnosis_volume(
    spark: SparkSession, star: Location, *, rank: int = 1
) -> DataFrame:
    """Count encounters and distinct patients per diagnosis code at sequence `rank` (1: primary)."""
    model = open_star(spark, star)
    return (
        model.diagnoses("icd10_code", "diagnosis_sequence")
        .filter(F.col("diagnosis_sequence") == rank)
        .distinct()
        .join(model.facts("patient_key"), "encounter_key")
        .groupBy("icd10_code")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
    )


def procedure_timing(spark: SparkSession, star: Location) -> DataFrame:
    """Count procedures and inpatient stays by CPT code and day of stay; admission is day 0."""
    model = open_star(spark, star)
    day_of_stay = F.datediff(date_from_key("procedure_date_key"), "encounter_date")
    return (
        model.procedures("cpt_code", "procedure_date_key")
        .groupBy("encounter_key", "cpt_code", "procedure_date_key")
        .agg(F.count("*").alias("times"))
        .join(model.stays("encounter_date"), "encounter_key")
        .groupBy("cpt_code", day_of_stay.alias("day_of_stay"))
        .agg(
            F.sum("times").alias("procedure_count"),
            F.count_distinct("encounter_key").alias("stay_count"),
        )
    )


def top_pairs_per_specialty(
    spark: SparkSession, star: Location, *, top: int = 10
) -> DataFrame:
    """Return the top diagnosis-procedure pairs per specialty, ranked by encounter count."""
    model = open_star(spark, star)
    diagnoses, procedures = paired_code_counts(
        model.diagnoses("icd10_code").dropna(), model.procedures("cpt_code").dropna()
    )
    pair_cols = ["icd10_code", "cpt_code"]
    # Spark applies the per-specialty top-N limit within each task before the window shuffle.
    rank_window = Window.partitionBy("specialty_name").orderBy(
        F.desc("encounter_count"), *pair_cols
    )
    return (
        procedures.join(model.facts("specialty_name"), "encounter_key")
        .join(diagnoses, "encounter_key")
        .groupBy("specialty_name", *pair_cols)
        .agg(F.count("*").alias("encounter_count"))
        .withColumn("pair_rank", F.row_number().over(rank_window))
        .filter(F.col("pair_rank") <= top)
        .select("specialty_name", "pair_rank", *pair_cols, "encounter_count")
    )


def diagnosis_procedure_lift(
    spark: SparkSession, source: Location, *, min_encounters: int = 5
) -> DataFrame:
    """Compute confidence and lift for diagnosis-to-procedure association rules.

    Only encounters with both code types are included. `confidence` is P(procedure | diagnosis),
    and `lift` is confidence / P(procedure).
    """
    tables = open_tables(spark, source)
    code_cols = ["icd10_code", "cpt_code"]
    diagnoses, procedures = (
        encounter_codes(tables, code_col)
        .dropna()
        .groupBy("encounter_id")
        .agg(F.collect_set(code_col).alias(code_col))
        for code_col in code_cols
    )
    df = filter_known_encounters(diagnoses.join(procedures, "encounter_id"), tables)
    # Null acts as a wildcard, so one aggregation counts pairs, individual codes and encounters.
    for code_col in code_cols:
        df = df.withColumn(
            code_col, F.explode(F.array_append(code_col, F.lit(None).cast("string")))
        )
    counts = df.groupBy(*code_cols).agg(F.count("*").alias("pair_encounters"))
    counts = counts.filter(F.col("pair_encounters") >= min_encounters)

    # The wildcard row holds each partition's max count; the other code list bounds partition size.
    diagnosis_window, procedure_window = (
        Window.partitionBy(code_col) for code_col in code_cols
    )
    confidence = F.col("pair_encounters") / F.col("diagnosis_encounters")
    return (
        counts.withColumn(
            "diagnosis_encounters", F.max("pair_encounters").over(diagnosis_window)
        )
        .withColumn(
            "procedure_encounters", F.max("pair_encounters").over(procedure_window)
        )
        .withColumn("encounters", F.max("diagnosis_encounters").over(procedure_window))
        .filter(F.concat(*code_cols).isNotNull())
        .withColumn("confidence", confidence)
        .withColumn(
            "lift", confidence * F.col("encounters") / F.col("procedure_encounters")
        )
        .drop("encounters")
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Location,
    *,
    min_support: float = 0.001,
    min_encounters: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of two or more diagnosis codes, using one basket per encounter."""
    tables = open_tables(spark, source)
    codes_per_encounter = (
        encounter_codes(tables, "icd10_code")
        .dropna()
        .groupBy("encounter_id")
        .agg(F.sort_array(F.collect_set("icd10_code")).alias("items"))
    )
    baskets = filter_known_encounters(codes_per_encounter, tables).groupBy("items")
    baskets = materialize(baskets.agg(F.count("*").alias("weight")))
    total_encounters = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(ceil_share(total_encounters, min_support), min_encounters)
    return (
        frequent_sets(baskets.filter(F.size("items") > 1), min_count)
        .filter(F.size("items") > 1)
        .select(
            F.array_join("items", "|").alias("code_set"),
            F.size("items").alias("set_size"),
            F.col("weight").alias("encounter_count"),
            (F.col("weight") / total_encounters).alias("support"),
        )
    )
