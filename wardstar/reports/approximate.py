"""Reports that reduce shuffle volume by accepting a bounded error or pruning infrequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import month_label, month_of
from wardstar.operators.baskets import frequent_code_pairs, paired_code_counts
from wardstar.reports.shared import (
    claims_with_specialty,
    encounter_codes,
    filter_known_encounters,
    with_specialty,
)
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, open_tables

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_unique_patients(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Store HLL sketches by specialty and month; estimate monthly, yearly and all-time patients."""
    tables = open_tables(spark, source)
    store = Store(spark, target)
    encounters = tables["encounters"].dropna(subset=["patient_id", "encounter_date"])
    sketches = (
        with_specialty(encounters, tables)
        .groupBy("specialty_name", month_of("encounter_date").alias("month"))
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )
    stored_sketches = store.replace("monthly_patient_sketches", sketches)
    store.publish()
    return combine_sketches(stored_sketches)


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches by specialty and `period` ('YYYY-MM', 'YYYY' and 'all')."""
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("specialty_name", "period")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def approx_claim_quantiles(
    spark: SparkSession, source: Location, *, accuracy: int = 5_000
) -> DataFrame:
    """Estimate claim amount percentiles by specialty and type, with rank error <= n / accuracy."""
    claims = claims_with_specialty(open_tables(spark, source)).dropna(
        subset="claim_amount"
    )
    estimates = F.percentile_approx("claim_amount", list(QUANTILES.values()), accuracy)
    return claims.groupBy("specialty_name", "encounter_type").agg(
        F.count("*").alias("claim_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_pairs(
    spark: SparkSession, source: Location, *, min_share: float = 0.002
) -> DataFrame:
    """Find the diagnosis-procedure pairs that make up at least `min_share` of all co-occurrences.

    Pairs with an infrequent code are pruned before counting; the reported counts are exact.
    """
    tables = open_tables(spark, source)
    diagnoses, procedures = paired_code_counts(
        encounter_codes(tables, "icd10_code").dropna(),
        encounter_codes(tables, "cpt_code").dropna(),
    )
    pairs = frequent_code_pairs(
        diagnoses, filter_known_encounters(procedures, tables), min_share
    )
    return pairs.withColumnsRenamed(
        {"count": "approx_count", "total": "total_pairings"}
    )
