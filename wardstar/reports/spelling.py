"""Revenue report that matches labels using the operational database's collation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import PAID
from wardstar.functions.dates import month_label, month_of
from wardstar.operators.joins import lookup
from wardstar.operators.similarity import spelling_classes
from wardstar.scratch import materialize
from wardstar.session import run_concurrently
from wardstar.sources.tables import Location, open_tables


def revenue_any_spelling(spark: SparkSession, source: Location) -> DataFrame:
    """Report paid revenue by claim month and encounter type, ignoring case and accents.

    Each type is labeled with its most frequent spelling. Whitespace remains significant.
    """
    tables = open_tables(spark, source)
    claims = tables["billing"].drop("claim_amount")
    encounters = tables["encounters"].select("encounter_id", "encounter_type")
    statuses, types = run_concurrently(
        spark,
        lambda: materialize(spelling_classes(claims, "claim_status")),
        lambda: materialize(spelling_classes(encounters, "encounter_type")),
    )
    paid_statuses = statuses.filter(F.col("folded") == PAID.lower()).select(
        "claim_status"
    )
    most_frequent = F.min_by(
        "encounter_type", F.struct(-F.col("uses"), "encounter_type")
    )
    labels = lookup(
        types, types.groupBy("folded").agg(most_frequent.alias("shown")), "folded"
    )

    paid_claims = lookup(claims, paid_statuses, "claim_status", "left_semi")
    labeled = lookup(
        encounters, labels.select("encounter_type", "shown"), "encounter_type", "left"
    )
    return (
        lookup(
            paid_claims,
            labeled.drop("encounter_type"),
            "encounter_id",
            sample_from=claims,
        )
        .groupBy(
            month_of("claim_date").alias("month"),
            F.col("shown").alias("encounter_type"),
        )
        .agg(
            F.count("*").alias("paid_claims"),
            F.sum("allowed_amount").alias("total_revenue"),
        )
        .withColumn("month", month_label("month"))
    )
