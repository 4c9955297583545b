"""Detect providers whose charges or coding are outliers within their peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.columns import first_matching_label, zero_if_null
from wardstar.models.stays import diagnosis_summary
from wardstar.operators.joins import count_children, lookup
from wardstar.scratch import materialize
from wardstar.sources.tables import Location, Tables, open_tables

MEASURES = ("charge", "diagnosis", "procedure")
SETTING = ["specialty_id", "encounter_type"]
CASE_MIX_KEYS = [*SETTING, "provider_id", "primary_diagnosis"]
PEER_GROUPS = {
    "in_setting": SETTING,
    "in_case": [*SETTING, "primary_diagnosis"],
    "own_in_setting": [*SETTING, "provider_id"],
}

# Pseudocount, in encounters, that shrinks a diagnosis's peer mean toward the setting's peer mean.
SETTING_PRIOR = 20


def unusual_billing_providers(
    spark: SparkSession,
    source: Location,
    *,
    min_encounters: int = 10,
    min_score: float = 4.0,
    min_ratio: float = 1.25,
) -> DataFrame:
    """Compare each provider's charges and code counts against peers, and flag outliers.

    Peers are other providers in the same specialty, compared on billed encounters with the same
    type and primary diagnosis. The measures per encounter are total charges, diagnosis count + 1
    and procedure count + 1. `<measure>_ratio` is the ratio of the observed to the expected
    geometric mean, and `<measure>_score` is the z-score of their difference on the log scale.
    `is_flagged` is true when both reach their thresholds, in either direction, and `findings`
    lists the affected measures.

    Encounters with no type, specialty or peers are excluded. Every provider is returned, and
    `not_compared` gives the reason if one is ineligible for flagging. A flag calls for manual
    review; it is not proof of improper billing.
    """
    tables = open_tables(spark, source)
    case_mix = materialize(_case_mix(tables))
    sums = [
        F.sum(column).alias(column)
        for column in case_mix.columns
        if column not in CASE_MIX_KEYS
    ]
    enriched = case_mix
    for name, keys in PEER_GROUPS.items():
        totals = case_mix.groupBy(*keys).agg(F.struct(*sums).alias(name))
        enriched = lookup(enriched, totals, keys, sample_from=case_mix)

    count = F.col("encounters")
    setting = F.col("in_setting")
    peer_encounters = setting["encounters"] - F.col("own_in_setting.encounters")

    def compare_to_peers(measure: str) -> list[Column]:
        setting_mean = (
            setting[measure] - F.col("own_in_setting")[measure]
        ) / peer_encounters
        case_total = (
            F.col("in_case")[measure] - F.col(measure) + SETTING_PRIOR * setting_mean
        )
        expected = F.sum(
            count * case_total / (F.col("in_case.encounters") - count + SETTING_PRIOR)
        )
        mean, mean_square = (
            setting[m] / setting["encounters"] for m in (measure, f"{measure}_sq")
        )
        # Include the sampling error of the peer mean, which is larger with fewer peer encounters.
        variance = F.sum(
            count
            * (mean_square - mean * mean)
            * setting["encounters"]
            / peer_encounters
        )
        residual = F.sum(measure) - expected
        ratio = F.exp(residual / F.sum(count))
        score = F.when(variance > 1e-9, residual / F.sqrt(variance)).otherwise(0.0)
        return [ratio.alias(f"{measure}_ratio"), score.alias(f"{measure}_score")]

    def label_outlier(measure: str) -> Column:
        ratio = F.col(f"{measure}_ratio")
        score = F.col(f"{measure}_score")
        return (
            F.when(F.col("not_compared").isNotNull(), None)
            .when((score >= min_score) & (ratio >= min_ratio), f"high {measure}")
            .when((score <= -min_score) & (ratio <= 1 / min_ratio), f"low {measure}")
        )

    comparisons = [
        column for measure in MEASURES for column in compare_to_peers(measure)
    ]
    scores = (
        enriched.filter(peer_encounters > 0)
        .groupBy("provider_id")
        .agg(F.sum(count).alias("billed_encounters"), *comparisons)
    )
    billing_providers = case_mix.groupBy("provider_id").agg(
        F.count("encounter_type").alias("typed_cells")
    )
    exclusion_rules = {
        "no specialty": F.col("specialty_id").isNull(),
        "no billed encounters": F.col("typed_cells").isNull(),
        "no encounter types": F.col("typed_cells") == 0,
        "no peers": F.col("billed_encounters") == 0,
        "too few encounters": F.col("billed_encounters") < min_encounters,
    }
    return (
        tables["providers"]
        .select("provider_id", "specialty_id")
        .join(scores, "provider_id", "left")
        .join(billing_providers, "provider_id", "left")
        .fillna(0, "billed_encounters")
        .withColumn("not_compared", first_matching_label(exclusion_rules))
        .drop("typed_cells")
        .withColumn("findings", F.concat_ws(", ", *map(label_outlier, MEASURES)))
        .withColumn("is_flagged", F.col("findings") != "")
    )


def _case_mix(source: Tables) -> DataFrame:
    """Compute each measure's sum and sum of squares by provider, setting and primary diagnosis.

    Measures are log-transformed so that a single extreme encounter cannot flag a provider.
    """
    charges = (
        source["billing"]
        .groupBy("encounter_id")
        .agg(F.sum("claim_amount").alias("asked"))
    )
    providers = source["providers"].select("provider_id", "specialty_id")
    encounters = source["encounters"].select(
        "encounter_id", "provider_id", "encounter_type"
    )
    billed = (
        lookup(encounters, providers, "provider_id")
        .join(charges.filter(F.col("asked") > 0), "encounter_id")
        .join(diagnosis_summary(source), "encounter_id", "left")
    )
    billed = count_children(
        billed, source["encounter_procedures"], "encounter_id", "procedures"
    )
    log_values = (
        F.log("asked"),
        F.log1p(zero_if_null("diagnoses")),
        F.log1p("procedures"),
    )
    sums = [F.count("*").alias("encounters")]
    for measure, value in zip(MEASURES, log_values):
        sums += [
            F.sum(value).alias(measure),
            F.sum(value * value).alias(f"{measure}_sq"),
        ]
    # Wrap the primary diagnosis in a struct to make it a null-safe join key.
    diagnosis_key = F.struct("primary_diagnosis").alias("primary_diagnosis")
    return billed.groupBy("provider_id", *SETTING, diagnosis_key).agg(*sums)
