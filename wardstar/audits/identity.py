"""Entity resolution for duplicate registrations, which inflate distinct patient counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.columns import zero_if_null
from wardstar.functions.text import full_name, normalize_for_matching
from wardstar.operators.graphs import connected_components
from wardstar.operators.joins import lookup, union_all
from wardstar.operators.similarity import earliest_one_edit_apart
from wardstar.operators.sizing import reusable
from wardstar.sources.tables import Location, open_tables

# Two records identify the same person if they match on all columns of either key.
MATCH_KEYS = (["mrn"], ["first_name", "last_name", "date_of_birth"])


def patient_near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Fuzzy-match each registration by name to an earlier one with the same birth date.

    Names are trimmed and lowercased, then matched with a maximum edit distance of 1. The closest
    match is returned, with ties broken by the earliest registration.
    """
    normalized_name = full_name(
        normalize_for_matching("first_name"), normalize_for_matching("last_name")
    )
    patients = open_tables(spark, source)["patients"]
    records = patients.select("patient_id", "date_of_birth", normalized_name)
    records = records.toDF("patient_id", "block", "text").dropna()
    distinct_names = reusable(
        records.groupBy("block", "text").agg(F.min("patient_id").alias("id"))
    )

    # Fuzzy matching uses only the first record per birth date and name. That record has no earlier
    # exact match, so the exact and fuzzy results are disjoint.
    exact_matches = lookup(records, distinct_names, ["block", "text"]).filter(
        F.col("id") < F.col("patient_id")
    )
    matches = [
        exact_matches.select("patient_id", "id"),
        earliest_one_edit_apart(distinct_names),
    ]
    return union_all(
        df.toDF("patient_id", "matched_patient_id").withColumn(
            "name_distance", F.lit(distance)
        )
        for distance, df in enumerate(matches)
    )


def patient_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster registrations that are transitively linked by shared identifiers.

    Two patients are linked if any of their registrations or updates share a medical record number
    (MRN), or a first name, last name and birth date. The cluster ID is its smallest patient ID.
    """
    tables = open_tables(spark, source)
    normalized_columns = [
        normalize_for_matching(column).alias(column)
        for column in ("mrn", "first_name", "last_name")
    ]
    records = union_all(
        tables[name].select("patient_id", "date_of_birth", *normalized_columns)
        for name in ("patients", "patient_updates")
    ).filter(F.col("patient_id").isNotNull())

    def build_edges(key_columns: list[str]) -> DataFrame:
        """Link each patient with a shared match key to only the smallest patient ID for that key."""
        patient_keys = records.select("patient_id", *key_columns).dropna()
        shared_keys = (
            patient_keys.groupBy(*key_columns)
            .agg(
                F.min("patient_id").alias("first_id"),
                F.max("patient_id").alias("last_id"),
            )
            .filter(F.col("first_id") < F.col("last_id"))
        )
        edges = lookup(
            patient_keys.distinct(),
            reusable(shared_keys),
            key_columns,
            sample_from=patient_keys,
        )
        return edges.select("patient_id", "first_id")

    components = connected_components(
        union_all(build_edges(key_columns) for key_columns in MATCH_KEYS)
    )
    components = components.toDF("patient_id", "cluster_id")
    cluster_counts = components.groupBy("cluster_id").agg(F.count("*").alias("others"))
    patients = (
        records.select("patient_id").distinct().join(components, "patient_id", "left")
    )
    patients = patients.withColumn("cluster_id", F.coalesce("cluster_id", "patient_id"))
    return lookup(
        patients, cluster_counts, "cluster_id", "left", sample_from=components
    ).select(
        "patient_id", "cluster_id", (zero_if_null("others") + 1).alias("cluster_size")
    )
