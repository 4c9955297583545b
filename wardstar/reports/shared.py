"""Transformations shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.clinical import PAID, has_claim_status, is_inpatient
from wardstar.functions.money import percentage
from wardstar.operators.intervals import events_in_windows
from wardstar.operators.joins import lookup
from wardstar.operators.sizing import gathered
from wardstar.plans.star import Star
from wardstar.sources.tables import Tables

# Maps each code column to its junction table, lookup table and join key.
CODE_TABLES = {
    "icd10_code": ("encounter_diagnoses", "diagnosis_codes", "diagnosis_id"),
    "cpt_code": ("encounter_procedures", "procedure_codes", "procedure_id"),
}


def with_specialty(encounters: DataFrame, source: Tables) -> DataFrame:
    """Add the provider's `specialty_name`; drop rows with no matching provider or specialty."""
    specialties = source["specialties"].select("specialty_id", "specialty_name")
    providers = source["providers"].select("provider_id", "specialty_id")
    return lookup(
        encounters, lookup(providers, specialties, "specialty_id"), "provider_id"
    )


def claims_with_specialty(source: Tables, *, paid_only: bool = False) -> DataFrame:
    """Enrich claims with `specialty_name` and `encounter_type`, dropping unmatched claims."""
    claims = (
        source["billing"].filter(has_claim_status(PAID))
        if paid_only
        else source["billing"]
    )
    encounters = source["encounters"].select(
        "encounter_id", "provider_id", "encounter_type"
    )
    return lookup(claims, with_specialty(encounters, source), "encounter_id")


def encounter_codes(source: Tables, code_col: str) -> DataFrame:
    """Return `encounter_id` and `code_col` for each junction row that matches the lookup table."""
    junction_table, code_table, join_key = CODE_TABLES[code_col]
    joined = lookup(
        source[junction_table], source[code_table].select(join_key, code_col), join_key
    )
    return joined.select("encounter_id", code_col)


def filter_known_encounters(df: DataFrame, source: Tables) -> DataFrame:
    """Keep rows whose encounter exists. `df` must be pre-aggregated to a few rows per encounter."""
    return df.join(
        source["encounters"].select("encounter_id"), "encounter_id", "left_semi"
    )


class Readmissions:
    """Inpatient `stays` and their return encounters (`returns`), deduplicated per specialty name.

    Both carry the specialty key in `specialty`; names are joined only after aggregation. In
    `returns`, specialties with the same name share a canonical key, so each return counts once.
    """

    def __init__(
        self,
        encounters: DataFrame,
        stays: DataFrame,
        specialties: DataFrame,
        patient: str,
        days: int,
    ):
        self.stays = stays
        self.names = specialties.toDF("specialty", "specialty_name")
        # The specialty table has a fixed size, so coalesce it to one partition to avoid a shuffle.
        canonical_key = F.min("specialty").over(Window.partitionBy("specialty_name"))
        key_map = self.names.coalesce(1).select(
            "specialty", canonical_key.alias("first_of_name")
        )
        self.returns = events_in_windows(
            encounters.select("encounter_id", patient, "encounter_date"),
            lookup(stays, key_map, "specialty"),
            key=patient,
            event_time="encounter_date",
            window_time="discharge_date",
            days=days,
            label="first_of_name",
        ).withColumnRenamed("first_of_name", "specialty")

    @classmethod
    def in_source(cls, source: Tables, days: int) -> Readmissions:
        """Build readmissions from the source tables, at timestamp precision."""
        encounters = source["encounters"]
        providers = source["providers"].selectExpr(
            "provider_id", "specialty_id AS specialty"
        )
        stays = lookup(encounters.filter(is_inpatient()), providers, "provider_id")
        specialties = source["specialties"].select("specialty_id", "specialty_name")
        return cls(encounters, stays, specialties, "patient_id", days)

    @classmethod
    def in_star(cls, star: Star, days: int) -> Readmissions:
        """Build readmissions from the star schema, at date precision."""
        stay_cols = ["is_inpatient_flag", "discharge_date", "specialty_key"]
        facts = star.facts("encounter_id", "patient_key", "encounter_date", *stay_cols)
        facts = star.reusable(facts).withColumnRenamed("specialty_key", "specialty")
        specialties = star.dimension("dim_specialty").select(
            "specialty_key", "specialty_name"
        )
        return cls(
            facts,
            facts.filter("is_inpatient_flag = 1"),
            specialties,
            "patient_key",
            days,
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add `specialty_name`; drop rows with no matching specialty."""
        return lookup(df, self.names, "specialty")

    def rates(self) -> DataFrame:
        """Count stays and readmissions per specialty, highest rate first. Rates can exceed 100."""
        flagged = self.stays.selectExpr(
            "specialty", "1 AS stays", "0 AS returns"
        ).union(self.returns.selectExpr("specialty", "0", "1"))
        counts = flagged.groupBy("specialty").agg(
            *(F.sum(c).alias(c) for c in flagged.columns[1:])
        )
        return (
            self.named(gathered(counts))
            .groupBy("specialty_name")
            .agg(
                F.sum("stays").alias("index_admissions"),
                F.sum("returns").alias("readmissions"),
            )
            .withColumn(
                "readmission_rate", percentage("readmissions", "index_admissions")
            )
            .orderBy(F.desc("readmission_rate"), "specialty_name")
        )
