"""The encounter fact table. One row per encounter keeps revenue and length of stay additive."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import (
    DEFAULT_LOAD_DATE,
    PAID,
    has_claim_status,
    inpatient_flag,
    length_of_stay,
)
from wardstar.functions.columns import first_matching_label
from wardstar.functions.dates import date_key, as_date, month_label
from wardstar.functions.money import as_total
from wardstar.operators.constraints import conform_to_schema
from wardstar.operators.joins import (
    KeyFilter,
    count_children,
    lookup,
    lookup_each,
    aggregate_by_key,
)
from wardstar.operators.keys import assign_keys
from wardstar.operators.sizing import join_tasks, reusable
from wardstar.plans.changelog import CLAIM_LOG
from wardstar.plans.dimensions import (
    natural_key,
    require_no_stale_references,
    replace_dimensions,
    select_with_dimensions,
)
from wardstar.schemas import STAR
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import Location, Tables, open_tables

FACT = "fact_encounters"
FACT_PARTITION = "encounter_month"
FACT_DIMENSIONS = (
    "dim_specialty",
    "dim_department",
    "dim_encounter_type",
    "dim_provider",
    "dim_patient",
)
REJECTS = "rejected_encounters"

CLAIM_MEASURES = ("total_claim_amount", "total_allowed_amount", "claim_date")
CODE_COUNTS = {
    "diagnosis_count": "encounter_diagnoses",
    "procedure_count": "encounter_procedures",
}
CHILDREN = ("billing", *CODE_COUNTS.values())

# The fact table's columns, with natural keys in place of surrogate keys.
NATURAL_KEYS = {STAR[name].key: natural_key(name) for name in FACT_DIMENSIONS}
NATURAL_COLUMNS = [
    NATURAL_KEYS.get(column, column) for column in STAR[FACT].columns[1:]
]


def paid_claims_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate paid claims per encounter: latest claim date, total claimed and total allowed."""
    return aggregate_paid_claims(open_tables(spark, source)["billing"])


def aggregate_paid_claims(claims: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate paid claims into `claim_date`, `total_claim` and `total_allowed` per encounter."""
    return aggregate_by_key(
        claims.filter(has_claim_status(PAID)),
        "encounter_id",
        F.max("claim_date").alias("claim_date"),
        F.sum("claim_amount").alias("total_claim"),
        F.sum("allowed_amount").alias("total_allowed"),
        tasks=tasks,
    )


def with_paid_totals(
    encounters: DataFrame, claims: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Add the three claim measures to `encounters`, which must be unique on `encounter_id`."""
    return encounters.join(
        aggregate_paid_claims(claims, tasks), "encounter_id", "left"
    ).select(
        *encounters.columns,
        as_total("total_claim").alias("total_claim_amount"),
        as_total("total_allowed").alias("total_allowed_amount"),
        "claim_date",
    )


def with_measures(
    encounters: DataFrame,
    source: Tables,
    columns: Collection[str] = STAR[FACT].types.keys(),
) -> DataFrame:
    """Add the requested measures (all by default) to encounters and cast timestamps to dates.

    The joins to claims and code counts share one shuffle of the encounters. Each task holds its
    partition of all these tables at once, so the task count is based on their combined row count.
    """
    claims = (
        [source["billing"]]
        if any(measure in columns for measure in CLAIM_MEASURES)
        else []
    )
    junctions = {
        measure: source[junction]
        for measure, junction in CODE_COUNTS.items()
        if measure in columns
    }
    child_tables = [*claims, *junctions.values()]
    tasks = join_tasks(source["encounters"], *child_tables) if child_tables else None
    df = (
        with_paid_totals(encounters, source["billing"], tasks) if claims else encounters
    )
    for measure, junction in junctions.items():
        df = count_children(df, junction, "encounter_id", measure, tasks)
        df = df.withColumn(measure, F.col(measure).cast("int"))
    return df.withColumns(
        {
            "date_key": date_key("encounter_date"),
            "length_of_stay": length_of_stay("encounter_date", "discharge_date"),
            "is_inpatient_flag": inpatient_flag(),
            "encounter_date": as_date("encounter_date"),
            "discharge_date": as_date("discharge_date"),
        }
    )


def resolve_keys(source: Tables, store: Store) -> DataFrame:
    """Look up each encounter's five surrogate keys, dropping encounters with any unmatched key.

    The specialty comes from the provider, but the department comes from the encounter.
    """
    lookups = {
        "encounter_type": _dimension_key_map(
            store, "dim_encounter_type", "encounter_type"
        ),
        "department_id": _dimension_key_map(store, "dim_department", "department_id"),
        "provider_id": provider_keys(source, store),
        "patient_id": _dimension_key_map(store, "dim_patient", "patient_id"),
    }
    tasks = join_tasks(source["encounters"], lookups["patient_id"])
    df = lookup_each(source["encounters"], lookups, tasks=tasks)
    return df.drop("department_id", "provider_id", "patient_id")


def provider_keys(source: Tables, store: Store) -> DataFrame:
    """Map `provider_id` to `specialty_key` and `provider_key` for providers that have both."""
    providers = source["providers"].select("provider_id", "specialty_id")
    providers = lookup(
        providers,
        _dimension_key_map(store, "dim_specialty", "specialty_id"),
        "specialty_id",
    )
    provider_key_map = _dimension_key_map(store, "dim_provider", "provider_id")
    return providers.join(provider_key_map, "provider_id").drop("specialty_id")


def to_storage_schema(facts: DataFrame) -> DataFrame:
    """Conform keyed facts to the table schema and add the month partition column."""
    return conform_to_schema(facts, STAR[FACT]).withColumn(
        FACT_PARTITION, month_label("encounter_date")
    )


def append_facts(store: Store, source: Tables) -> DataFrame:
    """Append source encounters as facts with new surrogate keys; return them read from storage.

    Keys are assigned in date order, so each task writes few month partitions and date filters
    can skip row groups.
    """
    resolved = reusable(resolve_keys(source, store))
    facts = assign_keys(
        with_measures(resolved, source),
        "encounter_key",
        [as_date("encounter_date"), "encounter_id"],
        after=store.last_key(FACT, "encounter_key"),
        sample_from=resolved,
    )
    layout = Layout(FACT_PARTITION, sort_by=["encounter_key"])
    return store.append(FACT, to_storage_schema(facts), layout, clustered=True)


def replace_facts(store: Store, source: Tables, load_date: date) -> None:
    """Fully reload the fact table's five lookup dimensions, then the fact table itself."""
    replace_dimensions(store, source, FACT_DIMENSIONS, load_date)
    store.drop(FACT, CLAIM_LOG)
    append_facts(store, source)


def rejected_encounters(source: Tables) -> DataFrame:
    """Return encounters that cannot be loaded, with the first missing reference as `reason`."""

    def keys_with_flag(table: str, key: str, flag: str) -> DataFrame:
        return source[table].select(key, F.lit(True).alias(flag))

    def is_missing(flag: str) -> Column:
        return F.col(flag).isNull()

    provider_parents = {
        "specialty_id": keys_with_flag(
            "specialties", "specialty_id", "provider_specialty"
        ),
        "department_id": keys_with_flag(
            "departments", "department_id", "provider_department"
        ),
    }
    providers = source["providers"].select(
        "provider_id", *provider_parents, F.lit(True).alias("provider")
    )
    encounter_parents = {
        "department_id": keys_with_flag("departments", "department_id", "department"),
        "provider_id": lookup_each(providers, provider_parents, "left").drop(
            *provider_parents
        ),
        "patient_id": keys_with_flag("patients", "patient_id", "patient"),
    }
    df = lookup_each(source["encounters"], encounter_parents, "left")
    required_refs = [
        "patient",
        "provider",
        "provider_specialty",
        "provider_department",
        "department",
        "encounter_type",
    ]
    reason = first_matching_label(
        {ref: is_missing(ref) for ref in required_refs}
    ).alias("reason")
    return df.select(*source["encounters"].columns, reason).filter(
        ~is_missing("reason")
    )


def fact_encounters_load(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    *,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the fact table and its five dimensions; return the facts with natural dimension keys."""
    store = Store(spark, warehouse)
    require_no_stale_references(store, [*FACT_DIMENSIONS, FACT])
    replace_facts(store, open_tables(spark, source), load_date)
    store.publish()
    facts = select_with_dimensions(
        store[FACT], store, ["encounter_key", *NATURAL_COLUMNS]
    )
    return facts.withColumnRenamed("encounter_type_name", "encounter_type")


def fact_rejects(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Quarantine rejected encounters; report the reason, lost codes and lost revenue for each."""
    tables = open_tables(spark, source)
    store = Store(spark, warehouse)
    rejected = store.replace(REJECTS, rejected_encounters(tables))
    store.publish()
    return with_measures(
        rejected, filter_source_by_encounters(tables, rejected)
    ).select(
        "encounter_id",
        "reason",
        F.col("diagnosis_count").cast("long").alias("lost_diagnoses"),
        F.col("procedure_count").cast("long").alias("lost_procedures"),
        F.col("total_allowed_amount").alias("lost_revenue"),
    )


def filter_source_by_encounters(source: Tables, encounters: DataFrame) -> Tables:
    """Prefilter the source by the given encounters so aggregations skip most claims and codes."""
    key_filter = KeyFilter(encounters, "encounter_id")
    filtered_tables = {name: key_filter.candidates(source[name]) for name in CHILDREN}
    return source.replacing(encounters=encounters, **filtered_tables)


def _dimension_key_map(store: Store, dimension: str, source_column: str) -> DataFrame:
    join_key = F.col(natural_key(dimension)).alias(source_column)
    return store[dimension].select(join_key, STAR[dimension].key)
