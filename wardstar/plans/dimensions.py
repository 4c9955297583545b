"""Build, load and incrementally update the calendar and the seven other dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.functions.dates import age_years, date_key, as_date, month_name
from wardstar.functions.text import full_name
from wardstar.operators.calendars import days_between, days_spanned
from wardstar.operators.changes import changes_between
from wardstar.operators.constraints import find_orphans, require_empty
from wardstar.operators.joins import lookup, lookup_each, union_all
from wardstar.operators.keys import assign_keys
from wardstar.operators.sizing import reusable
from wardstar.plans.changelog import PATIENT_LOG
from wardstar.schemas import STAR
from wardstar.scratch import materialize
from wardstar.session import map_concurrently
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import Location, Tables, open_tables

CALENDAR = "dim_date"
DIMENSIONS = tuple(
    name for name in STAR if name.startswith("dim_") and name != CALENDAR
)

# Dimensions copied directly from the columns of a single source table.
REFERENCE_DIMENSIONS = {
    "dim_specialty": "specialties",
    "dim_department": "departments",
    "dim_diagnosis": "diagnosis_codes",
    "dim_procedure": "procedure_codes",
}

# Look up growing dimensions last, so a fact's own department takes precedence over its provider's.
GROWING_DIMENSIONS = ("dim_provider", "dim_patient")
LOOKUP_ORDER = (
    CALENDAR,
    *REFERENCE_DIMENSIONS,
    "dim_encounter_type",
    *GROWING_DIMENSIONS,
)

DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def natural_key(dimension: str) -> str:
    """Return the dimension's natural key column, which follows the surrogate key in the schema."""
    return STAR[dimension].columns[1]


def build_dimension_rows(source: Tables, dimension: str, load_date: date) -> DataFrame:
    """Build a dimension's rows from the source, without surrogate keys."""
    if dimension == "dim_patient":
        df = source["patients"].withColumnRenamed("date_of_birth", "dob")
        df = df.withColumn("current_age", age_years("dob", F.lit(load_date)))
    elif dimension == "dim_provider":
        df = providers_with_specialty_and_department(source)
        df = df.withColumn("provider_name", full_name("first_name", "last_name"))
    elif dimension == "dim_encounter_type":
        encounter_types = source["encounters"].select("encounter_type").distinct()
        df = reusable(encounter_types).toDF("encounter_type_name")
    else:
        df = source[REFERENCE_DIMENSIONS[dimension]]
    return df.select(*STAR[dimension].columns[1:])


def providers_with_specialty_and_department(source: Tables) -> DataFrame:
    """Join providers to their specialty and department, dropping those missing either."""
    providers = lookup(source["providers"], source["specialties"], "specialty_id")
    return lookup(providers, source["departments"], "department_id")


def select_with_dimensions(
    df: DataFrame, star: Tables | Store, columns: Sequence[str]
) -> DataFrame:
    """Select columns from fact or bridge rows, joining dimensions for any missing columns."""
    input_columns = df.columns
    missing, attributes = [
        column for column in columns if column not in input_columns
    ], {}
    for name in LOOKUP_ORDER:
        matched = [column for column in missing if column in STAR[name].columns]
        if matched and STAR[name].key in input_columns:
            attributes[name] = matched
            missing = [column for column in missing if column not in matched]
    required = {input_columns[0], *columns, *(STAR[name].key for name in attributes)}
    projected = df.select(*(column for column in input_columns if column in required))
    lookups = {
        STAR[n].key: star[n].select(STAR[n].key, *matched)
        for n, matched in attributes.items()
    }
    return lookup_each(projected, lookups).select(*columns)


def calendar_rows(days: DataFrame) -> DataFrame:
    """Derive the calendar attributes of each `day`. Weeks start on Sunday, which is day 1."""
    return days.select(
        date_key("day").alias("date_key"),
        F.col("day").alias("full_date"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        month_name("day").alias("month_name"),
        F.quarter("day").alias("quarter"),
        F.dayofweek("day").alias("day_of_week"),
        F.element_at(F.lit(DAY_NAMES), F.dayofweek("day")).alias("day_name"),
    )


def build_calendar(source: Tables, *extra_dates: DataFrame) -> DataFrame:
    """Build a calendar of whole years covering all encounter, procedure and extra dates."""
    days = [
        source["encounters"].select(as_date("encounter_date")),
        source["encounter_procedures"].select("procedure_date"),
        *extra_dates,
    ]
    return calendar_rows(
        days_spanned(union_all(df.toDF("day") for df in days), "day", whole_years=True)
    )


def replace_dimensions(
    store: Store, source: Tables, names: Iterable[str], load_date: date
) -> None:
    """Fully reload the named dimensions, assigning surrogate keys from 1 in natural key order."""
    names = list(names)
    store.drop(*names)
    if "dim_patient" in names:
        # The source does not include the feed's changes, so reset the log to allow a replay.
        store.drop(PATIENT_LOG)
    extend_dimensions(store, source, names, load_date)


def extend_dimensions(
    store: Store, source: Tables, names: Iterable[str], load_date: date
) -> bool:
    """Insert missing dimension members with new keys; return whether any dimension was written."""

    def extend(name: str) -> bool:
        if name == CALENDAR:
            stored_days = [store[name].select("full_date")] if name in store else []
            df = build_calendar(source, *stored_days)
        else:
            df = build_dimension_rows(source, name, load_date)
        key = natural_key(name)
        if name in store:
            existing_keys = store[name].select(F.col(key).alias("_known"))
            df = reusable(
                df.join(
                    existing_keys, F.col(key).eqNullSafe(F.col("_known")), "left_anti"
                )
            )
            if df.isEmpty():
                return False
        if name != CALENDAR:
            surrogate_key = STAR[name].key
            df = assign_keys(
                df, surrogate_key, [key], after=store.last_key(name, surrogate_key)
            )
        store.append(
            name, df, Layout.keyed(key) if name in GROWING_DIMENSIONS else Layout()
        )
        return True

    return any(map_concurrently(store.spark, extend, names))


def merge_dimensions(
    store: Store,
    source: Tables,
    names: Iterable[str],
    load_date: date,
    *,
    remove: bool = False,
) -> set[str]:
    """Upsert members from the source, preserving surrogate keys; return the changed dimensions.

    With `remove`, also delete members missing from the source. Their keys are never reused, and
    the caller is responsible for fixing any facts that reference them.
    """

    def merge(name: str) -> bool:
        if name not in store:
            return extend_dimensions(store, source, [name], load_date)
        surrogate_key, key, *_ = STAR[name].columns
        incoming = (
            build_calendar(source)
            if name == CALENDAR
            else build_dimension_rows(source, name, load_date)
        )
        changes = changes_between(store[name], incoming, key)
        outcome = F.col("outcome")
        changes = materialize(
            changes if remove else changes.filter(outcome != "removed")
        )
        if changes.isEmpty():
            return False
        inserted = changes.filter(outcome == "inserted").select("new.*")
        updated = changes.filter(outcome == "updated")
        updated = updated.select(
            f"old.{surrogate_key}", *(f"new.{c}" for c in STAR[name].columns[1:])
        )
        if name != CALENDAR:
            last_key = store.last_key(name, surrogate_key)
            inserted = assign_keys(inserted, surrogate_key, [key], after=last_key)
        replaced_keys = changes.filter(outcome != "inserted").select(
            f"old.{surrogate_key}"
        )
        store.merge(
            name, inserted.unionByName(updated), surrogate_key, keys=replaced_keys
        )
        return True

    names = list(names)
    return set(compress(names, map_concurrently(store.spark, merge, names)))


def dim_patient_load(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    *,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the patient dimension: one row per registration, with age as of the load date."""
    return _load(spark, source, warehouse, ["dim_patient"], load_date)["dim_patient"]


def dim_provider_load(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load providers with their specialty and department names, excluding those missing either."""
    return _load(spark, source, warehouse, ["dim_provider"])["dim_provider"]


def dim_encounter_type_load(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load one member per distinct raw encounter type value, including null."""
    return _load(spark, source, warehouse, ["dim_encounter_type"])["dim_encounter_type"]


def dim_code_lists_load(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load the specialty, department, diagnosis and procedure dimensions; return all members."""
    store = _load(spark, source, warehouse, REFERENCE_DIMENSIONS)
    code_and_label = {
        "dim_specialty": ("specialty_code", "specialty_name"),
        "dim_department": (F.lit(None), "department_name"),
        "dim_diagnosis": ("icd10_code", "icd10_description"),
        "dim_procedure": ("cpt_code", "cpt_description"),
    }
    return union_all(
        store[name]
        .select(F.lit(name), STAR[name].key, natural_key(name), code, label)
        .toDF("dimension", "member_key", "natural_id", "code", "label")
        for name, (code, label) in code_and_label.items()
    )


def dim_date_load(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the date dimension from `start` to `end`, or for all years the source spans."""
    if (start is None) != (end is None):
        raise ValueError("give both the start and the end of the calendar, or neither")
    if start is None:
        calendar = build_calendar(open_tables(spark, source))
    else:
        calendar = calendar_rows(days_between(spark, start, end))
    store = Store(spark, warehouse)
    stored = store.replace(CALENDAR, calendar)
    for name, table in STAR.items():
        date_refs = {
            column: stored
            for column, parent in table.parents.items()
            if parent == CALENDAR
        }
        if date_refs and name in store:
            require_empty(
                find_orphans(store[name], table.key, date_refs),
                f"{name} outside the calendar",
            )
    store.publish()
    return stored


def require_no_stale_references(store: Store, rekeyed_tables: Iterable[str]) -> None:
    """Raise if reassigning the tables' keys would leave stale foreign keys in another table."""
    rekeyed_tables = set(rekeyed_tables)
    for name, table in STAR.items():
        stale = sorted(rekeyed_tables.intersection(table.parents.values()))
        if stale and name in store and name not in rekeyed_tables:
            raise ValueError(
                f"{name} holds keys of {', '.join(stale)}; run a full refresh instead"
            )


def _load(
    spark: SparkSession,
    source: Location,
    warehouse: str | None,
    names: Iterable[str],
    load_date: date = DEFAULT_LOAD_DATE,
) -> Store:
    store = Store(spark, warehouse)
    require_no_stale_references(store, names)
    replace_dimensions(store, open_tables(spark, source), names, load_date)
    store.publish()
    return store
