"""Bridge tables linking each fact to its diagnoses and procedures. Duplicate links are preserved.

Bridges are partitioned by encounter month, and each file is sorted by encounter and then by code,
so looking up or reloading a set of encounters touches only their partitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.functions.columns import integer_divide
from wardstar.functions.dates import date_key
from wardstar.operators.joins import lookup
from wardstar.operators.keys import assign_keys_by_slice
from wardstar.operators.sizing import join_tasks, rows_per_split, sort_tasks
from wardstar.plans.dimensions import (
    extend_dimensions,
    natural_key,
    select_with_dimensions,
)
from wardstar.plans.facts import (
    CODE_COUNTS,
    FACT,
    FACT_DIMENSIONS,
    FACT_PARTITION,
    append_facts,
)
from wardstar.schemas import STAR
from wardstar.session import map_concurrently
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import Location, Tables, open_tables

DIAGNOSIS_BRIDGE = "bridge_encounter_diagnoses"
PROCEDURE_BRIDGE = "bridge_encounter_procedures"


@dataclass(frozen=True)
class Bridge:
    junction: str
    dimension: str


BRIDGES = {
    DIAGNOSIS_BRIDGE: Bridge("encounter_diagnoses", "dim_diagnosis"),
    PROCEDURE_BRIDGE: Bridge("encounter_procedures", "dim_procedure"),
}


def junction_rows(name: str, source: Tables) -> DataFrame:
    """Return a bridge's source junction table, adding the date key for procedures."""
    df = source[BRIDGES[name].junction]
    if name == PROCEDURE_BRIDGE:
        return df.withColumn("procedure_date_key", date_key("procedure_date"))
    return df


def resolve_code_keys(
    name: str, source: Tables, store: Store, tasks: int | None = None
) -> DataFrame:
    """Add the code's surrogate key to each junction row, dropping rows with unmatched codes."""
    dimension = BRIDGES[name].dimension
    code_keys = store[dimension].select(natural_key(dimension), STAR[dimension].key)
    return lookup(
        junction_rows(name, source), code_keys, natural_key(dimension), tasks=tasks
    )


def build_bridge_rows(
    name: str, source: Tables, store: Store, facts: DataFrame
) -> DataFrame:
    """Build bridge rows for the given stored facts, continuing the bridge's key sequence.

    A single shuffle assigns keys and clusters rows by encounter. Fact keys are dense, so equal key
    ranges give balanced slices. A fact's code count determines whether it needs multiple slices.
    """
    junction = source[BRIDGES[name].junction]
    (count_column,) = (
        column
        for column, table in CODE_COUNTS.items()
        if table == BRIDGES[name].junction
    )
    fact_keys = facts.select(
        "encounter_id", "encounter_key", FACT_PARTITION, count_column
    )
    num_join_tasks = join_tasks(junction, fact_keys)
    resolved = resolve_code_keys(name, source, store, num_join_tasks)
    links = lookup(
        resolved, fact_keys, "encounter_id", sample_from=junction, tasks=num_join_tasks
    )

    num_sort_tasks = (
        sort_tasks(store.spark, junction.count()) if num_join_tasks else None
    )
    split_size = int(
        rows_per_split(
            store.spark, store.last_key(FACT, "encounter_key"), num_sort_tasks
        )
    )
    link_id, (key, *columns) = junction.columns[0], STAR[name].columns
    slices = {
        "_range": integer_divide(F.col("encounter_key"), split_size),
        "_piece": F.pmod(
            F.xxhash64(link_id), integer_divide(F.col(count_column), split_size) + 1
        ),
    }
    links = links.withColumns(slices).select(link_id, *columns, FACT_PARTITION, *slices)
    last_key = store.last_key(name, key)
    links = assign_keys_by_slice(
        links, key, [*slices], [link_id], after=last_key, tasks=num_sort_tasks
    )
    return links.select(key, *columns, FACT_PARTITION)


def append_bridge_rows(
    store: Store, source: Tables, facts: DataFrame, names: Iterable[str]
) -> None:
    """Append the bridge rows for `facts` to each named bridge table."""

    def append(name: str) -> None:
        layout = Layout(FACT_PARTITION, sort_by=STAR[name].columns[1:3])
        store.append(
            name, build_bridge_rows(name, source, store, facts), layout, clustered=True
        )

    map_concurrently(store.spark, append, names)


def bridge_diagnoses_load(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load the diagnosis bridge, including sequence numbers; return its rows with source IDs."""
    return _load(DIAGNOSIS_BRIDGE, open_tables(spark, source), Store(spark, warehouse))


def bridge_procedures_load(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Load the procedure bridge, including procedure dates; return its rows with source IDs."""
    return _load(PROCEDURE_BRIDGE, open_tables(spark, source), Store(spark, warehouse))


def _load(name: str, source: Tables, store: Store) -> DataFrame:
    """Rebuild a bridge against the stored fact table, loading any missing dependencies first."""
    dimension = BRIDGES[name].dimension
    required_dimensions = (
        [dimension] if FACT in store else [dimension, *FACT_DIMENSIONS]
    )
    extend_dimensions(store, source, required_dimensions, DEFAULT_LOAD_DATE)
    facts = store[FACT] if FACT in store else append_facts(store, source)
    store.drop(name)
    append_bridge_rows(store, source, facts, [name])
    store.publish()

    code_id = natural_key(dimension)
    detail_column = STAR[name].columns[-1]
    df = lookup(
        store[name], facts.select("encounter_key", "encounter_id"), "encounter_key"
    )
    return select_with_dimensions(
        df, store, ["bridge_id", "encounter_id", code_id, detail_column]
    )
