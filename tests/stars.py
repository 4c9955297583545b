"""Helpers for comparing warehouses by natural key rather than by surrogate key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_query
from wardstar.definitions import load_definition
from wardstar.plans.bridges import BRIDGES, DIAGNOSIS_BRIDGE
from wardstar.plans.dimensions import DIMENSIONS, natural_key
from wardstar.plans.facts import FACT
from wardstar.plans.star import Star
from wardstar.schemas import STAR
from wardstar.sources.store import Store

NATURAL_KEYS = {STAR[name].key: natural_key(name) for name in (*DIMENSIONS, FACT)}


def replace_surrogate_keys(star: Star, table_name: str) -> DataFrame:
    """Return a star schema table with each surrogate key replaced by its natural key."""
    columns = [
        NATURAL_KEYS.get(column, column) for column in STAR[table_name].columns[1:]
    ]
    if table_name in BRIDGES:
        read_bridge = (
            star.diagnoses if table_name == DIAGNOSIS_BRIDGE else star.procedures
        )
        df = read_bridge(*columns[1:]).join(star.facts("encounter_id"), "encounter_key")
    else:
        df = star.facts(*columns) if table_name == FACT else star.dimension(table_name)
    return df.select(*columns)


def assert_facts_match_definition(store: Store, source_dir: str) -> None:
    """Assert that the fact and bridge tables match the reference SQL run on the source tables."""
    query_names = ("fact_encounters_load", "diagnosis_links", "procedure_links")
    facts, *bridges = (
        run_query(source_dir, load_definition(name)) for name in query_names
    )
    for name, expected in zip([FACT, *BRIDGES], [[row[1:] for row in facts], *bridges]):
        assert_same_rows(replace_surrogate_keys(Star(store), name), expected)


def get_surrogate_key_map(store: Store, table_name: str) -> dict:
    """Return a mapping from natural key to surrogate key."""
    return dict(
        store[table_name]
        .select(natural_key(table_name), STAR[table_name].key)
        .collect()
    )
