"""Read the star schema for reports, whether or not a warehouse has been loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.operators.calendars import days_spanned
from wardstar.operators.joins import lookup, lookup_each
from wardstar.operators.sizing import reusable
from wardstar.plans.bridges import (
    BRIDGES,
    DIAGNOSIS_BRIDGE,
    PROCEDURE_BRIDGE,
    junction_rows,
)
from wardstar.plans.dimensions import (
    CALENDAR,
    LOOKUP_ORDER,
    calendar_rows,
    build_dimension_rows,
    natural_key,
    providers_with_specialty_and_department,
    select_with_dimensions,
)
from wardstar.plans.facts import FACT, replace_facts, with_measures
from wardstar.schemas import STAR
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables


class Star:
    """The star schema of a loaded warehouse.

    Fact and bridge rows always include `encounter_key`. Other columns are requested by name and
    may be dimension attributes, such as `specialty_name` or `icd10_code`.
    """

    def __init__(self, tables: Tables | Store):
        self._tables = tables

    def dimension(self, name: str) -> DataFrame:
        return self._tables[name]

    def facts(self, *columns: str) -> DataFrame:
        return self._select(self._tables[FACT], columns)

    def stays(self, *columns: str) -> DataFrame:
        """Return the facts for inpatient encounters."""
        flag = "is_inpatient_flag"
        return self.facts(flag, *columns).filter(F.col(flag) == 1).drop(flag)

    def diagnoses(self, *columns: str) -> DataFrame:
        """Return diagnosis bridge rows. Join to facts or use `of_facts` to exclude orphans."""
        return self._select(self._bridge(DIAGNOSIS_BRIDGE), columns)

    def procedures(self, *columns: str) -> DataFrame:
        """Return procedure bridge rows. Join to facts or use `of_facts` to exclude orphans."""
        return self._select(self._bridge(PROCEDURE_BRIDGE), columns)

    def of_facts(self, df: DataFrame) -> DataFrame:
        """Filter bridge rows, pre-aggregated to a few per encounter, to those matching a fact.

        This is a no-op for a loaded warehouse, where every bridge row has a fact.
        """
        return df

    def reusable(self, facts: DataFrame) -> DataFrame:
        """Prepare facts for reuse. Stored facts can be reread, so they need no materialization."""
        return facts

    def _bridge(self, name: str) -> DataFrame:
        return self._tables[name]

    def _select(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return select_with_dimensions(df, self._tables, ["encounter_key", *columns])


class DerivedStar(Star):
    """The star schema a full refresh would produce, as lazy plans over the source tables.

    Natural keys replace surrogate keys, so no keys are generated and nothing is written. Only the
    tables needed for the requested columns are read. Amounts keep the wider precision of sums.
    """

    def __init__(self, source: Tables, load_date: date = DEFAULT_LOAD_DATE):
        def derive_dimension(name: str) -> DataFrame:
            if name == CALENDAR:
                return calendar_rows(
                    days_spanned(source["encounters"], "encounter_date")
                )
            df = build_dimension_rows(source, name, load_date)
            return df.select(F.col(natural_key(name)).alias(STAR[name].key), "*")

        super().__init__(Tables(derive_dimension, lambda name: name in LOOKUP_ORDER))
        self._source = source

    def facts(self, *columns: str) -> DataFrame:
        return self._select(
            with_measures(self._encounters, self._source, columns), columns
        )

    def of_facts(self, df: DataFrame) -> DataFrame:
        return df.join(self.facts(), "encounter_key", "left_semi")

    def reusable(self, facts: DataFrame) -> DataFrame:
        return reusable(facts)

    def _bridge(self, name: str) -> DataFrame:
        dimension = BRIDGES[name].dimension
        df = junction_rows(name, self._source).withColumnRenamed(
            "encounter_id", "encounter_key"
        )
        return lookup(df, self.dimension(dimension), natural_key(dimension))

    @cached_property
    def _encounters(self) -> DataFrame:
        """The valid encounters that would be loaded into the fact table."""
        source = self._source
        parents = {
            "department_id": source["departments"].select("department_id"),
            "provider_id": providers_with_specialty_and_department(source).select(
                "provider_id", "specialty_id"
            ),
            "patient_id": source["patients"].select("patient_id"),
        }
        df = lookup_each(
            source["encounters"].filter(F.col("encounter_type").isNotNull()), parents
        )
        entities = ("encounter", "patient", "provider", "specialty", "department")
        aliases = {f"{entity}_key": f"{entity}_id" for entity in entities}
        aliases |= dict.fromkeys(STAR["dim_encounter_type"].columns, "encounter_type")
        return df.withColumns(
            {alias: F.col(column) for alias, column in aliases.items()}
        )


def open_star(spark: SparkSession, location: Location) -> Star:
    """Open a warehouse's star schema, or derive one lazily if the location holds source tables."""
    tables = open_tables(spark, location)
    return Star(tables) if FACT in tables else DerivedStar(tables)


def stored_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Return a warehouse's fact table, or build it in a scratch store if given source tables."""
    tables = open_tables(spark, location)
    if FACT in tables:
        return tables[FACT]
    store = Store(spark)
    replace_facts(store, tables, DEFAULT_LOAD_DATE)
    return store[FACT]
