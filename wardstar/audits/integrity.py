"""Audits of the primary keys, foreign keys and column size limits declared in the schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.columns import zero_if_null
from wardstar.functions.money import AMOUNT_DIGITS
from wardstar.functions.text import full_name
from wardstar.operators.changes import latest
from wardstar.operators.constraints import find_orphans
from wardstar.operators.joins import union_all
from wardstar.plans.facts import aggregate_paid_claims
from wardstar.plans.patients import CHANGE_ORDER, patient_states
from wardstar.schemas import FEEDS, SOURCE, STAR
from wardstar.sources.tables import Location, open_tables


def audit_primary_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Count null keys, duplicate keys and duplicate row content in every source table and feed.

    `surplus_rows` counts duplicates by primary key, and `same_content_rows` counts duplicates by
    all non-key columns. Both exclude the first row of each group.
    """
    tables = open_tables(spark, source)
    row_count = F.col("rows")
    has_key = F.col("has_key")

    def profile_table(
        table_name: str, key_column: str, *content_columns: str
    ) -> DataFrame:
        count_expr = F.count("*").alias("rows")
        key_counts = tables[table_name].groupBy(key_column).agg(count_expr)
        content_counts = tables[table_name].groupBy(*content_columns).agg(count_expr)
        group_counts = union_all(
            [
                key_counts.select(
                    F.col(key_column).isNotNull().alias("has_key"), row_count
                ),
                content_counts.select((row_count - 1).alias("same_content")),
            ]
        )
        return group_counts.agg(
            F.lit(table_name).alias("table_name"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(F.when(~has_key, row_count))).alias("null_keys"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            zero_if_null(F.sum(F.when(has_key, row_count - 1))).alias("surplus_rows"),
            zero_if_null(F.sum("same_content")).alias("same_content_rows"),
        )

    return union_all(
        profile_table(name, *table.columns) for name, table in (SOURCE | FEEDS).items()
    )


def audit_foreign_keys(spark: SparkSession, source: Location) -> DataFrame:
    """List every non-null foreign key in the source tables that has no matching parent row."""
    tables = open_tables(spark, source)

    def find_table_orphans(table_name: str) -> DataFrame:
        parents = {
            column: tables[parent]
            for column, parent in SOURCE[table_name].parents.items()
        }
        orphans = find_orphans(tables[table_name], SOURCE[table_name].key, parents)
        return orphans.select(F.lit(table_name).alias("child_table"), "*")

    return union_all(
        find_table_orphans(name) for name, table in SOURCE.items() if table.parents
    )


def audit_column_limits(spark: SparkSession, source: Location) -> DataFrame:
    """Count incoming and derived values that exceed the size limits of their target columns.

    Strings are measured in code points, and amounts in digits before the decimal point.
    """
    tables = open_tables(spark, source)

    def check_size_limits(
        df: DataFrame, checks: dict[str, tuple[Column, int]]
    ) -> DataFrame:
        metrics = [
            F.struct(
                F.lit(label).alias("item"),
                F.lit(limit).alias("size_limit"),
                F.count(size).alias("checked_values"),
                F.max(size).alias("largest_size"),
                F.count_if(size > limit).alias("violations"),
            )
            for label, (size, limit) in checks.items()
        ]
        return df.agg(F.array(*metrics).alias("results")).select(F.inline("results"))

    def check_string_lengths(
        source_table: str, target_table: str, *columns: str
    ) -> DataFrame:
        limits = SOURCE[target_table].limits
        checks = {
            f"{source_table}.{column}": (F.length(column), limits[column])
            for column in columns
        }
        return check_size_limits(tables[source_table], checks)

    name_length = F.length(full_name("first_name", "last_name"))
    name_limit = STAR["dim_provider"].limits["provider_name"]
    paid_totals = aggregate_paid_claims(tables["billing"]).filter(
        F.col("encounter_id").isNotNull()
    )
    integer_digits = F.length(F.floor(F.abs("total_allowed")).cast("string"))
    return union_all(
        [
            check_string_lengths(
                "patient_updates",
                "patients",
                "first_name",
                "last_name",
                "gender",
                "mrn",
            ),
            check_string_lengths("claim_feed", "billing", "claim_status"),
            check_string_lengths("encounters", "encounters", "encounter_type"),
            check_size_limits(
                tables["providers"], {"provider_name": (name_length, name_limit)}
            ),
            check_size_limits(
                paid_totals, {"total_allowed_amount": (integer_digits, AMOUNT_DIGITS)}
            ),
        ]
    )


def audit_shared_mrn(spark: SparkSession, source: Location) -> DataFrame:
    """Find medical record numbers that multiple patients would share after the feed is applied."""
    tables = open_tables(spark, source)
    states = patient_states(tables["patients"], tables["patient_updates"])
    return (
        latest(
            states.select("patient_id", *CHANGE_ORDER, "mrn"),
            ["patient_id"],
            CHANGE_ORDER,
        )
        .filter(F.col("mrn").isNotNull())
        .groupBy("mrn")
        .agg(
            F.count("*").alias("patient_count"),
            F.min("patient_id").alias("first_patient_id"),
            F.max("patient_id").alias("last_patient_id"),
        )
        .filter(F.col("patient_count") > 1)
    )
