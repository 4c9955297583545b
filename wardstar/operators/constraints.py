"""Relational integrity constraint checks, implemented as set-based operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.columns import first_matching_label
from wardstar.functions.money import as_amount
from wardstar.operators.joins import lookup, lookup_each, union_all
from wardstar.operators.sizing import reusable
from wardstar.schemas import AMOUNT, Table


class DataQualityError(RuntimeError):
    """Raised when a job fails a data quality check. Nothing is published."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataQualityError` with an example row if `invalid_df` is not empty.

    The input is usually empty, which an aggregate confirms in one parallel pass; `first` would scan
    a few partitions at a time.
    """
    count, example = invalid_df.agg(F.count("*"), F.first(F.struct("*"))).first()
    if count:
        raise DataQualityError(f"{message}: {count} found, such as {example}")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.select(
        *(
            (
                as_amount(field.name)
                if field.dataType == AMOUNT
                else F.col(field.name).cast(field.dataType)
            ).alias(field.name)
            for field in table.schema
        )
    )


def find_orphans(
    df: DataFrame, key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `child_id`, `column_name` and `missing_id` for each orphaned non-null foreign key.

    `parents` maps each integer foreign key to a table whose first column it must match. The missing
    keys are computed first, so the child rows are shuffled only if very many keys are missing.
    """
    references = df.select(F.col(key).alias("child_id"), *parents)
    references = references.unpivot(
        "child_id", list(parents), "column_name", "missing_id"
    )
    missing_keys = reusable(_find_missing_keys(references, parents))
    return lookup(references, missing_keys, missing_keys.columns, "left_semi").select(
        *references.columns
    )


def find_duplicates(df: DataFrame, key: str, original_key_col: str) -> DataFrame:
    """Return rows that duplicate a row with a smaller key, comparing all other columns null-safely.

    The smallest key of each duplicate group is added as `original_key_col`, right after `key`.
    """
    value_cols = [column for column in df.columns if column != key]
    content_struct = F.struct(*value_cols).alias("_content")
    originals = (
        df.groupBy(*value_cols)
        .agg(F.min(key).alias(original_key_col), F.count("*").alias("_entries"))
        .filter(F.col("_entries") > 1)
        .select(content_struct, original_key_col)
    )
    return (
        lookup(df.select(key, content_struct), reusable(originals), "_content")
        .filter(F.col(key) > F.col(original_key_col))
        .select(key, original_key_col, "_content.*")
    )


def find_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows that violate a constraint of `table`, with the first violation as `reason`.

    When rows share a value in a unique column, all but the one with the smallest key are flagged.
    """
    flagged_df, orphan_conditions = _mark_missing_parents(df, parents)
    violations = {
        f"unknown {column}": condition
        for column, condition in orphan_conditions.items()
    }
    for column, max_length in table.limits.items():
        violations[f"{column} too long"] = F.length(column) > max_length
    for column in table.unique:
        min_key_col = f"_owner_of_{column}"
        duplicate_values = (
            df.groupBy(column)
            .agg(F.min(table.key).alias(min_key_col), F.count("*").alias("_holders"))
            .filter(F.col("_holders") > 1)
            .drop("_holders")
        )
        flagged_df = lookup(
            flagged_df, duplicate_values, column, "left", sample_from=df
        )
        violations[f"repeated {column}"] = F.col(min_key_col) < F.col(table.key)
    checked_df = flagged_df.select(
        *df.columns, first_matching_label(violations).alias("reason")
    )
    return checked_df.filter(F.col("reason").isNotNull())


def _find_missing_keys(
    references: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct (`column_name`, `missing_id`) references that have no parent row.

    Keys are shuffled as bitmaps of 64-bit words, which is cheap for dense keys like surrogate keys.
    """
    bit_mask = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    # Grouping by an integer index is much cheaper than grouping by the column name.
    fk_names = F.lit(list(parents))
    fk_index = F.array_position(fk_names, F.col("column_name")).cast("int")

    def encode_as_bits(keys: DataFrame, mask_col: str) -> DataFrame:
        keys = keys.toDF("number", "id").dropna(subset="id")
        return keys.select(
            "number", F.shiftright("id", 6).alias("word"), bit_mask.alias(mask_col)
        )

    child_bits = encode_as_bits(references.select(fk_index, "missing_id"), "used")
    parent_bits = [
        encode_as_bits(parent.select(F.lit(parent_index), parent.columns[0]), "known")
        for parent_index, parent in enumerate(parents.values(), 1)
    ]
    return (
        union_all([child_bits, *parent_bits])
        .groupBy("number", "word")
        .agg(F.expr("bit_or(used) & ~coalesce(bit_or(known), 0L)").alias("absent"))
        .filter(F.col("absent") != 0)
        .withColumn(
            "id",
            F.expr("explode(sequence(shiftleft(word, 6), shiftleft(word, 6) + 63))"),
        )
        .filter(F.col("absent").bitwiseAND(bit_mask) != 0)
        .select(F.element_at(fk_names, F.col("number")), "id")
        .toDF("column_name", "missing_id")
    )


def _mark_missing_parents(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join all parents; return the result and a missing-parent condition per foreign key."""
    lookup_tables, orphan_conditions = {}, {}
    for column, parent in parents.items():
        found_col = f"_found_{column}"
        lookup_tables[column] = parent.select(parent.columns[0], F.lit(True)).toDF(
            column, found_col
        )
        orphan_conditions[column] = (
            F.col(column).isNotNull() & F.col(found_col).isNull()
        )
    return lookup_each(df, lookup_tables, "left"), orphan_conditions
