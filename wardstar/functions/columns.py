"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def zero_if_null(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def null_safe_isin(column: ColumnOrName, values: Collection) -> Column:
    """Test membership like `isin`, except that `None` in `values` matches null."""
    column = as_column(column)
    matches_non_null = column.isin([value for value in values if value is not None])
    return matches_non_null | column.isNull() if None in values else matches_non_null
