"""Exact arithmetic for amounts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    zero_if_null,
)
from wardstar.schemas import AMOUNT, TOTAL

AMOUNT_DIGITS = AMOUNT.precision - AMOUNT.scale


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the type used for report totals, replacing null with 0."""
    return zero_if_null(amount).cast(TOTAL)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts that satisfy `where`, or 0 if there are none."""
    return as_total(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def as_amount(amount: ColumnOrName) -> Column:
    """Downcast a sum to the stored amount type. Overflow fails the job regardless of ANSI mode."""
    amount = as_column(amount)
    error_message = F.concat(
        F.lit(f"amount does not fit {AMOUNT.simpleString()}: "), amount
    )
    overflows = F.abs(amount) >= 10**AMOUNT_DIGITS
    return F.when(overflows, F.raise_error(error_message)).otherwise(
        amount.cast(AMOUNT)
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts as a percentage, or null if `denominator` is 0.

    The result is rounded half up to four decimal places. Integer division is used because
    floating-point error could round a tie in the wrong direction.
    """
    numerator, denominator = (
        as_column(count).cast("decimal(20,0)") for count in (numerator, denominator)
    )
    scaled_percentage = integer_divide(
        numerator * 2_000_000 + denominator, denominator * 2
    )
    return F.when(denominator != 0, scaled_percentage / 10_000)
