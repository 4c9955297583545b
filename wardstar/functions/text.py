"""String concatenation, normalization and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName, as_column
from wardstar.schemas import AMOUNT

# Accepted amount and date formats. Anchor with `\z` because `$` allows a trailing newline.
AMOUNT_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, or return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for record matching, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a string as an amount, returning null if it does not match `AMOUNT_PATTERN`."""
    text = as_column(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null if the format or date is invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
