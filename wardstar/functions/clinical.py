"""Hospital business rules shared by all loads, reports and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName, as_column, integer_divide
from wardstar.functions.dates import SECONDS_PER_DAY, elapsed_seconds

# Encounter type and claim status values from the source system. Comparisons require an exact match.
OUTPATIENT = "Outpatient"
INPATIENT = "Inpatient"
EMERGENCY = "ER"
PAID = "Paid"
PENDING = "Pending"
DENIED = "Denied"

# An encounter that starts within this many days after a discharge counts as a readmission.
READMISSION_WINDOW_DAYS = 30

# Default as-of date for age calculations. It is fixed so that reruns are deterministic.
DEFAULT_LOAD_DATE = date(2025, 2, 28)


def is_inpatient() -> Column:
    return F.col("encounter_type") == INPATIENT


def has_claim_status(status: str) -> Column:
    return F.col("claim_status") == status


def inpatient_flag() -> Column:
    """Return 1 for inpatient encounters and 0 otherwise, including when the type is null."""
    return F.when(is_inpatient(), 1).otherwise(0).cast("tinyint")


def length_of_stay(start: ColumnOrName, discharge: ColumnOrName) -> Column:
    """Return the length of stay in days, rounded half away from zero, or 0 if not discharged."""
    seconds = elapsed_seconds(start, discharge)
    half_day = F.when(seconds < 0, -SECONDS_PER_DAY // 2).otherwise(
        SECONDS_PER_DAY // 2
    )
    days = integer_divide(seconds + half_day, SECONDS_PER_DAY)
    return F.when(as_column(discharge).isNull(), 0).otherwise(days).cast("int")
