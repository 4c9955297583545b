"""Tests for the output and failure behavior of full and incremental loads."""

from decimal import Decimal

import pytest

from tests.comparison import get_physical_plan, collect_rows
from tests.hospital import iso_timestamp, build_worked_example, iso_date
from wardstar import plans, reports


def test_fact_load_fails_when_total_overflows(spark, hospital):
    large_amount = Decimal("6000000000")
    claims = [
        (claim_id, 1, large_amount, large_amount, None, "Paid") for claim_id in (1, 2)
    ]
    with pytest.raises(Exception, match="does not fit"):
        plans.fact_encounters_load(
            spark, hospital(**build_worked_example() | {"billing": claims})
        )


def test_dim_date_load_with_explicit_date_range(spark, tiny):
    dim_date_df = plans.dim_date_load(
        spark, tiny, start=iso_date("2024-02-29"), end=iso_date("2024-03-03")
    )
    rows = collect_rows(dim_date_df.orderBy("date_key"))
    assert len(rows) == 4
    assert rows[-1] == (
        20240303,
        iso_date("2024-03-03"),
        2024,
        3,
        "March",
        1,
        1,
        "Sunday",
    )
    with pytest.raises(ValueError, match="after its end"):
        plans.dim_date_load(
            spark, tiny, start=iso_date("2024-01-02"), end=iso_date("2024-01-01")
        )


def test_report_on_derived_star_prunes_unused_tables_and_columns(spark, awkward):
    plan = get_physical_plan(reports.star_revenue(spark, awkward))
    assert "billing.parquet" in plan
    assert "encounter_diagnoses" not in plan and "claim_amount" not in plan
