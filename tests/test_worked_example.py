"""Test the four business reports on eight encounters against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.hospital import iso_date
from wardstar import audits, plans, reports

EXPECTED_STAR_MONTHLY_ROWS = [
    ("January", "Cardiology", "ER", 1, 1),
    ("January", "Cardiology", "Inpatient", 1, 1),
    ("January", "Neurology", "Inpatient", 1, 1),
    ("February", "Cardiology", "Outpatient", 2, 1),
    ("February", "Neurology", "Outpatient", 1, 1),
    ("January", "Neurology", "Inpatient", 1, 1),
]
EXPECTED_ORDERED_RESULTS = {
    reports.source_monthly_encounters: [
        ("2024-01", "Neurology", "Inpatient", 1, 1),
        ("2024-01", "Cardiology", "ER", 1, 1),
        ("2024-01", "Cardiology", "Inpatient", 1, 1),
        ("2024-01", "Cardiology", "Outpatient", 1, 1),
        ("2024-02", "Neurology", "Outpatient", 1, 1),
        ("2024-02", "Cardiology", "Outpatient", 2, 1),
        ("2025-01", "Neurology", "Inpatient", 1, 1),
    ],
    reports.source_diagnosis_procedure_pairs: [
        ("I10", "93000", 3),
        ("I50.9", "71046", 2),
        ("I10", "71046", 1),
        ("I50.9", "93000", 1),
    ],
    reports.source_readmission_rate: [
        ("Cardiology", 1, 2, 200.0),
        ("Neurology", 2, 0, 0.0),
    ],
    reports.source_revenue: [
        (None, "Neurology", Decimal("90")),
        ("2024-01", "Neurology", Decimal("1500.50")),
        ("2024-01", "Cardiology", Decimal("870")),
        ("2024-02", "Cardiology", Decimal("400")),
    ],
    reports.star_monthly_encounters: EXPECTED_STAR_MONTHLY_ROWS,
    reports.star_diagnosis_procedure_pairs: [
        ("I10", "93000", 3),
        ("I10", "71046", 1),
        ("I50.9", "71046", 1),
        ("I50.9", "93000", 1),
    ],
    reports.star_readmission_rate: [
        ("Cardiology", 1, 1, 100.0),
        ("Neurology", 2, 1, 50.0),
    ],
    reports.star_revenue: [
        ("January", "Neurology", Decimal("1500.50")),
        ("February", "Cardiology", Decimal("1200")),
    ],
}


@pytest.mark.parametrize("report", EXPECTED_ORDERED_RESULTS)
def test_report_returns_expected_rows_in_order(spark, tiny, report):
    assert collect_rows(report(spark, tiny)) == EXPECTED_ORDERED_RESULTS[report]


def test_calendar_report_groups_by_year_and_month(spark, tiny):
    assert_same_rows(
        reports.star_monthly_encounters_calendar(spark, tiny),
        EXPECTED_STAR_MONTHLY_ROWS,
    )


def test_fact_measures(spark, tiny):
    facts = plans.fact_encounters_load(spark, tiny).select(
        "encounter_id",
        "length_of_stay",
        "total_claim_amount",
        "total_allowed_amount",
        "diagnosis_count",
        "procedure_count",
        "claim_date",
    )
    expected = [
        (1, 4, "1500.00", "1200.00", 2, 2, iso_date("2024-02-02")),
        (2, 1, "0.00", "0.00", 1, 0, None),
        (3, 0, "0.00", "0.00", 0, 1, None),
        (4, 2, "2000.00", "1500.50", 2, 1, iso_date("2024-01-30")),
        (5, 0, "120.00", "90.00", 0, 0, None),
        (6, 0, "0.00", "0.00", 0, 0, None),
        (8, 0, "0.00", "0.00", 0, 0, None),
    ]
    assert_same_rows(
        facts, [(*row[:2], *map(Decimal, row[2:4]), *row[4:]) for row in expected]
    )


def test_revenue_reconciliation_accounts_for_rejected_encounter_and_undated_claim(
    spark, tiny
):
    assert collect_rows(plans.fact_rejects(spark, tiny)) == [
        (7, "provider_department", 1, 1, 70)
    ]
    assert collect_rows(audits.reconcile_revenue(spark, tiny)) == [
        (2860.5, 2700.5, 160, 70, 90, False)
    ]


def test_readmission_reconciliation_accounts_for_same_day_and_late_day_30_visits(
    spark, tiny
):
    expected = [("Cardiology", 1, 1, 0), ("Neurology", 0, 0, 1)]
    assert_same_rows(audits.reconcile_readmissions(spark, tiny), expected)


def test_report_parameters(spark, tiny):
    extended_window_rates = reports.source_readmission_rate(spark, tiny, days=47)
    assert collect_rows(extended_window_rates) == [
        ("Cardiology", 1, 3, 300.0),
        ("Neurology", 2, 1, 50.0),
    ]
    secondary_diagnoses = reports.primary_diagnosis_volume(spark, tiny, rank=2)
    assert_same_rows(secondary_diagnoses, [("I10", 1, 1), ("I50.9", 1, 1)])
    cases = reports.complex_cases(spark, tiny, min_diagnoses=2, min_procedures=1)
    assert_same_rows(cases.select("encounter_id"), [(1,), (4,)])
    top_half = reports.high_cost_patients(spark, tiny, percent=50)
    # Patient 2's revenue includes the undated claim of 90.
    assert_same_rows(
        top_half.select("patient_id", "running_revenue"), [(1, 2790.5), (2, 1590.5)]
    )
    quarters = reports.fiscal_quarter_activity(
        spark, tiny, first_month=1, holidays=["01-05"]
    )
    assert collect_rows(quarters.filter("day_kind = 'holiday'")) == [
        (2024, 1, "holiday", 1, 1, 1)
    ]
