"""Per-job test cases for nulls, ties and boundary values, with hand-computed expected results.

All names and medical record numbers are synthetic.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from tests.hospital import RowsByTable, iso_timestamp, build_worked_example, iso_date
from wardstar import audits, plans, reports, streaming


class EdgeCase(NamedTuple):
    job: Callable
    tables: RowsByTable
    expected: list[tuple]


EDGE_CASES: dict[str, EdgeCase] = {}

# In the specialty and code tables, two IDs share a name or code. Provider 4 has no department,
# so it produces no fact rows.
REFERENCE_TABLES = {
    "specialties": [(1, "Heart"), (2, "Heart"), (3, None)],
    "departments": [(1, "North", 1, 1), (2, "South", 1, None)],
    "diagnosis_codes": [(1, "A"), (2, "a"), (3, "A"), (4, None), (5, "B")],
    "procedure_codes": [(1, "P"), (2, "Q"), (3, "P"), (4, None)],
    "providers": [
        (1, "Ada", "Stone", "MD", 1, 1),
        (2, "Ben", None, "MD", 2, 2),
        (3, "", "Reed", None, 3, 1),
        (4, "Dee", "Lost", "MD", 1, None),
    ],
    "patients": [
        (1, "Una", "Vale", iso_date("2000-02-29"), "F", "A1"),
        (2, "Wes", "York", iso_date("1980-02-28"), "M", "A2"),
        (3, "Zed", "Zorn", None, None, "A3"),
    ],
}
JANUARY, FEBRUARY = "2024-01", "2024-02"
SECONDS_PER_DAY = 86_400


def register_case(job: Callable, expected: list[tuple], **tables: list[tuple]) -> None:
    EDGE_CASES[getattr(job, "func", job).__name__] = EdgeCase(
        job, REFERENCE_TABLES | tables, expected
    )


def parse_test_timestamp(text: str | None):
    """Parse a timestamp, defaulting the year to 2024 if omitted."""
    return text and iso_timestamp(text if text[2] != "-" else f"2024-{text}")


def parse_test_date(text: str | None):
    return text and parse_test_timestamp(text).date()


def visit(number, start=None, end=None, kind="ER", patient=1, provider=1, department=1):
    return (
        number,
        patient,
        provider,
        kind,
        parse_test_timestamp(start),
        parse_test_timestamp(end),
        department,
    )


inpatient_visit = partial(visit, kind="Inpatient")


def make_claim(
    encounter_id, status="Paid", claim_date=None, *, asked=None, allowed=None
):
    amounts = (
        None if amount is None else Decimal(amount) for amount in (asked, allowed)
    )
    return encounter_id, *amounts, parse_test_date(claim_date), status


def update(number, changed_at, patient, *, last_name=None, birth_date=None, mrn=None):
    return (
        number,
        parse_test_timestamp("06-01"),
        parse_test_timestamp(changed_at),
        patient,
        None,
        last_name,
        parse_test_date(birth_date),
        None,
        mrn,
    )


def make_change_event(number, changed_at, billing_id, *values, deleted=None):
    return (
        number,
        parse_test_timestamp("06-01"),
        parse_test_timestamp(changed_at),
        deleted,
        billing_id,
        *values,
    )


def add_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


# Revenue

register_case(
    reports.unpaid_encounters,
    [
        (1, "unbilled", 1, 0),
        (2, "paid_undated", None, 5),
        (3, "pending", -2, 10),
        (4, "denied", 0, 0),
        (5, "other", None, 0),
    ],
    encounters=[
        *(
            visit(1, "2025-02-27 23:59"),
            visit(2),
            visit(3, "2025-03-02"),
            visit(4, "2025-02-28"),
        ),
        *(visit(5), visit(6), visit(7, provider=4)),
    ],
    billing=add_row_ids(
        *(make_claim(2, allowed=9), make_claim(2, "Pending", asked=5)),
        *[make_claim(3, "Pending", asked=5)] * 2,
        *(make_claim(3, "Pending"), make_claim(3, "Denied", asked=7)),
        *(
            make_claim(4, "Denied"),
            make_claim(4, "PAID", "01-01"),
            make_claim(5, None),
            make_claim(6, "Paid", "01-01"),
        ),
    ),
)
register_case(
    reports.daily_cash_flow,
    [
        (parse_test_date("2023-12-26"), 2, 20, 20, 20),
        *((parse_test_date(f"2023-12-{day}"), 0, 0, 20, 20) for day in range(27, 31)),
        (parse_test_date("2023-12-31"), 1, 0, 20, 20),
        (parse_test_date("01-01"), 1, -3, 17, -3),
        (parse_test_date("01-02"), 1, 1, -2, -2),
    ],
    billing=add_row_ids(
        *[make_claim(99, "Paid", "2023-12-26", allowed=10)] * 2,
        *(
            make_claim(None, "Paid", "2023-12-31"),
            make_claim(1, "Paid", "01-01", allowed=-3),
        ),
        *(
            make_claim(1, "Paid", "01-02", allowed=1),
            make_claim(1, allowed=50),
            make_claim(1, "Denied", "01-09"),
        ),
    ),
)
register_case(
    reports.claim_outcomes,
    [
        (JANUARY, "Heart", 1, 0, 2, 0, 5, 66.6667),
        # 1/128 is 0.78125% before rounding.
        (FEBRUARY, "Heart", 127, 0, 1, 0, 0, 0.7813),
        (None, None, 0, 1, 0, 2, 0, None),
    ],
    encounters=[visit(1, provider=2), visit(2, provider=4), visit(3, provider=3)],
    billing=add_row_ids(
        *(
            make_claim(1, "Paid", "01-01", asked=9),
            make_claim(2, "Denied", "01-31", asked=5),
        ),
        *(
            make_claim(2, "Denied", "01-31"),
            make_claim(99, "Denied", "01-31"),
            make_claim(1, "Denied", "02-01"),
        ),
        *[make_claim(1, "Paid", "02-01")] * 127,
        *(make_claim(3, "Pending"), make_claim(3, "paid"), make_claim(3, None)),
    ),
)
register_case(
    reports.receivables_aging,
    [
        ("Heart", 0, 2, 20, 10.0),
        ("Heart", 30, 1, 8, 4.0),
        ("Heart", 120, 1, 2, 1.0),
        ("Heart", None, 2, 4, 2.0),
        (None, 90, 1, 5, None),
    ],
    encounters=[visit(1), visit(2, provider=3)],
    billing=add_row_ids(
        *(
            make_claim(1, asked=60, allowed=50),
            make_claim(1, "Denied", asked=40, allowed=30),
        ),
        *(
            make_claim(1, "Pending", claim_date, asked=10)
            for claim_date in ("2025-02-28", "2025-01-30")
        ),
        *(
            make_claim(1, "Pending", "2025-01-29", asked=8),
            make_claim(1, "Pending", "01-01", asked=2),
        ),
        *(make_claim(1, "Pending", asked=4), make_claim(1, "Pending", "2025-03-01")),
        make_claim(2, "Pending", "11-01", asked=5),
    ),
)
register_case(
    reports.revenue_by_diagnosis,
    [
        ("A", 2, 10, 10 / 3),
        ("a", 1, 10, 10 / 3),
        ("B", 1, 10, 10 / 3),
        (None, 1, 4, 4.0),
    ],
    encounters=[visit(1), visit(2), visit(3)],
    billing=add_row_ids(
        make_claim(1, allowed=10),
        make_claim(2, allowed=4),
        make_claim(3, "Denied", allowed=7),
    ),
    encounter_diagnoses=add_row_ids(
        *((1, code_id) for code_id in range(1, 6)), (2, 4), (2, 99), (3, 1)
    ),
)
register_case(
    reports.revenue_any_spelling,
    [
        (JANUARY, "er", 2, 3),
        (JANUARY, "er ", 1, None),
        (JANUARY, "stay", 1, 6),
        (None, None, 1, 8),
    ],
    encounters=[
        visit(encounter_id, kind=encounter_type)
        for encounter_id, encounter_type in enumerate(
            ["ÉR", "er", "er ", None, "stay", "Stay", "stay"], 1
        )
    ],
    billing=add_row_ids(
        *(
            make_claim(1, "PAID", "01-01", allowed=1),
            make_claim(2, "Páid", "01-01", allowed=2),
        ),
        *(
            make_claim(2, "Paid ", "01-01", allowed=4),
            make_claim(3, "Paid", "01-01"),
            make_claim(4, allowed=8),
        ),
        *(make_claim(6, "Paid", "01-01", allowed=6), make_claim(99, allowed=9)),
    ),
)
register_case(
    reports.provider_scorecard,
    [
        (1, "Heart", 3, 2, 3, -0.5, 10, 1),
        (2, "Heart", 1, 1, 0, None, 10, 1),
        (5, "Heart", 0, 0, 0, None, 0, 3),
        (3, None, 0, 0, 0, None, 0, 1),
    ],
    providers=[*REFERENCE_TABLES["providers"], (5, None, None, None, 1, 1)],
    encounters=[
        *(
            inpatient_visit(1, "01-01", "01-01 12:00"),
            inpatient_visit(2, "01-02 12:00", "01-01"),
        ),
        *(
            inpatient_visit(3, "01-01", patient=2),
            visit(4, provider=2),
            visit(5, patient=99, provider=3),
        ),
    ],
    billing=add_row_ids(
        *[make_claim(1, allowed=5)] * 2,
        make_claim(4, allowed=10),
        make_claim(5, allowed=99),
    ),
)

LATE_PAYMENT_TABLES = {
    "encounters": [
        *(visit(1, "01-05"), visit(2, provider=2)),
        *(visit(3, "01-06", patient=2, provider=3), visit(4, "01-07", provider=4)),
    ],
    "billing": add_row_ids(
        *(
            make_claim(1, "Paid", "01-20", allowed=10),
            make_claim(1, "Paid", "02-01", allowed=20),
        ),
        *(make_claim(1, allowed=1), make_claim(1, "Denied", "03-01", allowed=99)),
        *(make_claim(2, "Paid", "01-31", allowed=4), make_claim(3, allowed=8)),
        make_claim(4, "Paid", "01-21", allowed=16),
    ),
}
register_case(
    reports.cash_vs_accrual_revenue,
    [
        (JANUARY, "Heart", 4, 31, -27),
        (FEBRUARY, "Heart", 31, 0, 31),
        (None, "Heart", 0, 4, -4),
    ],
    **LATE_PAYMENT_TABLES,
)
register_case(
    audits.reconcile_revenue_by_month,
    [
        (JANUARY, "Heart", 30, 4, 16, -10),
        (FEBRUARY, "Heart", 20, 31, 0, 11),
        (None, "Heart", 1, 0, 0, -1),
        (None, None, 8, 0, 8, 0),
    ],
    **LATE_PAYMENT_TABLES,
)
register_case(
    plans.encounter_summary_load,
    [
        (level + (encounter_type is None), month, specialty, encounter_type, *totals)
        for encounter_type in ("ER", None)
        for level, month, specialty, *totals in [
            (0, JANUARY, "Heart", 1, 1, 31),
            (0, JANUARY, None, 1, 1, 8),
            (0, None, "Heart", 1, 1, 4),
            (2, JANUARY, None, 2, 2, 39),
            (2, None, None, 1, 1, 4),
            (4, None, "Heart", 2, 1, 35),
            (4, None, None, 1, 1, 8),
            (6, None, None, 3, 2, 43),
        ]
    ],
    **LATE_PAYMENT_TABLES,
)

# Diagnosis and procedure coding

CODED_ENCOUNTER_TABLES = {
    "encounters": [visit(1), visit(2, provider=2), visit(3, provider=3), visit(4)],
    "encounter_diagnoses": add_row_ids(
        *((1, code_id) for code_id in range(1, 6)),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 5),
        (4, 5),
        (99, 2),
    ),
    "encounter_procedures": add_row_ids(
        (1, 1), (1, 3), (1, 4), (2, 1), (3, 2), (4, 4), (99, 1)
    ),
}
register_case(
    partial(reports.top_pairs_per_specialty, top=2),
    [
        *(("Heart", 1, "a", "P", 2), ("Heart", 2, "A", "P", 1)),
        *((None, 1, "A", "Q", 1), (None, 2, "B", "Q", 1)),
    ],
    **CODED_ENCOUNTER_TABLES,
)
register_case(
    partial(reports.diagnosis_procedure_lift, min_encounters=2),
    [("a", "P", 2, 3, 2, 2 / 3, 1.0)],
    **CODED_ENCOUNTER_TABLES,
)
register_case(
    partial(reports.frequent_diagnosis_sets, min_support=0.5, min_encounters=1),
    [("A|B", 2, 2, 0.5), ("A|a", 2, 2, 0.5), ("B|a", 2, 2, 0.5), ("A|B|a", 3, 2, 0.5)],
    **CODED_ENCOUNTER_TABLES,
)
register_case(
    reports.procedure_timing,
    [("P", 0, 2, 1), ("P", -1, 1, 1), (None, 10, 1, 1), ("P", None, 2, 2)],
    encounters=[
        inpatient_visit(1, "01-10 23:00", "01-11"),
        inpatient_visit(2),
        visit(3, "01-10"),
    ],
    encounter_procedures=add_row_ids(
        *((1, code_id, parse_test_date("01-10")) for code_id in (1, 3, 99)),
        *(
            (1, 1, parse_test_date("01-09")),
            (1, 4, parse_test_date("01-20")),
            (1, 1, None),
        ),
        *((2, 1, parse_test_date("01-10")), (3, 1, parse_test_date("01-10"))),
    ),
)
register_case(
    plans.encounter_wide_export,
    [
        (
            1,
            1,
            "ER",
            parse_test_date("01-01"),
            "Heart",
            "North",
            [*"ABBaA"],
            [*"PQP"],
            4,
        ),
        (2, 1, "", None, None, "South", [], [], 0),
    ],
    encounters=[
        visit(1, "01-01 23:00", provider=2),
        visit(2, kind="", provider=3, department=2),
        visit(3, kind=None),
    ],
    billing=add_row_ids(
        make_claim(1, allowed=4), make_claim(1), make_claim(2, "Denied", allowed=4)
    ),
    encounter_diagnoses=add_row_ids(
        (1, 1, None), (1, 3, 0), *((1, code_id, 1) for code_id in (2, 5, 5, 4, 99))
    ),
    encounter_procedures=add_row_ids(
        (1, 1, None),
        *((1, code_id, parse_test_date("01-01")) for code_id in (2, 3, 4)),
        (2, 4),
    ),
)

# Longitudinal patient analysis

READMISSION_ENCOUNTERS = [
    *(inpatient_visit(1, "01-01", "01-02"), visit(2, "01-02")),
    *(inpatient_visit(4, "01-02 12:00", "01-03"), inpatient_visit(3, "01-02 12:00")),
    # Admitted exactly 720 hours, and 720 hours plus one second, after the previous discharge.
    *(
        inpatient_visit(5, "02-02", "02-03"),
        inpatient_visit(6, "03-04 00:00:01", "03-06"),
    ),
    *(
        inpatient_visit(7, "01-10", "01-09", patient=2),
        inpatient_visit(8, "01-10", "01-09", patient=None),
    ),
]
register_case(
    reports.stay_returns,
    [
        (1, 2, 3, SECONDS_PER_DAY // 2),
        (4, 1, 5, 30 * SECONDS_PER_DAY),
        (7, 1, 7, SECONDS_PER_DAY),
    ]
    + [(encounter_id, 0, None, None) for encounter_id in (3, 5, 6, 8)],
    encounters=READMISSION_ENCOUNTERS,
)
register_case(
    streaming.stream_return_alerts,
    [
        (3, 1, 1, SECONDS_PER_DAY // 2),
        (4, 1, 1, SECONDS_PER_DAY // 2),
        (5, 1, 4, 30 * SECONDS_PER_DAY),
        (7, 2, 7, SECONDS_PER_DAY),
    ],
    encounters=READMISSION_ENCOUNTERS,
)
register_case(
    reports.readmission_chains,
    [(1, 3, 3, 1), (3, None, 3, 0), (4, 5, 5, 1), (5, None, 5, 0), (6, None, 6, 0)]
    + [(11, 12, 14, 3), (12, 13, 14, 2), (13, 14, 14, 1), (14, None, 14, 0)],
    encounters=READMISSION_ENCOUNTERS
    + [inpatient_visit(n, f"05-{n}", f"05-{n}", patient=3) for n in range(11, 15)],
)
register_case(
    reports.readmission_by_diagnosis,
    [("a", 2, 1, 0.5), (None, 3, 1, 1 / 3)],
    encounters=READMISSION_ENCOUNTERS,
    encounter_diagnoses=add_row_ids(
        (1, 5, 1), (1, 2, 1), (4, -5, 1), (4, 2, 1), (5, 1, 2)
    ),
)
register_case(
    reports.care_episodes,
    [
        (1, 1, parse_test_timestamp("01-01"), parse_test_timestamp("03-31"), 3, 1),
        (
            1,
            2,
            parse_test_timestamp("04-30 00:00:01"),
            parse_test_timestamp("04-30 00:00:01"),
            1,
            0,
        ),
    ],
    encounters=[
        *(
            inpatient_visit(1, "01-01", "03-01"),
            visit(2, "01-05"),
            visit(3, "03-31", "01-01"),
        ),
        *(visit(4, "04-30 00:00:01"), visit(5), visit(6, "01-01", patient=None)),
    ],
)
register_case(
    reports.emergency_outcomes,
    [(1, JANUARY, 3, 1, 1, 66.6667)],
    encounters=[
        *(
            visit(1, "01-01", "01-02"),
            inpatient_visit(2, "01-02"),
            visit(3, "01-01", "01-02", patient=2),
        ),
        *(
            visit(4, "01-05", "01-06", patient=2),
            inpatient_visit(5, "01-09 00:00:01", patient=2),
        ),
        *(visit(6, "01-01", patient=3), visit(7, "01-02", "01-02", patient=3)),
    ],
)
register_case(
    reports.patient_cohort_retention,
    [("2023-12", 0, 2, 1.0), ("2023-12", 2, 1, 0.5), (FEBRUARY, 0, 1, 1.0)],
    encounters=[
        *(visit(1, "2023-12-31"), visit(2, "2023-12-01"), visit(3, "02-01")),
        *(visit(4, "2023-12-05", patient=2), visit(5, patient=2)),
        *(visit(6, "2023-11-01", patient=3, provider=4), visit(7, "02-29", patient=3)),
    ],
)

# Hospital utilization

register_case(
    reports.department_daily_census,
    [
        *(
            (1, parse_test_date("01-01"), 1, 0, False),
            (2, parse_test_date("01-01"), 0, 0, None),
        ),
        *(
            (1, parse_test_date("01-02"), 2, 0, True),
            (2, parse_test_date("01-02"), 0, 0, None),
        ),
        *(
            (1, parse_test_date("01-03"), 1, 0, False),
            (2, parse_test_date("01-03"), 0, 1, None),
        ),
    ],
    encounters=[
        *(
            inpatient_visit(1, "01-01", "01-03"),
            inpatient_visit(2, "01-01 00:00:01", "01-03 00:00:01"),
        ),
        *(
            inpatient_visit(3, "01-02 08:00", department=2),
            inpatient_visit(4, "01-03 09:00", "01-01"),
        ),
        *(
            visit(5, "01-09"),
            inpatient_visit(6, "01-20", department=99),
            inpatient_visit(7),
        ),
    ],
)
register_case(
    reports.age_gender_utilization,
    [
        (30, "F", 1, 1, 2, 1, 10),
        (20, "F", 1, 0, 0, 0, 0),
        (90, "f", 1, 0, 0, 0, 0),
        (None, None, 2, 0, 0, 0, 0),
    ],
    patients=add_row_ids(
        *(
            (None, None, iso_date(birth_date), "F")
            for birth_date in ("1995-02-28", "1995-03-01")
        ),
        *(
            (None, None, iso_date("1900-01-01"), "f"),
            (None, None, iso_date("2025-03-01")),
            (),
        ),
    ),
    encounters=[inpatient_visit(1), visit(2), visit(3, patient=2, provider=4)],
    billing=add_row_ids(*[make_claim(1, allowed=5)] * 2, make_claim(3, allowed=7)),
)
register_case(
    reports.length_of_stay_profile,
    [("Heart", 2024, 10, 47, 4.7, 3, 7, 20), (None, 2023, 1, 1, 1.0, 1, 1, 1)],
    encounters=[
        *(
            inpatient_visit(
                n,
                "02-01",
                str(parse_test_timestamp("02-01") + timedelta(hours=hours)),
                provider=1 + n % 2,
            )
            for n, hours in enumerate([-12, 11, 12, 36, 60, 96, 120, 144, 168, 480])
        ),
        *(inpatient_visit(20, "02-01"), visit(21, "02-01", "03-01")),
        inpatient_visit(22, "2023-12-31", "01-01", provider=3),
    ],
)

# Audits

register_case(
    audits.audit_date_order,
    [
        *(("discharge_before_start", 1, 0), ("discharge_before_start", 2, 8)),
        *(("procedure_before_start", 2, 1), ("procedure_before_start", 4, 3)),
        *(("procedure_after_discharge", 3, 2), ("procedure_after_discharge", 4, 5)),
        *(("start_before_birth", 2, 1), ("claim_before_start", 2, 3)),
    ],
    encounters=[
        visit(1, "01-10 10:00", "01-10 09:59:59"),
        visit(2, "2000-02-28 23:59", "2000-02-20"),
        visit(3, "2000-02-29", "2000-02-29"),
    ],
    encounter_procedures=add_row_ids(
        *(
            (1, 1, parse_test_date(procedure_date))
            for procedure_date in ("01-10", "01-09", "01-12")
        ),
        *(
            (2, 1, iso_date("2000-02-25")),
            (99, 1, parse_test_date("01-01")),
            (1, 1, None),
        ),
    ),
    billing=add_row_ids(
        make_claim(1, "Paid", "01-10"), make_claim(1, "Denied", "01-07"), make_claim(1)
    ),
)
register_case(
    audits.audit_backdated_encounters,
    [
        (7, parse_test_timestamp("01-08 23:59:59"), parse_test_timestamp("01-10"), 1),
        (8, parse_test_timestamp("01-07 00:00:01"), parse_test_timestamp("01-10"), 2),
    ],
    encounters=[
        *(
            visit(2**40, "02-01"),
            visit(8, "01-07 00:00:01"),
            visit(7, "01-08 23:59:59"),
        ),
        *(visit(6), visit(5, "01-09"), visit(2, "01-10", patient=None), visit(1)),
    ],
)
register_case(
    audits.audit_duplicate_claims,
    [(2, 1, 1, 5), (3, 1, 1, 5), (6, 5, 99, 0), (10, 9, 2, 0)],
    billing=add_row_ids(
        *[make_claim(1, allowed=5)] * 3,
        make_claim(1, "paid", allowed=5),
        *[make_claim(99, "Denied", allowed=5)] * 2,
        *[make_claim(None, allowed=5)] * 2,
        *[make_claim(2, asked=1)] * 2,
    ),
)
register_case(
    audits.audit_duplicate_encounters,
    [(2, 1, 1, 5), (3, 1, 1, 0)],
    encounters=[
        *(visit(encounter_id, "01-01") for encounter_id in (1, 2, 3)),
        *(visit(4, "01-01", kind="er"), visit(5), visit(6)),
        *(visit(encounter_id, "01-01", patient=None) for encounter_id in (7, 8)),
    ],
    billing=add_row_ids(make_claim(1, allowed=9), make_claim(2, allowed=5)),
)
register_case(
    audits.audit_overlapping_stays,
    [(2, 1, 1, 2 * SECONDS_PER_DAY), (3, 1, 1, SECONDS_PER_DAY)],
    encounters=[
        *(
            inpatient_visit(1, "01-01", "01-10"),
            inpatient_visit(2, "01-02", "01-04"),
            inpatient_visit(3, "01-09", "01-12"),
        ),
        *(
            inpatient_visit(4, "01-12", "01-13"),
            inpatient_visit(5, "01-05"),
            visit(6, "01-02", "01-03"),
        ),
        inpatient_visit(7, "01-02", "01-03", patient=2),
    ],
)
register_case(
    audits.audit_primary_keys,
    [
        *(("specialties", 3, 0, 0, 0, 1), ("departments", 2, 0, 0, 0, 0)),
        *(("diagnosis_codes", 5, 0, 0, 0, 1), ("procedure_codes", 4, 0, 0, 0, 1)),
        *(("providers", 4, 0, 0, 0, 0), ("patients", 3, 0, 0, 0, 0)),
        *(("encounters", 2, 2, 0, 0, 0), ("patient_updates", 4, 0, 1, 2, 3)),
        *(
            ("encounter_diagnoses", 0, 0, 0, 0, 0),
            ("encounter_procedures", 0, 0, 0, 0, 0),
        ),
        *(("billing", 0, 0, 0, 0, 0), ("claim_feed", 0, 0, 0, 0, 0)),
    ],
    encounters=[visit(None), inpatient_visit(None)],
    patient_updates=[update(1, None, 1)] * 3 + [update(2, None, 1)],
)
register_case(
    audits.audit_foreign_keys,
    [
        *(("providers", 5, "specialty_id", 98), ("providers", 5, "department_id", 99)),
        *(("encounters", 2, "patient_id", 97), ("encounters", 2, "provider_id", 96)),
        *(("encounters", 2, "department_id", 95), ("billing", 1, "encounter_id", 90)),
        ("encounter_diagnoses", 1, "diagnosis_id", 94),
        ("encounter_diagnoses", 2, "encounter_id", 93),
        ("encounter_procedures", 1, "encounter_id", 92),
        ("encounter_procedures", 1, "procedure_id", 91),
    ],
    providers=[*REFERENCE_TABLES["providers"], (5, None, None, None, 98, 99)],
    encounters=[
        visit(1, provider=5),
        visit(2, patient=97, provider=96, department=95),
        (3,),
    ],
    encounter_diagnoses=add_row_ids((2, 94), (93, None)),
    encounter_procedures=add_row_ids((92, 91)),
    billing=add_row_ids(make_claim(90), make_claim(None), make_claim(2)),
)
register_case(
    audits.audit_column_limits,
    [
        ("patient_updates.first_name", 100, 2, 100, 0),
        ("patient_updates.last_name", 100, 2, 101, 2),
        ("patient_updates.gender", 1, 2, 0, 0),
        ("patient_updates.mrn", 20, 0, None, 0),
        ("claim_feed.claim_status", 50, 0, None, 0),
        ("encounters.encounter_type", 50, 1, 51, 1),
        ("provider_name", 200, 3, 9, 0),
        ("total_allowed_amount", 10, 2, 11, 1),
    ],
    patient_updates=[
        (
            1,
            parse_test_timestamp("01-01"),
            None,
            1,
            "🙂" * 100,
            "x" * 100 + " ",
            None,
            "",
        )
    ]
    * 2,
    encounters=[visit(1, kind="t" * 51)],
    billing=add_row_ids(
        *[make_claim(1, allowed=-6_000_000_000)] * 2,
        *(
            make_claim(2, allowed="0.5"),
            make_claim(None, allowed=1),
            make_claim(3),
            make_claim(4, "Denied", allowed=1),
        ),
    ),
)
register_case(
    audits.audit_shared_mrn,
    [("", 2, 3, 9)],
    patients=add_row_ids(
        *((None, None, None, None, mrn) for mrn in ("A", "A", "", "a", None))
    ),
    patient_updates=[
        *(
            update(1, "01-02", 2, mrn="A"),
            update(2, "01-02", 2),
            update(3, "01-01", 2, mrn="A"),
        ),
        *[update(4, "01-01", 9, mrn="")] * 2,
        *(update(5, None, 4, mrn="A"), update(6, "01-01", None, mrn="A")),
    ],
)

# Loads and feeds

register_case(
    plans.dim_provider_load,
    [
        (1, 1, "Ada Stone", "MD", "Heart", "North"),
        (2, 2, None, "MD", "Heart", "South"),
        (3, 3, " Reed", None, None, "North"),
    ],
)
register_case(
    plans.dim_patient_load,
    [
        (1, 1, "Una", "Vale", iso_date("2000-02-29"), 24, "F", "A1"),
        (2, 2, "Wes", "York", iso_date("1980-02-28"), 45, "M", "A2"),
        (3, 3, "Zed", "Zorn", None, None, None, "A3"),
        (4, 70, " ", "", iso_date("2027-02-27"), -1, None, None),
    ],
    patients=[*REFERENCE_TABLES["patients"], (70, " ", "", iso_date("2027-02-27"))],
)
register_case(
    plans.dim_encounter_type_load,
    add_row_ids((None,), ("",), ("ER",), ("ER ",), ("er",)),
    encounters=[
        visit(n, kind=encounter_type)
        for n, encounter_type in enumerate(["ER", "er", None, "ER ", "", "ER"])
    ],
)

CORRECTED_CLAIM_TABLES = {
    "encounters": [visit(1), visit(2), visit(3), visit(4, provider=4)],
    "billing": add_row_ids(
        make_claim(1, "Paid", "01-05", asked=10, allowed=8),
        make_claim(3, allowed=4),
        make_claim(4, allowed=1),
    ),
    "claim_feed": [
        make_change_event(1, "03-01", 1, deleted=True),
        make_change_event(2, "03-01", 1, 2, "10", "8.0", "2024-01-05", "Paid"),
        *[make_change_event(3, "03-01", 2, 3, None, "4", None, "Paid")] * 2,
        make_change_event(4, "03-02", 2, 3, "1,5", None, "2024-02-30"),
        make_change_event(5, "03-02", 2, 3, None, None, "2024-02-30"),
        make_change_event(6, "03-02", 2, 3, None, None, None, "s" * 51),
        make_change_event(7, None, 2, deleted=True),
        make_change_event(8, "03-01", 3, 4, "bad", deleted=True),
    ],
}
register_case(
    streaming.stream_claim_revenue,
    [(JANUARY, 1, 8), (None, 1, 4)],
    **CORRECTED_CLAIM_TABLES,
)
register_case(
    streaming.stream_claim_encounter_match,
    [(2, 1, 1, None, 0), (3, 1, 1, None, 30)],
    encounters=[visit(1, "01-10 23:59"), visit(2)],
    billing=add_row_ids(
        *(
            make_claim(1, None, claim_date)
            for claim_date in ("01-09", "01-10", "02-09", "02-10", None)
        ),
        *(make_claim(encounter_id, None, "01-10") for encounter_id in (2, 99, None)),
    ),
)
register_case(
    audits.reconcile_facts,
    [(JANUARY, 4, 0, 2, 1), (FEBRUARY, 0, 1, 0, 0), (None, 0, 1, 0, 0)],
    encounters=[visit(encounter_id, "01-31") for encounter_id in (1, 2, 3, 4)],
    encounter_feed=[
        make_change_event(1, "03-01", "encounters", *visit(1, "02-01")),
        make_change_event(2, "03-01", "encounters", 2, deleted=True),
        make_change_event(3, "03-01", "encounters", *visit(3, "01-31", patient=2)),
        make_change_event(4, None, "encounters", 4, deleted=True),
        make_change_event(5, "03-01", "encounters", *visit(5)),
    ],
    **{
        f"{name}_next": REFERENCE_TABLES[name]
        for name in ("specialties", "departments", "providers")
    },
)
register_case(
    reports.source_report_run,
    [
        ("source_monthly_encounters", 7, 8),
        ("source_diagnosis_procedure_pairs", 4, 7),
        ("source_readmission_rate", 2, 2),
        ("source_revenue", 4, Decimal("2860.50")),
    ],
    **build_worked_example(),
)
register_case(
    reports.star_report_run,
    [
        ("star_monthly_encounters", 6, 7),
        ("star_diagnosis_procedure_pairs", 4, 6),
        ("star_readmission_rate", 2, 2),
        ("star_revenue", 2, Decimal("2700.50")),
    ],
    **build_worked_example(),
)
