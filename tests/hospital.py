"""Small hospital test datasets. All names, record numbers and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardstar.schemas import ENCOUNTER_FEED_TABLES, INPUTS

RowsByTable = dict[str, list[tuple]]

iso_timestamp = datetime.fromisoformat
iso_date = date.fromisoformat


def build_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Missing trailing values become null."""
    table = INPUTS[table_name]
    records = [dict(zip(table.columns, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables and feeds as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_worked_example() -> RowsByTable:
    """Build a hand-verifiable dataset on which the source and star schema reports differ."""
    return {
        "specialties": [(1, "Cardiology"), (2, "Neurology")],
        "departments": [(1, "North"), (2, "South")],
        "diagnosis_codes": [(1, "I10"), (2, "I50.9")],
        "procedure_codes": [(1, "93000"), (2, "71046")],
        "providers": [
            (1, "Ada", "Stone", "MD", 1, 1),
            (2, "Ben", None, "MD", 2, 2),
            (3, "Cy", "Reed", "MD", 1, None),
        ],
        "patients": [
            (1, "Una", "Vale", iso_date("2000-02-29"), "F", "A1"),
            (2, "Wes", "York", iso_date("1980-02-28"), "M", "A2"),
            (3, "Zed", "Zorn", None, None, "A3"),
        ],
        "encounters": [
            (
                1,
                1,
                1,
                "Inpatient",
                iso_timestamp("2024-01-01 10:00"),
                iso_timestamp("2024-01-05 10:00"),
                1,
            ),
            (
                2,
                1,
                1,
                "ER",
                iso_timestamp("2024-01-05 18:00"),
                iso_timestamp("2024-01-06 06:00"),
                2,
            ),
            (
                3,
                1,
                1,
                "Outpatient",
                iso_timestamp("2024-02-04 10:00"),
                iso_timestamp("2024-02-04 10:30"),
                1,
            ),
            (
                4,
                2,
                2,
                "Inpatient",
                iso_timestamp("2024-01-10 08:00"),
                iso_timestamp("2024-01-12 08:00"),
                2,
            ),
            (
                5,
                2,
                2,
                "Outpatient",
                iso_timestamp("2024-02-11 09:00"),
                iso_timestamp("2024-02-11 09:15"),
                2,
            ),
            (6, 3, 2, "Inpatient", iso_timestamp("2025-01-03 12:00"), None, 2),
            (
                7,
                3,
                3,
                "Outpatient",
                iso_timestamp("2024-01-20 09:00"),
                iso_timestamp("2024-01-20 09:20"),
                1,
            ),
            (
                8,
                1,
                1,
                "Outpatient",
                iso_timestamp("2024-02-20 23:50"),
                iso_timestamp("2024-02-21 00:20"),
                1,
            ),
        ],
        "encounter_diagnoses": [
            (1, 1, 1, 1),
            (2, 1, 2, 2),
            (3, 2, 1, 1),
            (4, 4, 1, 1),
            (5, 4, 1, 2),
            (6, 7, 2, 1),
        ],
        "encounter_procedures": [
            (1, 1, 1, iso_date("2024-01-01")),
            (2, 1, 2, iso_date("2024-01-03")),
            (3, 3, 1, iso_date("2024-02-04")),
            (4, 4, 1, iso_date("2024-01-10")),
            (5, 7, 2, iso_date("2024-01-20")),
        ],
        "billing": [
            (1, 1, Decimal("1000"), Decimal("800"), iso_date("2024-01-20"), "Paid"),
            (2, 1, Decimal("500"), Decimal("400"), iso_date("2024-02-02"), "Paid"),
            (3, 1, Decimal("300"), Decimal("200"), iso_date("2024-03-01"), "Denied"),
            (4, 2, Decimal("250"), Decimal("200"), iso_date("2024-01-25"), "Pending"),
            (5, 4, Decimal("2000"), Decimal("1500.50"), iso_date("2024-01-30"), "Paid"),
            (6, 7, Decimal("100"), Decimal("70"), iso_date("2024-01-28"), "Paid"),
            (7, 5, Decimal("120"), Decimal("90"), None, "Paid"),
        ],
    }


FIRST_NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Ann",
    "Añа",
    "An\U0001d51e",
    "ÉVA",
    "éva",
    "",
    "x" * 101,
]
LAST_NAMES = ["Lee", "LEE", "Le", "Lea", "a Lee", 'O"Neil,\n', " ", "y" * 100]
EDGE_CASE_ENCOUNTER_TYPES = ["inpatient", "ÉR", "er", "ER ", "", "t" * 51]
ENCOUNTER_TYPES = (
    ["Inpatient"] * 8 + ["ER", "Outpatient"] * 3 + EDGE_CASE_ENCOUNTER_TYPES
)
CLAIM_STATUSES = (
    ["Paid"] * 8 + ["Pending", "Denied"] * 3 + ["PAID", "Páid", "Paid ", "", "s" * 51]
)
VALID_AMOUNTS = ["0", "-12.5", "7.25", "100.00", "100.00", "0000000019", "88888.88"]
INVALID_AMOUNTS = [
    "",
    "+1",
    ".5",
    "5.",
    "1e3",
    "1,20",
    " 1",
    "1.234",
    "12345678901",
    "9.10\n",
    "４２",
]
INVALID_DATES = [
    "",
    "2025-02-30",
    "2025-3-4",
    "0999-01-01",
    "20250311",
    "2025-03-09 ",
    "2025-03-09\n",
]

# Lengths of stay and gaps between encounters, in hours, at and near business rule thresholds.
DURATION_HOURS = [0, 1, 11, 12, 24, 36, 60, 84, 200, -12, -36, -720]
GAP_HOURS = [0, 1, 23, 24, 719, 720, 721, 743, 744]


def generate_edge_case_tables(seed: int, num_encounters: int = 400) -> RowsByTable:
    """Generate random tables that guarantee only unique IDs, apart from exact duplicates in feeds.

    Any other value may be null or an orphaned foreign key, and timestamps include ties and boundary
    values. Foreign keys are skewed: about a third of each table's rows reference the same parent.
    """
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        pool = [*range(-3, 2 * count), *range(2**33, 2**33 + 7 * count, 7)]
        return [4, *rng.sample([key for key in pool if key != 4], count - 1)]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    def choose_or_null(values: Sequence) -> object:
        return maybe_null(rng.choice(values))

    def sample_fk(keys: list[int]) -> int | None:
        return maybe_null(rng.choices([keys[0], rng.choice(keys), -99], [33, 64, 3])[0])

    def sample_timestamp() -> datetime:
        # The first timestamp falls in New York's daylight saving time gap.
        boundary_timestamps = [
            iso_timestamp("2024-03-10 02:30"),
            iso_timestamp("2025-01-01"),
            iso_timestamp("2025-02-01"),
            iso_timestamp("2024-03-01"),
        ]
        regular_timestamp = iso_timestamp("2023-12-01") + timedelta(
            hours=6 * rng.randrange(1_800)
        )
        return (
            rng.choice(boundary_timestamps) if rng.random() < 0.1 else regular_timestamp
        )

    def sample_date_near(timestamp: datetime | None) -> date | None:
        return maybe_null(
            (timestamp or sample_timestamp()).date()
            + timedelta(rng.choice([-1, 0, 0, 2, 30, 31, 90]))
        )

    def generate_demographics() -> tuple:
        birth_dates = [
            "2000-02-29",
            "1980-02-28",
            "1900-01-01",
            "2025-03-01",
            "2027-02-28",
        ]
        mrn = rng.choice(
            [f"M{rng.randrange(150)}", f"m{rng.randrange(150)} "] * 9 + ["", "9" * 21]
        )
        names = choose_or_null(FIRST_NAMES), choose_or_null(LAST_NAMES)
        return (
            *names,
            maybe_null(iso_date(rng.choice(birth_dates))),
            choose_or_null([*"FMFMf", "", "FF"]),
            maybe_null(mrn),
        )

    def generate_code_rows(keys: list[int]) -> list[tuple]:
        codes = ["A1", "a1", "A1 ", "B2", "C3", "D4", "～", "\U0001f600", "E" * 11]
        return [
            (key, choose_or_null(codes), choose_or_null(["text", "d" * 200, "d" * 201]))
            for key in keys
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    specialty_ids = generate_ids(5)
    department_ids = generate_ids(4)
    diagnosis_ids = generate_ids(14)
    procedure_ids = generate_ids(12)
    provider_ids = generate_ids(num_encounters // 10)
    patient_ids = generate_ids(num_encounters // 3)
    encounter_ids = generate_ids(num_encounters)
    claim_ids = generate_ids(num_encounters * 3 // 2)

    encounters = [
        (
            4,
            4,
            4,
            "Inpatient",
            iso_timestamp("2024-12-30 08:00"),
            iso_timestamp("2025-01-02"),
            4,
        )
    ]
    for key in encounter_ids[1:]:
        patient_id = sample_fk(patient_ids)
        start = sample_timestamp()
        prior_encounter = rng.choice(encounters)
        if prior_encounter[5] and rng.random() < 0.4:
            patient_id = prior_encounter[1]
            start = prior_encounter[5] + timedelta(hours=rng.choice(GAP_HOURS))
        timestamps = maybe_null(start), maybe_null(
            start + timedelta(hours=rng.choice(DURATION_HOURS))
        )
        encounters.append(
            (
                key,
                patient_id,
                sample_fk(provider_ids),
                choose_or_null(ENCOUNTER_TYPES),
                *timestamps,
                sample_fk(department_ids),
            )
        )
    start_times = {encounter[0]: encounter[4] for encounter in encounters}

    def generate_claim() -> tuple:
        encounter_id = sample_fk(encounter_ids)
        amounts = [Decimal(amount) for amount in VALID_AMOUNTS]
        claim_date = sample_date_near(start_times.get(encounter_id))
        return (
            encounter_id,
            choose_or_null(amounts),
            choose_or_null(amounts),
            claim_date,
            choose_or_null(CLAIM_STATUSES),
        )

    def generate_procedure(key: int) -> tuple:
        encounter_id = sample_fk(encounter_ids)
        return (
            key,
            encounter_id,
            sample_fk(procedure_ids),
            sample_date_near(start_times.get(encounter_id)),
        )

    def generate_claim_event(key: int) -> tuple:
        encounter_id, _, _, claim_date, status = generate_claim()
        amounts = [
            choose_or_null(VALID_AMOUNTS * 12 + INVALID_AMOUNTS) for _ in range(2)
        ]
        raw_date = choose_or_null(
            [claim_date and str(claim_date)] * 40 + ["1000-01-01", *INVALID_DATES]
        )
        deleted = maybe_null(rng.random() < 0.15)
        billing_id = sample_fk(claim_ids + [-50, -51, -52] * 30)
        return (
            key,
            sample_timestamp(),
            maybe_null(sample_timestamp()),
            deleted,
            billing_id,
            encounter_id,
            *amounts,
            raw_date,
            status,
        )

    def generate_patient_update(key: int, demographics_pool: list[tuple]) -> tuple:
        demographics = (
            rng.choice(demographics_pool)
            if rng.random() < 0.5
            else generate_demographics()
        )
        return (
            key,
            sample_timestamp(),
            maybe_null(sample_timestamp()),
            sample_fk(patient_ids[:40] + [-70, -71]),
            *demographics,
        )

    def generate_provider(key: int) -> tuple:
        foreign_keys = (
            (4, 4)
            if key == 4
            else (sample_fk(specialty_ids), sample_fk(department_ids))
        )
        return (
            key,
            choose_or_null(FIRST_NAMES),
            choose_or_null(LAST_NAMES),
            choose_or_null(["MD", "c" * 20]),
            *foreign_keys,
        )

    repeated_demographics = [generate_demographics(), generate_demographics()]
    repeated_claims = [generate_claim() for _ in range(20)]
    tables = {
        "specialties": list(
            zip(specialty_ids, ["Heart", "Heart", None, "Lung", "lung"], "ABCDE")
        ),
        "departments": list(
            zip(department_ids, ["N", "N", None, "S"], [1] * 4, [1, 0, None, 5])
        ),
        "diagnosis_codes": generate_code_rows(diagnosis_ids),
        "procedure_codes": generate_code_rows(procedure_ids),
        "providers": [generate_provider(key) for key in provider_ids],
        "patients": [(key, *generate_demographics()) for key in patient_ids],
        "encounters": encounters,
        "encounter_diagnoses": [
            (
                key,
                sample_fk(encounter_ids),
                sample_fk(diagnosis_ids),
                choose_or_null([0, 1, 1, 2, 3]),
            )
            for key in generate_ids(num_encounters * 3)
        ],
        "encounter_procedures": [
            generate_procedure(key) for key in generate_ids(num_encounters * 2)
        ],
        "billing": [
            (
                key,
                *(
                    rng.choice(repeated_claims)
                    if rng.random() < 0.1
                    else generate_claim()
                ),
            )
            for key in claim_ids
        ],
        "patient_updates": add_duplicates(
            [
                generate_patient_update(key, repeated_demographics)
                for key in generate_ids(num_encounters // 2)
            ]
        ),
        "claim_feed": add_duplicates(
            [generate_claim_event(key) for key in generate_ids(num_encounters // 2)]
        ),
    }

    def generate_encounter_event(key: int) -> tuple:
        """Generate a change event with one value from another row and an existing, new or null ID."""
        table_name = rng.choice(ENCOUNTER_FEED_TABLES)
        row = list(rng.choice(tables[table_name][:60]))
        other_row = rng.choice(tables[table_name])
        column_index = rng.randrange(1, len(row))
        row[column_index], row[0] = other_row[column_index], choose_or_null(
            [row[0]] * 9 + [-80, -81, -82]
        )
        received_at = iso_timestamp("2025-04-01") + timedelta(
            seconds=rng.choice([-86_400, -1, 0, 86_400])
        )
        payload = dict(zip(INPUTS[table_name].columns, row))
        header = (
            key,
            received_at,
            maybe_null(sample_timestamp()),
            maybe_null(rng.random() < 0.15),
            table_name,
        )
        return *header, *map(
            payload.get, INPUTS["encounter_feed"].columns[len(header) :]
        )

    updated_specialties = zip(
        [*specialty_ids[:-1], -99], ["Heart", "heart", "Skin", "Lung", None], "ABCdF"
    )
    return tables | {
        "specialties_next": list(updated_specialties),
        "departments_next": list(
            zip([*department_ids[:-1], -99], ["N", None, "W", "E"], [2] * 4)
        ),
        "providers_next": [
            *tables["providers"][:-9],
            *map(generate_provider, [*provider_ids[-6:], -99]),
        ],
        "encounter_feed": add_duplicates(
            [generate_encounter_event(key) for key in generate_ids(num_encounters)]
        ),
    }
