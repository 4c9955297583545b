"""Schema definitions for the operational tables, the change feeds and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)


@dataclass(frozen=True)
class Table:
    """The columns and constraints of a table. The first column is the primary key.

    Parquet enforces no constraints, so length limits, unique columns and foreign keys (`parents`)
    are declared as metadata for the loads and audits to validate.
    """

    types: Mapping[str, DataType]
    parents: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column, in code points."""
        return {
            col: dtype.length
            for col, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The Spark schema, with VARCHAR mapped to STRING so length violations can be reported."""
        return StructType(
            [
                StructField(col, TEXT if isinstance(dtype, VarcharType) else dtype)
                for col, dtype in self.types.items()
            ]
        )


SOURCE = {
    "specialties": Table(
        {
            "specialty_id": ID,
            "specialty_name": VarcharType(100),
            "specialty_code": VarcharType(10),
        }
    ),
    "departments": Table(
        {
            "department_id": ID,
            "department_name": VarcharType(100),
            "floor_number": INT,
            "capacity": INT,
        }
    ),
    "diagnosis_codes": Table(
        {
            "diagnosis_id": ID,
            "icd10_code": VarcharType(10),
            "icd10_description": VarcharType(200),
        }
    ),
    "procedure_codes": Table(
        {
            "procedure_id": ID,
            "cpt_code": VarcharType(10),
            "cpt_description": VarcharType(200),
        }
    ),
    "patients": Table(
        {
            "patient_id": ID,
            "first_name": VarcharType(100),
            "last_name": VarcharType(100),
            "date_of_birth": DATE,
            "gender": VarcharType(1),
            "mrn": VarcharType(20),
        },
        unique=("mrn",),
    ),
    "providers": Table(
        {
            "provider_id": ID,
            "first_name": VarcharType(100),
            "last_name": VarcharType(100),
            "credential": VarcharType(20),
            "specialty_id": ID,
            "department_id": ID,
        },
        parents={"specialty_id": "specialties", "department_id": "departments"},
    ),
    "encounters": Table(
        {
            "encounter_id": ID,
            "patient_id": ID,
            "provider_id": ID,
            "encounter_type": VarcharType(50),
            "encounter_date": TIME,
            "discharge_date": TIME,
            "department_id": ID,
        },
        parents={
            "patient_id": "patients",
            "provider_id": "providers",
            "department_id": "departments",
        },
    ),
    "encounter_diagnoses": Table(
        {
            "encounter_diagnosis_id": ID,
            "encounter_id": ID,
            "diagnosis_id": ID,
            "diagnosis_sequence": INT,
        },
        parents={"encounter_id": "encounters", "diagnosis_id": "diagnosis_codes"},
    ),
    "encounter_procedures": Table(
        {
            "encounter_procedure_id": ID,
            "encounter_id": ID,
            "procedure_id": ID,
            "procedure_date": DATE,
        },
        parents={"encounter_id": "encounters", "procedure_id": "procedure_codes"},
    ),
    "billing": Table(
        {
            "billing_id": ID,
            "encounter_id": ID,
            "claim_amount": AMOUNT,
            "allowed_amount": AMOUNT,
            "claim_date": DATE,
            "claim_status": VarcharType(50),
        },
        parents={"encounter_id": "encounters"},
    ),
}

FEEDS = {
    "patient_updates": Table(
        {
            "update_id": ID,
            "received_at": TIME,
            "changed_at": TIME,
            "patient_id": ID,
            "first_name": TEXT,
            "last_name": TEXT,
            "date_of_birth": DATE,
            "gender": TEXT,
            "mrn": TEXT,
        }
    ),
    "claim_feed": Table(
        {
            "message_id": ID,
            "received_at": TIME,
            "changed_at": TIME,
            "is_deleted": BooleanType(),
            "billing_id": ID,
            "encounter_id": ID,
            "claim_amount": TEXT,
            "allowed_amount": TEXT,
            "claim_date": TEXT,
            "claim_status": TEXT,
        }
    ),
}

# Together with the two feeds, these inputs produce a later extract: three full snapshots and a
# change feed for encounters and their codes. `table_name` identifies each message's target table.
NEXT_SNAPSHOT_TABLES = {
    name: f"{name}_next" for name in ("specialties", "departments", "providers")
}
ENCOUNTER_FEED_TABLES = ("encounters", "encounter_diagnoses", "encounter_procedures")
INCREMENTAL_INPUTS = {
    snapshot: SOURCE[name] for name, snapshot in NEXT_SNAPSHOT_TABLES.items()
} | {
    "encounter_feed": Table(
        {
            "message_id": ID,
            "received_at": TIME,
            "changed_at": TIME,
            "is_deleted": BooleanType(),
            "table_name": TEXT,
            **{
                c: dtype
                for name in ENCOUNTER_FEED_TABLES
                for c, dtype in SOURCE[name].types.items()
            },
        }
    )
}

STAR = {
    "dim_date": Table(
        {
            "date_key": INT,
            "full_date": DATE,
            "year": INT,
            "month": INT,
            "month_name": VarcharType(20),
            "quarter": INT,
            "day_of_week": INT,
            "day_name": VarcharType(20),
        }
    ),
    "dim_patient": Table(
        {
            "patient_key": ID,
            "patient_id": ID,
            "first_name": VarcharType(100),
            "last_name": VarcharType(100),
            "dob": DATE,
            "current_age": INT,
            "gender": VarcharType(1),
            "mrn": VarcharType(20),
        }
    ),
    "dim_provider": Table(
        {
            "provider_key": ID,
            "provider_id": ID,
            "provider_name": VarcharType(200),
            "credential": VarcharType(20),
            "specialty_name": VarcharType(100),
            "department_name": VarcharType(100),
        }
    ),
    "dim_specialty": Table(
        {
            "specialty_key": ID,
            "specialty_id": ID,
            "specialty_name": VarcharType(100),
            "specialty_code": VarcharType(10),
        }
    ),
    "dim_department": Table(
        {"department_key": ID, "department_id": ID, "department_name": VarcharType(100)}
    ),
    "dim_encounter_type": Table(
        {"encounter_type_key": ID, "encounter_type_name": VarcharType(50)},
        unique=("encounter_type_name",),
    ),
    "dim_diagnosis": Table(
        {
            "diagnosis_key": ID,
            "diagnosis_id": ID,
            "icd10_code": VarcharType(10),
            "icd10_description": VarcharType(200),
        }
    ),
    "dim_procedure": Table(
        {
            "procedure_key": ID,
            "procedure_id": ID,
            "cpt_code": VarcharType(10),
            "cpt_description": VarcharType(200),
        }
    ),
    "fact_encounters": Table(
        {
            "encounter_key": ID,
            "encounter_id": ID,
            "patient_key": ID,
            "provider_key": ID,
            "date_key": INT,
            "specialty_key": ID,
            "department_key": ID,
            "encounter_type_key": ID,
            "length_of_stay": INT,
            "total_claim_amount": AMOUNT,
            "total_allowed_amount": AMOUNT,
            "diagnosis_count": INT,
            "procedure_count": INT,
            "is_inpatient_flag": ByteType(),
            "encounter_date": DATE,
            "discharge_date": DATE,
            "claim_date": DATE,
        },
        parents={
            "date_key": "dim_date",
            "specialty_key": "dim_specialty",
            "department_key": "dim_department",
            "encounter_type_key": "dim_encounter_type",
            "provider_key": "dim_provider",
            "patient_key": "dim_patient",
        },
    ),
    "bridge_encounter_diagnoses": Table(
        {
            "bridge_id": ID,
            "encounter_key": ID,
            "diagnosis_key": ID,
            "diagnosis_sequence": INT,
        },
        parents={"diagnosis_key": "dim_diagnosis", "encounter_key": "fact_encounters"},
    ),
    "bridge_encounter_procedures": Table(
        {
            "bridge_id": ID,
            "encounter_key": ID,
            "procedure_key": ID,
            "procedure_date_key": INT,
        },
        parents={
            "procedure_key": "dim_procedure",
            "procedure_date_key": "dim_date",
            "encounter_key": "fact_encounters",
        },
    ),
}

INPUTS = SOURCE | FEEDS | INCREMENTAL_INPUTS
TABLES = INPUTS | STAR
