"""Jobs that build and maintain the warehouse."""

from wardstar.plans.bridges import bridge_diagnoses_load, bridge_procedures_load
from wardstar.plans.dimensions import (
    dim_code_lists_load,
    dim_date_load,
    dim_encounter_type_load,
    dim_patient_load,
    dim_provider_load,
)
from wardstar.plans.environments import catalog_databases_load
from wardstar.plans.facts import fact_encounters_load, fact_rejects, paid_claims_rollup
from wardstar.plans.marts import encounter_summary_load, encounter_wide_export

__all__ = [
    "bridge_diagnoses_load",
    "bridge_procedures_load",
    "catalog_databases_load",
    "dim_code_lists_load",
    "dim_date_load",
    "dim_encounter_type_load",
    "dim_patient_load",
    "dim_provider_load",
    "encounter_summary_load",
    "encounter_wide_export",
    "fact_encounters_load",
    "fact_rejects",
    "paid_claims_rollup",
]
