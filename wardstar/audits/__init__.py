"""Data quality checks and reconciliation of the star schema against its source."""

from wardstar.audits.anomalies import (
    audit_backdated_encounters,
    audit_date_order,
    audit_duplicate_claims,
    audit_duplicate_encounters,
    audit_overlapping_stays,
)
from wardstar.audits.identity import patient_identity_clusters, patient_near_duplicates
from wardstar.audits.integrity import (
    audit_column_limits,
    audit_foreign_keys,
    audit_primary_keys,
    audit_shared_mrn,
)
from wardstar.audits.reconciliation import (
    reconcile_facts,
    reconcile_readmissions,
    reconcile_revenue,
    reconcile_revenue_by_month,
)

__all__ = [
    "audit_backdated_encounters",
    "audit_column_limits",
    "audit_date_order",
    "audit_duplicate_claims",
    "audit_duplicate_encounters",
    "audit_foreign_keys",
    "audit_overlapping_stays",
    "audit_primary_keys",
    "audit_shared_mrn",
    "patient_identity_clusters",
    "patient_near_duplicates",
    "reconcile_facts",
    "reconcile_readmissions",
    "reconcile_revenue",
    "reconcile_revenue_by_month",
]
