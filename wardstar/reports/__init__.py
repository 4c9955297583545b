"""Reports on the source tables and on the star schema."""

from wardstar.reports.approximate import (
    approx_claim_quantiles,
    approx_frequent_pairs,
    approx_unique_patients,
)
from wardstar.reports.coding import (
    diagnosis_procedure_lift,
    frequent_diagnosis_sets,
    primary_diagnosis_volume,
    procedure_timing,
    top_pairs_per_specialty,
)
from wardstar.reports.delivery import source_report_run, star_report_run
from wardstar.reports.dimensional import (
    star_diagnosis_procedure_pairs,
    star_monthly_encounters,
    star_monthly_encounters_calendar,
    star_readmission_rate,
    star_revenue,
)
from wardstar.reports.journeys import (
    care_episodes,
    emergency_outcomes,
    provider_referral_rank,
    readmission_by_diagnosis,
    readmission_chains,
    stay_returns,
)
from wardstar.reports.normalised import (
    source_diagnosis_procedure_pairs,
    source_monthly_encounters,
    source_readmission_rate,
    source_revenue,
)
from wardstar.reports.revenue import (
    cash_vs_accrual_revenue,
    claim_outcomes,
    daily_cash_flow,
    high_cost_patients,
    provider_scorecard,
    receivables_aging,
    revenue_by_diagnosis,
)
from wardstar.reports.selections import (
    complex_cases,
    fact_lookup,
    facts_in_date_range,
    scan_table,
    unpaid_encounters,
)
from wardstar.reports.spelling import revenue_any_spelling
from wardstar.reports.utilization import (
    age_gender_utilization,
    department_daily_census,
    fiscal_quarter_activity,
    length_of_stay_profile,
    patient_cohort_retention,
)

__all__ = [
    "age_gender_utilization",
    "approx_claim_quantiles",
    "approx_frequent_pairs",
    "approx_unique_patients",
    "care_episodes",
    "cash_vs_accrual_revenue",
    "claim_outcomes",
    "complex_cases",
    "daily_cash_flow",
    "department_daily_census",
    "diagnosis_procedure_lift",
    "emergency_outcomes",
    "fact_lookup",
    "facts_in_date_range",
    "fiscal_quarter_activity",
    "frequent_diagnosis_sets",
    "high_cost_patients",
    "length_of_stay_profile",
    "patient_cohort_retention",
    "primary_diagnosis_volume",
    "procedure_timing",
    "provider_referral_rank",
    "provider_scorecard",
    "readmission_by_diagnosis",
    "readmission_chains",
    "receivables_aging",
    "revenue_any_spelling",
    "revenue_by_diagnosis",
    "scan_table",
    "source_diagnosis_procedure_pairs",
    "source_monthly_encounters",
    "source_readmission_rate",
    "source_report_run",
    "source_revenue",
    "star_diagnosis_procedure_pairs",
    "star_monthly_encounters",
    "star_monthly_encounters_calendar",
    "star_readmission_rate",
    "star_report_run",
    "star_revenue",
    "stay_returns",
    "top_pairs_per_specialty",
    "unpaid_encounters",
]
