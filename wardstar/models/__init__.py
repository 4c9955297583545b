"""Model training, persistence and scoring on the source tables."""

from wardstar.models.denials import claim_denial_model
from wardstar.models.forecast import encounter_volume_forecast
from wardstar.models.outliers import unusual_billing_providers
from wardstar.models.segments import patient_segments
from wardstar.models.stays import length_of_stay_model, readmission_risk_model

__all__ = [
    "claim_denial_model",
    "encounter_volume_forecast",
    "length_of_stay_model",
    "patient_segments",
    "readmission_risk_model",
    "unusual_billing_providers",
]
