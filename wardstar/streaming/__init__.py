"""Structured Streaming jobs that incrementally update stored tables.

Each `start_*` function starts a streaming query on an input directory of Parquet files. The
corresponding `stream_*` function replays stored tables through that query and returns the result.
"""

from wardstar.streaming.alerts import start_return_alerts, stream_return_alerts
from wardstar.streaming.claims import (
    start_claim_encounter_match,
    start_claim_revenue,
    stream_claim_encounter_match,
    stream_claim_revenue,
)
from wardstar.streaming.facts import start_fact_append, stream_fact_append
from wardstar.streaming.patients import start_patient_upsert, stream_patient_upsert

__all__ = [
    "start_claim_encounter_match",
    "start_claim_revenue",
    "start_fact_append",
    "start_patient_upsert",
    "start_return_alerts",
    "stream_claim_encounter_match",
    "stream_claim_revenue",
    "stream_fact_append",
    "stream_patient_upsert",
    "stream_return_alerts",
]
