"""Logs of the changes applied from each feed, used to skip stale and duplicate messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardstar.operators.changes import latest, newer_than
from wardstar.sources.store import Store

# Changes already applied to the star schema. Every other feed consumer keeps its own log.
PATIENT_LOG = "patient_changes"
CLAIM_LOG = "claim_changes"


def append_newer_changes(
    store: Store,
    log_table: str,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Append and return the latest change per key, if newer than any logged for that key."""
    if log_table not in store:
        return store.append(log_table, latest(changes, keys, order_by))
    return store.append(
        log_table, newer_than(changes, store[log_table], keys, order_by)
    )
