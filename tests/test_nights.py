"""Tests that nightly incremental loads match a full load and preserve existing surrogate keys."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.hospital import iso_timestamp, build_worked_example
from tests.stars import get_surrogate_key_map
from wardstar import streaming
from wardstar.operators.joins import KeyFilter
from wardstar.plans.bridges import BRIDGES
from wardstar.plans.facts import FACT, REJECTS, rejected_encounters
from wardstar.schemas import SOURCE
from wardstar.sources.store import Store
from wardstar.sources.tables import open_tables

INITIAL_SURROGATE_KEYS = {1: 1, 2: 2, 4: 3, 3: 4, 5: 5, 8: 6, 6: 7}


def update_source_row(tables, table_name, key, **updates):
    """Update the given columns of one source row in place."""
    (index,) = [n for n, row in enumerate(tables[table_name]) if row[0] == key]
    row = dict(zip(SOURCE[table_name].columns, tables[table_name][index])) | updates
    tables[table_name][index] = tuple(map(row.get, SOURCE[table_name].columns))


def get_rewritten_months(before, after):
    """Return the month partitions where fact or bridge files were added or removed."""
    table_names = (FACT, *BRIDGES)
    old_files, new_files = (
        {file for n in table_names for file in store[n].inputFiles()}
        for store in (before, after)
    )
    return {Path(file).parent.name.partition("=")[2] for file in old_files ^ new_files}


def test_rejected_encounters_looks_up_stored_patients_by_natural_key(spark, tiny):
    dim_patient_df = spark.createDataFrame(
        [(2, 1), (1, 3)], "patient_key long, patient_id long"
    )
    rejected_df = rejected_encounters(
        open_tables(spark, tiny).replacing(patients=dim_patient_df)
    )
    expected = [(4, "patient"), (5, "patient"), (7, "provider_department")]
    assert_same_rows(rejected_df.select("encounter_id", "reason"), expected)


def test_stream_quarantines_encounters_with_unknown_patient(spark, hospital, tmp_path):
    tables = build_worked_example()
    source = hospital(**tables | {"patients": tables["patients"][1:]})
    input_dir = tmp_path / "inbox"
    store = Store(spark)
    open_tables(spark, source)["encounters"].write.parquet(
        str(input_dir / "encounters")
    )
    streaming.start_fact_append(
        store, open_tables(spark, source), str(input_dir)
    ).awaitTermination()
    loaded_store = Store(spark, store.root)
    assert set(get_surrogate_key_map(loaded_store, FACT)) == {4, 5, 6}
    expected_reasons = dict.fromkeys([1, 2, 3, 8], "patient") | {
        7: "provider_department"
    }
    assert_same_rows(
        loaded_store[REJECTS].select("encounter_id", "reason"), expected_reasons.items()
    )
