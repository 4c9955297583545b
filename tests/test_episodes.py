"""Tests episodes of care against a sequential reference implementation."""

from datetime import timedelta

import pytest

from tests.comparison import as_if_large, assert_same_rows, get_physical_plan
from wardstar import reports
from wardstar.sources.tables import open_tables


def compute_expected_episodes(encounters, max_gap):
    episodes_by_patient = {}
    for row in sorted(
        encounters, key=lambda row: (row.encounter_date, row.encounter_id)
    ):
        episodes, start = (
            episodes_by_patient.setdefault(row.patient_id, []),
            row.encounter_date,
        )
        within_gap = episodes and start <= episodes[-1][1] + max_gap
        episode_start, episode_end, count, stays = (
            episodes.pop() if within_gap else (start, start, 0, 0)
        )
        episode_end = max(episode_end, start, row.discharge_date or start)
        episodes.append(
            (
                episode_start,
                episode_end,
                count + 1,
                stays + (row.encounter_type == "Inpatient"),
            )
        )
    return [
        (patient_id, episode_number, *episode)
        for patient_id, episodes in episodes_by_patient.items()
        for episode_number, episode in enumerate(episodes, 1)
    ]


@pytest.mark.parametrize("gap_days", [0, 1, 7, 30])
def test_episodes_match_reference_for_each_gap(spark, awkward, gap_days):
    encounters_df = open_tables(spark, awkward)["encounters"]
    valid_df = encounters_df.dropna(subset=["patient_id", "encounter_date"])
    expected = compute_expected_episodes(valid_df.collect(), timedelta(days=gap_days))
    assert_same_rows(reports.care_episodes(spark, awkward, gap_days=gap_days), expected)


def test_large_input_is_scanned_once(spark, awkward):
    with as_if_large(spark):
        assert (
            get_physical_plan(reports.care_episodes(spark, awkward)).count("FileScan")
            == 1
        )


def test_negative_gap_raises(spark, awkward):
    with pytest.raises(ValueError, match="gap"):
        reports.care_episodes(spark, awkward, gap_days=-1)
