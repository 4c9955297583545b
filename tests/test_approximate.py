"""Tests that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_query
from wardstar import reports
from wardstar.definitions import load_definition
from wardstar.reports.approximate import QUANTILES


@pytest.fixture(params=["awkward", "generated"])
def source(request, awkward, test_data):
    return awkward if request.param == "awkward" else str(test_data / "sf0.1")


def test_approx_unique_patients_within_tolerance(spark, source):
    exact = {
        row[:2]: row[2:]
        for row in run_query(source, load_definition("exact_unique_patients"))
    }
    estimated = reports.approx_unique_patients(spark, source).collect()
    assert len(estimated) == len(exact)
    for specialty, period, encounters, patients in estimated:
        exact_encounters, exact_patients = exact[specialty, period]
        assert encounters == exact_encounters
        assert patients == pytest.approx(exact_patients, rel=0.05, abs=2)


def test_approx_claim_quantiles_within_rank_tolerance(spark, source):
    amounts_sql = f"""
        SELECT specialty_name, encounter_type, list(claim_amount ORDER BY claim_amount)
        FROM ({load_definition("specialty_claims")}) WHERE claim_amount IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in run_query(source, amounts_sql)}
    estimated = reports.approx_claim_quantiles(spark, source).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        amounts = exact[row.specialty_name, row.encounter_type]
        assert row.claim_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
