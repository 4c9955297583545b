"""Tests for model quality on held-out data, scoring of edge-case rows and data leakage."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_query
from tests.hospital import iso_timestamp, generate_edge_case_tables, iso_date
from wardstar import models
from wardstar.definitions import load_definition
from wardstar.models.training import load_model
from wardstar.sources.store import Store


@pytest.fixture(scope="module")
def generated(test_data):
    return str(test_data / "sf0.01")


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / negatives


def test_readmission_risk_auc_and_calibration(spark, generated, tmp_path):
    models.readmission_risk_model(spark, generated, str(tmp_path))
    store = Store(spark, str(tmp_path))
    scored_pdf = (
        store["readmission_risk"].where("discharge_date < '2025-01-30'").toPandas()
    )
    auc = area_under_roc(scored_pdf.returned, scored_pdf.risk)
    assert auc > 0.68
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.returned.mean(), abs=0.06)
    assert store["readmission_risk_quality"].first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )


def test_readmission_risk_labels_and_scores_all_holdout_stays(spark, awkward):
    expected_sql = f"""
        WITH followed AS ({load_definition("timed_returns")})
        SELECT encounter_id, (encounter_id IN (SELECT stay_id FROM followed))::INTEGER
        FROM encounters
        WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL
            AND discharge_date >= encounter_date AND discharge_date >= '2024-09-01'
    """
    scored_rows = models.readmission_risk_model(spark, awkward).collect()
    assert_same_rows([row[:2] for row in scored_rows], run_query(awkward, expected_sql))
    assert all(0 <= row.risk <= 1 for row in scored_rows)
    with pytest.raises(ValueError, match="reach into"):
        models.readmission_risk_model(
            spark, awkward, learn_before=iso_date("2024-08-15")
        )


def test_length_of_stay_beats_median_baseline(spark, generated):
    [(median,)] = run_query(
        generated,
        """
        SELECT median(epoch(discharge_date - encounter_date)) / 86400 FROM encounters
        WHERE encounter_type = 'Inpatient'
            AND discharge_date BETWEEN encounter_date AND '2024-09-01'
        """,
    )
    scored_pdf = models.length_of_stay_model(spark, generated).toPandas()
    mae = (scored_pdf.actual_days - scored_pdf.predicted_days).abs().mean()
    assert mae < 0.88 * (scored_pdf.actual_days - median).abs().mean()


def test_length_of_stay_scores_all_holdout_stays_without_target_leakage(
    spark, awkward, hospital
):
    def is_scored(row):
        return (
            row[3] == "Inpatient"
            and all(row[4:6])
            and iso_timestamp("2024-09-01") <= row[4] <= row[5]
        )

    tables = generate_edge_case_tables(seed=1)
    expected = [
        (r[0], (r[5] - r[4]) / timedelta(1))
        for r in tables["encounters"]
        if is_scored(r)
    ]
    tables["encounters"] = [
        (*row[:5], row[5] + timedelta(9), row[6]) if is_scored(row) else row
        for row in tables["encounters"]
    ]
    scored_df = models.length_of_stay_model(spark, awkward)
    in_range_df = scored_df.where("predicted_days BETWEEN 0 AND 99")
    assert_same_rows(in_range_df.drop("predicted_days"), expected)
    extended_stays_df = models.length_of_stay_model(spark, hospital(**tables))
    assert_same_rows(
        extended_stays_df.drop("actual_days"), scored_df.drop("actual_days")
    )


def test_denial_risk_auc_and_calibration(spark, generated):
    labeled_pdf = models.claim_denial_model(spark, generated).dropna().toPandas()
    assert area_under_roc(labeled_pdf.denied, labeled_pdf.denial_risk) > 0.68
    assert labeled_pdf.denial_risk.mean() == pytest.approx(
        labeled_pdf.denied.mean(), abs=0.03
    )


def test_denial_risk_scores_holdout_and_pending_claims_without_target_leakage(
    spark, awkward, hospital
):
    def is_scored(row):
        is_holdout = row[4] is not None and row[4] >= iso_date("2024-09-01")
        return row[5] == "Pending" or (row[5] in ("Paid", "Denied") and is_holdout)

    tables = generate_edge_case_tables(seed=1)
    labels = {"Paid": 0, "Denied": 1, "Pending": None}
    expected = [(row[0], labels[row[5]]) for row in tables["billing"] if is_scored(row)]
    tables["billing"] = [
        (*row[:3], None, row[4], "Pending") if is_scored(row) else row
        for row in tables["billing"]
    ]
    scored_df = models.claim_denial_model(spark, awkward)
    assert_same_rows(
        scored_df.where("denial_risk BETWEEN 0 AND 1").drop("denial_risk"), expected
    )
    unlabeled_df = models.claim_denial_model(spark, hospital(**tables))
    assert_same_rows(unlabeled_df.drop("denied"), scored_df.drop("denied"))


def test_empty_training_set_raises(spark, hospital):
    with pytest.raises(ValueError, match="no examples"):
        models.claim_denial_model(spark, hospital())


@pytest.mark.parametrize("name", ["awkward", "generated"])
def test_segments_explain_most_of_the_variance(spark, request, tmp_path, name):
    source = request.getfixturevalue(name)
    utilization_sql = f"""
        SELECT
            patient_id, count(*), count(*) FILTER (encounter_type = 'Inpatient'),
            count(*) FILTER (encounter_type = 'ER'), coalesce(sum(total_allowed), 0)
        FROM encounters JOIN patients USING (patient_id)
        LEFT JOIN ({load_definition("paid_claims_rollup")}) USING (encounter_id)
        GROUP BY ALL
    """
    segments_df = models.patient_segments(spark, source, str(tmp_path))
    assert_same_rows(segments_df.drop("segment"), run_query(source, utilization_sql))

    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(segments_pdf.iloc[:, 1:5].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.5 * (scaled_features**2).to_numpy().sum()
    scaler, cluster_model = load_model(
        Store(spark, str(tmp_path)), "patient_segments"
    ).stages
    assert (
        np.allclose(scaler.mean, log_features.mean())
        and len(cluster_model.clusterCenters()) == 5
    )


def test_forecast_beats_mean_baseline(spark, generated):
    daily_means_sql = """
        SELECT encounter_type, count(*) / (DATE '2025-02-01' - DATE '2023-03-01')
        FROM encounters WHERE encounter_date < '2025-02-01' GROUP BY ALL
    """
    forecast_pdf = models.encounter_volume_forecast(spark, generated).toPandas()
    baseline = forecast_pdf.encounter_type.map(
        dict(run_query(generated, daily_means_sql))
    )
    mae = (
        (forecast_pdf.actual_encounters - forecast_pdf.forecast_encounters).abs().mean()
    )
    assert (
        len(forecast_pdf) == 84
        and mae < 0.8 * (forecast_pdf.actual_encounters - baseline).abs().mean()
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark, hospital):
    mondays = [
        iso_timestamp("2025-01-27 09:00") - timedelta(weeks=week) for week in range(8)
    ]
    start_times = mondays * 3 + [iso_timestamp("2025-02-04")] * 50 + [None]
    encounters = [
        (encounter_id, None, None, "ER", start)
        for encounter_id, start in enumerate(start_times)
    ]
    forecast_df = models.encounter_volume_forecast(
        spark, hospital(encounters=encounters)
    )
    expected = [
        ("ER", iso_date(f"2025-02-{day:02}"), 0, 3.0) for day in (3, 10, 17, 24)
    ]
    nonzero_df = forecast_df.where("actual_encounters + forecast_encounters <> 0")
    assert_same_rows(nonzero_df, [*expected, ("ER", iso_date("2025-02-04"), 50, 0.0)])


def test_flags_overcharging_and_upcoding_but_not_costly_case_mix(spark, hospital):
    rng = random.Random(3)
    overcharger = 1
    upcoder = 2
    specialist = 3
    low_volume_provider = 4
    tables = {"encounters": [], "billing": [], "encounter_diagnoses": []}
    providers = [low_volume_provider] * 3 + [
        i for i in range(20) if i != low_volume_provider
    ] * 60
    for encounter_id, provider in enumerate([*providers, None, 99]):
        is_costly = rng.random() < (0.95 if provider == specialist else 0.3)
        amount = rng.uniform(80, 120) * (4 if is_costly else 1)
        amount *= 5 if provider in (overcharger, low_volume_provider) else 1
        tables["encounters"].append((encounter_id, None, provider, "ER"))
        tables["billing"].append(
            (
                encounter_id,
                encounter_id,
                Decimal(int(amount)) if encounter_id % 50 else None,
            )
        )
        for rank in range(1, rng.randint(2, 4) + 3 * (provider == upcoder)):
            tables["encounter_diagnoses"].append(
                (encounter_id * 10 + rank, encounter_id, int(is_costly), rank)
            )
    source = hospital(providers=[(n, None, None, None, 1) for n in range(20)], **tables)
    result_df = models.unusual_billing_providers(spark, source)
    assert result_df.count() == 20
    flagged_df = result_df.where("is_flagged").select("provider_id", "findings")
    assert_same_rows(
        flagged_df, [(overcharger, "high charge"), (upcoder, "high diagnosis")]
    )
