"""Tests record linkage and referral PageRank against brute-force implementations."""

from collections import Counter
from itertools import combinations

from tests import brute_force
from tests.comparison import assert_same_rows, run_query
from tests.hospital import generate_edge_case_tables
from wardstar import audits, reports
from wardstar.definitions import load_definition


def normalize_text(text):
    return (text or "").strip(" ").lower() or None


def test_near_duplicates_match_brute_force(spark, awkward, either_plan):
    patients = sorted(
        (
            patient_id,
            birth_date,
            f"{normalize_text(first_name)} {normalize_text(last_name)}",
        )
        for patient_id, first_name, last_name, birth_date, *_ in generate_edge_case_tables(
            seed=1
        )[
            "patients"
        ]
        if normalize_text(first_name) and normalize_text(last_name) and birth_date
    )
    matches = {}
    for left, right in combinations(patients, 2):
        edit_distance = brute_force.edit_distance(left[2], right[2])
        if left[1] == right[1] and edit_distance < 2:
            matches.setdefault(right[0], []).append((edit_distance, left[0]))
    expected = [
        (patient_id, *reversed(min(candidates)))
        for patient_id, candidates in matches.items()
    ]
    assert {distance for *_, distance in expected} == {0, 1}
    assert_same_rows(audits.patient_near_duplicates(spark, awkward), expected)


def test_identity_clusters_match_brute_force(spark, awkward, either_plan):
    tables = generate_edge_case_tables(seed=1)
    records = [
        (
            patient_id,
            [
                (normalize_text(mrn),),
                (normalize_text(first_name), normalize_text(last_name), birth_date),
            ],
        )
        for *_, patient_id, first_name, last_name, birth_date, _, mrn in tables[
            "patients"
        ]
        + tables["patient_updates"]
        if patient_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_keys), (right_id, right_keys) in combinations(records, 2)
        if any(a == b and None not in a for a, b in zip(left_keys, right_keys))
    ]
    clusters = brute_force.connected_components(
        {patient_id for patient_id, _ in records}, edges
    )
    cluster_sizes = Counter(clusters.values())
    assert len(set(cluster_sizes.values())) > 2
    expected = [
        (patient_id, cluster, cluster_sizes[cluster])
        for patient_id, cluster in clusters.items()
    ]
    assert_same_rows(audits.patient_identity_clusters(spark, awkward), expected)


def test_referral_rank_matches_power_iteration(spark, awkward, either_plan):
    provider_ids = [row[0] for row in generate_edge_case_tables(seed=1)["providers"]]
    edges = run_query(awkward, load_definition("referrals"))
    expected = [
        (
            provider_id,
            sum(weight for _, target, weight in edges if target == provider_id),
            score,
        )
        for provider_id, score in brute_force.page_rank(
            provider_ids, edges, iterations=20
        ).items()
    ]
    assert_same_rows(reports.provider_referral_rank(spark, awkward), expected)
