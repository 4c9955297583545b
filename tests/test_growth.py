"""Larger tables get more tasks rather than larger ones, and no row is shuffled without need."""

from contextlib import contextmanager, suppress
from unittest.mock import patch
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import (
    assert_same_rows,
    small_batches,
)
from tests.hospital import iso_timestamp, build_worked_example
from wardstar import plans
from wardstar.operators import joins, keys, scans, sizing
from wardstar.operators.constraints import find_orphans
from wardstar.plans.facts import CHILDREN
from wardstar.scratch import materialize
from wardstar.sources.catalog import current_database

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

PAIR_REPORTS = [
    "approx_frequent_pairs",
    "source_diagnosis_procedure_pairs",
    "source_report_run",
    "star_diagnosis_procedure_pairs",
    "star_report_run",
    "top_pairs_per_specialty",
]


@contextmanager
def recorded_stages(spark):
    """Gives a list that, once the block has ended, holds the metrics of the stages it ran."""
    context = spark.sparkContext
    group = uuid4().hex
    stages = []
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield stages
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    metrics = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
    stages += {
        stage.stageId(): stage for job in jobs for stage in get_job_stages(job, metrics)
    }.values()


def get_job_stages(job, metrics):
    """A long session forgets skipped stages at once. Every stage that ran must still be known."""
    known = []
    for stage in job.stageIds:
        with suppress(Py4JJavaError):
            known.append(metrics.lastStageAttempt(stage))
    completed = sum(stage.status().name() == "COMPLETE" for stage in known)
    assert completed >= metrics.job(job.jobId).numCompletedStages()
    return known


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def max_rows_per_task(stages):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


@pytest.fixture
def large(spark):
    """60,000 stored rows, under a broadcast limit that only a few rows meet."""
    rows = materialize(
        spark.range(60_000).selectExpr("id", "id DIV 2 AS parent", "hash(id) AS n")
    )
    with small_batches(spark):
        yield rows


@pytest.mark.parametrize("size, shuffles", [(3, 1), (60_000, 2)], ids=["even", "hot"])
def test_chained_scans_stay_in_the_tasks_that_their_rows_need(
    spark, large, size, shuffles
):
    rows = large.selectExpr("id", f"id DIV {size} AS visit")
    with patch.multiple(sizing, TASK_ROWS=6_000, MIN_PIECE_ROWS=20):
        timeline = scans.ordered(rows, ["id"], ["visit"]).scan(
            place=scans.running_count()
        )
        scanned = timeline.scan_backwards(last=scans.running_max("place")).rows
    with recorded_stages(spark) as stages:
        found = scanned.select("id", "place", "last").collect()
    assert sorted(found) == [(n, n % size + 1, size) for n in range(60_000)]
    assert max_rows_per_task(stages) <= 1_500
    # A hot group passes through the first scan once more, to sum up its slices for the second.
    assert count_shuffled_rows(stages) < shuffles * 61_000


def test_catalog_buckets_follow_the_rows_of_all_tables_that_share_them(
    spark, tiny, tmp_path
):
    rows = sum(len(build_worked_example()[name]) for name in ("encounters", *CHILDREN))
    with patch.object(sizing, "TASK_ROWS", 2):
        plans.catalog_databases_load(spark, tiny, str(tmp_path), prefix="sized")
    for model, table in (("source", "billing"), ("star", "fact_encounters")):
        details = spark.sql(
            f"DESCRIBE EXTENDED {current_database(spark, 'sized', model)}.{table}"
        )
        assert (
            int(details.filter("col_name = 'Num Buckets'").first()[1])
            == (rows + 1) // 2
            > 8
        )


def test_keys_are_checked_without_shuffling_the_rows(spark, large):
    parents = {"parent": spark.range(30_000).filter("id != 64")}
    with recorded_stages(spark) as stages:
        assert_same_rows(
            find_orphans(large, "id", parents),
            [(128, "parent", 64), (129, "parent", 64)],
        )
    assert count_shuffled_rows(stages) < 3_000


def test_orphans_are_exact_for_keys_of_any_sign_and_size(spark, either_plan):
    known = [-(2**63), -64, 0, 63, 2**40]
    absent = [-65, -1, 64, 2**40 + 32, 2**63 - 1]
    rows = [
        (n, key, 1 if key == 0 else None)
        for n, key in enumerate([*absent, *known, None])
    ]
    parent = spark.createDataFrame(zip([*known, *known, None]), "id long")
    children = spark.createDataFrame(rows, "id long, wide long, narrow int")
    found = find_orphans(children, "id", {"wide": parent, "narrow": parent})
    assert_same_rows(
        found, [*((n, "wide", key) for n, key in enumerate(absent)), (7, "narrow", 1)]
    )


def test_joined_rows_are_numbered_without_joining_them_twice(spark, large):
    slices = materialize(
        spark.range(30_000).selectExpr("id AS parent", "id DIV 5000 AS slice")
    )
    numbered = keys.assign_keys_by_slice(
        large.join(slices, "parent"), "key", ["slice"], ["id"]
    )
    with recorded_stages(spark) as stages:
        rows = numbered.collect()
    assert sorted((row.key, row.id) for row in rows) == [
        (n + 1, n) for n in range(60_000)
    ]
    assert count_shuffled_rows(stages) < 151_000


def test_a_scattered_batch_too_large_to_broadcast_still_narrows_a_table(large):
    wanted = joins.KeyFilter(large.filter("id % 20 = 0"), "id")
    kept = {row.id for row in wanted.candidates(large).collect()}
    assert kept >= set(range(0, 60_000, 20))
    assert len(kept) < 5_000


def test_an_overfull_sieve_loses_no_row(large):
    with patch.object(joins, "MAX_WORDS", 64):
        wanted = joins.KeyFilter(large.filter("id % 20 = 0"), "id")
        assert (wanted.matching(large).count(), wanted.others(large).count()) == (
            3_000,
            57_000,
        )
