"""Tests for streaming jobs with late-arriving, duplicate and replayed input."""

from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_definition, collect_rows
from tests.hospital import build_arrow_table, iso_timestamp, generate_edge_case_tables
from wardstar import reports, streaming
from wardstar.sources.store import Store
from wardstar.sources.tables import open_tables
from wardstar.streaming import alerts, claims, patients


class FileStreamSource:
    def __init__(self, input_dir: Path):
        self.path, self._numbers = str(input_dir), count()

    def deliver(self, **tables):
        for name, rows in tables.items():
            table_dir = Path(self.path, name)
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(build_arrow_table(name, rows), table_dir / ".arriving")
            (table_dir / ".arriving").rename(
                table_dir / f"{next(self._numbers)}.parquet"
            )


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def crash_after_publishing(start_query):
    """Inject a failure after a batch is published but before Spark commits it, forcing a replay."""
    original_publish = Store.publish

    def publish_and_crash(store):
        original_publish(store)
        if any(name.startswith("last_batch") for name in store.state):
            raise OSError("lost the cluster")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Store, "publish", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            start_query().awaitTermination()


@pytest.mark.parametrize(
    ("start_job", "feed", "table", "expected"),
    [
        (
            claims.start_claim_revenue,
            "claim_feed",
            claims.REVENUE,
            "stream_claim_revenue",
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward, store, inbox, start_job, feed, table, expected
):
    rows = generate_edge_case_tables(seed=1)[feed]
    start_query = partial(start_job, store, open_tables(spark, awkward), inbox.path)
    inbox.deliver(**{feed: rows[:100]})
    start_query().awaitTermination()
    inbox.deliver(**{feed: rows[100:250]})
    crash_after_publishing(start_query)
    inbox.deliver(**{feed: rows[250:]})
    start_query().awaitTermination()
    assert_matches_definition(Store(spark, store.root)[table], expected, awkward)


def test_late_arriving_stays_create_and_update_alert_in_running_stream(
    spark, store, inbox
):
    def make_stay(encounter_id, discharge_date):
        return encounter_id, 1, None, "Inpatient", None, iso_timestamp(discharge_date)

    steps = [
        ([make_stay(8, "2024-01-02 12:00")], (1, 1, 8, 30 * 86_400)),
        (
            [make_stay(9, "2024-02-01 11:00"), make_stay(5, "2024-02-01 12:00")],
            (1, 1, 9, 3_600),
        ),
        (
            [make_stay(7, "2024-02-01 11:00"), make_stay(8, "2024-01-02 12:00")],
            (1, 1, 7, 3_600),
        ),
    ]
    inbox.deliver(encounters=[(1, 1, None, "ER", iso_timestamp("2024-02-01 12:00"))])
    query = streaming.start_return_alerts(store, inbox.path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert Store(spark, store.root)[alerts.ALERTS].isEmpty()
        for stays, expected_alert in steps:
            inbox.deliver(encounters=stays)
            query.processAllAvailable()
            assert collect_rows(Store(spark, store.root)[alerts.ALERTS]) == [
                expected_alert
            ]
    finally:
        query.stop()


def test_claims_are_buffered_until_encounters_arrive_and_match_once(
    spark, awkward, store, inbox
):
    tables = generate_edge_case_tables(seed=1)
    batches = [
        {"billing": tables["billing"][:400], "encounters": []},
        {"encounters": tables["encounters"]},
        {"billing": tables["billing"][300:], "encounters": tables["encounters"][:50]},
    ]
    for batch in batches:
        inbox.deliver(**batch)
        streaming.start_claim_encounter_match(store, inbox.path).awaitTermination()
    final_store = Store(spark, store.root)
    assert_matches_definition(
        final_store[claims.MATCHES], "stream_claim_encounter_match", awkward
    )
    assert collect_rows(
        final_store[claims.WAITING].select("encounter_id").distinct()
    ) == [(-99,)]


def test_single_upsert_to_large_table_is_immediately_visible_and_rewrites_one_bucket(
    spark, hospital, store, inbox
):
    def make_er_visits(start_id):
        return [
            (start_id + n, n, None, "ER", iso_timestamp("2024-02-01"))
            for n in range(10_000)
        ]

    def make_stays(start_id, patient_ids, discharge_date):
        return [
            (start_id + n, n, None, "Inpatient", None, iso_timestamp(discharge_date))
            for n in patient_ids
        ]

    def run_streams():
        open_store = partial(Store, spark, store.root)
        streaming.start_patient_upsert(
            open_store(), source, inbox.path
        ).awaitTermination()
        streaming.start_return_alerts(open_store(), inbox.path).awaitTermination()
        table_names = (patients.PATIENTS, alerts.ALERTS)
        return [
            reports.scan_table(spark, store.root, table=name) for name in table_names
        ]

    source = open_tables(spark, hospital(patients=[(n, "Old") for n in range(10_000)]))
    update = (1, iso_timestamp("2024-01-01"), iso_timestamp("2024-01-01"), 7, "New")
    with patch("wardstar.sources.store.BUCKET_ROWS", 1_000):
        inbox.deliver(
            encounters=make_er_visits(0)
            + make_stays(10_000, range(10_000), "2024-01-30")
        )
        inbox.deliver(patient_updates=[])
        before = run_streams()
        inbox.deliver(
            encounters=make_stays(20_000, [7], "2024-01-31"), patient_updates=[update]
        )
        after = run_streams()
    assert collect_rows(after[0].filter("first_name = 'New'").select("patient_id")) == [
        (7,)
    ]
    assert collect_rows(after[1].filter("return_id = 7")) == [(7, 7, 20_007, 86_400)]
    for old_df, new_df in zip(before, after):
        assert new_df.count() == 10_000 and len(old_df.inputFiles()) == 11
        assert len(set(old_df.inputFiles()) - set(new_df.inputFiles())) == 1


def test_unrelated_encounters_do_not_rewrite_buffered_claims(spark, store, inbox):
    def ingest_and_get_buffered_claims(**tables):
        inbox.deliver(**tables)
        streaming.start_claim_encounter_match(store, inbox.path).awaitTermination()
        return Store(spark, store.root)[claims.WAITING]

    initial_df = ingest_and_get_buffered_claims(
        billing=[(1, 50, None, None, iso_timestamp("2024-01-02").date())], encounters=[]
    )
    assert (
        ingest_and_get_buffered_claims(encounters=[(51,)]).inputFiles()
        == initial_df.inputFiles()
    )
    assert ingest_and_get_buffered_claims(encounters=[(50,)]).isEmpty()
