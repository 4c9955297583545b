"""Tests for store publishing, merges and scratch space."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    settings,
)
from wardstar.cli import compact_store
from wardstar.scratch import materialize, scratch_path, scratch_scope
from wardstar.sources.store import Layout, Store
from wardstar.sources.tables import open_tables


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a störe + more")


def create_range_df(spark, start, end, label="old"):
    return spark.range(start, end, numPartitions=1).withColumn("label", F.lit(label))


def test_publish_is_atomic_with_snapshot_isolation(spark, root):
    writer = Store(spark, root)
    writer.replace("a", create_range_df(spark, 0, 2))
    writer.publish()
    snapshot_reader = Store(spark, root)

    writer.replace("a", create_range_df(spark, 5, 6))
    writer.append("b", create_range_df(spark, 0, 3))
    writer.state["mark"] = 7
    before_publish = Store(spark, root)
    assert (
        before_publish.table_names,
        before_publish.state,
        before_publish["a"].count(),
    ) == (["a"], {}, 2)

    writer.publish()
    after_publish = open_tables(spark, root)
    assert (after_publish["a"].count(), after_publish["b"].count()) == (1, 3)
    assert Store(spark, root).state == {"mark": 7}
    assert snapshot_reader["a"].count() == 2
    assert writer.unused_folders() == snapshot_reader.paths("a")


def test_store_opens_latest_version_after_each_publish(spark, root):
    for version in range(19):
        store = Store(spark, root)
        assert store.release_number == store.state.get("published", 0) == version
        store.state["published"] = version + 1
        store.publish()


def test_conflicting_publish_raises(spark, root):
    first_writer = Store(spark, root)
    second_writer = Store(spark, root)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_merge_is_immediately_visible_and_rewrites_only_affected_buckets(
    spark, root, any_plan
):
    store = Store(spark, root)
    with patch("wardstar.sources.store.BUCKET_ROWS", 1_000):
        old_files = store.replace(
            "t", create_range_df(spark, 0, 10_000), Layout.keyed("id")
        ).inputFiles()
        changes_df, keys_df = map(
            materialize,
            (create_range_df(spark, 5, 6, "new"), create_range_df(spark, 4, 6)),
        )
        store.merge("t", changes_df, "id", keys=keys_df)
    store.publish()
    expected = [(n, "new" if n == 5 else "old") for n in range(10_000) if n != 4]
    assert_same_rows(open_tables(spark, root)["t"], expected)
    assert_same_rows(
        spark.read.parquet(*store.paths("t"), recursiveFileLookup=True), expected
    )
    assert (
        len(old_files) == 11 and len(set(old_files) - set(store["t"].inputFiles())) <= 2
    )

    matched_df = store.matching("t", changes_df, "id")
    assert_same_rows(matched_df, changes_df)
    assert count_scanned_rows(matched_df) < 1_100


def test_merge_increases_bucket_count_as_table_grows(spark, root):
    store = Store(spark, root)
    with patch("wardstar.sources.store.BUCKET_ROWS", 100):
        store.merge("t", create_range_df(spark, 0, 0), "id")
        store.merge("t", create_range_df(spark, 0, 450), "id")
    assert len(store["t"].inputFiles()) == 5
    assert_same_rows(
        store.matching("t", create_range_df(spark, 440, 460), "id"),
        create_range_df(spark, 440, 450),
    )


def test_update_overwrites_only_given_columns_of_matched_rows(spark, root, either_plan):
    store = Store(spark, root)
    store.replace(
        "t", create_range_df(spark, 0, 3).withColumn("kept", F.col("id") * 10)
    )
    updates_df = spark.createDataFrame(
        [(1, None), (2, "new"), (9, "absent")], "id long, label string"
    )
    store.update("t", updates_df, "id")
    assert_same_rows(store["t"], [(0, "old", 0), (1, None, 10), (2, "new", 20)])


def test_partitions_preserve_nulls_and_are_pruned_and_overwritten_individually(
    spark, root
):
    store = Store(spark, root)
    df = spark.createDataFrame(
        [(1, "01"), (2, "011"), (3, None)], "id long, label string"
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        store.replace(
            "t", df.union(create_range_df(spark, 10, 30, "a=b/c")), Layout("label")
        )
    store.merge(
        "t",
        create_range_df(spark, 9, 10, "01"),
        "id",
        keys=create_range_df(spark, 1, 2),
    )
    assert_same_rows(store["t"].filter("id < 10"), [(9, "01"), (2, "011"), (3, None)])
    assert (len(store.paths("t")), len(store["t"].inputFiles())) == (4, 23)
    store.merge(
        "t", create_range_df(spark, 0, 0), "id", keys=create_range_df(spark, 3, 29)
    )
    assert_same_rows(store["t"], [(2, "011"), (29, "a=b/c")])
    assert "PartitionFilters: [isnotnull(label" in get_physical_plan(
        store["t"].filter("label = '01'")
    )


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(spark, root):
    store = Store(spark, root)
    store.append("tidy", create_range_df(spark, 0, 1))
    for start in range(3):
        store.append("scattered", create_range_df(spark, start, start + 1))
    old_paths = store.paths("scattered")
    assert compact_store(store, max_paths=2) == "compacted: scattered"
    assert_same_rows(Store(spark, root)["scattered"], create_range_df(spark, 0, 3))
    assert store.unused_folders() == sorted(old_paths)


def test_resume_draft_requires_same_job_and_base_version(spark, root):
    failed_writer = Store(spark, root)
    failed_writer.replace("t", create_range_df(spark, 0, 1))
    failed_writer.save_draft("load")
    resumed_writer = Store(spark, root)
    assert not resumed_writer.resume_draft("another load") and "t" not in resumed_writer
    assert resumed_writer.resume_draft("load") and "t" in resumed_writer
    resumed_writer.publish()
    assert not Store(spark, root).resume_draft("load")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            unscoped_df = materialize(create_range_df(spark, 0, 3))
            with scratch_scope(spark):
                materialize(create_range_df(spark, 0, 3))
                assert len(list(Path(tmp_path).rglob("part-*.parquet"))) == 2
    assert len(list(Path(tmp_path).rglob("part-*.parquet"))) == 1
    assert unscoped_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")
