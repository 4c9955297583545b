"""Tests for constraint-checked loads, JDBC, catalog databases and the CLI."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows, settings
from wardstar import cli, plans, reports
from wardstar.sources.jdbc import connect
from wardstar.sources.store import Store


@pytest.mark.parametrize("ranges", [1, 4, 50])
def test_jdbc_partitions_are_balanced_and_complete_for_skewed_ids(spark, ranges):
    ids = [(-7,), *((n,) for n in range(20)), *((2**40 + 3 * n,) for n in range(19))]
    with connect(spark) as database:
        database.insert("bursts", spark.createDataFrame(ids, "id long"))
        df = database.read("bursts", "id", ranges=ranges)
        assert_same_rows(df, ids)
        max_partition_rows = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows <= 1.25 * len(ids) / ranges + 1


def test_catalog_supports_cross_database_sql_and_shuffle_free_bridge_joins(
    spark, tiny, tmp_path
):
    plans.catalog_databases_load(spark, tiny, str(tmp_path), prefix="clinic", buckets=2)
    databases = dict(spark.table("clinic.current_databases").collect())
    dropped_df = spark.sql(
        f"SELECT encounter_id FROM {databases['source']}.encounters"
        f" EXCEPT SELECT encounter_id FROM {databases['star']}.fact_encounters"
    )
    assert collect_rows(dropped_df) == [(7,)]
    for report in (reports.star_revenue, reports.facts_in_date_range):
        assert_same_rows(report(spark, "catalog:clinic/star"), report(spark, tiny))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = spark.sql(
            f"SELECT * FROM {databases['star']}.bridge_encounter_diagnoses"
            f" JOIN {databases['star']}.bridge_encounter_procedures USING (encounter_key)"
        )
        assert "Exchange" not in get_physical_plan(pairs_df)


def test_failed_catalog_load_keeps_previous_databases_current(
    spark, tiny, awkward, tmp_path
):
    def load_catalog(source):
        plans.catalog_databases_load(
            spark, source, str(tmp_path), prefix="ward", buckets=2
        )

    def fail_on_fact_table(writer, name, **options):
        if name.endswith("fact_encounters"):
            raise OSError("lost the cluster")
        original_save(writer, name, **options)

    load_catalog(tiny)
    original_save = DataFrameWriter.saveAsTable
    report = reports.age_gender_utilization
    with patch.object(
        DataFrameWriter, "saveAsTable", fail_on_fact_table
    ), pytest.raises(OSError):
        load_catalog(awkward)
    assert_same_rows(report(spark, "catalog:ward/star"), report(spark, tiny))
    assert reports.scan_table(spark, "catalog:ward/source").count() == 8
    load_catalog(awkward)
    assert_same_rows(report(spark, "catalog:ward/star"), report(spark, awkward))


def test_cli_loads_describes_and_saves(spark, tiny, tmp_path, capsys):
    warehouse = str(tmp_path / "star")
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "dim_patient_load",
            tiny,
            "--warehouse",
            warehouse,
            "--load-date",
            "2030-03-01",
        ]
    )
    assert "|30 " in capsys.readouterr().out
    cli.main(["describe_store", warehouse])
    assert Store(spark, warehouse).paths("dim_patient")[0] in capsys.readouterr().out
    cli.main(
        [
            "fiscal_quarter_activity",
            tiny,
            "--holidays",
            "01-05",
            "01-10",
            "--save",
            output_path,
        ]
    )
    assert (
        spark.read.parquet(output_path)
        .filter("day_kind = 'holiday'")
        .first()
        .total_encounters
        == 2
    )


def test_exported_reports_preserve_order_and_overwrite_previous_run(
    spark, awkward, tiny, tmp_path
):
    for source in (tiny, awkward):
        summary_df = reports.source_report_run(spark, source, str(tmp_path))
    assert summary_df.count() == 4
    [report_dir] = Store(spark, str(tmp_path)).paths("source_revenue")
    files = sorted(spark.read.parquet(report_dir).inputFiles())
    exported_rows = [
        row for file in files for row in collect_rows(spark.read.parquet(file))
    ]
    assert exported_rows == collect_rows(reports.source_revenue(spark, awkward))
