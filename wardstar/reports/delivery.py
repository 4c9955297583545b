"""Running the four business reports together and delivering them as files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE
from wardstar.functions.money import total
from wardstar.operators.joins import union_all
from wardstar.plans.refresh import refresh
from wardstar.reports import dimensional, normalised
from wardstar.session import map_concurrently
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables

Report = Callable[[SparkSession, Location], DataFrame]

# Each report, with the column whose sum is its control total.
SOURCE_REPORTS = {
    normalised.source_monthly_encounters: "total_encounters",
    normalised.source_diagnosis_procedure_pairs: "number_of_visits_with_this_pair",
    normalised.source_readmission_rate: "readmissions",
    normalised.source_revenue: "total_revenue",
}
STAR_REPORTS = {
    dimensional.star_monthly_encounters: "total_encounters",
    dimensional.star_diagnosis_procedure_pairs: "overlap_count",
    dimensional.star_readmission_rate: "readmissions",
    dimensional.star_revenue: "total_revenue",
}


def source_report_run(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Deliver the four reports from the source; return each one's row count and control total."""
    return _publish_reports(
        SOURCE_REPORTS, open_tables(spark, source), Store(spark, output)
    )


def star_report_run(
    spark: SparkSession,
    source: Location,
    warehouse: str | None = None,
    output: str | None = None,
    *,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Refresh the warehouse, then deliver the four reports from its stored tables alone."""
    store = Store(spark, warehouse)
    refresh(store, open_tables(spark, source), load_date)
    return _publish_reports(
        STAR_REPORTS, open_tables(spark, store.root), Store(spark, output)
    )


def _publish_reports(
    reports: Mapping[Report, str], tables: Tables, output: Store
) -> DataFrame:
    """Write each report to its own folder, in row order across its files, and publish them all."""

    def write(report: Report) -> DataFrame:
        written = output.replace(report.__name__, report(output.spark, tables))
        return written.select(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
            total(reports[report]).alias("total"),
        )

    summaries = map_concurrently(output.spark, write, reports)
    output.publish()
    return union_all(summaries)
