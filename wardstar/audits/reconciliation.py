"""Exact reconciliation of revenue and encounters between the source and the star schema.

Star schema data is read from `warehouse` if given, and otherwise derived from the source as it
would be by a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DEFAULT_LOAD_DATE, READMISSION_WINDOW_DAYS
from wardstar.functions.dates import month_label, month_of
from wardstar.functions.money import as_total, total
from wardstar.operators.joins import lookup, union_all
from wardstar.plans.extracts import later_extract
from wardstar.plans.facts import FACT, NATURAL_COLUMNS, replace_facts
from wardstar.plans.nightly import with_applied_feeds
from wardstar.plans.star import DerivedStar, Star, open_star
from wardstar.reports.shared import Readmissions, claims_with_specialty
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables


def reconcile_revenue(
    spark: SparkSession, source: Location, warehouse: Location | None = None
) -> DataFrame:
    """Compare total paid revenue in the source and star schema, splitting the difference by cause.

    `dropped_amount` is revenue from encounters missing from the fact table. `undated_amount` is
    revenue from facts whose paid claims all have a null date.
    """
    entries = _build_revenue_entries(
        open_tables(spark, source), open_star(spark, warehouse or source)
    )
    difference = total("in_source") - total("in_star")
    return entries.agg(
        total("in_source").alias("source_total"),
        total("in_star").alias("star_total"),
        as_total(difference).alias("difference"),
        total("in_source", where=F.col("loss") == "dropped").alias("dropped_amount"),
        total("in_source", where=F.col("loss") == "undated").alias("undated_amount"),
        (difference == 0).alias("totals_match"),
    )


def reconcile_revenue_by_month(
    spark: SparkSession, source: Location, warehouse: Location | None = None
) -> DataFrame:
    """Compare revenue by month and specialty, separating missing claims from timing differences.

    The star schema attributes all of an encounter's revenue to the month of its latest paid claim.
    `shifted_amount` measures this effect and sums to 0 for each specialty.
    """
    entries = _build_revenue_entries(
        open_tables(spark, source), open_star(spark, warehouse or source)
    )
    lost_amount = total("in_source", where=F.col("loss").isNotNull())
    return (
        entries.groupBy("month", "specialty_name")
        .agg(
            total("in_source").alias("source_revenue"),
            total("in_star").alias("star_revenue"),
            lost_amount.alias("lost_amount"),
            as_total(total("in_star") + lost_amount - total("in_source")).alias(
                "shifted_amount"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def reconcile_readmissions(
    spark: SparkSession,
    source: Location,
    warehouse: Location | None = None,
    *,
    days: int = READMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Count readmissions per specialty found in the source only, the star schema only, or both.

    The reports differ because the star schema compares dates rather than timestamps and excludes
    rejected encounters.
    """
    source_readmissions = Readmissions.in_source(open_tables(spark, source), days)
    star_readmissions = Readmissions.in_star(
        open_star(spark, warehouse or source), days
    )
    # A readmission appears at most once per side, so its flags sum to a bitmask of those sides.
    flags = {"in_both": 3, "source_only": 1, "star_only": 2}
    readmissions = union_all(
        side.named(side.returns).select(
            "specialty_name", "encounter_id", F.lit(flag).alias("mark")
        )
        for side, flag in (
            (source_readmissions, flags["source_only"]),
            (star_readmissions, flags["star_only"]),
        )
    )
    encounter_flags = readmissions.groupBy("specialty_name", "encounter_id").agg(
        F.sum("mark").alias("mark")
    )
    return (
        union_all(
            [
                encounter_flags,
                source_readmissions.named(source_readmissions.stays).select(
                    "specialty_name"
                ),
            ]
        )
        .groupBy("specialty_name")
        .agg(
            *(
                F.count_if(F.col("mark") == flag).alias(name)
                for name, flag in flags.items()
            )
        )
    )


def reconcile_facts(
    spark: SparkSession, source: Location, warehouse: str | None = None
) -> DataFrame:
    """Compare every stored fact with the source to identify the months that need reloading.

    For each month, `missing_facts` are expected but not stored, `surplus_facts` are stored but not
    expected, and `changed_facts` differ in at least one value. Feeds already applied to the
    warehouse count as part of the source. Without a warehouse, this simulates drift: facts are
    loaded from the source and compared with the later extract produced by applying the feeds.
    """
    tables = open_tables(spark, source)
    store = Store(spark, warehouse)
    if warehouse is None:
        replace_facts(store, tables, DEFAULT_LOAD_DATE)
        tables = later_extract(tables)
    tables = with_applied_feeds(store, tables)

    value_columns = [column for column in NATURAL_COLUMNS[1:] if column != "patient_id"]
    stored_facts = Star(store).facts("encounter_id", "patient_key", *value_columns)
    expected_facts = DerivedStar(tables).facts(
        "encounter_id", "patient_id", *value_columns
    )
    value_struct = F.struct(*value_columns)
    value_schema = expected_facts.select(*value_columns).schema.toNullable()
    stored_facts = stored_facts.select(
        "encounter_id", "patient_key", value_struct.alias("stored")
    )
    expected_facts = expected_facts.select(
        F.col("encounter_id").alias("due_id"),
        "patient_id",
        value_struct.alias("expected"),
    )

    stored = F.col("stored")
    expected = F.col("expected")
    stored_month, expected_month = (
        month_of(side["encounter_date"]) for side in (stored, expected)
    )
    # An equality predicate would become a join key and add a shuffle of the expected facts.
    same_month = F.struct(stored_month).between(
        F.struct(expected_month), F.struct(expected_month)
    )
    joined_facts = stored_facts.join(
        expected_facts, (F.col("encounter_id") == F.col("due_id")) & same_month, "full"
    ).select(
        F.coalesce("encounter_id", "due_id").alias("encounter_id"),
        F.coalesce(stored_month, expected_month).alias("month"),
        # Salt null keys to avoid skew from missing facts. Negative keys match no dimension row.
        F.coalesce("patient_key", -1 - F.pmod(F.hash("due_id"), F.lit(2**30))).alias(
            "patient_key"
        ),
        "patient_id",
        expected.isNotNull().alias("is_due"),
        (stored.cast(value_schema) != expected.cast(value_schema)).alias("differs"),
    )
    # Join the patient dimension last, when the rows are narrow.
    dim_patient = store["dim_patient"].select(
        "patient_key", F.col("patient_id").alias("member")
    )
    dim_patient = dim_patient.withColumn("is_stored", F.lit(True))
    is_stored = F.col("is_stored").isNotNull()
    is_expected = F.col("is_due")
    is_changed = F.col("differs") | ~F.col("member").eqNullSafe(F.col("patient_id"))
    return (
        lookup(
            joined_facts, dim_patient, "patient_key", "left", sample_from=store[FACT]
        )
        .filter(is_stored | is_expected)
        .groupBy("month")
        .agg(
            F.count_if(is_stored).alias("stored_facts"),
            F.count_if(~is_stored).alias("missing_facts"),
            F.count_if(~is_expected).alias("surplus_facts"),
            F.count_if(is_stored & is_expected & is_changed).alias("changed_facts"),
        )
        .withColumn("month", month_label("month"))
    )


def _build_revenue_entries(source: Tables, star: Star) -> DataFrame:
    """Union the amounts counted by each revenue report, with their `month` and `specialty_name`.

    Paid claims populate `in_source`, with a reason in `loss` if the star report omits them. Facts
    populate `in_star`.
    """
    facts = star.facts(
        "encounter_id", "claim_date", "specialty_name", "total_allowed_amount"
    )
    facts = star.reusable(facts)
    has_claim_date = F.col("claim_date").isNotNull()
    reporting_status = facts.select("encounter_id", has_claim_date.alias("is_reported"))
    claims = claims_with_specialty(source, paid_only=True)
    claims = lookup(
        claims, reporting_status, "encounter_id", "left", sample_from=source["billing"]
    )
    is_reported = F.col("is_reported")
    month = month_of("claim_date").alias("month")
    source_entries = claims.select(
        month,
        "specialty_name",
        F.col("allowed_amount").alias("in_source"),
        F.when(is_reported.isNull(), "dropped")
        .when(~is_reported, "undated")
        .alias("loss"),
    )
    star_entries = facts.filter(has_claim_date).select(
        month, "specialty_name", F.col("total_allowed_amount").alias("in_star")
    )
    return union_all([source_entries, star_entries])
