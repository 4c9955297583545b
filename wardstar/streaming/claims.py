"""Streaming jobs that aggregate monthly claim revenue and join claims to encounters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.clinical import PAID, has_claim_status
from wardstar.functions.dates import as_date, month_label, month_of
from wardstar.functions.money import total
from wardstar.operators.joins import KeyFilter, lookup, sorted_copy, union_all
from wardstar.operators.sizing import reusable
from wardstar.plans.claims import (
    record_claim_changes,
    superseded_claims,
    surviving_claims,
)
from wardstar.scratch import materialize
from wardstar.session import run_concurrently
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, Tables, open_tables
from wardstar.streaming.runner import (
    DEFAULT_DELIVERIES,
    no_rows,
    read_inbox,
    replay,
    start_stream,
)

REVENUE = "monthly_revenue"
REVENUE_LOG = "monthly_revenue_changes"

MATCHES = "matched_claims"
WAITING = "waiting_claims"
STARTS = "encounter_starts"
BILLING_DELAY_DAYS = 30


def start_claim_revenue(
    store: Store, source: Tables, inbox: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain paid revenue by claim month, initialized from the source billing table.

    Each message retracts its claim's previous contribution and adds the new one, so unchanged
    claims are never re-aggregated. Invalid messages are quarantined. A long-running stream sorts
    billing once so that each micro-batch reads only the row groups containing its claims.
    """
    billing = (
        source["billing"]
        if every is None
        else sorted_copy(source["billing"], "billing_id")
    )
    if REVENUE not in store:
        store.replace(
            REVENUE, _sum_monthly_revenue(_aggregate_monthly_revenue(billing, sign=1))
        )
        store.publish()

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        previous_log = batch_store.get(REVENUE_LOG)
        changes = record_claim_changes(batch_store, batch, REVENUE_LOG)
        superseded = superseded_claims(billing, previous_log, changes)
        retracted = _aggregate_monthly_revenue(superseded, sign=-1)
        added = _aggregate_monthly_revenue(surviving_claims(changes), sign=1)
        batch_store.replace(
            REVENUE, _sum_monthly_revenue(batch_store[REVENUE], retracted, added)
        )

    input_stream = read_inbox(store.spark, inbox, "claim_feed")
    return start_stream(REVENUE, input_stream, store, process_batch, every=every)


def start_claim_encounter_match(
    store: Store,
    inbox: str,
    *,
    days: int = BILLING_DELAY_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each claim dated 0 to `days` days after its encounter, regardless of arrival order.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state
    and would process all claims for an encounter in one task. Instead, encounter dates are
    persisted in one table, and unmatched claims are buffered in another until their encounter
    arrives. A pending claim is reprocessed only by the micro-batch that contains its encounter.
    """

    def union_inputs(claims: DataFrame, encounters: DataFrame) -> DataFrame:
        claims = claims.select(
            "billing_id", "encounter_id", "claim_amount", "claim_date"
        )
        start_date = as_date("encounter_date").alias("start")
        encounters = encounters.select("encounter_id", "provider_id", start_date)
        return union_all(
            [claims.dropna(subset=["encounter_id", "claim_date"]), encounters]
        )

    table_names = ("billing", "encounters")
    process_batch = partial(_match_claims, days=days)
    if MATCHES not in store:
        process_batch(
            store, union_inputs(*(no_rows(store.spark, name) for name in table_names))
        )
        store.publish()
    input_stream = union_inputs(
        *(read_inbox(store.spark, inbox, name) for name in table_names)
    )
    return start_stream(MATCHES, input_stream, store, process_batch, every=every)


def stream_claim_revenue(
    spark: SparkSession, source: Location, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the source claim feed through the revenue stream and return the monthly totals."""
    tables = open_tables(spark, source)
    store = Store(spark)
    replay(
        spark,
        tables,
        ["claim_feed"],
        partial(start_claim_revenue, store, tables),
        deliveries,
    )
    return Store(spark, store.root)[REVENUE]


def stream_claim_encounter_match(
    spark: SparkSession, source: Location, *, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay source claims and encounters through the matching stream and return the matches."""
    tables = open_tables(spark, source)
    store = Store(spark)
    start_query = partial(start_claim_encounter_match, store)
    replay(spark, tables, ["billing", "encounters"], start_query, deliveries)
    return Store(spark, store.root)[MATCHES]


def _aggregate_monthly_revenue(claims: DataFrame, sign: int) -> DataFrame:
    return (
        claims.filter(has_claim_status(PAID))
        .groupBy(month_of("claim_date").alias("month"))
        .agg(
            (F.count("*") * sign).alias("paid_claims"),
            (total("allowed_amount") * sign).alias("total_revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def _sum_monthly_revenue(*subtotals: DataFrame) -> DataFrame:
    return (
        union_all(subtotals)
        .groupBy("month")
        .agg(
            F.sum("paid_claims").alias("paid_claims"),
            total("total_revenue").alias("total_revenue"),
        )
        .filter(F.col("paid_claims") > 0)
    )


def _match_claims(store: Store, batch: DataFrame, days: int) -> None:
    is_claim = F.col("billing_id").isNotNull()
    encounters = batch.filter(~is_claim).select("encounter_id", "provider_id", "start")
    new_starts = store.append_missing(STARTS, encounters.distinct(), "encounter_id")

    claims = batch.filter(is_claim).drop("provider_id", "start")
    if WAITING in store:
        claims = reusable(
            claims.unionByName(store.matching(WAITING, new_starts, "encounter_id"))
        )
    candidate_starts = KeyFilter(claims, "encounter_id").candidates(store[STARTS])
    candidate_starts = candidate_starts.withColumn("is_known", F.lit(True))
    joined = lookup(
        claims.distinct(), candidate_starts, "encounter_id", "left", sample_from=claims
    )
    joined = materialize(joined)

    delay = F.datediff("claim_date", "start")
    matched_claims = joined.filter(delay.between(0, days)).select(
        "billing_id",
        "encounter_id",
        "provider_id",
        "claim_amount",
        delay.alias("days_to_claim"),
    )
    pending_claims = joined.filter(F.col("is_known").isNull()).select(*claims.columns)
    run_concurrently(
        store.spark,
        lambda: store.append_missing(MATCHES, matched_claims, "billing_id"),
        lambda: store.merge(WAITING, pending_claims, "encounter_id", keys=new_starts),
    )
