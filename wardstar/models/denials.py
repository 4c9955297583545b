"""Claim denial risk model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import DENIED, PAID, PENDING, has_claim_status
from wardstar.functions.dates import as_date
from wardstar.models.training import (
    classifier_quality,
    fit_linear,
    probability,
    publish_quality,
    save_model,
)
from wardstar.operators.joins import lookup
from wardstar.scratch import materialize
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, open_tables


def claim_denial_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    *,
    score_from: date = date(2024, 9, 1),
) -> DataFrame:
    """Train a denial risk model, and score recent and pending claims.

    A logistic regression is fitted on paid and denied claims dated before `score_from`, using
    claim amount, days since the encounter, encounter type and specialty as features. It scores
    claims from that date onward, plus all pending claims. `denied` is null for pending claims.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    name = "claim_denial"
    providers = tables["providers"].select("provider_id", "specialty_id")
    encounters = lookup(tables["encounters"], providers, "provider_id", "left").select(
        "encounter_id", "encounter_type", "encounter_date", "specialty_id"
    )
    claims = tables["billing"].filter(F.col("claim_status").isin(PAID, DENIED, PENDING))

    delay_days = F.datediff("claim_date", as_date("encounter_date"))
    numeric_features = {
        "log_amount": F.log("claim_amount") - 6.5,
        # asinh behaves like log for long delays, but is also defined for zero and negative ones.
        "log_delay": F.asinh(delay_days / 30) - 0.6,
    }
    categorical_features = ["encounter_type", "specialty_id"]
    features_df = materialize(
        lookup(claims, encounters, "encounter_id", "left")
        .withColumns(numeric_features)
        .withColumn(
            "denied",
            F.when(has_claim_status(DENIED), 1).when(has_claim_status(PAID), 0),
        )
        .select(
            "billing_id",
            "claim_date",
            "denied",
            *numeric_features,
            *categorical_features,
        )
    )

    is_pending = F.col("denied").isNull()
    train_df = features_df.filter(~is_pending & (F.col("claim_date") < score_from))
    classifier = LogisticRegression(labelCol="denied", family="binomial")
    model = save_model(
        store,
        name,
        fit_linear(train_df, classifier, list(numeric_features), categorical_features),
    )
    predictions = model.transform(
        features_df.filter(is_pending | (F.col("claim_date") >= score_from))
    )
    scored = predictions.select(
        "billing_id", "denied", probability().alias("denial_risk")
    )
    scored = store.replace(name, scored)
    publish_quality(store, name, classifier_quality(scored, "denied", "denial_risk"))
    return scored
