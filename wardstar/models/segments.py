"""Patient segmentation by hospital utilization."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.clinical import EMERGENCY, is_inpatient
from wardstar.functions.money import total
from wardstar.models.training import save_model
from wardstar.plans.facts import with_paid_totals
from wardstar.scratch import materialize
from wardstar.sources.store import Store
from wardstar.sources.tables import Location, open_tables


def patient_segments(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    *,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Segment patients who have encounters, using k-means on visit counts and revenue.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    The fitted scaler and centroids are saved as a model that can assign new patients to segments.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    name = "patient_segments"
    measures = {
        "total_encounters": F.count("*"),
        "inpatient_stays": F.count_if(is_inpatient()),
        "er_visits": F.count_if(F.col("encounter_type") == EMERGENCY),
        "total_revenue": total("total_allowed_amount"),
    }
    utilization = materialize(
        with_paid_totals(tables["encounters"], tables["billing"])
        .groupBy("patient_id")
        .agg(*(measure.alias(column) for column, measure in measures.items()))
        .join(tables["patients"], "patient_id", "left_semi")
    )
    if utilization.isEmpty():
        return utilization.withColumn("segment", F.lit(0))

    log_features = [F.log1p(F.greatest(column, F.lit(0))) for column in measures]
    features_df = utilization.withColumn(
        "logarithms", array_to_vector(F.array(*log_features))
    )
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    kmeans = KMeans(k=segments, seed=seed, predictionCol="segment", tol=1e-2)
    model = save_model(store, name, Pipeline(stages=[scaler, kmeans]).fit(features_df))
    assignments = store.replace(
        name, model.transform(features_df).select(*utilization.columns, "segment")
    )
    store.publish()
    return assignments
