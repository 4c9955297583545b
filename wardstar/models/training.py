"""Train, persist and evaluate the MLlib models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.sources.store import Store

logger = logging.getLogger(__name__)

HASHED_FEATURES = 2**14
MAX_ITERATIONS = 40

# L2 penalty as a pseudo-count: categories with fewer rows than this keep coefficients near zero.
PRIOR_ROWS = 8.0


def fit_linear(
    train_df: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> PipelineModel:
    """Fit an L2-regularised linear model. Numeric features should be roughly standardised.

    Features are hashed, so no vocabulary is collected, and null or unseen values contribute
    nothing rather than dropping the row.
    """
    row_count = train_df.count()
    if row_count == 0:
        raise ValueError("the learning period holds no examples")
    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *categorical_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    estimator.setParams(
        regParam=PRIOR_ROWS / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def save_model(store: Store, name: str, model: PipelineModel) -> PipelineModel:
    """Save a model for the next release and return the reloaded copy."""
    store.state[name] = f"models/{name}-{uuid4().hex}"
    model.save(f"{store.root}/{store.state[name]}")
    return load_model(store, name)


def load_model(store: Store, name: str) -> PipelineModel:
    return PipelineModel.load(f"{store.root}/{store.state[name]}")


def probability() -> Column:
    """Return a classifier's predicted probability of the positive class (label 1)."""
    return vector_to_array("probability")[1]


def classifier_quality(
    predictions: DataFrame, label_col: str, risk_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics over the labelled rows."""
    labelled = predictions.filter(F.col(label_col).isNotNull())
    metrics = labelled.agg(
        F.count("*").alias("rows"),
        F.avg(label_col).alias("mean_label"),
        F.avg(risk_col).alias("mean_risk"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=risk_col, labelCol=label_col
    )
    has_both_labels = metrics.mean_label not in (None, 0, 1)
    auc = evaluator.evaluate(labelled) if has_both_labels else None
    return {**metrics.asDict(), "area_under_roc": auc}


def publish_quality(
    store: Store, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics, write them to the single-row `<name>_quality` table, and publish."""
    logger.info("quality of %s: %s", name, dict(metrics))
    metric_cols = [
        F.lit(value).cast("double").alias(metric) for metric, value in metrics.items()
    ]
    store.replace(
        f"{name}_quality", store.spark.range(1, numPartitions=1).select(*metric_cols)
    )
    store.publish()
