"""Predict the probability that an incident results in an arrest."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, when

from blotter.operators.grouping import count_by, total
from blotter.sources.tables import read_table
from blotter.workspace import ScratchSpace, checkpoint

logger = logging.getLogger(__name__)

FEATURES = ("primary_type", "iucr", "location_description", "district", "domestic")
MAX_ITERATIONS = 200

# Feature hashing keeps the model size fixed regardless of column cardinality.
_NUM_HASHED_FEATURES = 1 << 15
# Inverse variance of the prior on each coefficient. The resulting regularization weakens as the training set grows.
_PRIOR_PRECISION = 2.0
_MIN_PROBABILITY = 1e-6
# Convergence tolerance on the relative change in loss.
_TOLERANCE = 1e-4


def arrest_probabilities(
    train_df: DataFrame, scoring_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit a logistic regression on the ``FEATURES`` of ``train_df`` and add ``arrest_probability`` to ``scoring_df``.

    Incidents with identical features and label are aggregated into one weighted training row. Training runs until
    convergence and logs a warning if it reaches ``max_iterations`` first.
    """
    examples_df = checkpoint(
        count_by(train_df, *FEATURES, col("arrest").cast("double").alias("label"))
    )
    n_incidents, n_arrests = examples_df.agg(
        total("n"), total(when(col("label") == 1, col("n")))
    ).first()
    if n_arrests in (0, n_incidents):
        return scoring_df.withColumn(
            "arrest_probability", lit((n_arrests + 1) / (n_incidents + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="n",
        regParam=_PRIOR_PRECISION / n_incidents,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    model = classifier.fit(hasher.transform(examples_df))
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "The arrest model had not converged after %d iterations", max_iterations
        )
    predictions_df = _strip_training_summary(train_df.sparkSession, model).transform(
        hasher.transform(scoring_df)
    )
    probability = (
        get(vector_to_array("probability"), 1) * (1 - 2 * _MIN_PROBABILITY)
        + _MIN_PROBABILITY
    )
    return predictions_df.select(
        *scoring_df.columns, probability.alias("arrest_probability")
    )


def predict_arrest(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2023, 1, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the arrest model on incidents before ``train_before`` and score those on or after that date."""
    incidents_df = read_table(spark, data_dir, "incidents")
    is_before_cutoff = col("occurred_on") < train_before
    columns = ["id", "arrest", *FEATURES]
    train_df = (
        incidents_df.filter(is_before_cutoff & isnotnull("arrest"))
        .select(*columns)
        .distinct()
    )
    scoring_df = incidents_df.filter(~is_before_cutoff).select(*columns).distinct()
    return arrest_probabilities(train_df, scoring_df, max_iterations).select(
        "id", "arrest", "arrest_probability"
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession, which cannot be serialized for tasks once it has observed a metric.
    """
    with ScratchSpace(spark) as scratch:
        path = scratch.new_path()
        model.write().session(spark).save(path)
        return LogisticRegressionModel.read().session(spark).load(path)
