"""Logistic regression that is robust to empty or single-class training data."""

from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from nextoffer.session import checkpoint, make_unique_path

_PRIOR_WEIGHT = 0.01

Fitted = TypeVar("Fitted", bound=Model)


def add_prior_examples(examples: DataFrame, num_features: int) -> DataFrame:
    """Return checkpointed ``features, label, weight`` rows plus one low-weight example per class.

    This smoothing keeps probabilities defined when a class is missing or the input is empty.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)), "id", lit(_PRIOR_WEIGHT)
    )
    return checkpoint(examples.select("features", "label", "weight").union(prior))


def strip_training_summary(model: Fitted, spark: SparkSession) -> Fitted:
    """Save and reload an MLlib model to drop its training summary.

    Scoring sends the model to the executors. The summary references the SparkSession, which
    cannot be serialised once any job in it has observed a metric.
    """
    path = make_unique_path(spark, "model")
    model.write().session(spark).save(path)
    return type(model).read().session(spark).load(path)


def fit_logistic(
    examples: DataFrame, num_features: int, penalty: float = 1e-3
) -> LogisticRegressionModel:
    """Fit a logistic regression on vectors of length ``num_features`` with 0/1 labels."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, tol=1e-4, maxIter=40
    )
    return strip_training_summary(
        estimator.fit(add_prior_examples(examples, num_features)), examples.sparkSession
    )


def class_probabilities() -> Column:
    """Return a classifier's predicted class probabilities as an array."""
    return vector_to_array(col("probability"))
