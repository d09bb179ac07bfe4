"""Repeat-purchase classifiers with a common interface.

Each ``fit`` takes customers with feature columns and a 0/1 ``label``. The fitted model's ``score``
adds the probability of label 1, its ``save`` persists it, and the classifier's ``load`` reloads it.
"""

from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, lit

from nextoffer.learning.logistic import (
    class_probabilities,
    fit_logistic,
    add_prior_examples,
    strip_training_summary,
)
from nextoffer.learning.neighbours import find_nearest_neighbours
from nextoffer.learning.scaling import Scaler, log_features
from nextoffer.operators.features import FEATURES
from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint
from nextoffer.sources.storage import OutputFolder

MODEL_NAME = "classifier"


@dataclass(frozen=True)
class MllibModel:
    """An MLlib classifier fitted on log-transformed features."""

    model: LogisticRegressionModel | RandomForestClassificationModel

    def score(self, customers: DataFrame) -> DataFrame:
        scored = self.model.transform(_with_feature_vector(customers))
        return scored.select(
            *customers.columns, class_probabilities()[1].alias("score")
        )

    def save(self, output: OutputFolder) -> None:
        output.publish(MODEL_NAME, self.model.save)


@dataclass(frozen=True)
class NeighbourModel:
    """Scores by buyer rate among the ``k`` nearest customers and any with identical features."""

    k: int
    scaler: Scaler
    profiles: DataFrame

    def score(self, customers: DataFrame) -> DataFrame:
        queries = _aggregate_profiles(customers, self.scaler)
        scores = (
            find_nearest_neighbours(
                queries,
                self.profiles,
                self.k,
                carry=["cases", "buyers"],
                weight="cases",
            )
            .groupBy("id")
            .agg((F.sum("buyers") / F.sum("cases")).alias("score"))
            .join(queries, "id")
            .select(*FEATURES, "score")
        )
        scored = lookup_join(
            customers, checkpoint(scores), FEATURES, "left", facts_stored=True
        )
        return scored.select(
            *customers.columns, coalesce("score", lit(0.5)).alias("score")
        )

    def save(self, output: OutputFolder) -> None:
        output.write(
            MODEL_NAME, self.profiles.withMetadata("vector", asdict(self.scaler))
        )


@dataclass(frozen=True)
class Logistic:
    """Ridge logistic regression: cheap, and independent of how the rows are partitioned."""

    penalty: float = 1e-3

    def fit(self, customers: DataFrame) -> MllibModel:
        examples = customers.groupBy(*FEATURES, "label").agg(count("*").alias("weight"))
        return MllibModel(
            fit_logistic(
                _with_feature_vector(examples), len(FEATURES), penalty=self.penalty
            )
        )

    def load(self, output: OutputFolder) -> MllibModel:
        return MllibModel(LogisticRegressionModel.load(output.path(MODEL_NAME)))


@dataclass(frozen=True)
class Forest:
    """A random forest classifier."""

    depth: int = 6
    trees: int = 30
    seed: int = 0

    def fit(self, customers: DataFrame) -> MllibModel:
        examples = add_prior_examples(
            _with_feature_vector(customers).withColumn("weight", lit(1)), len(FEATURES)
        )
        # MLlib stops growing a branch when its sampled features yield no split. With so few
        # features, that leaves many trees too shallow, so consider all features at each split.
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="all",
            weightCol="weight",
            seed=self.seed,
        )
        return MllibModel(
            strip_training_summary(forest.fit(examples), customers.sparkSession)
        )

    def load(self, output: OutputFolder) -> MllibModel:
        return MllibModel(RandomForestClassificationModel.load(output.path(MODEL_NAME)))


@dataclass(frozen=True)
class Neighbours:
    """A k-nearest-neighbour classifier on the scaled features."""

    k: int = 25

    def fit(self, customers: DataFrame) -> NeighbourModel:
        scaler = Scaler.fit(customers)
        label_aggs = [count("*").alias("cases"), F.sum("label").alias("buyers")]
        return NeighbourModel(
            self.k, scaler, _aggregate_profiles(customers, scaler, *label_aggs)
        )

    def load(self, output: OutputFolder) -> NeighbourModel:
        profiles = output.spark.read.parquet(output.path(MODEL_NAME))
        return NeighbourModel(
            self.k, Scaler(**profiles.schema["vector"].metadata), profiles
        )


Classifier = Logistic | Forest | Neighbours


def fit_and_save(
    classifier: Classifier, customers: DataFrame, output: OutputFolder
) -> None:
    """Fit the model and save it as ``classifier``, along with its type and hyperparameters."""
    classifier.fit(customers).save(output)
    output.report(
        MODEL_NAME, {"kind": type(classifier).__name__, "settings": asdict(classifier)}
    )


def load_model(output: OutputFolder) -> MllibModel | NeighbourModel:
    """Load a model of any type saved by ``fit_and_save``."""
    metadata = output.read_report(MODEL_NAME)
    classifier_types = {cls.__name__: cls for cls in get_args(Classifier)}
    return classifier_types[metadata["kind"]](**metadata["settings"]).load(output)


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn("features", array_to_vector(array(*log_features())))


def _aggregate_profiles(customers: DataFrame, scaler: Scaler, *aggregates) -> DataFrame:
    profiles = customers.groupBy(*FEATURES).agg(
        F.min("customer_id").alias("id"), *aggregates
    )
    return checkpoint(profiles.withColumn("vector", scaler.vector()))
