"""Who buys again: labels, stratified cross-validation and the comparison of classifiers."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, lit, stddev, xxhash64

from nextoffer.learning.classifiers import Classifier
from nextoffer.operators.metrics import compute_classifier_metrics
from nextoffer.operators.ordering import number_rows
from nextoffer.session import stored

_CONCURRENT_FITS = 5


def with_label(customers: DataFrame) -> DataFrame:
    """Label 1 for customers who bought in the window."""
    return customers.withColumn("label", (col("bought") > 0).cast("int"))


def base_rate(labelled: DataFrame) -> float:
    """The share of buyers. F1 counts a score from this level up as predicting a purchase."""
    return labelled.agg(avg("label")).first()[0] or 0.5


def assign_stratified_folds(labelled: DataFrame, folds: int) -> DataFrame:
    """Deal each label's customers out to the folds in turn, in a fixed pseudo-random order."""
    order = [asc("label"), xxhash64("customer_id"), asc("customer_id")]
    dealt = number_rows(labelled, order, "fold")
    return dealt.withColumn("fold", (col("fold") % folds).cast("int"))


def out_of_fold_scores(
    labelled: DataFrame, classifiers: Sequence[Classifier], folds: int
) -> DataFrame:
    """Score every customer with each ``candidate`` classifier, fitted on the other folds only."""
    folded = assign_stratified_folds(labelled, folds)
    # Scoring scans its rows several times, which is far cheaper from Parquet.
    held_out = stored(folded, "folds")

    def fit_and_score(candidate: int, fold: int) -> DataFrame:
        model = classifiers[candidate].fit(folded.filter(col("fold") != fold))
        scored = model.score(held_out.filter(col("fold") == fold))
        columns = [
            lit(candidate).alias("candidate"),
            "customer_id",
            "fold",
            "label",
            "score",
        ]
        # Scored in one job, every task would have to unpack the models of all folds.
        return stored(scored.select(*columns), "fold-scores")

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        # Each wrapping copies the job properties once, and concurrent fits must not share a copy.
        fits = [
            inheritable_thread_target(labelled.sparkSession)(
                partial(fit_and_score, *task)
            )
            for task in product(range(len(classifiers)), range(folds))
        ]
        parts = list(pool.map(lambda fit: fit(), fits))
    return reduce(DataFrame.union, parts)


def compare_classifiers(
    labelled: DataFrame, classifiers: Sequence[Classifier], folds: int
) -> DataFrame:
    """Per ``candidate`` number: the mean ROC area and F1 over the folds, and the area's spread."""
    scores = out_of_fold_scores(labelled, classifiers, folds)
    per_fold = compute_classifier_metrics(
        scores, ["candidate", "fold"], base_rate(scores)
    )
    return per_fold.groupBy("candidate").agg(
        avg("auc").alias("auc"),
        stddev("auc").alias("auc_spread"),
        avg("f1").alias("f1"),
    )
