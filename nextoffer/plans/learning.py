"""Jobs that train on one time window, score the next, and save the model and its metrics.

``purchases`` is the output of ``operators.features.get_complete_purchases``. A model that scores
the ``months`` starting at ``cutoff`` is trained on an equally long window ending at ``cutoff``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from nextoffer.functions.dates import add_months
from nextoffer.learning.classifiers import (
    Classifier,
    Forest,
    Logistic,
    Neighbours,
    fit_and_save,
    load_model,
)
from nextoffer.learning.factors import Factors
from nextoffer.learning.products import ItemPropensity
from nextoffer.learning.propensity import (
    base_rate,
    compare_classifiers,
    out_of_fold_scores,
    with_label,
)
from nextoffer.learning.segments import segment_customers, segment_profiles
from nextoffer.operators.features import customer_features, filter_purchases_before
from nextoffer.operators.metrics import compute_classifier_metrics
from nextoffer.session import checkpoint
from nextoffer.sources.storage import OutputFolder

DEFAULT_CLASSIFIER = Logistic()
CANDIDATE_CLASSIFIERS = (
    Forest(depth=4),
    Forest(depth=7),
    Neighbours(k=15),
    Neighbours(k=50),
)


def train_purchase_propensity(
    purchases: DataFrame,
    folder: str,
    cutoff: date,
    months: int,
    classifier: Classifier = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """Train and save a repeat-purchase classifier, write ``scores`` and report ROC AUC and F1."""
    output = OutputFolder(purchases.sparkSession, folder)
    purchases = checkpoint(purchases.select("customer_id", "installed_at", "cents"))
    training_data = checkpoint(
        with_label(customer_features(purchases, add_months(cutoff, -months), months))
    )
    fit_and_save(classifier, training_data, output)

    scored = load_model(output).score(
        with_label(customer_features(purchases, cutoff, months))
    )
    scores = output.write("scores", scored.select("customer_id", "label", "score"))
    metrics = compute_classifier_metrics(
        scores, threshold=base_rate(training_data)
    ).first()
    output.report("quality", metrics.asDict() if metrics else {})
    return scores


def cross_validate_propensity(
    customers: DataFrame,
    folder: str,
    folds: int = 5,
    classifier: Classifier = DEFAULT_CLASSIFIER,
) -> DataFrame:
    """Return out-of-fold scores and write per-fold ROC AUC and F1 to ``fold_quality``."""
    scores = out_of_fold_scores(with_label(customers), [classifier], folds).drop(
        "candidate"
    )
    metrics = compute_classifier_metrics(scores, ["fold"], base_rate(scores))
    OutputFolder(customers.sparkSession, folder).write("fold_quality", metrics)
    return scores


def select_propensity_model(
    customers: DataFrame,
    folder: str,
    candidates: Sequence[Classifier] = CANDIDATE_CLASSIFIERS,
    folds: int = 3,
) -> DataFrame:
    """Rank candidates by cross-validated ROC AUC, then F1; refit the best on all data and save it.

    Returns the written ``comparison`` table. Use ``load_model`` to load the selected model.
    """
    output = OutputFolder(customers.sparkSession, folder)
    labelled = checkpoint(with_label(customers))
    results = sorted(
        compare_classifiers(labelled, candidates, folds).collect(),
        key=lambda row: (-(row.auc or 0), -(row.f1 or 0), row.candidate),
    )
    best_classifier = candidates[results[0].candidate if results else 0]
    fit_and_save(best_classifier, labelled, output)

    comparison = output.spark.createDataFrame(
        [
            (
                rank,
                repr(candidates[row.candidate]),
                row.auc,
                row.auc_spread,
                row.f1,
                rank == 1,
            )
            for rank, row in enumerate(results, start=1)
        ],
        "place int, model string, auc double, auc_spread double, f1 double, selected boolean",
    )
    return output.write("comparison", comparison.coalesce(1))


def fit_item_propensity(
    purchases: DataFrame, cutoff: date, months: int
) -> tuple[ItemPropensity, DataFrame]:
    """Fit a per-product model and return it with customer features for scoring from ``cutoff``."""
    purchases = checkpoint(purchases.drop("subscription_id"))
    catalogue = filter_purchases_before(purchases, cutoff).select("item").distinct()
    training_data = customer_features(
        purchases, add_months(cutoff, -months), months, with_items=True
    )
    customers = customer_features(purchases, cutoff, months, with_items=True)
    return ItemPropensity.fit(training_data, catalogue), customers


def item_propensity(
    purchases: DataFrame, folder: str, cutoff: date, months: int
) -> DataFrame:
    """Write all customers' scores to ``item_scores`` and per-product ROC AUC to ``item_quality``."""
    output = OutputFolder(purchases.sparkSession, folder)
    model, customers = fit_item_propensity(purchases, cutoff, months)
    scores = output.write("item_scores", model.score(customers))
    output.write(
        "item_quality", compute_classifier_metrics(scores, ["item"]).drop("f1")
    )
    return scores


def build_latent_factor_offers(
    purchases: DataFrame, folder: str, top_n: int = 5
) -> DataFrame:
    """Write ``customer_factors`` and ``product_factors``; return each customer's top unowned products."""
    output = OutputFolder(purchases.sparkSession, folder)
    factors = Factors.fit(purchases)
    output.write("product_factors", factors.products)
    output.write("customer_factors", factors.customer_factors())
    return factors.offers(top_n)


def customer_segments(
    customers: DataFrame, folder: str, num_segments: int = 6
) -> DataFrame:
    """Write segment assignments to ``segments`` and per-segment summaries to ``segment_profiles``."""
    output = OutputFolder(customers.sparkSession, folder)
    segmented = output.write("segments", segment_customers(customers, num_segments))
    output.write("segment_profiles", segment_profiles(segmented))
    return segmented.select("customer_id", "segment", "distance")
