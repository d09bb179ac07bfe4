"""Model training and scoring queries for the booking window.

Forecasting models train only on data before the cut-off. Cross-validation holds out customers
instead.
"""

from pyspark.sql import DataFrame, SparkSession

from nextoffer.learning import churn, neighbours, next_item
from nextoffer.operators.features import filter_purchases_before
from nextoffer.plans import learning
from nextoffer.queries.inputs import CUTOFF, WINDOW_MONTHS, customers, purchases
from nextoffer.session import make_unique_path
from nextoffer.sources import tables


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the previous window, then predict repurchase probabilities."""
    output_dir = make_unique_path(spark, "propensity")
    return learning.train_purchase_propensity(
        purchases(spark, data_dir), output_dir, CUTOFF, WINDOW_MONTHS
    )


def cross_validate_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold repurchase scores from stratified five-fold cross-validation."""
    output_dir = make_unique_path(spark, "folds")
    return learning.cross_validate_propensity(customers(spark, data_dir), output_dir)


def select_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate random forest and nearest-neighbour classifiers and save the best model."""
    output_dir = make_unique_path(spark, "selection")
    return learning.select_propensity_model(customers(spark, data_dir), output_dir)


def item_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying each product in the booking window."""
    output_dir = make_unique_path(spark, "item-propensity")
    return learning.item_propensity(
        purchases(spark, data_dir), output_dir, CUTOFF, WINDOW_MONTHS
    )


def propensity_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of customer and ownership features for each product's propensity."""
    model, scored = learning.fit_item_propensity(
        purchases(spark, data_dir), CUTOFF, WINDOW_MONTHS
    )
    return model.importance(scored)


def next_item_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's top three next products, including for unseen histories."""
    return next_item.predict_next_items(
        filter_purchases_before(purchases(spark, data_dir), CUTOFF)
    )


def latent_factor_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unowned products per customer using latent customer and product factors."""
    training_purchases = filter_purchases_before(purchases(spark, data_dir), CUTOFF)
    return learning.build_latent_factor_offers(
        training_purchases, make_unique_path(spark, "factors")
    )


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours on scaled features, for look-alike offers."""
    return neighbours.find_similar_customers(customers(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six segments and return the distance to its centroid."""
    return learning.customer_segments(
        customers(spark, data_dir), make_unique_path(spark, "segments")
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active subscription's churn probability in the booking window."""
    return churn.churn_propensity(
        tables.subscriptions(spark, data_dir), CUTOFF, WINDOW_MONTHS
    )
