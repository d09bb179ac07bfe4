"""Sparse log-linear model of each product's purchase probability within a time window.

A customer's purchase rate for a product has three factors: their expected purchase count, their
similarity to the product's buyers, and the product's lift given the items they own. The first has
one coefficient per feature. The others are stored as tables with one row per product and per
observed product pair, so the model scales to any catalogue size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    md5,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    zeroifnull,
)

from nextoffer.learning.logistic import fit_logistic
from nextoffer.learning.scaling import log_features
from nextoffer.operators.features import FEATURES
from nextoffer.operators.joins import lookup_join, cross_join_products
from nextoffer.session import checkpoint

# Estimates are shrunk towards the population average by a prior worth this many purchases.
PRIOR_PURCHASES = 30
_RIDGE = 0.01


@dataclass(frozen=True)
class ItemPropensity:
    """Fitted per-item purchase propensity model.

    ``products`` has one row per ``item`` with its ``intercept``, its ``slopes`` on the log features
    and its ``dilution``, the log-lift penalty that owning it applies to every product. ``pairs``
    holds the offsetting ``boost`` for each ``item`` bought by owners of ``owned_item``.
    """

    products: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(cls, customers: DataFrame, catalogue: DataFrame) -> "ItemPropensity":
        """Fit each ``item`` in ``catalogue`` from customer features and owned and bought items."""
        customers = checkpoint(customers)
        catalogue = checkpoint(catalogue)
        purchases = customers.select(
            "customer_id", *FEATURES, explode("bought_items").alias("item")
        )
        purchases = lookup_join(
            purchases, catalogue, ["item"], "left_semi", facts_stored=True
        )
        purchases = checkpoint(purchases)
        num_items = catalogue.count()
        slopes, intercept = _fit_activity(customers, purchases)
        products = checkpoint(
            _feature_terms(purchases, catalogue, num_items, slopes, intercept)
        )

        # Attribute each observed or expected purchase equally to the products its buyer owned.
        expected = least(exp(intercept + _dot(log_features(), slopes)), lit(num_items))
        owned_items = _explode_owned_items(
            customers.withColumn("expected", expected), "customer_id", "expected"
        )
        attributions = lookup_join(
            owned_items, purchases.drop(*FEATURES), ["customer_id"], facts_stored=True
        )
        attributions = attributions.groupBy("owned_item", "item").agg(
            F.sum("part").alias("credit")
        )
        pairs = lookup_join(attributions, products.select("item", "share"), ["item"])
        boost = log1p(col("credit") / PRIOR_PURCHASES / col("share")).alias("boost")
        dilutions = owned_items.groupBy(col("owned_item").alias("item")).agg(
            log1p(F.sum(col("part") * col("expected")) / PRIOR_PURCHASES).alias(
                "dilution"
            )
        )
        return cls(
            checkpoint(
                products.join(dilutions, "item", "left").fillna(0.0, ["dilution"])
            ),
            checkpoint(pairs.select("owned_item", "item", boost)),
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Return the purchase label and predicted probability for each customer and product.

        Lifts are computed once per distinct set of owned products.
        """
        basket_key = md5(to_json(sort_array("owned_items")))
        customers = checkpoint(customers.withColumn("basket", basket_key))
        owned_items = checkpoint(
            _explode_owned_items(customers.dropDuplicates(["basket"]), "basket")
        )

        def average_over_owned(
            df: DataFrame, value_col: str, *group_cols: str
        ) -> DataFrame:
            joined = lookup_join(owned_items, df, ["owned_item"], facts_stored=True)
            return checkpoint(
                joined.groupBy(*group_cols).agg(
                    F.sum(col("part") * col(value_col)).alias(value_col)
                )
            )

        dilutions = average_over_owned(self._dilutions(), "dilution", "basket")
        boosts = average_over_owned(self.pairs, "boost", "basket", "item")
        customer_terms = lookup_join(
            customers.drop("owned_items"),
            dilutions,
            ["basket"],
            "left",
            facts_stored=True,
        )
        item_terms = self.products.select("item", "intercept", "slopes")
        customer_items = cross_join_products(
            customer_terms, item_terms, boosts, ["basket"]
        )

        linear_term = sum(
            col("slopes")[i] * value for i, value in enumerate(log_features())
        )
        log_lift = zeroifnull("boost") - zeroifnull("dilution")
        return customer_items.select(
            "customer_id",
            "item",
            array_contains("bought_items", col("item")).cast("int").alias("label"),
            (-expm1(-exp(col("intercept") + linear_term + log_lift))).alias("score"),
        )

    def importance(self, customers: DataFrame) -> DataFrame:
        """Compute per-product feature importance over ``customers``.

        ``effect`` is the change in the log purchase rate per standard deviation of an input, and
        ``importance`` its share of the product's absolute effects. Every product has a row for each
        feature and each owned product, since dilution also applies to unobserved product pairs.
        """
        customers = checkpoint(customers)
        num_customers, *stddevs = customers.agg(
            count("*"), *map(stddev_pop, log_features())
        ).first()
        feature_effects = [
            struct(
                lit(name).alias("feature"),
                (col("slopes")[i] * (stddev or 0.0)).alias("effect"),
            )
            for i, (name, stddev) in enumerate(zip(FEATURES, stddevs))
        ]
        mean, mean_square = (
            F.sum(F.pow("part", power)) / max(num_customers, 1) for power in (1, 2)
        )
        stddev = sqrt(greatest(mean_square - mean**2, lit(0.0))).alias("spread")
        ownership_stats = (
            _explode_owned_items(customers).groupBy("owned_item").agg(stddev)
        )
        # Repartition first: the cross join expands each of these few rows to one per product.
        num_partitions = int(
            customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ownership_stats = checkpoint(
            ownership_stats.join(self._dilutions(), "owned_item").repartition(
                num_partitions
            )
        )

        all_pairs = cross_join_products(ownership_stats, self.products.select("item"))
        pairs = lookup_join(
            all_pairs, self.pairs, ["owned_item", "item"], "left", facts_stored=True
        )
        pair_effects = pairs.select(
            "item",
            concat(lit("owns "), "owned_item").alias("feature"),
            ((zeroifnull("boost") - col("dilution")) * col("spread")).alias("effect"),
        )
        abs_effect = F.abs("effect")
        item_window = Window.partitionBy("item")
        return pair_effects.union(
            self.products.select("item", inline(array(*feature_effects)))
        ).withColumns(
            {
                "importance": coalesce(
                    try_divide(abs_effect, F.sum(abs_effect).over(item_window)), lit(0)
                ),
                "place": row_number().over(
                    item_window.orderBy(abs_effect.desc(), "feature")
                ),
            }
        )

    def _dilutions(self) -> DataFrame:
        return self.products.select(col("item").alias("owned_item"), "dilution")


def _explode_owned_items(customers: DataFrame, *columns: str) -> DataFrame:
    item_weight = try_divide(lit(1), size("owned_items")).alias("part")
    return customers.select(
        *columns, item_weight, explode("owned_items").alias("owned_item")
    )


def _feature_terms(
    purchases: DataFrame,
    catalogue: DataFrame,
    num_items: int,
    global_slopes: list[float],
    global_intercept: float,
) -> DataFrame:
    """Compute each product's purchase ``share`` and its log-rate ``intercept`` and ``slopes``.

    A product's slopes differ from the global slopes by the linear discriminant of its buyers
    against all buyers, which needs only their feature means.
    """
    features = log_features()
    covariance_exprs = [zeroifnull(covar_pop(x, y)) for x in features for y in features]
    mean_exprs = [zeroifnull(avg(value)) for value in features]
    moments = purchases.agg(count("*"), array(*mean_exprs), array(*covariance_exprs))
    num_purchases, means, covariance = moments.first()
    covariance = np.reshape(covariance, (len(features), -1))
    precision = np.linalg.inv(covariance + _RIDGE * np.eye(len(features)))

    centred_sums = [
        F.sum(value - mean).alias(name)
        for name, value, mean in zip(FEATURES, features, means)
    ]
    num_buyers = zeroifnull("buyers")
    mean_diffs = [
        zeroifnull(name) / (num_buyers + PRIOR_PURCHASES) for name in FEATURES
    ]
    slope_offsets = [_dot(mean_diffs, row) for row in precision.tolist()]
    share = (num_buyers + 0.5) / (num_purchases + 0.5 * num_items)
    intercept = (
        global_intercept
        + log(share)
        - _dot(slope_offsets, means)
        - _dot(slope_offsets, mean_diffs) / 2
    )
    slopes = array(
        *(offset + slope for offset, slope in zip(slope_offsets, global_slopes))
    )
    item_stats = purchases.groupBy("item").agg(
        count("*").alias("buyers"), *centred_sums
    )
    return catalogue.join(item_stats, "item", "left").select(
        "item",
        share.alias("share"),
        intercept.alias("intercept"),
        slopes.alias("slopes"),
    )


def _fit_activity(
    customers: DataFrame, purchases: DataFrame
) -> tuple[list[float], float]:
    """Fit the slopes and intercept of a customer's log expected purchase count.

    Each customer contributes one negative example, plus one positive example per product bought,
    so the fitted odds equal the expected count.
    """
    examples = (
        customers.select(*FEATURES, lit(0).alias("label"))
        .union(purchases.select(*FEATURES, lit(1)))
        .groupBy(*FEATURES, "label")
        .agg(count("*").alias("weight"))
        .withColumn("features", array_to_vector(array(*log_features())))
    )
    model = fit_logistic(examples, len(FEATURES))
    return model.coefficients.toArray().tolist(), model.intercept


def _dot(columns: list[Column], factors: list[Column] | list[float]) -> Column:
    return sum(column * factor for column, factor in zip(columns, factors))
