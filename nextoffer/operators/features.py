"""Build the feature table and measure how well each feature separates buyers from non-buyers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, when

from nextoffer.functions.dates import add_months, start_of_day, month_diff
from nextoffer.functions.parsing import parse_cents
from nextoffer.operators.percentiles import QUARTILES, with_band
from nextoffer.session import checkpoint

FEATURES = ("owned", "recent", "spend_cents", "tenure_months", "idle_months")
LOOK_BACK_MONTHS = 12


def get_complete_purchases(cleaned: DataFrame) -> DataFrame:
    """Return rows with a non-null customer, product and timestamp, priced in integer ``cents``."""
    if "monthly_price" in cleaned.columns:
        cents = parse_cents(col("monthly_price"))
    else:
        cents = (col("price").cast("decimal(12,2)") * 100).cast("long")
    return cleaned.dropna(subset=["customer_id", "item", "installed_at"]).select(
        "customer_id", "subscription_id", "item", "installed_at", cents.alias("cents")
    )


def filter_purchases_before(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Keep purchases installed before ``cutoff``."""
    return purchases.filter(col("installed_at") < start_of_day(cutoff))


def customer_features(
    purchases: DataFrame, cutoff: date, months: int, with_items: bool = False
) -> DataFrame:
    """Compute point-in-time features for each customer with a purchase before ``cutoff``.

    Features use only earlier purchases; ``bought`` counts those in the following ``months``.
    ``with_items`` adds the corresponding product sets as ``owned_items`` and ``bought_items``.
    """
    installed_at = col("installed_at")
    cutoff_ts = start_of_day(cutoff)
    is_prior = installed_at < cutoff_ts
    is_recent = is_prior & (
        installed_at >= start_of_day(add_months(cutoff, -LOOK_BACK_MONTHS))
    )

    def get_if_prior(name: str) -> Column:
        return when(is_prior, col(name))

    aggregations = [
        count_if(is_prior).alias("owned"),
        count_if(is_recent).alias("recent"),
        F.sum(get_if_prior("cents")).alias("spend_cents"),
        month_diff(cutoff_ts, F.min(get_if_prior("installed_at"))).alias(
            "tenure_months"
        ),
        month_diff(cutoff_ts, F.max(get_if_prior("installed_at"))).alias("idle_months"),
        count_if(~is_prior).alias("bought"),
    ]
    if with_items:
        aggregations += [
            collect_set(get_if_prior("item")).alias("owned_items"),
            collect_set(when(~is_prior, col("item"))).alias("bought_items"),
        ]
    return (
        purchases.filter(installed_at < start_of_day(add_months(cutoff, months)))
        .groupBy("customer_id")
        .agg(*aggregations)
        .filter(col("owned") > 0)
    )


def band_uptake(
    customers: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute the value range and conversion rate per feature and percentile band."""
    histogram = checkpoint(
        customers.unpivot("bought", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("customers"), count_if(col("bought") > 0).alias("buyers"))
    )
    return (
        with_band(histogram, "value", percentiles, by=["feature"], weight="customers")
        .groupBy("feature", "band")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("customers").alias("customers"),
            F.sum("buyers").alias("buyers"),
        )
        .withColumn("rate", col("buyers") / col("customers"))
    )
