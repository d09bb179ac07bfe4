"""Repeat-purchase interval statistics used to time offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, trunc, when

from nextoffer.functions.dates import month_diff
from nextoffer.operators.histories import (
    get_consecutive_purchases,
    get_first_purchases,
    purchase_order,
)
from nextoffer.operators.ordering import top_n_per_group
from nextoffer.operators.percentiles import compute_percentiles
from nextoffer.session import checkpoint


def purchase_gaps(cleaned: DataFrame) -> DataFrame:
    """Compute the mean and median gap in calendar months for each consecutive product pair."""
    gap, n = col("gap"), col("n")
    histogram = checkpoint(
        get_consecutive_purchases(cleaned)
        .dropna()
        .select(
            col("last_item").alias("item"),
            col("item").alias("next_item"),
            month_diff(col("installed_at"), col("last_at")).alias("gap"),
        )
        .groupBy("item", "next_item", "gap")
        .agg(count("*").alias("n"))
    )
    pair_keys = ["item", "next_item"]
    medians = compute_percentiles(histogram, "gap", [50], by=pair_keys, weight="n")
    return (
        histogram.groupBy(*pair_keys)
        .agg(
            F.sum(n).alias("pairs"),
            F.sum(when(gap == 0, n).otherwise(0)).alias("same_month"),
            (F.sum(gap * n) / F.sum(n)).alias("mean_months"),
        )
        .join(medians.select(*pair_keys, col("cut").alias("median_months")), pair_keys)
    )


def cohort_cross_sell(
    purchases: DataFrame, horizons: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Count customers who add a second product within each horizon, by cohort month and first product."""
    first_purchase_per_item = top_n_per_group(
        purchases, ["customer_id", "item"], purchase_order(), 1
    )
    first_item_at = F.min("installed_at")
    months_to_cross_sell = col("wait")
    second_item_at = F.max(when(col("slot") == 2, col("installed_at")))
    return (
        get_first_purchases(first_purchase_per_item, 2)
        .groupBy("customer_id")
        .agg(
            trunc(first_item_at, "month").alias("cohort"),
            min_by("item", "slot").alias("first_item"),
            month_diff(second_item_at, first_item_at).alias("wait"),
        )
        .groupBy("cohort", "first_item")
        .agg(
            count("*").alias("customers"),
            *[
                count_if(months_to_cross_sell <= months).alias(f"within_{months}")
                for months in horizons
            ],
            count(months_to_cross_sell).alias("ever"),
        )
    )
