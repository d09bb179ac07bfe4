"""Churn prediction for active subscriptions."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, when

from nextoffer.functions.billing import period_months
from nextoffer.functions.dates import (
    add_months,
    in_month_window,
    start_of_day,
    month_diff,
)
from nextoffer.learning.logistic import class_probabilities, fit_logistic
from nextoffer.operators.cleaning import last_records, with_price
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint

_HASHED_FEATURES = 4096


def churn_propensity(
    records: DataFrame, cutoff: date, months: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the window's churn label and probability for each subscription active at ``cutoff``.

    The model is trained on the window of the same length ending at ``cutoff``. Status is excluded
    from the features because it would leak the label.
    """
    latest = with_price(last_records(records))
    period = period_months(col("billing_period"), rules).cast("string").alias("period")
    time_cols = ["installed_at", "deactivated_at", "first_service_at"]
    latest = checkpoint(
        latest.select("subscription_id", "item", "price", period, *time_cols)
    )

    train_df = _active_subscription_features(
        latest, add_months(cutoff, -months), months
    ).withColumn("weight", lit(1))
    model = fit_logistic(train_df, _HASHED_FEATURES, penalty=0.03)
    scored = model.transform(_active_subscription_features(latest, cutoff, months))
    return scored.select(
        "subscription_id", "label", class_probabilities()[1].alias("score")
    )


def _active_subscription_features(
    latest: DataFrame, cutoff: date, months: int
) -> DataFrame:
    cutoff_ts = start_of_day(cutoff)
    end_ts = col("deactivated_at")
    numeric_features = {
        "log_price": _safe_log1p(col("price")),
        "log_age": _safe_log1p(month_diff(cutoff_ts, col("installed_at"))),
        "log_customer_age": _safe_log1p(
            month_diff(cutoff_ts, coalesce("first_service_at", "installed_at"))
        ),
    }
    active_df = (
        latest.filter(
            (col("installed_at") < cutoff_ts)
            & (end_ts.isNull() | (end_ts >= cutoff_ts))
        )
        .withColumn(
            "label", when(in_month_window(end_ts, cutoff, months), 1).otherwise(0)
        )
        .withColumns(numeric_features)
    )
    hasher = FeatureHasher(
        inputCols=["item", "period", *numeric_features],
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    return hasher.transform(active_df)


def _safe_log1p(value: Column) -> Column:
    """Return ln(1 + x), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))
