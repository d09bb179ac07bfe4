"""Subscription lifetimes, survival curves and monthly recurring revenue (MRR)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    product,
    trunc,
    when,
)

from nextoffer.functions.dates import start_of_day, month_diff
from nextoffer.functions.parsing import parse_cents
from nextoffer.operators.cleaning import last_records, filter_offerable
from nextoffer.rules import DEFAULT_RULES, Rules


def compute_lifetimes(
    records: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES, **extra_cols: Column
) -> DataFrame:
    """Return ``item, cents, started_at, stopped_at`` per paid subscription started before ``as_of``.

    Uses the latest record regardless of status. ``stopped_at`` is null for ongoing subscriptions,
    including reactivated ones. Records that stop before they start are excluded. ``extra_cols``
    adds columns derived from these. All columns are computed before the shuffle, so only those
    used downstream are shuffled.
    """
    cutoff = start_of_day(as_of)
    started_at = col("installed_at")
    deactivated_at = col("deactivated_at")
    is_reactivated = (
        (col("reactivated_at") >= deactivated_at) & (col("reactivated_at") < cutoff)
    ).eqNullSafe(True)
    lifetime_cols = {
        "cents": parse_cents(col("monthly_price")),
        "started_at": started_at,
        "stopped_at": when((deactivated_at < cutoff) & ~is_reactivated, deactivated_at),
    }
    # An excluded record still supersedes earlier ones, so null its item and filter after deduplication.
    is_eligible = (
        (started_at < cutoff)
        & (deactivated_at.isNull() | (deactivated_at >= started_at))
        & (col("cents") > 0)
    )
    item = when(is_eligible, col("item"))
    enriched = records.withColumns(lifetime_cols).withColumns(
        {"item": item, **extra_cols}
    )
    return (
        filter_offerable(last_records(enriched), rules)
        .filter(col("item").isNotNull())
        .select("item", *lifetime_cols, *extra_cols)
    )


def compute_survival_curves(
    records: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per product and subscription age in months.

    Ongoing subscriptions are right-censored at their current age, so recent ones add no bias.
    """
    age = month_diff(coalesce("stopped_at", start_of_day(as_of)), col("started_at"))
    item_window = Window.partitionBy("item")
    conditional_survival = 1 - col("stopped") / col("at_risk")
    return (
        compute_lifetimes(
            records, as_of, rules, age_months=age, has_stopped=isnotnull("stopped_at")
        )
        .groupBy("item", "age_months")
        .agg(count("*").alias("last_seen"), count_if("has_stopped").alias("stopped"))
        .withColumn(
            "at_risk", F.sum("last_seen").over(item_window.orderBy(desc("age_months")))
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(item_window.orderBy("age_months")),
        )
        .select("item", "age_months", "at_risk", "stopped", "survival")
    )


def compute_recurring_revenue(
    records: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute gained, lost and running MRR in cents for each product and month with a change."""
    is_start = col("event") == "started_at"
    cents = col("cents")
    net_change = col("gained_cents") - col("lost_cents")
    return (
        compute_lifetimes(records, as_of, rules)
        .unpivot(["item", "cents"], ["started_at", "stopped_at"], "event", "time")
        .filter(col("time").isNotNull())
        .groupBy("item", trunc("time", "month").alias("month"))
        .agg(
            F.sum(when(is_start, cents).otherwise(0)).alias("gained_cents"),
            F.sum(when(is_start, 0).otherwise(cents)).alias("lost_cents"),
        )
        .withColumn(
            "running_cents",
            F.sum(net_change).over(Window.partitionBy("item").orderBy("month")),
        )
    )
