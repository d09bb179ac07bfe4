"""Subscription contract values, tenures and renewal schedules."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from nextoffer.functions.billing import period_months
from nextoffer.functions.dates import (
    in_month_window,
    start_of_day,
    month_diff,
    shift_months,
)
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint

# Maps each tenure column to its (start, end) timestamp columns.
TENURE_DATE_COLUMNS = {
    "customer_months": ("first_service_at", "installed_at"),
    "active_months": ("installed_at", "deactivated_at"),
    "term_months": ("installed_at", "ended_at"),
    "paused_months": ("deactivated_at", "reactivated_at"),
}


def with_tenures(records: DataFrame) -> DataFrame:
    """Add the tenure columns as calendar-month differences between each record's dates."""
    return records.withColumns(
        {
            name: month_diff(col(end), col(start))
            for name, (start, end) in TENURE_DATE_COLUMNS.items()
        }
    )


def contract_values(cleaned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate subscription count, monthly value and contract value by product and billing period."""
    period = period_months(col("billing_period"), rules).alias("period_months")
    return (
        cleaned.filter(col("item").isNotNull())
        .groupBy("item", period)
        .agg(count("*").alias("subscriptions"), F.sum("price").alias("monthly_value"))
        .withColumn("contract_value", col("monthly_value") * col("period_months"))
    )


def build_renewal_schedule(
    cleaned: DataFrame, start: date, months: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the renewals due in the ``months`` months beginning at ``start``.

    Dates are offset from the installation date, so month-end dates do not drift after a short month.
    Only renewal numbers that can fall in the window are generated, regardless of subscription age.
    """
    installed_at = col("installed_at")
    period = col("period")
    age = month_diff(start_of_day(start), installed_at)
    first_renewal = greatest(ceil(age / period), lit(1)).cast("int")
    last_renewal = floor((age + months) / period).cast("int")
    return (
        cleaned.withColumn("period", period_months(col("billing_period"), rules))
        .withColumn(
            "renewal_no",
            explode(
                when(
                    first_renewal <= last_renewal, sequence(first_renewal, last_renewal)
                )
            ),
        )
        .select(
            "source_order",
            "renewal_no",
            "subscription_id",
            shift_months(installed_at, col("renewal_no") * period).alias("renews_at"),
            (col("price") * period).alias("amount"),
        )
        .filter(in_month_window(col("renews_at"), start, months))
    )


def compute_price_and_spend(cleaned: DataFrame) -> DataFrame:
    """Return subscription prices and per-customer total spend in long format (``measure, value``)."""
    cleaned = checkpoint(cleaned.select("customer_id", "price"))
    prices = cleaned.select(lit("price").alias("measure"), col("price").alias("value"))
    spend = (
        cleaned.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("price").alias("value"))
        .select(lit("spend").alias("measure"), "value")
    )
    return prices.unionByName(spend)
