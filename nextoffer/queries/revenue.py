"""Queries for prices, billing periods, tenures, renewals and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextoffer.functions import dates
from nextoffer.functions.billing import period_months
from nextoffer.operators import percentiles, retention, revenue
from nextoffer.operators.cleaning import with_price
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import (
    CENTS_SQL,
    CLEANED_SQL,
    EXCLUDED_SQL,
    ITEM_SQL,
    PRICED_SQL,
)
from nextoffer.session import checkpoint
from nextoffer.sources.tables import subscriptions

CURVE_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
POST_EXPORT_DATE = date(2017, 11, 1)
RENEWAL_MONTHS = 5

PERIOD_SQL = """CASE billing_period WHEN 'Trienal' THEN 36 WHEN 'Anual' THEN 12
    WHEN 'Semestral' THEN 6 WHEN 'Trimestral' THEN 3 ELSE 1 END"""


def percentile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated percentiles of subscription price and customer spend."""
    measures = revenue.compute_price_and_spend(inputs.cleaned(spark, data_dir))
    return percentiles.compute_percentiles(
        measures, "value", (0, *CURVE_PERCENTILES, 100), by=["measure"]
    )


PERCENTILE_CUTS_SQL = f"""
WITH cleaned AS ({CLEANED_SQL}), measures AS (
    SELECT 'price' AS measure, price AS value FROM cleaned
    UNION ALL
    SELECT 'spend', sum(price) FROM cleaned WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT measure, unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS percentile,
       unnest(quantile_cont(value, [0, .01, .05, .1, .25, .5, .75, .9, .95, .99, 1])) AS cut,
       count(*) AS n
FROM measures GROUP BY measure"""


def approx_percentile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per product in a single pass over the full export."""
    priced = with_price(subscriptions(spark, data_dir).filter(col("item").isNotNull()))
    return percentiles.compute_approx_percentiles(
        priced, "price", CURVE_PERCENTILES, by=["item"]
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exported record to a price band by quartile."""
    prices = with_price(subscriptions(spark, data_dir)).select("source_order", "price")
    return percentiles.with_band(prices, "price")


PRICE_BANDS_SQL = f"""
SELECT source_order, price,
       CASE WHEN price IS NOT NULL THEN 1 + len(list_filter(cuts, lambda cut: cut <= price))
       END::INT AS band
FROM (SELECT *, quantile_cont(price, [0.25, 0.5, 0.75]) OVER () AS cuts FROM ({PRICED_SQL}))"""


def assign_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned subscription to a price band using per-product quartiles."""
    records_with_item = inputs.cleaned(spark, data_dir).filter(col("item").isNotNull())
    prices = checkpoint(records_with_item.select("item", "source_order", "price"))
    return percentiles.with_band(prices, "price", by=["item"])


ASSIGN_BAND_SQL = f"""
SELECT item, source_order, price, 1 + len(list_filter(cuts, lambda cut: cut <= price))::INT AS band
FROM (SELECT *, quantile_cont(price, [0.25, 0.5, 0.75]) OVER (PARTITION BY item) AS cuts
      FROM ({CLEANED_SQL}) WHERE item IS NOT NULL)"""


def contract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract value by product and billing period."""
    return revenue.contract_values(inputs.cleaned(spark, data_dir))


CONTRACT_VALUES_SQL = f"""
SELECT item, {PERIOD_SQL} AS period_months, count(*) AS subscriptions, sum(price) AS monthly_value,
       sum(price * {PERIOD_SQL}) AS contract_value
FROM ({CLEANED_SQL}) WHERE item IS NOT NULL GROUP BY ALL"""


def renewal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewals due in the months after the export, with their amounts."""
    return revenue.build_renewal_schedule(
        inputs.cleaned(spark, data_dir), POST_EXPORT_DATE, RENEWAL_MONTHS
    )


RENEWAL_SCHEDULE_SQL = f"""
SELECT source_order, renewal_no, subscription_id,
       installed_at + to_months(renewal_no * period) AS renews_at, price * period AS amount
FROM (
    SELECT unnest(range(1, datediff('month', installed_at, DATE '2018-04-01') // period + 1))::INT
        AS renewal_no, *
    FROM (SELECT *, {PERIOD_SQL} AS period FROM ({CLEANED_SQL}))
)
WHERE renews_at >= '2017-11-01' AND renews_at < '2018-04-01'"""


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves per product by subscription age in months."""
    return retention.compute_survival_curves(
        subscriptions(spark, data_dir), POST_EXPORT_DATE
    )


LIFETIMES_SQL = f"""
SELECT {ITEM_SQL} AS item, CASE WHEN price > 0 THEN {CENTS_SQL} END AS cents, installed_at,
       CASE WHEN reactivated_at >= deactivated_at AND reactivated_at < '2017-11-01' THEN NULL
            WHEN deactivated_at < '2017-11-01' THEN deactivated_at END AS stopped_at
FROM (FROM ({PRICED_SQL})
      QUALIFY source_order = max(source_order) OVER (PARTITION BY subscription_id))
WHERE subscription_id IS NOT NULL AND item IS NOT NULL AND NOT {EXCLUDED_SQL} AND cents > 0
  AND installed_at < '2017-11-01' AND coalesce(deactivated_at >= installed_at, true)"""
SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH ages AS (
    SELECT *, datediff('month', installed_at, coalesce(stopped_at, DATE '2017-11-01')) AS age
    FROM ({LIFETIMES_SQL})
), months AS (
    SELECT item, age_months, count(*) AS at_risk,
           count(stopped_at) FILTER (age = age_months) AS stopped
    FROM (SELECT *, unnest(range(age + 1))::INT AS age_months FROM ages)
    GROUP BY item, age_months HAVING min(age) = age_months
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY item ORDER BY age_months) AS survival
FROM months"""


def recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new, churned and total monthly recurring revenue (MRR) per product and month."""
    return retention.compute_recurring_revenue(
        subscriptions(spark, data_dir), POST_EXPORT_DATE
    )


RECURRING_REVENUE_SQL = f"""
WITH gains AS (
    SELECT item, date_trunc('month', installed_at)::DATE AS month, sum(cents) AS gained
    FROM ({LIFETIMES_SQL}) GROUP BY ALL
), losses AS (
    SELECT item, date_trunc('month', stopped_at)::DATE AS month, sum(cents) AS lost
    FROM ({LIFETIMES_SQL}) WHERE stopped_at IS NOT NULL GROUP BY ALL
)
SELECT item, month, coalesce(gained, 0)::BIGINT AS gained_cents,
       coalesce(lost, 0)::BIGINT AS lost_cents,
       (sum(gained_cents - lost_cents) OVER (PARTITION BY item ORDER BY month))::BIGINT
           AS running_cents
FROM gains FULL JOIN losses USING (item, month)"""


def tenure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar months between each exported record's lifecycle dates."""
    records = revenue.with_tenures(subscriptions(spark, data_dir))
    return records.select("source_order", *revenue.TENURE_DATE_COLUMNS)


TENURE_MONTHS_SQL = """
SELECT source_order, datediff('month', first_service_at, installed_at)::INT AS customer_months,
       datediff('month', installed_at, deactivated_at)::INT AS active_months,
       datediff('month', installed_at, ended_at)::INT AS term_months,
       datediff('month', deactivated_at, reactivated_at)::INT AS paused_months
FROM subscriptions"""


def month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's age in calendar months at the cutoff (negative if installed later)."""
    age = dates.month_diff(dates.start_of_day(inputs.CUTOFF), col("installed_at"))
    return subscriptions(spark, data_dir).select(
        "source_order", age.alias("age_months")
    )


MONTH_DIFF_SQL = """
SELECT source_order, datediff('month', installed_at, DATE '2017-01-01')::INT AS age_months
FROM subscriptions"""


def billing_period_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's billing period label to its length in months."""
    months = period_months(col("billing_period")).alias("period_months")
    return subscriptions(spark, data_dir).select(
        "source_order", "billing_period", months
    )


BILLING_PERIOD_MONTHS_SQL = f"""
SELECT source_order, billing_period, {PERIOD_SQL} AS period_months FROM subscriptions"""


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end of each record's first billing period."""
    period_end = dates.shift_months(
        col("installed_at"), period_months(col("billing_period"))
    )
    return subscriptions(spark, data_dir).select(
        "source_order", period_end.alias("first_renewal_at")
    )


SHIFT_MONTHS_SQL = f"""
SELECT source_order, installed_at + to_months({PERIOD_SQL}) AS first_renewal_at
FROM subscriptions"""
