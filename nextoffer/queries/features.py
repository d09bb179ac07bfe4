"""Queries for booking counts, the customer feature table and feature analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextoffer.functions.dates import add_months, in_month_window
from nextoffer.operators import features
from nextoffer.operators.correlation import kendall_tau
from nextoffer.plans import modelling_tables
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import CENTS_SQL, CLEANED_SQL
from nextoffer.queries.inputs import CUTOFF, WINDOW_MONTHS
from nextoffer.session import make_unique_path
from nextoffer.sources import tables

ROLLING_CUTOFFS = tuple(add_months(date(2016, 5, 1), months) for months in range(12))

IN_WINDOW_SQL = "installed_at >= '2017-01-01' AND installed_at < '2017-07-01'"
PURCHASES_SQL = f"""
SELECT * FROM ({CLEANED_SQL})
WHERE customer_id IS NOT NULL AND item IS NOT NULL AND installed_at IS NOT NULL"""


def filter_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported records with an installation date in the booking window."""
    return (
        tables.subscriptions(spark, data_dir)
        .filter(in_month_window(col("installed_at"), CUTOFF, WINDOW_MONTHS))
        .select("source_order", "customer_id", "item", "installed_at")
    )


FILTER_MONTH_WINDOW_SQL = f"""
SELECT source_order, customer_id, item, installed_at FROM subscriptions WHERE {IN_WINDOW_SQL}"""


def _store_booking_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cleaned = inputs.cleaned(spark, data_dir)
    output_dir = make_unique_path(spark, "bookings")
    return modelling_tables.store_booking_counts(
        cleaned, output_dir, CUTOFF, WINDOW_MONTHS
    )


def one_hot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases in the booking window, with a row per customer and a column per product."""
    wide_counts, _ = _store_booking_counts(spark, data_dir)
    return wide_counts


def booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases in the booking window by customer and product, including zero counts."""
    _, long_counts = _store_booking_counts(spark, data_dir)
    return long_counts


BOOKING_COUNTS_SQL = f"""
WITH booked AS (SELECT * FROM ({CLEANED_SQL}) WHERE item IS NOT NULL AND {IN_WINDOW_SQL}),
cells AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT item) FROM booked)) AS item
    FROM (SELECT DISTINCT customer_id FROM booked WHERE customer_id IS NOT NULL)
)
SELECT customer_id, item, count(source_order) AS bought
FROM cells LEFT JOIN booked USING (customer_id, item) GROUP BY ALL"""


def rolling_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill booking counts for twelve monthly cut-offs; each can be recomputed independently."""
    cleaned = inputs.cleaned(spark, data_dir)
    output_dir = make_unique_path(spark, "rolling")
    return modelling_tables.backfill_booking_counts(
        cleaned, output_dir, ROLLING_CUTOFFS, WINDOW_MONTHS
    )


ROLLING_BOOKING_COUNTS_SQL = f"""
SELECT cutoff::DATE AS cutoff, customer_id, item, count(*) AS bought
FROM (SELECT *, unnest(generate_series(DATE '2016-05-01', DATE '2017-04-01', INTERVAL 1 MONTH))
          AS cutoff
      FROM ({PURCHASES_SQL}))
WHERE installed_at >= cutoff AND installed_at < cutoff + INTERVAL 6 MONTH GROUP BY ALL"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return customer features as of the cut-off, with booking-window purchase counts."""
    cleaned = inputs.cleaned(spark, data_dir)
    output_dir = make_unique_path(spark, "features")
    return modelling_tables.store_customer_features(
        cleaned, output_dir, CUTOFF, WINDOW_MONTHS
    )


CUSTOMER_FEATURES_SQL = f"""
WITH purchases AS ({PURCHASES_SQL}), later AS (
    SELECT customer_id, count(*) AS n FROM purchases WHERE {IN_WINDOW_SQL} GROUP BY customer_id
)
SELECT customer_id, count(*) AS owned, count(*) FILTER (installed_at >= '2016-01-01') AS recent,
       sum({CENTS_SQL})::BIGINT AS spend_cents,
       datediff('month', min(installed_at), DATE '2017-01-01')::INT AS tenure_months,
       datediff('month', max(installed_at), DATE '2017-01-01')::INT AS idle_months,
       coalesce(max(n), 0) AS bought
FROM purchases LEFT JOIN later USING (customer_id)
WHERE installed_at < '2017-01-01' GROUP BY customer_id"""


def band_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin customers by each feature's quartiles and compute the purchase rate per bin."""
    return features.band_uptake(inputs.customers(spark, data_dir))


BAND_UPTAKE_SQL = f"""
WITH long AS (
    UNPIVOT ({CUSTOMER_FEATURES_SQL}) ON owned, recent, spend_cents, tenure_months, idle_months
    INTO NAME feature VALUE value
), curves AS (
    SELECT feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS cuts FROM long GROUP BY ALL
)
SELECT feature, 1 + len(list_filter(cuts, lambda cut: cut <= value))::INT AS band,
       min(value) AS low, max(value) AS high, count(*) AS customers,
       count(*) FILTER (bought > 0) AS buyers, avg((bought > 0)::INT) AS rate
FROM long JOIN curves USING (feature) GROUP BY ALL"""


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall's tau-b for the features and the booking-window purchase count."""
    correlations = kendall_tau(
        inputs.customers(spark, data_dir), [*features.FEATURES, "bought"]
    )
    return correlations.withColumnRenamed("n", "customers")
