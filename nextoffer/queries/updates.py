"""Incremental queries that apply the update feed in batches to tables built from the export."""

from pyspark.sql import DataFrame, SparkSession

from nextoffer.functions.lists import as_json
from nextoffer.plans.incremental import (
    Recommendations,
    TransitionCounts,
    records_from_export,
    records_from_updates,
    merge_updates,
)
from nextoffer.plans.preparation import store_timeline
from nextoffer.queries.cleaning import ACTIVE_SQL, CLEAN_RECORDS_SQL, PRICE_SQL
from nextoffer.queries.histories import HISTORIES_OF_CLEANED_SQL, HISTORIES_SQL
from nextoffer.queries.inputs import REPLAY_BATCHES
from nextoffer.queries.matrix import STORED_LISTS_SQL
from nextoffer.queries.training import TRANSITIONS_OF_HISTORIES_SQL, TRANSITIONS_SQL
from nextoffer.session import make_unique_path
from nextoffer.sources.tables import stored_matrix, subscription_updates, subscriptions
from nextoffer.streaming.feeds import split_into_batches


def merge_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and duplicate updates in arrival order and return the cleaned table."""
    updates_df = subscription_updates(spark, data_dir)
    batches = split_into_batches(updates_df, "delivered_at", REPLAY_BATCHES)
    return merge_updates(
        subscriptions(spark, data_dir), batches, make_unique_path(spark, "merged")
    )


MERGE_SUBSCRIPTION_UPDATES_SQL = f"""
WITH records AS (
    SELECT *, {PRICE_SQL} AS price, row_number() OVER (ORDER BY origin, record_id) AS source_order
    FROM (
        SELECT 'export' AS origin, source_order AS record_id, * EXCLUDE source_order
        FROM subscriptions
        UNION ALL BY NAME
        SELECT DISTINCT 'update' AS origin, update_id AS record_id, * FROM subscription_updates
    )
)
SELECT origin, record_id, subscription_id, customer_id, item, price, installed_at
FROM ({CLEAN_RECORDS_SQL})"""
UPDATED_HISTORIES_SQL = f"""
WITH cleaned AS ({MERGE_SUBSCRIPTION_UPDATES_SQL}) {HISTORIES_OF_CLEANED_SQL}"""


def update_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update transition counts for changed customers only and return the counts that changed."""
    counts = TransitionCounts(spark, make_unique_path(spark, "update-counts"))
    counts.apply(0, records_from_export(subscriptions(spark, data_dir)))
    counts.apply(1, records_from_updates(subscription_updates(spark, data_dir)))
    return counts.moved(1).withColumn("prefix", as_json("prefix"))


UPDATE_TRANSITION_COUNTS_SQL = f"""
WITH histories AS (SELECT *, 0 AS part FROM ({UPDATED_HISTORIES_SQL}))
SELECT level, to_json(prefix)::VARCHAR AS prefix, next_item, coalesce(old.n, 0) AS n_before,
       coalesce(new.n, 0) AS n_after
FROM ({TRANSITIONS_SQL}) old FULL JOIN ({TRANSITIONS_OF_HISTORIES_SQL}) new
    USING (level, prefix, next_item)
WHERE n_before <> n_after"""


def rescore_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore changed customers and return the recommendation inserts, updates and deletes."""
    recommendations = Recommendations(
        stored_matrix(spark, data_dir), make_unique_path(spark, "rescore")
    )
    recommendations.apply(0, records_from_export(subscriptions(spark, data_dir)))
    recommendations.apply(
        1, records_from_updates(subscription_updates(spark, data_dir))
    )
    return recommendations.actions(1)


RESCORE_CHANGED_CUSTOMERS_SQL = f"""
WITH lists AS ({STORED_LISTS_SQL}), old AS (
    SELECT customer_id, history_key AS old_key FROM ({HISTORIES_SQL}) JOIN lists USING (history_key)
), new AS (
    SELECT customer_id, history_key AS new_key, recs[1] AS top_item
    FROM ({UPDATED_HISTORIES_SQL}) JOIN lists USING (history_key)
)
SELECT customer_id,
       CASE WHEN old_key IS NULL THEN 'insert' WHEN new_key IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       old_key, new_key, top_item
FROM old FULL JOIN new USING (customer_id) WHERE old_key IS DISTINCT FROM new_key"""


def subscription_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each subscription's customer, product, state and price."""
    return store_timeline(
        subscription_updates(spark, data_dir), make_unique_path(spark, "timeline")
    )


SUBSCRIPTION_TIMELINE_SQL = f"""
WITH updates AS (
    SELECT DISTINCT subscription_id, update_id, changed_at, customer_id, item,
           {ACTIVE_SQL} AS active, {PRICE_SQL} AS price
    FROM subscription_updates WHERE subscription_id IS NOT NULL
), starts AS (
    SELECT * FROM updates WINDOW w AS (PARTITION BY subscription_id ORDER BY update_id)
    QUALIFY customer_id IS DISTINCT FROM lag(customer_id) OVER w
         OR item IS DISTINCT FROM lag(item) OVER w
         OR active IS DISTINCT FROM lag(active) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT subscription_id, (row_number() OVER v)::INT AS version, customer_id, item, active, price,
       changed_at AS valid_from, lead(changed_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY subscription_id ORDER BY update_id)"""
