"""Queries that run the streaming jobs as backfills by replaying a stored feed to completion."""

from pyspark.sql import DataFrame, SparkSession

from nextoffer.functions.lists import as_json
from nextoffer.plans.incremental import Recommendations, TransitionCounts
from nextoffer.queries.cleaning import ACTIVE_SQL, PRICE_SQL, STATE_SQL
from nextoffer.queries.evaluation import NEW_PURCHASES_SQL
from nextoffer.queries.export_files import TYPED_LINES_SQL
from nextoffer.queries.histories import HISTORIES_SQL
from nextoffer.queries.inputs import REPLAY_BATCHES, export_folder
from nextoffer.queries.matrix import IMPORT_STORED_MATRIX_SQL, STORED_LISTS_SQL
from nextoffer.queries.training import COUNT_TRANSITIONS_SQL
from nextoffer.queries.updates import UPDATED_HISTORIES_SQL
from nextoffer.session import make_unique_path
from nextoffer.sources.tables import stored_matrix, subscription_updates, subscriptions
from nextoffer.streaming import updates
from nextoffer.streaming.exports import ExportLoader
from nextoffer.streaming.feeds import files_per_trigger, replay_as_stream

_UNUSED_COLUMNS = (
    "service_ref",
    "deactivated_at",
    "ended_at",
    "reactivated_at",
    "first_service_at",
)


def _replay_feed(feed: DataFrame) -> DataFrame:
    staging_dir = make_unique_path(feed.sparkSession, "feed")
    return replay_as_stream(feed.drop(*_UNUSED_COLUMNS), REPLAY_BATCHES, staging_dir)


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_feed(subscription_updates(spark, data_dir))


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and maintain totals per file and subscription state."""
    export_dir = export_folder(spark, data_dir)
    loader = ExportLoader(spark, make_unique_path(spark, "loaded"))
    loader.start(
        export_dir, files_per_trigger(spark, export_dir, REPLAY_BATCHES)
    ).awaitTermination()
    return loader.read()


STREAM_EXPORT_FILES_SQL = f"""
SELECT file_name, {STATE_SQL} AS state, count(*) AS records, count(*) FILTER (price > 0) AS paid,
       max(installed_at) AS latest_install
FROM ({TYPED_LINES_SQL}) GROUP BY ALL"""


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each subscription, including cancellations."""
    states = updates.SubscriptionStates(spark, make_unique_path(spark, "states"))
    states.start(_replay_updates(spark, data_dir)).awaitTermination()
    return states.read()


STREAM_SUBSCRIPTION_STATE_SQL = f"""
SELECT subscription_id, update_id, customer_id, item, {STATE_SQL} AS state, {PRICE_SQL} AS price,
       changed_at
FROM subscription_updates WHERE subscription_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY update_id DESC) = 1"""


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each customer's recommendations as streamed updates are applied to the export."""
    recommendations = Recommendations(
        stored_matrix(spark, data_dir), make_unique_path(spark, "published")
    )
    export = subscriptions(spark, data_dir)
    update_stream = _replay_updates(spark, data_dir)
    updates.start_rescoring_stream(
        recommendations, export, update_stream
    ).awaitTermination()
    return recommendations.read().withColumn("recs", as_json("recs"))


STREAM_RECOMMENDATIONS_SQL = f"""
SELECT customer_id, history_key, to_json(recs)::VARCHAR AS recs
FROM ({UPDATED_HISTORIES_SQL}) JOIN ({STORED_LISTS_SQL}) USING (history_key)"""


def stream_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update transition counts from the streamed export; new records can retract earlier counts."""
    counts = TransitionCounts(spark, make_unique_path(spark, "counts"))
    updates.start_transition_count_stream(
        counts, _replay_feed(subscriptions(spark, data_dir))
    ).awaitTermination()
    return counts.read().withColumn("prefix", as_json("prefix"))


STREAM_TRANSITION_COUNTS_SQL = (
    f"SELECT level, prefix, next_item, n FROM ({COUNT_TRANSITIONS_SQL})"
)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, inactive and late updates per day and product, deduplicating redeliveries."""
    activity = updates.DailyActivity(spark, make_unique_path(spark, "activity"))
    activity.start(_replay_updates(spark, data_dir)).awaitTermination()
    return activity.read()


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT changed_at::DATE AS day, item, count(*) AS updates,
       count(*) FILTER ({ACTIVE_SQL} AND {PRICE_SQL} > 0) AS active_paid,
       count(*) FILTER (NOT {ACTIVE_SQL}) AS inactive,
       count(*) FILTER (delivered_at > changed_at + INTERVAL 24 HOUR) AS late
FROM (SELECT DISTINCT * FROM subscription_updates) WHERE item IS NOT NULL GROUP BY ALL"""


def stream_offer_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first new purchase and its rank in the stored matrix."""
    hits = updates.OfferHits(
        subscriptions(spark, data_dir),
        stored_matrix(spark, data_dir),
        make_unique_path(spark, "hits"),
    )
    hits.start(_replay_updates(spark, data_dir)).awaitTermination()
    return hits.read()


STREAM_OFFER_HITS_SQL = f"""
SELECT customer_id, update_id, item, changed_at, rank
FROM ({NEW_PURCHASES_SQL}) JOIN ({HISTORIES_SQL}) USING (customer_id)
LEFT JOIN ({IMPORT_STORED_MATRIX_SQL}) USING (history_key, item)
WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id) = 1"""
