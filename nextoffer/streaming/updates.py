"""Tables updated incrementally from a stream of subscription records.

Results are independent of arrival order, batch boundaries and redeliveries, and late data is never
dropped. That rules out watermarks, so state grows with the feed. The state is stored in the keyed
tables themselves, and each batch looks up only its own keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from nextoffer.functions.billing import is_active, is_active_paid, state_of
from nextoffer.functions.lists import item_position
from nextoffer.operators.cleaning import clean_subscriptions, with_price
from nextoffer.operators.evaluation import get_first_new_purchases, get_paid_updates
from nextoffer.operators.histories import build_histories
from nextoffer.operators.matrix import matrix_to_lists
from nextoffer.operators.ordering import keep_last
from nextoffer.plans.incremental import (
    Recommendations,
    MatrixLookupTable,
    TransitionCounts,
    find_missing_rows,
    records_from_export,
    records_from_updates,
    find_rows_to_upsert,
)
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint
from nextoffer.sources.keyed_table import KeyedTable
from nextoffer.streaming import feeds


class SubscriptionStates:
    """Maintains the latest record for each subscription, including cancellations."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.folder = folder
        self.rules = rules
        self.table = KeyedTable(spark, f"{folder}/states", ["subscription_id"])

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts ``updates`` into the state table."""
        return feeds.start(updates, self._record, self.folder, interval)

    def read(self) -> DataFrame:
        """Return the current state of each subscription."""
        return self.table.read()

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        state = state_of(col("status"), self.rules).alias("state")
        records = with_price(updates.dropna(subset="subscription_id")).select(
            "subscription_id",
            "update_id",
            "customer_id",
            "item",
            state,
            "price",
            "changed_at",
        )
        latest = keep_last(records, ["subscription_id"], ["update_id"])
        if self.table.has(0):
            latest = find_rows_to_upsert(latest, self.table, col("update_id")).drop(
                "replaced"
            )
        self.table.commit(batch_id, latest)


class DailyActivity:
    """Counts total, active paid, inactive and late updates per day and product."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_hours: int = 24,
        rules: Rules = DEFAULT_RULES,
    ):
        self.folder = folder
        self.late_hours = late_hours
        self.rules = rules
        self.counted = KeyedTable(spark, f"{folder}/counted_updates", ["update_id"])
        self.table = KeyedTable(spark, f"{folder}/daily_activity", ["day", "item"])

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that counts ``updates``, deduplicated by ``update_id``."""
        status = col("status")
        deadline = col("changed_at") + make_dt_interval(hours=lit(self.late_hours))
        flags = {
            "updates": lit(True),
            "active_paid": is_active_paid(status, col("price"), self.rules),
            "inactive": ~is_active(status, self.rules),
            "late": col("delivered_at") > deadline,
        }
        flagged_updates = with_price(updates.dropna(subset=["item"])).select(
            "update_id",
            col("changed_at").cast("date").alias("day"),
            "item",
            *(when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
        )
        return feeds.start(flagged_updates, self._record, self.folder, interval)

    def read(self) -> DataFrame:
        """Return the current counts per day and product."""
        return self.table.read()

    def _record(self, df: DataFrame, batch_id: int) -> None:
        if not self.counted.has(batch_id):
            df = checkpoint(df.distinct())
            self.counted.commit(
                batch_id, find_missing_rows(self.counted, df, df.select("update_id"))
            )
        if self.table.has(batch_id):
            return
        counts = checkpoint(
            self._totals(self.counted.changes(batch_id).drop("update_id", "deleted"))
        )
        if self.table.has(0):
            counts = self._totals(counts.unionByName(self.table.read(matching=counts)))
        self.table.commit(batch_id, counts)

    def _totals(self, df: DataFrame) -> DataFrame:
        metric_cols = [name for name in df.columns if name not in self.table.keys]
        return df.groupBy(*self.table.keys).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )


class OfferHits:
    """Tracks each known customer's first new purchase and its rank in the recommendation matrix."""

    def __init__(
        self,
        export: DataFrame,
        matrix: DataFrame,
        folder: str,
        rules: Rules = DEFAULT_RULES,
    ):
        spark = export.sparkSession
        self.export = export
        self.lists = MatrixLookupTable(matrix_to_lists(matrix, distinct=True), folder)
        self.folder = folder
        self.rules = rules
        self.exported = KeyedTable(
            spark, f"{folder}/exported_subscriptions", ["subscription_id"]
        )
        self.customers = KeyedTable(spark, f"{folder}/customers", ["customer_id"])
        self.table = KeyedTable(spark, f"{folder}/offer_hits", ["customer_id"])

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Store the export's IDs and lookup keys on the first run, then consume ``updates``."""
        histories = build_histories(
            clean_subscriptions(self.export, self.rules), self.rules
        )
        self.customers.commit(0, histories.select("customer_id", "history_key"))
        self.exported.commit(0, self.export.select("subscription_id").distinct())
        return feeds.start(updates, self._record, self.folder, interval)

    def read(self) -> DataFrame:
        """Return first purchases so far; ``rank`` is null if the product was not recommended."""
        return self.table.read()

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        paid_updates = get_paid_updates(updates, self.rules)
        ids = checkpoint(paid_updates.select("subscription_id").distinct())
        purchases = get_first_new_purchases(
            find_missing_rows(self.exported, paid_updates, ids)
        )
        if self.table.has(0):
            purchases = find_rows_to_upsert(
                purchases, self.table, -col("update_id")
            ).drop("replaced")
        purchases = checkpoint(purchases)
        keyed = purchases.join(self.customers.read(matching=purchases), "customer_id")
        rank = item_position(col("recs"), col("item")).alias("rank")
        self.table.commit(
            batch_id, self.lists.attach(keyed, "left").select(*purchases.columns, rank)
        )


def start_rescoring_stream(
    recommendations: Recommendations,
    export: DataFrame,
    updates: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the export on the first run, then rescore customers as their updates arrive."""
    recommendations.apply(0, records_from_export(export))
    return feeds.start(
        records_from_updates(updates),
        lambda records, batch_id: recommendations.apply(batch_id + 1, records),
        recommendations.folder,
        interval,
    )


def start_transition_count_stream(
    counts: TransitionCounts, export: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update transition counts from a stream of export records, which may arrive in any order."""
    return feeds.start(
        records_from_export(export),
        lambda records, batch_id: counts.apply(batch_id, records),
        counts.folder,
        interval,
    )
