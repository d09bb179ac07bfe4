"""Tables maintained incrementally from change records instead of by full refresh.

Each step commits one numbered version and reads its inputs as of a version, so replaying it after
an interruption is idempotent. These classes are shared by the batch and streaming jobs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    get,
    isnull,
    lit,
    struct,
    when,
)

from nextoffer.functions.billing import is_excluded
from nextoffer.operators.cleaning import (
    alias_items,
    get_latest_active_paid_records,
    filter_offerable,
)
from nextoffer.operators.histories import build_histories
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.matrix import (
    matrix_to_lists,
    get_rank_columns,
    validate_scoring_matrix,
)
from nextoffer.operators.transitions import count_transitions
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint
from nextoffer.sources.keyed_table import KeyedTable

# "export" sorts before "update", so these two columns order all records of a subscription.
RECORD_ORDER = ("origin", "record_id")
_TRANSITION_KEY = ("level", "prefix", "next_item")
# The only fields of a subscription record that affect a purchase history.
_PURCHASE_COLUMNS = ("customer_id", "item", "installed_at")


def records_from_export(export: DataFrame) -> DataFrame:
    """Convert export rows to ``SubscriptionTable`` records."""
    return export.withColumns(
        {"origin": lit("export"), "record_id": col("source_order")}
    )


def records_from_updates(updates: DataFrame) -> DataFrame:
    """Convert update rows to ``SubscriptionTable`` records that sort after all export records."""
    return updates.withColumns({"origin": lit("update"), "record_id": col("update_id")})


def find_rows_to_upsert(
    incoming: DataFrame, table: KeyedTable, precedence: Column
) -> DataFrame:
    """Return incoming rows that have a new key or a higher ``precedence`` than the existing row.

    Expects one row per key. The existing row, if any, is added as the struct ``replaced``.
    """
    incoming = checkpoint(incoming)
    join_key = struct(*table.keys)
    existing = table.read(matching=incoming.select(*table.keys)).select(
        join_key.alias("_key"),
        precedence.alias("_precedence"),
        struct("*").alias("replaced"),
    )
    return (
        incoming.join(existing, join_key == col("_key"), "left")
        .filter(isnull("replaced") | (precedence > col("_precedence")))
        .drop("_key", "_precedence")
    )


def find_missing_rows(
    table: KeyedTable, incoming: DataFrame, keys: DataFrame
) -> DataFrame:
    """Anti-join materialized ``incoming`` rows against the table; ``keys`` holds their distinct keys."""
    if not table.has(0):
        return incoming
    existing_keys = checkpoint(table.read(matching=keys).select(*table.keys))
    return lookup_join(
        incoming, existing_keys, table.keys, "left_anti", facts_stored=True
    )


class SubscriptionTable:
    """Cleaned subscriptions table that tolerates late, duplicate and arbitrarily batched records.

    Each subscription's latest active paid record is stored even if its product is excluded, so a
    late-arriving older record cannot restore the subscription.
    """

    COLUMNS = (
        *RECORD_ORDER,
        "subscription_id",
        "customer_id",
        "item",
        "price",
        "installed_at",
    )

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.table = KeyedTable(spark, f"{folder}/subscriptions", ["subscription_id"])

    def upsert(self, version: int, records: DataFrame) -> None:
        """Upsert the ``records`` that are new or more recent than the existing rows."""
        if self.table.has(version):
            return
        upserts = get_latest_active_paid_records(
            records, self.rules, RECORD_ORDER
        ).select(*self.COLUMNS)
        former_customer_id = col("customer_id")
        is_same_purchase = lit(False)
        if self.table.has(0):
            upserts = find_rows_to_upsert(upserts, self.table, struct(*RECORD_ORDER))
            former_customer_id = col("replaced.customer_id")
            is_same_purchase = struct(*_PURCHASE_COLUMNS) == struct(
                *(f"replaced.{name}" for name in _PURCHASE_COLUMNS)
            )
        change_cols = (
            former_customer_id.alias("former_customer_id"),
            is_same_purchase.alias("same_purchase"),
        )
        self.table.commit(version, upserts.select(*self.COLUMNS, *change_cols))

    def cleaned(self) -> DataFrame:
        """Return the cleaned subscriptions for all records applied so far."""
        return filter_offerable(self.table.read().select(*self.COLUMNS), self.rules)


class CustomerPurchases:
    """Copy of the cleaned subscriptions, keyed by customer for purchase history lookups."""

    _KEYS = ("customer_id", "subscription_id")

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.subscriptions = SubscriptionTable(spark, folder, rules)
        self.table = KeyedTable(
            spark, f"{folder}/purchases", self._KEYS, lookup=["customer_id"]
        )

    def upsert(self, version: int, records: DataFrame) -> None:
        """Upsert records, deleting the former customer's row when a subscription is transferred.

        Updates that leave the customer, product and install time unchanged, such as price changes,
        do not affect any history.
        """
        self.subscriptions.upsert(version, records)
        if self.table.has(version):
            return
        customer_id = col("customer_id")
        holder_id = col("holder")
        holder_ids = array_distinct(
            array_compact(array(customer_id, "former_customer_id"))
        )
        is_deleted = ~holder_id.eqNullSafe(customer_id) | is_excluded(
            col("item"), self.rules
        )
        changes = (
            self.subscriptions.table.changes(version)
            .filter(~col("same_purchase"))
            .withColumn("holder", explode(holder_ids))
            .withColumns({"customer_id": holder_id, "deleted": is_deleted})
            .transform(alias_items, self.rules)
        )
        self.table.commit(
            version, changes.select(*self._KEYS, "item", "installed_at", "deleted")
        )

    def affected_customers(self, version: int) -> DataFrame:
        """Return the customers with a subscription inserted, updated or deleted in ``version``."""
        return checkpoint(self.table.changes(version).select("customer_id").distinct())

    def histories(self, as_of: int, customers: DataFrame | None = None) -> DataFrame:
        """Build purchase histories as of a version, optionally restricted to ``customers``."""
        return build_histories(self.table.read(as_of, customers), self.rules)

    def changed_histories(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return affected customers' histories before and after ``version``, using one lookup."""
        before = checkpoint(
            self.table.read(version - 1, self.affected_customers(version))
        )
        changes = self.table.changes(version)
        join_condition = [before[key].eqNullSafe(changes[key]) for key in self._KEYS]
        upserts = changes.filter(~col("deleted")).drop("deleted")
        after = before.join(changes, join_condition, "left_anti").unionByName(upserts)
        return build_histories(before, self.rules), build_histories(after, self.rules)


class MatrixLookupTable:
    """Keyed copy of a matrix's recommendation lists, for small lookups without a full scan."""

    def __init__(self, rec_lists: DataFrame, folder: str):
        self._lists = rec_lists
        self._table = KeyedTable(
            rec_lists.sparkSession, f"{folder}/lists", ["history_key"]
        )

    def attach(self, customers: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``recs`` onto ``customers`` by ``history_key``. The first call writes the table."""
        self._table.commit(0, self._lists)
        customers = checkpoint(customers)
        keys = checkpoint(customers.select("history_key").distinct())
        rec_lists = checkpoint(self._table.read(matching=keys))
        return lookup_join(
            customers, rec_lists, ["history_key"], how, facts_stored=True
        )


class TransitionCounts:
    """Transition counts maintained incrementally from each ``CustomerPurchases`` version."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.folder = folder
        self.rules = rules
        self.purchases = CustomerPurchases(spark, folder, rules)
        self.table = KeyedTable(spark, f"{folder}/transition_counts", _TRANSITION_KEY)

    def apply(self, version: int, records: DataFrame) -> None:
        """Subtract the affected customers' old transitions and add their new ones."""
        self.purchases.upsert(version, records)
        if self.table.has(version):
            return
        if self.table.has(0):
            counts = self._moved_counts(version)
        else:
            counts = count_transitions(self.purchases.histories(version), self.rules)
            counts = counts.withColumn("n_before", lit(0).cast("long"))
        self.table.commit(version, counts.withColumn("deleted", col("n") == 0))

    def read(self) -> DataFrame:
        """Return the current transition counts."""
        return self.table.read().select(*_TRANSITION_KEY, "n")

    def moved(self, version: int) -> DataFrame:
        """Return the before and after values of the counts changed in ``version``."""
        return self.table.changes(version).select(
            *_TRANSITION_KEY, "n_before", col("n").alias("n_after")
        )

    def _moved_counts(self, version: int) -> DataFrame:
        before, after = self.purchases.changed_histories(version)
        signed_histories = before.withColumn("sign", lit(-1)).union(
            after.withColumn("sign", lit(1))
        )
        deltas = count_transitions(signed_histories, self.rules, weight=col("sign"))
        deltas = checkpoint(deltas.filter(col("n") != 0))
        existing = self.table.read(matching=deltas.select(*_TRANSITION_KEY)).select(
            *_TRANSITION_KEY, "n"
        )
        return (
            existing.withColumn("n_before", col("n"))
            .unionByName(deltas.withColumn("n_before", lit(0)))
            .groupBy(*_TRANSITION_KEY)
            .agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
        )


class Recommendations:
    """Wide-matrix recommendations per matched customer, updated from ``CustomerPurchases``.

    Only changed customers are rescored, so a new matrix requires a new ``folder``.
    """

    def __init__(self, matrix: DataFrame, folder: str, rules: Rules = DEFAULT_RULES):
        spark = matrix.sparkSession
        self.folder = folder
        self.lists = MatrixLookupTable(matrix_to_lists(matrix), folder)
        self.purchases = CustomerPurchases(spark, folder, rules)
        self.table = KeyedTable(spark, f"{folder}/recommendations", ["customer_id"])

    def apply(self, version: int, records: DataFrame) -> None:
        """Upsert or delete the affected customers without reading the published recommendations."""
        self.purchases.upsert(version, records)
        if self.table.has(version):
            return
        scored = self._rescored(version) if self.table.has(0) else self._scored(version)
        self.table.commit(version, scored.withColumn("deleted", isnull("recs")))

    def read(self) -> DataFrame:
        """Return the current recommendations."""
        return self.table.read().select("customer_id", "history_key", "recs")

    def actions(self, version: int) -> DataFrame:
        """Return the inserts, updates and deletes committed in ``version``."""
        changes = self.table.changes(version).select(
            "customer_id",
            when(~col("deleted"), col("history_key")).alias("new_key"),
            get("recs", 0).alias("top_item"),
        )
        action = when(isnull("new_key"), "delete").when(isnull("old_key"), "insert")
        return (
            self._with_old_key(changes, version - 1)
            .filter(~col("old_key").eqNullSafe(col("new_key")))
            .withColumn("action", action.otherwise("update"))
            .select("customer_id", "action", "old_key", "new_key", "top_item")
        )

    def _scored(self, version: int) -> DataFrame:
        histories = self.purchases.histories(version)
        return self.lists.attach(histories.select("customer_id", "history_key"))

    def _rescored(self, version: int) -> DataFrame:
        """Rescore all affected customers; ``recs`` is null for those with no history or no match."""
        customers = self.purchases.affected_customers(version)
        keys = self.purchases.histories(version, customers).select(
            "customer_id", "history_key"
        )
        return self.lists.attach(customers.join(keys, "customer_id", "left"), "left")

    def _with_old_key(self, customers: DataFrame, as_of: int) -> DataFrame:
        if self.table.version(as_of) < 0:
            return customers.withColumn("old_key", lit(None).cast("string"))
        customers = checkpoint(customers)
        published = self.table.read(as_of, matching=customers.select("customer_id"))
        old_keys = published.select("customer_id", col("history_key").alias("old_key"))
        return customers.join(old_keys, "customer_id", "left")


def merge_updates(
    export: DataFrame,
    update_batches: Iterable[DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the export on the first run, upsert each update batch and return the cleaned table.

    Each batch is committed as the next version. Only records newer than the existing rows take
    effect, so it is safe to replay a batch or to batch the same updates differently.
    """
    subscriptions = SubscriptionTable(export.sparkSession, folder, rules)
    subscriptions.upsert(0, records_from_export(export))
    for updates in update_batches:
        subscriptions.upsert(
            subscriptions.table.version() + 1, records_from_updates(updates)
        )
    return subscriptions.cleaned()


def merge_matrix(matrix: DataFrame, version: int, folder: str) -> DataFrame:
    """Upsert whole rows into the stored matrix, adding rank columns as needed.

    Returns the merged matrix with each key's ``action``: inserted, replaced or kept.
    """
    table = KeyedTable(matrix.sparkSession, f"{folder}/merged_matrix", ["history_key"])
    if not table.has(version):
        existing_keys = (table.read() if table.has(0) else matrix.limit(0)).select(
            "history_key", lit("replaced").alias("action")
        )
        upserts = validate_scoring_matrix(matrix).join(
            existing_keys, "history_key", "left"
        )
        upserts = upserts.fillna("inserted", ["action"])
        table.commit(version, upserts.withColumn("merged_in", lit(version)))
    merged = table.read(version)
    action = when(col("merged_in") == version, col("action")).otherwise("kept")
    return merged.select(
        "history_key", action.alias("action"), *get_rank_columns(merged)
    )
