"""Queries for purchase histories in long, array and wide formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextoffer.functions import dates
from nextoffer.functions.lists import as_json
from nextoffer.operators import histories, matrix, reach
from nextoffer.operators.ordering import number_rows
from nextoffer.plans.preparation import store_histories, store_wide_histories
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import CLEANED_SQL
from nextoffer.rules import DEFAULT_RULES
from nextoffer.session import make_unique_path

# The next two queries read from a relation named "cleaned".
POSITIONS_OF_CLEANED_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY installed_at NULLS LAST, subscription_id NULLS LAST
) - 1 AS position
FROM cleaned WHERE customer_id IS NOT NULL"""
HISTORIES_OF_CLEANED_SQL = f"""
SELECT customer_id, list(item ORDER BY position) AS items,
       coalesce(list(item ORDER BY position) FILTER (position < 10 AND item IS NOT NULL), [])
           AS prefix,
       coalesce(string_agg(item, '' ORDER BY position) FILTER (position < 10), '') AS history_key,
       (count(*) + 1)::INT AS next_level, max(installed_at) AS latest_at,
       arg_min(price, position) AS entry_price
FROM ({POSITIONS_OF_CLEANED_SQL}) WHERE position < 11 GROUP BY customer_id"""

POSITIONS_SQL = f"WITH cleaned AS ({CLEANED_SQL}) {POSITIONS_OF_CLEANED_SQL}"
HISTORIES_SQL = f"WITH cleaned AS ({CLEANED_SQL}) {HISTORIES_OF_CLEANED_SQL}"
CONSECUTIVE_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT a.item AS last_item, b.item AS next_item,
       a.installed_at AS last_at, b.installed_at AS next_at
FROM positions a JOIN positions b ON a.customer_id = b.customer_id AND b.position = a.position + 1
WHERE a.item IS NOT NULL AND b.item IS NOT NULL"""

_SLOTS_SQL = ", ".join(f"items[{slot}] AS item_{slot}" for slot in range(1, 12))
_PADDED_SQL = ", ".join(
    f"coalesce(items[{slot}], 'fim') AS item_{slot}" for slot in range(1, 12)
)
_SLOT_ORDER_SQL = ", ".join(f"items[{slot}] NULLS LAST" for slot in range(1, 12))


def build_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's ordered purchase history and lookup key."""
    stored_histories = store_histories(
        inputs.cleaned(spark, data_dir), make_unique_path(spark, "histories")
    )
    return stored_histories.select(
        "customer_id", as_json("items"), as_json("prefix"), "history_key", "next_level"
    )


BUILD_HISTORIES_SQL = f"""
SELECT customer_id, to_json(items)::VARCHAR AS items, to_json(prefix)::VARCHAR AS prefix,
       history_key, next_level
FROM ({HISTORIES_SQL})"""


def sequence_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases chronologically and flag those within the history limit."""
    in_history = (col("position") < DEFAULT_RULES.slots).alias("in_history")
    return histories.sequence_purchases(inputs.cleaned(spark, data_dir)).select(
        "customer_id", "position", "subscription_id", "item", "installed_at", in_history
    )


SEQUENCE_PURCHASES_SQL = f"""
SELECT customer_id, position, subscription_id, item, installed_at, position <= 10 AS in_history
FROM ({POSITIONS_SQL})"""


def wide_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sorted, padded histories with one column per slot."""
    return store_wide_histories(
        inputs.histories(spark, data_dir), make_unique_path(spark, "wide")
    )


WIDE_HISTORIES_SQL = f"""
SELECT customer_id, row_number() OVER (ORDER BY {_SLOT_ORDER_SQL}, customer_id) AS row_no,
       {_PADDED_SQL}
FROM ({HISTORIES_SQL})"""


def history_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct histories whose lookup keys collide because the key has no separator."""
    collisions = matrix.find_key_collisions(inputs.histories(spark, data_dir))
    return collisions.withColumn("prefix", as_json("prefix"))


HISTORY_KEY_COLLISIONS_SQL = f"""
WITH histories AS ({HISTORIES_SQL}), colliding AS (
    SELECT history_key, count(*) AS key_customers, count(DISTINCT prefix) AS prefixes
    FROM histories GROUP BY history_key HAVING prefixes > 1
)
SELECT history_key, to_json(prefix)::VARCHAR AS prefix, count(*) AS customers, key_customers,
       prefixes
FROM histories JOIN colliding USING (history_key) GROUP BY ALL"""


def approx_top_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys shared by at least 0.5% of customers, to prioritize offer list reviews."""
    return reach.find_frequent_history_keys(
        inputs.histories(spark, data_dir), min_share=0.005
    )


APPROX_TOP_HISTORIES_SQL = f"""
SELECT history_key, count(*) AS customers, (sum(count(*)) OVER ())::BIGINT AS total
FROM ({HISTORIES_SQL}) GROUP BY history_key QUALIFY customers * 200 >= total"""


def sequence_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's zero-based position in the customer's purchase sequence."""
    positions = histories.sequence_purchases(inputs.cleaned(spark, data_dir))
    return positions.select("subscription_id", "customer_id", "position")


SEQUENCE_POSITION_SQL = (
    f"SELECT subscription_id, customer_id, position FROM ({POSITIONS_SQL})"
)


def sort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to cleaned subscriptions in installation order."""
    cleaned = inputs.cleaned(spark, data_dir)
    purchases = cleaned.select("subscription_id", "customer_id", "item", "installed_at")
    return number_rows(purchases, histories.purchase_order(), "row_no")


SORT_TABLE_SQL = f"""
SELECT subscription_id, customer_id, item, installed_at,
       row_number() OVER (ORDER BY installed_at NULLS LAST, subscription_id NULLS LAST) AS row_no
FROM ({CLEANED_SQL})"""


def first_n_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest purchases and their slots, up to the history limit."""
    first_purchases = histories.get_first_purchases(
        inputs.cleaned(spark, data_dir), DEFAULT_RULES.slots
    )
    return first_purchases.select(
        "customer_id", "slot", "subscription_id", "item", "installed_at"
    )


FIRST_N_PER_CUSTOMER_SQL = f"""
SELECT customer_id, (position + 1)::INT AS slot, subscription_id, item, installed_at
FROM ({POSITIONS_SQL}) WHERE position < 11"""


def history_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lookup key as a JSON array and as a concatenated string."""
    return inputs.histories(spark, data_dir).select(
        "customer_id", as_json("prefix"), "history_key"
    )


HISTORY_KEY_SQL = (
    f"SELECT customer_id, prefix, history_key FROM ({BUILD_HISTORIES_SQL})"
)


def next_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot number of each customer's next purchase."""
    return inputs.histories(spark, data_dir).select("customer_id", "next_level")


NEXT_LEVEL_SQL = f"""
SELECT customer_id, (max(position) + 2)::INT AS next_level
FROM ({POSITIONS_SQL}) WHERE position < 11 GROUP BY customer_id"""


def attach_next_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history and its next slot number, computed in a single aggregation."""
    return inputs.histories(spark, data_dir).select(
        "customer_id", as_json("items"), "next_level"
    )


ATTACH_NEXT_LEVEL_SQL = f"""
SELECT customer_id, items, levels.next_level
FROM ({BUILD_HISTORIES_SQL}) JOIN ({NEXT_LEVEL_SQL}) levels USING (customer_id)"""


def pivot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot histories to one column per slot, leaving empty slots null."""
    return histories.pivot_histories(inputs.histories(spark, data_dir))


PIVOT_HISTORY_SQL = f"SELECT customer_id, {_SLOTS_SQL} FROM ({HISTORIES_SQL})"


def pad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot histories to one column per slot, filling empty slots with the padding value."""
    return histories.pad_histories(pivot_history(spark, data_dir))


PAD_HISTORY_SQL = f"SELECT customer_id, {_PADDED_SQL} FROM ({HISTORIES_SQL})"


def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase timestamp across all histories and its output date stamp."""
    return histories.as_of(inputs.histories(spark, data_dir))


AS_OF_DATE_SQL = f"""
SELECT max(latest_at) AS as_of, strftime(max(latest_at), '%Y_%-m_%-d') AS stamp
FROM ({HISTORIES_SQL})"""


def date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cleaned subscription's installation date as the stamp used in output names."""
    stamp = dates.date_stamp(col("installed_at")).alias("stamp")
    return inputs.cleaned(spark, data_dir).select("source_order", stamp)


DATE_STAMP_SQL = f"""
SELECT source_order, strftime(installed_at, '%Y_%-m_%-d') AS stamp FROM ({CLEANED_SQL})"""
