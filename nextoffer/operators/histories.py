"""Build chronological purchase histories per customer.

A history has ``customer_id``, ``items`` (the first purchases; a null product still takes a slot),
``prefix`` (the key slots with nulls removed), ``history_key`` (the prefix as a string),
``next_level`` (the slot the next purchase would fill) and ``latest_at`` (the latest slot's time).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    collect_set,
    struct,
)

from nextoffer.functions.dates import date_stamp
from nextoffer.functions.lists import collect_ordered, concat_key, array_to_columns
from nextoffer.operators.ordering import (
    number_rows,
    with_window_measures,
    previous_value,
    count_preceding,
    top_n_per_group,
)
from nextoffer.rules import DEFAULT_RULES, EMPTY_SLOT, Rules


def purchase_order() -> list[Column]:
    """Return sort keys that totally order cleaned rows: install time, subscription, nulls last."""
    return [asc_nulls_last("installed_at"), asc_nulls_last("subscription_id")]


def sequence_purchases(cleaned: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to each customer's purchases, with no limit on their number."""
    return with_window_measures(
        _drop_null_customers(cleaned),
        ["customer_id"],
        purchase_order(),
        position=count_preceding(),
    )


def get_consecutive_purchases(cleaned: DataFrame) -> DataFrame:
    """Pair each purchase after a customer's first with the previous (``last_item, last_at``)."""
    purchase = struct(
        col("item").alias("last_item"), col("installed_at").alias("last_at")
    )
    return (
        with_window_measures(
            _drop_null_customers(cleaned),
            ["customer_id"],
            purchase_order(),
            last=previous_value(purchase),
        )
        .filter(col("last").isNotNull())
        .select("customer_id", "last.*", "item", "installed_at")
    )


def get_first_purchases(cleaned: DataFrame, limit: int) -> DataFrame:
    """Return each customer's earliest ``limit`` purchases, with a one-based ``slot``."""
    valid_purchases = cleaned.filter(col("customer_id").isNotNull())
    return top_n_per_group(
        valid_purchases, ["customer_id"], purchase_order(), limit, "slot"
    )


def build_histories(
    cleaned: DataFrame, rules: Rules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Build one history per customer. ``extra_aggs`` adds aggregates over the history's rows."""
    return (
        get_first_purchases(cleaned, rules.slots)
        .groupBy("customer_id")
        .agg(
            collect_ordered(col("item"), col("slot")).alias("items"),
            (F.max("slot") + 1).alias("next_level"),
            F.max("installed_at").alias("latest_at"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .withColumn("prefix", array_compact(F.slice("items", 1, rules.key_slots)))
        .withColumn("history_key", concat_key(col("prefix")))
    )


def owned_items(cleaned: DataFrame) -> DataFrame:
    """Collect all distinct products per customer. Each set is bounded by the catalogue size."""
    return (
        _drop_null_customers(cleaned)
        .groupBy("customer_id")
        .agg(collect_set("item").alias("owned"))
    )


def as_of(histories: DataFrame) -> DataFrame:
    """Return one row with the latest purchase time across all histories and its date ``stamp``."""
    latest = F.max("latest_at")
    return histories.agg(latest.alias("as_of"), date_stamp(latest).alias("stamp"))


def slot_names(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the product column names of a wide history."""
    return [f"item_{slot}" for slot in range(1, rules.slots + 1)]


def pivot_histories(histories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expand ``items`` into one column per slot, including slots that no history fills."""
    return histories.select(
        "customer_id", *array_to_columns(col("items"), "item", rules.slots)
    )


def pad_histories(wide_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fill null slots in wide histories with the ``EMPTY_SLOT`` placeholder."""
    return wide_df.fillna(EMPTY_SLOT, subset=slot_names(rules))


def wide_histories(histories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return padded wide histories with a ``row_no`` ordered by slot columns, empty slots last."""
    slot_cols = slot_names(rules)
    order = [asc_nulls_last(name) for name in [*slot_cols, "customer_id"]]
    numbered = number_rows(pivot_histories(histories, rules), order, "row_no")
    return pad_histories(numbered, rules).select("customer_id", "row_no", *slot_cols)


def _drop_null_customers(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(col("customer_id").isNotNull()).select(
        "customer_id", "subscription_id", "item", "installed_at"
    )
