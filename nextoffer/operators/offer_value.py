"""Rank offers by expected revenue rather than by purchase probability alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    posexplode,
    size,
    struct,
)

from nextoffer.functions.lists import collect_ordered
from nextoffer.operators.joins import lookup_join
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint

# A prefix is common if more than 1 in N customers have it, so at most N prefixes are common.
_COMMON_PREFIXES = 10_000


def with_also_owned(
    histories: DataFrame, cleaned: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``also_owned``: the products a customer owns that are not in their prefix."""
    beyond_prefix = (
        cleaned.groupBy("customer_id")
        .agg(collect_set("item").alias("owned"), count("*").alias("purchases"))
        .filter(col("purchases") > rules.key_slots)
    )
    also_owned = coalesce(array_except("owned", "prefix"), array()).alias("also_owned")
    # Both sides are already partitioned by customer, and a shuffle hash join avoids two sorts.
    joined = histories.join(beyond_prefix.hint("shuffle_hash"), "customer_id", "left")
    return joined.select(*histories.columns, also_owned)


def prefix_demand_aggregates() -> dict[str, Column]:
    """Return per-prefix aggregates: the customer count and the maximum ``also_owned`` size."""
    return {
        "n_customers": count("customer_id"),
        "most_also_owned": F.max(array_size("also_owned")),
    }


def offers_by_value(
    histories: DataFrame,
    probabilities: DataFrame,
    cleaned: DataFrame,
    survival: DataFrame,
    max_offers: int = 3,
    horizon: int = 12,
) -> DataFrame:
    """Return each customer's top unowned products by ``value`` (``chance * price * months``).

    ``histories`` is the stored or checkpointed output of ``with_also_owned``. ``probabilities`` has
    ``prefix, item, chance`` and the ``prefix_demand_aggregates`` for those prefixes. ``price`` is
    the product's mean price in ``cleaned``. ``months`` is its expected lifetime within ``horizon``
    months according to its ``survival`` curve, or the full horizon if it has no curve.
    """
    item_stats = (
        cleaned.groupBy("item")
        .agg(avg("price").alias("price"))
        .join(compute_expected_months(survival, horizon), "item", "left")
        .fillna(float(horizon), ["months"])
    )
    offer = struct("item", "chance", "price", "months", "value")
    # Owning k more products excludes at most k entries, so the rest of the list can be truncated.
    max_candidates = col("most_also_owned") + max_offers
    prefix_lists = checkpoint(
        lookup_join(probabilities, checkpoint(item_stats), ["item"])
        .filter(~array_contains("prefix", col("item")))
        .withColumn("value", col("chance") * col("price") * col("months"))
        .groupBy("prefix", *prefix_demand_aggregates())
        .agg(collect_ordered(offer, -col("value")).alias("ranked"))
        .select(
            "prefix",
            "n_customers",
            F.slice("ranked", 1, max_candidates).alias("ranked"),
        )
    )
    candidates = F.slice("ranked", 1, size("also_owned") + max_offers)
    unowned = F.filter(
        candidates, lambda entry: ~array_contains("also_owned", entry["item"])
    )
    return (
        _join_prefix_lists(
            histories.select("customer_id", "prefix", "also_owned"), prefix_lists
        )
        .select(
            "customer_id",
            posexplode(F.slice(unowned, 1, max_offers)).alias("index", "offer"),
        )
        .select("customer_id", (col("index") + 1).alias("place"), "offer.*")
    )


def compute_expected_months(survival: DataFrame, horizon: int) -> DataFrame:
    """Sum each product's survival probability over the ages below ``horizon``.

    Curves start at 1 and only have rows at ages where they may drop, so each drop is weighted by
    the months remaining in the horizon.
    """
    age = col("age_months")
    prev_survival = lag("survival", 1, 1.0).over(
        Window.partitionBy("item").orderBy(age)
    )
    return (
        survival.filter(age < horizon)
        .withColumn("lost", (prev_survival - col("survival")) * (horizon - age))
        .groupBy("item")
        .agg((horizon - F.sum("lost")).alias("months"))
    )


def _join_prefix_lists(customers: DataFrame, prefix_lists: DataFrame) -> DataFrame:
    """Join customers to their prefix's offer list, shuffling only those with a rare prefix.

    The number of lists grows with the customer base, but the number of common prefixes is bounded,
    so their lists can be broadcast.
    """
    common_lists = checkpoint(
        prefix_lists.filter(col("n_customers") * _COMMON_PREFIXES > customers.count())
    )
    matched, unmatched = (
        lookup_join(customers, common_lists, ["prefix"], how, facts_stored=True)
        for how in ("inner", "left_anti")
    )
    return matched.unionByName(unmatched.join(prefix_lists, "prefix"))
