"""Evaluate ranked recommendations against customers' subsequent purchases.

Cases are aggregated per history before joining to the recommendations, so no step scales with
customers times ranks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from nextoffer.functions.lists import item_position
from nextoffer.operators.bookings import bookings
from nextoffer.operators.cleaning import alias_items, filter_active_paid
from nextoffer.operators.features import filter_purchases_before
from nextoffer.operators.histories import build_histories, get_first_purchases
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.matrix import matrix_to_lists
from nextoffer.operators.metrics import compute_histogram_metrics
from nextoffer.operators.ordering import explode_ranked, top_n_per_group
from nextoffer.operators.ranking import Ranking
from nextoffer.operators.transitions import count_transitions
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint

_PURCHASE_COLUMNS = ("customer_id", "update_id", "item", "changed_at")


def backtest_ranking(
    cleaned: DataFrame, cutoff: date, months: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on data before ``cutoff`` and test on each customer's first purchase in the window.

    Returns one row per level and ranking method (lift, count or popularity).
    """
    purchases = checkpoint(
        cleaned.select("customer_id", "subscription_id", "item", "installed_at")
    )
    train_histories = build_histories(filter_purchases_before(purchases, cutoff), rules)
    targets = get_first_purchases(bookings(purchases, cutoff, months), 1).select(
        "customer_id", "item"
    )
    outcomes = checkpoint(
        train_histories.join(targets.hint("merge"), "customer_id", "left")
        .groupBy("items", "prefix", "item")
        .agg(count("*").alias("cases"))
    )
    orderings = Ranking(
        count_transitions(outcomes, rules, weight=col("cases"))
    ).orderings()

    methods = {"lift": "recs", "count": "by_count", "popularity": "by_popularity"}
    ranks = [
        item_position(col(column), col("item")).alias(name)
        for name, column in methods.items()
    ]
    return (
        outcomes.filter(col("item").isNotNull())
        .join(orderings, "prefix")
        .unpivot(["level", "cases"], ranks, "method", "place")
        .groupBy("method", "level")
        .agg(F.sum("cases").alias("cases"), *_hit_metrics([1, 3, 5]))
    )


def cross_validate_ranking(
    histories: DataFrame, folds: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run k-fold cross-validation split by customer, returning metrics per fold and level.

    Transitions are counted once; a fold's training counts are the totals minus its own.
    """
    transition_keys = ["level", "prefix", "next_item"]
    with_fold = histories.withColumn("fold", pmod("customer_id", lit(folds)))
    fold_counts = [
        F.sum(when(col("fold") == i, col("n")).otherwise(0)) for i in range(folds)
    ]
    counts = checkpoint(
        count_transitions(with_fold, rules, by=["fold"])
        .groupBy(*transition_keys)
        .agg(F.sum("n").alias("total"), array(*fold_counts).alias("per_fold"))
    ).select(*transition_keys, "total", posexplode("per_fold").alias("fold", "cases"))

    train_counts = counts.withColumn("n", col("total") - col("cases")).filter(
        col("n") > 0
    )
    models = Ranking(train_counts, scope=["fold", "level"]).lists()
    return (
        counts.filter(col("cases") > 0)
        .join(models, ["fold", "level", "prefix"], "left")
        .withColumn("place", item_position(col("recs"), col("next_item")))
        .groupBy("fold", "level")
        .agg(
            F.sum("cases").alias("cases"),
            _sum_cases_where(col("recs").isNotNull()).alias("covered"),
            *_hit_metrics([1, 3]),
        )
    )


def get_paid_updates(updates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Checkpoint and return active, paid updates with a non-null subscription ID."""
    paid = alias_items(filter_active_paid(updates, rules), rules).dropna(
        subset="subscription_id"
    )
    return checkpoint(paid.select("subscription_id", *_PURCHASE_COLUMNS))


def get_new_purchases(
    updates: DataFrame, export: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active, paid updates for subscriptions with no record in the stored ``export``."""
    on = ["subscription_id"]
    paid = get_paid_updates(updates, rules)
    updated_ids = paid.select(*on).distinct()
    existing_ids = lookup_join(
        export.select(*on), updated_ids, on, "left_semi", facts_stored=True
    )
    return lookup_join(
        paid, checkpoint(existing_ids.distinct()), on, "left_anti", facts_stored=True
    )


def get_first_new_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's first new purchase by ``update_id``, ignoring null products."""
    valid_purchases = purchases.select(*_PURCHASE_COLUMNS).dropna(
        subset=["customer_id", "item"]
    )
    return top_n_per_group(
        valid_purchases, ["customer_id"], [asc("update_id")], 1
    ).select(*_PURCHASE_COLUMNS)


def matrix_accuracy(cases: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return one row of ranking metrics for stored purchases (``history_key, item, cases``)."""
    with_recs = cases.join(
        matrix_to_lists(matrix, distinct=True).hint("merge"), "history_key", "left"
    )
    metrics = with_recs.withColumn(
        "place", item_position(col("recs"), col("item"))
    ).agg(
        F.sum("cases").alias("cases"),
        _sum_cases_where(size("recs") > 0).alias("covered"),
        *_hit_metrics([1, 3]),
    )
    return metrics.fillna(0, ["cases", "covered", "hits_1", "hits_3"])


def offer_conversions(
    histories: DataFrame, matrix: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute the matrix's offers, conversions and conversion rate per product and rank."""
    purchased_items = purchases.groupBy("customer_id").agg(
        collect_set("item").alias("bought")
    )
    # Count each customer once under a null sentinel item and once per product they bought.
    items_with_sentinel = array_append(coalesce("bought", array()), lit(None))
    is_purchase = col("item").isNotNull()
    counts_by_key = (
        histories.join(purchased_items.hint("merge"), "customer_id", "left")
        .select("history_key", explode(items_with_sentinel).alias("item"))
        .groupBy("history_key", "item")
        .count()
        .groupBy("history_key")
        .agg(
            F.sum(when(~is_purchase, col("count"))).alias("customers"),
            collect_list(when(is_purchase, struct("item", "count"))).alias("buyers"),
        )
    )
    buyer_count = coalesce(try_element_at(map_from_entries("buyers"), "item"), lit(0))
    return (
        counts_by_key.join(
            matrix_to_lists(matrix, distinct=True).hint("merge"), "history_key"
        )
        .transform(explode_ranked, "recs", "rank", "item")
        .groupBy("item", "rank")
        .agg(F.sum("customers").alias("offers"), F.sum(buyer_count).alias("converted"))
        .withColumn("rate", col("converted") / col("offers"))
    )


def offer_quality(conversions: DataFrame, top_k: int = 3) -> DataFrame:
    """Compute per-product ROC AUC from rank, and F1 with the ``top_k`` ranks predicted positive."""
    histogram = conversions.select(
        "item",
        (-col("rank")).alias("score"),
        (col("rank") <= top_k).alias("predicted"),
        col("offers").alias("cases"),
        col("converted").alias("positives"),
    )
    return compute_histogram_metrics(histogram, ["item"]).withColumnsRenamed(
        {"cases": "offers", "positives": "converted"}
    )


def _sum_cases_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cases")).otherwise(0))


def _hit_metrics(k_values: Sequence[int]) -> list[Column]:
    rank = col("place")
    weighted_reciprocal_rank = coalesce(col("cases") / rank, lit(0))
    return [
        *[_sum_cases_where(rank <= k).alias(f"hits_{k}") for k in k_values],
        (F.sum(weighted_reciprocal_rank) / F.sum("cases")).alias("mrr"),
    ]
