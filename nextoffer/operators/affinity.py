"""Product affinity analysis: pairwise lift, frequent itemsets and frequent purchase sequences."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    col,
    explode,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from nextoffer.functions.numeric import percent
from nextoffer.operators.histories import owned_items
from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint


def item_pair_lift(cleaned: DataFrame) -> DataFrame:
    """Compute lift: the ownership rate of ``other_item`` among ``item`` owners versus non-owners.

    Customers with identical baskets are aggregated before product pairs are generated.
    """
    baskets = checkpoint(
        owned_items(cleaned.filter(col("item").isNotNull()))
        .groupBy(sort_array("owned").alias("basket"))
        .count()
    )
    num_customers = _sum_counts(baskets)

    owners = col("owners")
    is_self_pair = col("item") == col("other_item")

    def count_owners(column: str) -> Column:
        return F.max(when(is_self_pair, owners)).over(Window.partitionBy(column))

    return (
        baskets.withColumn("item", explode("basket"))
        .withColumn("other_item", explode("basket"))
        .groupBy("item", "other_item")
        .agg(F.sum("count").alias("owners"))
        .withColumn("share", percent(owners, count_owners("item")))
        .withColumn(
            "complement_share",
            percent(
                count_owners("other_item") - owners,
                num_customers - count_owners("item"),
            ),
        )
        .filter(~is_self_pair)
        .withColumn("lift", try_divide("share", "complement_share"))
    )


def frequent_bundles(
    histories: DataFrame, min_support: float, min_customers: int
) -> DataFrame:
    """Return frequent itemsets of two or more products as ``pattern, customers, support``."""
    # An itemset is a subset of a basket exactly when it is a subsequence once both are sorted.
    basket = sort_array(array_distinct(array_compact("items")))
    return _frequent_subsequences(histories, basket, min_support, min_customers)


def frequent_sequences(
    histories: DataFrame, min_support: float, min_customers: int
) -> DataFrame:
    """Return frequent sequences of two or more purchases, allowing gaps."""
    return _frequent_subsequences(
        histories, array_compact("items"), min_support, min_customers
    )


def _frequent_subsequences(
    histories: DataFrame, sequence: Column, min_support: float, min_customers: int
) -> DataFrame:
    """Mine frequent patterns by adding one product at a time, as in PrefixSpan (Pei et al., 2001).

    Each row holds a pattern, the sequence suffix after its earliest match, and a count. Identical
    rows are aggregated in every iteration, and a frequent pattern's rows stay spread across
    partitions to avoid skew.
    """
    projected = checkpoint(histories.groupBy(sequence.alias("rest")).count())
    total = _sum_counts(projected)
    min_count = max(min_customers, math.ceil(Fraction(str(min_support)) * total), 1)
    projected = projected.withColumn("pattern", array().cast("array<string>"))

    patterns = None
    while True:
        item, rest = col("item"), col("rest")
        suffix = F.slice(rest, array_position(rest, item).cast("int") + 1, size(rest))
        candidates = checkpoint(
            projected.withColumn("item", explode(array_distinct(rest)))
            .groupBy(
                array_append("pattern", item).alias("pattern"), suffix.alias("rest")
            )
            .agg(F.sum("count").alias("count"))
        )
        frequent = checkpoint(
            candidates.groupBy("pattern")
            .agg(F.sum("count").alias("customers"))
            .filter(col("customers") >= min_count)
        )
        patterns = frequent if patterns is None else patterns.unionByName(frequent)
        if frequent.isEmpty():
            break
        projected = lookup_join(
            candidates, frequent, ["pattern"], "left_semi", facts_stored=True
        )

    support = try_divide("customers", lit(total))
    return patterns.filter(size("pattern") > 1).withColumn("support", support)


def _sum_counts(counts: DataFrame) -> int:
    return counts.agg(F.sum("count")).first()[0] or 0
