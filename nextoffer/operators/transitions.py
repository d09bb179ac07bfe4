"""Next-purchase transition counts for each prefix of a purchase history.

A transition has ``level`` (the position of the next item, starting at 2), ``prefix`` (all preceding
items, including unnamed products), ``next_item`` and the customer count ``n``. Prefixes are arrays
to avoid the collisions that occur when product names are concatenated into a text key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    size,
)

from nextoffer.functions.lists import concat_key, array_to_columns
from nextoffer.functions.numeric import percent
from nextoffer.operators.histories import get_consecutive_purchases
from nextoffer.rules import DEFAULT_RULES, Rules


def count_paths(histories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count customers by level and ``path``, the first ``level`` items padded with nulls."""
    padded_items = array(*array_to_columns(col("items"), "item", rules.slots))
    return (
        histories.groupBy("items")
        .count()
        .select(
            "count",
            padded_items.alias("slots"),
            explode(lit(list(rules.levels))).alias("level"),
        )
        .groupBy("level", F.slice("slots", 1, col("level")).alias("path"))
        .agg(F.sum("count").alias("n"))
        .withColumn("ended", element_at("path", -1).isNull())
    )


def split_prefix_next(histories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode each history into ``prefix`` and ``next_item`` rows, up to the maximum key length.

    ``next_item`` is null if the history ends at the prefix or the next product is unnamed.
    """
    level = col("level")
    levels = sequence(lit(2), least(size("items") + 1, lit(rules.slots)))
    return histories.withColumn("level", explode(levels)).withColumns(
        {"prefix": F.slice("items", 1, level - 1), "next_item": get("items", level - 1)}
    )


def count_transitions(
    histories: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count transitions at all levels in one pass, additionally grouped by the ``by`` columns."""
    return (
        split_prefix_next(histories, rules)
        .filter(col("next_item").isNotNull())
        .groupBy(*by, "level", "prefix", "next_item")
        .agg(F.sum(lit(1) if weight is None else weight).alias("n"))
    )


def with_share(transitions: DataFrame) -> DataFrame:
    """Add ``share``, each transition count as a percentage of the total for its prefix."""
    prefix_total = F.sum("n").over(Window.partitionBy("level", "prefix"))
    return transitions.withColumn("share", percent(col("n"), prefix_total))


def aggregate_by_text_key(transitions: DataFrame) -> DataFrame:
    """Sum counts within each level for prefixes that map to the same wide-matrix text key."""
    history_key = concat_key(col("prefix")).alias("history_key")
    return transitions.groupBy("level", history_key, "next_item").agg(
        F.sum("n").alias("n")
    )


def count_last_item_transitions(cleaned: DataFrame) -> DataFrame:
    """Count first-order transitions, keyed by the previous item, pooling all positions into one level."""
    return (
        get_consecutive_purchases(cleaned)
        .dropna(subset=["last_item", "item"])
        .groupBy("last_item", col("item").alias("next_item"))
        .agg(count("*").alias("n"))
        .withColumn("level", lit(2))
    )


def compute_item_popularity(
    transitions: DataFrame, group_cols: Sequence[str] = ("level",)
) -> DataFrame:
    """Count next items per group and rank them from 1; ``n_level`` is the group total."""
    group_window = Window.partitionBy(*group_cols)
    return (
        transitions.groupBy(*group_cols, "next_item")
        .agg(F.sum("n").alias("n_item"), count("*").alias("prefixes"))
        .withColumns(
            {
                "n_level": F.sum("n_item").over(group_window),
                "rank": row_number().over(
                    group_window.orderBy(desc("n_item"), "next_item")
                ),
            }
        )
    )


def expected_next_demand(
    histories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the number of prospects and expected buyers for each product.

    A prospect is a customer whose history ends at a prefix that the product has followed. Their
    purchase probability is the product's conversion rate among all customers with that prefix.
    """
    prefix_window = Window.partitionBy("prefix")
    prospect_count = col("waiting")
    return (
        split_prefix_next(histories, rules)
        .groupBy("prefix", "next_item")
        .agg(
            count("*").alias("n"), count_if(col("level") > size("items")).alias("ends")
        )
        .withColumns(
            {
                "reached": F.sum("n").over(prefix_window),
                "waiting": F.sum("ends").over(prefix_window),
            }
        )
        .filter(col("next_item").isNotNull() & (prospect_count > 0))
        .groupBy("next_item")
        .agg(
            F.sum(prospect_count).alias("prospects"),
            F.sum(prospect_count * (col("n") / col("reached"))).alias(
                "expected_buyers"
            ),
        )
    )
