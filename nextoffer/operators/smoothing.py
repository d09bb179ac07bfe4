"""Next-product probabilities, smoothed to handle sparse counts.

In the lift ranking, a single purchase can determine a rare history's list, and a history with no
observed transitions gets no list. Here a history's counts are smoothed towards the distribution
after its last product, which is in turn smoothed towards overall popularity (a hierarchical
Dirichlet prior; MacKay and Peto, 1995).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import top_n_per_group
from nextoffer.operators.transitions import count_transitions
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint

PRIOR_WEIGHT = 50


def rank_smoothed_offers(
    histories: DataFrame,
    max_offers: int = 3,
    prior_weight: float = PRIOR_WEIGHT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's most probable next products as ``customer_id, place, item, chance``."""
    customers = checkpoint(histories.select("customer_id", "items", "prefix"))
    probabilities = compute_smoothed_probabilities(customers, prior_weight, rules)
    top_offers = checkpoint(
        top_n_per_group(
            probabilities, ["prefix"], [desc("chance"), asc("item")], max_offers
        )
    )
    scored = lookup_join(
        customers.drop("items"), top_offers, ["prefix"], facts_stored=True
    )
    return scored.select("customer_id", "place", "item", "chance")


def compute_smoothed_probabilities(
    customers: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    rules: Rules = DEFAULT_RULES,
    **extra_aggs: Column,
) -> DataFrame:
    """Return ``prefix, item, chance`` for each distinct prefix and every observed next product.

    ``customers`` holds stored or checkpointed histories. ``prior_weight`` is the prior's
    pseudo-count, in customers, at each smoothing step. ``extra_aggs`` adds aggregates over a
    prefix's customers; these must ignore nulls.
    """
    last_item = try_element_at("prefix", lit(-1)).alias("last_item")
    transitions = checkpoint(count_transitions(customers, rules).select("*", last_item))
    is_transition = isnotnull("next_item")
    counts = map_from_entries(
        collect_list(when(is_transition, struct("next_item", "n")))
    )
    transition_stats = struct(counts.alias("counts"), F.sum("n").alias("total"))

    def aggregate_transitions(name: str, *group_cols: str) -> DataFrame:
        return (
            transitions.groupBy(*group_cols, "next_item")
            .agg(F.sum("n").alias("n"))
            .groupBy(*group_cols)
            .agg(transition_stats.alias(name))
        )

    def smooth(name: str, prior: Column) -> Column:
        observed_count = zeroifnull(try_element_at(f"{name}.counts", "item"))
        return (observed_count + prior_weight * prior) / (
            zeroifnull(f"{name}.total") + prior_weight
        )

    # Deduplicate the customers' prefixes and collect their transition counts in a single shuffle.
    prefixes = (
        customers.unionByName(transitions, allowMissingColumns=True)
        .groupBy("prefix")
        .agg(
            transition_stats.alias("after_prefix"),
            bool_or(~is_transition).alias("has_customers"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .filter("has_customers")
        .select("prefix", last_item, "after_prefix", *extra_aggs)
    )
    probability = smooth(
        "after_prefix", smooth("after_item", col("n") / col("overall.total"))
    )
    last_item_stats = checkpoint(aggregate_transitions("after_item", "last_item"))
    return (
        lookup_join(prefixes, last_item_stats, ["last_item"], "left")
        .withColumn("overall", aggregate_transitions("overall").scalar())
        .select("*", explode("overall.counts").alias("item", "n"))
        .select("prefix", "item", probability.alias("chance"), *extra_aggs)
    )
