"""Generate customer offers from purchase histories and ranked recommendation lists.

The join keys are skewed (a few short histories cover about half of all customers), so customer
lookups use ``lookup_join``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    asc,
    coalesce,
    col,
    concat,
    desc,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from nextoffer.functions.lists import collect_ordered, concat_key, item_position
from nextoffer.functions.numeric import fraction_sort_key
from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.histories import build_histories, owned_items
from nextoffer.operators.joins import fits_broadcast, lookup_join
from nextoffer.operators.matrix import (
    matrix_to_lists,
    get_rank_columns,
    validate_scoring_matrix,
)
from nextoffer.operators.ordering import explode_ranked, top_n_per_group
from nextoffer.operators.ranking import Ranking, lift_fraction
from nextoffer.operators.transitions import count_transitions
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint


def score_customers(
    histories: DataFrame, model: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each customer to the row of a stored ``model`` that exactly matches their history.

    The join key is the ``prefix`` array for a trained model and the ``history_key`` string for a
    matrix. ``how="left"`` keeps unmatched customers. There is no fallback.
    """
    join_key = "prefix" if "prefix" in model.columns else "history_key"
    customers = histories.select(
        *dict.fromkeys(["customer_id", "history_key", join_key])
    )
    return lookup_join(customers, model, [join_key], how)


def join_histories_to_matrix(histories: DataFrame, matrix: DataFrame) -> DataFrame:
    """Inner join histories to a wide matrix, returning its unmodified ranks, key and customer ID."""
    scored = score_customers(histories, validate_scoring_matrix(matrix))
    return scored.select(*get_rank_columns(matrix), "history_key", "customer_id")


def recommend(
    records: DataFrame, matrix: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean exported records, build histories and look up each customer's ranks in a wide matrix."""
    return join_histories_to_matrix(
        build_histories(clean_subscriptions(records, rules), rules), matrix
    )


def recommend_with_fallback(
    cleaned: DataFrame, matrix: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend for every customer by longest prefix match, falling back to the best sellers.

    ``used_length`` is the length of the matched prefix, or 0 for the best-seller fallback.
    """
    purchases = _checkpoint_purchases(cleaned)
    best_sellers = (
        purchases.filter(col("item").isNotNull())
        .groupBy("item")
        .count()
        .agg(collect_ordered(col("item"), -col("count")))
    )
    rec_lists = matrix_to_lists(
        matrix.dropna("all", subset=get_rank_columns(matrix)), distinct=True
    )

    length = col("index") + 1
    prefixes = (
        build_histories(purchases, rules)
        .select(
            "customer_id", "prefix", posexplode_outer("prefix").alias("index", "item")
        )
        .select(
            "customer_id",
            length.alias("length"),
            concat_key(F.slice("prefix", 1, length)).alias("history_key"),
        )
    )
    known_keys = rec_lists.select("history_key", lit(True).alias("known"))
    matched_length = when(col("known"), col("length"))
    longest_matches = (
        lookup_join(prefixes, known_keys, ["history_key"], "left")
        .groupBy("customer_id")
        .agg(
            coalesce(F.max(matched_length), lit(0)).alias("used_length"),
            max_by("history_key", matched_length).alias("history_key"),
        )
    )
    return lookup_join(longest_matches, rec_lists, ["history_key"], "left").select(
        "customer_id",
        "used_length",
        coalesce("recs", best_sellers.scalar()).alias("recs"),
    )


def top_unowned_offers(
    cleaned: DataFrame,
    matrix: DataFrame,
    max_offers: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each matched customer's top-ranked products, skipping owned and excluded ones."""
    customers = _customers(cleaned, rules).select("customer_id", "history_key", "owned")
    ineligible_items = concat("owned", lit(list(rules.excluded_items)))
    top_offers = F.slice(array_except("recs", ineligible_items), 1, max_offers)
    matrix_rank = item_position(col("recs"), col("item")).alias("matrix_rank")
    return (
        lookup_join(customers, matrix_to_lists(matrix, distinct=True), ["history_key"])
        .transform(explode_ranked, top_offers, "offer_no", "item")
        .select("customer_id", "offer_no", "item", matrix_rank)
    )


def rollout_offers(
    histories: DataFrame, matrix: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Generate a sequence of offers per customer, assuming each previous offer is accepted.

    Sequences are computed once per distinct prefix. A finished sequence repeats its failed lookup,
    so all steps fit in one query plan that shuffles or broadcasts the matrix only once.
    """
    customers = checkpoint(histories.select("customer_id", "prefix"))
    # A history of k products excludes at most k entries, so the rest of the list can be truncated.
    rec_lists = matrix_to_lists(matrix, distinct=True).withColumn(
        "recs", F.slice("recs", 1, rules.slots)
    )
    rec_lists = rec_lists.hint("broadcast" if fits_broadcast(rec_lists) else "merge")

    simulated_history = concat("prefix", "series")
    next_offer = F.slice(array_except("recs", simulated_history), 1, 1)
    can_extend = col("recs").isNotNull() & (
        F.size(simulated_history) <= rules.key_slots
    )
    extended_series = when(can_extend, concat("series", next_offer)).otherwise(
        col("series")
    )
    rollouts = customers.select("prefix").distinct()
    rollouts = rollouts.withColumn("series", array().cast("array<string>"))
    for _ in range(rules.slots):
        rollouts = (
            rollouts.withColumn("history_key", concat_key(simulated_history))
            .join(rec_lists, "history_key", "left")
            .select("prefix", extended_series.alias("series"))
        )
    return (
        lookup_join(customers, checkpoint(rollouts), ["prefix"], facts_stored=True)
        .transform(explode_ranked, "series", "step", "item")
        .select("customer_id", "step", "item")
    )


def explain_top_offer(cleaned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train a ranking and return each customer's top recommendation with supporting statistics."""
    customers = checkpoint(_customers(cleaned, rules).drop("history_key"))
    top_offers = (
        Ranking(count_transitions(customers, rules))
        .table(depth=1)
        .withColumnsRenamed({"next_item": "item", "n_key": "peers"})
    )
    explanation_cols = ["item", "tier", "n", "peers", "share", "lift"]
    return lookup_join(
        customers,
        checkpoint(top_offers.select("prefix", *explanation_cols)),
        ["prefix"],
        facts_stored=True,
    ).select(
        "customer_id",
        *explanation_cols,
        array_contains("owned", col("item")).alias("owned")
    )


def build_campaign_audiences(
    cleaned: DataFrame,
    size: int = 1000,
    min_customers: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the top ``size`` non-owners per product, ranked by their history's lift for it.

    A lift qualifies if it is at least 1 and is supported by at least ``min_customers`` purchases.
    """
    customers = checkpoint(_customers(cleaned, rules).drop("history_key"))
    numerator, denominator = lift_fraction()
    supported_lifts = (
        Ranking(count_transitions(customers, rules))
        .observed()
        .filter((col("tier") == 1) & (col("n") >= min_customers))
        .select(
            "prefix",
            col("next_item").alias("item"),
            "lift",
            fraction_sort_key(numerator, denominator, digits=24).alias("exact_lift"),
        )
    )
    prospects = (
        lookup_join(
            customers, checkpoint(supported_lifts), ["prefix"], facts_stored=True
        )
        .filter(~array_contains("owned", col("item")))
        .select("item", "customer_id", "lift", "exact_lift")
    )
    lift_order = [desc("exact_lift"), asc("customer_id")]
    return top_n_per_group(prospects, ["item"], lift_order, size).select(
        "item", "place", "customer_id", "lift"
    )


def _checkpoint_purchases(cleaned: DataFrame) -> DataFrame:
    return checkpoint(
        cleaned.select("customer_id", "subscription_id", "item", "installed_at")
    )


def _customers(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Build histories with all ``owned`` products, including those beyond the history's slots."""
    purchases = _checkpoint_purchases(cleaned)
    return (
        build_histories(purchases, rules)
        .select("customer_id", "items", "prefix", "history_key")
        .join(owned_items(purchases).hint("merge"), "customer_id")
    )
