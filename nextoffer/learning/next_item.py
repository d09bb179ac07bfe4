"""Next-item prediction with a mixture transition distribution model (Raftery, 1985).

Each of a customer's recent purchases contributes a transition distribution for its lag, and these
are averaged with weights that decay with the lag. The model is a sparse table of observed
transitions, at most a few per purchase, even for large catalogues or very long purchase histories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from nextoffer.operators.histories import purchase_order
from nextoffer.operators.joins import lookup_join, cross_join_products
from nextoffer.operators.ordering import (
    with_window_measures,
    top_n_per_group,
    sum_following,
)
from nextoffer.session import checkpoint


def predict_next_items(
    purchases: DataFrame,
    places: int = 3,
    max_lag: int = 3,
    decay: float = 0.2,
    prior_strength: float = 10,
) -> DataFrame:
    """Return each customer's top ``places`` next products as ``customer_id, place, item, score``.

    Transitions are counted by distinct customer, so a reseller who repeats one counts only once.
    Counts are smoothed with a popularity prior worth ``prior_strength`` customers. Each of the last
    ``max_lag`` purchases has ``decay`` times the weight of the one after it.
    """
    events = purchases.select("customer_id", "subscription_id", "item", "installed_at")
    history = with_window_measures(
        events, ["customer_id"], purchase_order(), age=sum_following(lit(1))
    )
    history = checkpoint(history.select("customer_id", "item", "age"))
    transitions = checkpoint(_count_transitions(history, max_lag))
    popularity = checkpoint(_popularity(history))

    lagged_item = struct(
        (col("age") + 1).alias("distance"), col("item").alias("earlier")
    )
    customers = history.filter(col("age") < max_lag).groupBy("customer_id")
    customers = checkpoint(
        customers.agg(sort_array(collect_list(lagged_item)).alias("context"))
    )
    totals = checkpoint(
        transitions.groupBy("distance", "earlier").agg(F.sum("n").alias("total"))
    )
    weight_sum = (1 - F.pow(decay, size("context"))) / (1 - decay)
    weight = F.pow(decay, col("distance") - 1) / weight_sum
    components = (
        customers.select("context").distinct().select("context", inline("context"))
    )
    components = checkpoint(
        lookup_join(components, totals, ["distance", "earlier"], "left").withColumn(
            "per_customer", weight / (zeroifnull("total") + prior_strength)
        )
    )

    # A product never observed after the context can only rank if it is among the most popular.
    best_sellers = checkpoint(
        popularity.orderBy(desc("share"), "item").limit(places).select("item")
    )
    priors = components.groupBy("context").agg(
        (F.sum("per_customer") * prior_strength).alias("prior")
    )
    candidates = (
        lookup_join(components, transitions, ["distance", "earlier"], facts_stored=True)
        .select("context", "item", (col("per_customer") * col("n")).alias("seen"))
        .union(
            cross_join_products(priors, best_sellers).select(
                "context", "item", lit(0.0)
            )
        )
        .groupBy("context", "item")
        .agg(F.sum("seen").alias("seen"))
        .join(priors, "context")
    )
    scored = lookup_join(candidates, popularity, ["item"]).select(
        "context", "item", (col("seen") + col("prior") * col("share")).alias("score")
    )
    top_items = checkpoint(
        top_n_per_group(scored, ["context"], [desc("score"), asc("item")], places)
    )
    predictions = lookup_join(customers, top_items, ["context"], facts_stored=True)
    return predictions.select("customer_id", "place", "item", "score")


def _count_transitions(history: DataFrame, max_lag: int) -> DataFrame:
    """Count the customers who bought ``item`` exactly ``distance`` purchases after ``earlier``."""
    lags = explode(sequence(lit(1), lit(max_lag).cast("long")))
    lagged = (
        history.withColumnRenamed("item", "earlier")
        .withColumn("distance", lags)
        .withColumn("age", col("age") - col("distance"))
        .filter(col("age") >= 0)
    )
    return (
        history.join(lagged, ["customer_id", "age"])
        .groupBy("distance", "earlier", "item")
        .agg(count_distinct("customer_id").alias("n"))
    )


def _popularity(history: DataFrame) -> DataFrame:
    """Return each item's share of distinct customer-item pairs, reserving one for unseen items."""
    owner_counts = checkpoint(
        history.groupBy("item").agg(count_distinct("customer_id").alias("owners"))
    )
    total = owner_counts.agg(F.sum("owners")).first()[0] or 0
    return owner_counts.select("item", (col("owners") / (total + 1)).alias("share"))
