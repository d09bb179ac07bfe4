"""Group customer accounts that are linked by subscription transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint


def find_linked_accounts(records: DataFrame) -> DataFrame:
    """Return each customer with the minimum id and size of their transitively linked group."""
    subscribers = records.filter(col("customer_id").isNotNull()).select(
        "subscription_id", col("customer_id").alias("high")
    )
    # Link each subscriber to the subscription's minimum customer id to avoid generating all pairs.
    shared_subscriptions = checkpoint(
        subscribers.filter(col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min("high").alias("low"), F.max("high").alias("highest"))
        .filter(col("low") < col("highest"))
        .drop("highest")
    )
    edges = lookup_join(
        subscribers, shared_subscriptions, ["subscription_id"], facts_stored=True
    )
    components = connected_components(edges.select("high", "low"))

    sizes = checkpoint(
        components.groupBy("low").agg((count("*") + 1).alias("group_size"))
    )
    grouped = lookup_join(components, sizes, ["low"], facts_stored=True).unionByName(
        sizes.withColumn("high", col("low"))
    )
    return (
        subscribers.select("high")
        .distinct()
        .join(grouped, "high", "left")
        .select(
            col("high").alias("customer_id"),
            coalesce("low", "high").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Contract ``high``-to-``low`` edges until each id points to its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    few iterations even for long chains and never materialize a node's adjacency list.
    """
    edges = _deduplicate_edges(edges)
    while True:
        parents = _min_neighbours(edges)
        large_star = checkpoint(
            lookup_join(
                edges,
                parents.withColumnRenamed("high", "low"),
                ["low"],
                "left",
                facts_stored=True,
            ).select("high", coalesce("smallest", "low").alias("low"), "smallest")
        )
        multi_hop_nodes = large_star.filter(col("smallest").isNotNull()).select("high")
        multi_parent_nodes = parents.filter(col("forks")).select("high")
        if multi_hop_nodes.union(multi_parent_nodes).isEmpty():
            return edges

        large_star = large_star.drop("smallest")
        edges = _deduplicate_edges(
            lookup_join(
                large_star, _min_neighbours(large_star), ["high"], facts_stored=True
            ).select(
                explode(array("high", "low")).alias("high"),
                col("smallest").alias("low"),
            )
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    multi_parent = (F.min("low") < F.max("low")).alias("forks")
    return checkpoint(
        edges.groupBy("high").agg(F.min("low").alias("smallest"), multi_parent)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(col("high") != col("low")).distinct())
