"""Core recommender: rank every product for every purchase history using transition counts.

Within a level, ``n`` counts transitions from a key to a product, ``n_key`` all transitions from
that key, ``n_item`` all transitions to that product, and ``n_level`` is the grand total. Lift
compares the product's share after the key with its share after *all other* keys. Products are
ranked in three tiers, with ties broken by name:

1. observed after this key and others, with a lift of at least 1: ordered by lift;
2. observed after this key and others, with a lift below 1: ordered by share;
3. never observed after this key, or only after this key: ordered by popularity.

Counts for the other keys are derived by subtracting from the totals, so keys are never compared
pairwise and no group is larger than the product catalogue.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from nextoffer.functions.lists import collect_ordered
from nextoffer.functions.numeric import exact_product, fraction_sort_key, percent
from nextoffer.operators.histories import build_histories
from nextoffer.operators.joins import fits_broadcast, lookup_join
from nextoffer.operators.matrix import expand_rank_columns
from nextoffer.operators.ordering import explode_ranked
from nextoffer.operators.percentiles import QUARTILES, with_band
from nextoffer.operators.transitions import count_transitions, compute_item_popularity
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint


class Ranking:
    """Views of the product ranking derived from a table of transition counts.

    ``key`` is the column that identifies a history. Totals are grouped by the ``scope`` columns,
    so adding a band or fold column trains multiple independent rankings at once.
    """

    def __init__(
        self,
        transitions: DataFrame,
        key: str = "prefix",
        scope: Sequence[str] = ("level",),
    ):
        self.scope = list(scope)
        self.keys = [*scope, key]
        self.transitions = checkpoint(transitions.select(*self.keys, "next_item", "n"))
        self.popularity = checkpoint(compute_item_popularity(self.transitions, scope))

    def observed(self) -> DataFrame:
        """Return the observed key-product pairs with totals, shares, lift and tier."""
        n_key = F.sum("n").over(Window.partitionBy(*self.keys))
        return with_lift(self._with_totals(self.transitions).withColumn("n_key", n_key))

    def candidates(self) -> DataFrame:
        """Return the observed pairs in tiers 1 and 2 with their ``rank``."""
        rank_window = Window.partitionBy(*self.keys).orderBy(
            *_ranking_order(), "next_item"
        )
        return (
            self.observed()
            .filter("tier < 3")
            .withColumn("rank", row_number().over(rank_window))
        )

    def orderings(self) -> DataFrame:
        """Return one row per key with the ranked ``recs`` and two baseline rankings.

        Only observed pairs are sorted; each list is then padded in its level's popularity order.
        """
        item, n, n_item, tier = map(col, ["next_item", "n", "n_item", "tier"])
        per_key = (
            self.observed()
            .groupBy(*self.keys)
            .agg(
                F.sum("n").alias("n_key"),
                map_from_entries(collect_list(struct(item, n))).alias("counts"),
                collect_ordered(item, *_ranking_order(), where=tier < 3).alias("recs"),
                collect_ordered(item, -n, -n_item).alias("by_count"),
            )
        )
        popular_items = self.popularity.groupBy(*self.scope).agg(
            collect_ordered(item, col("rank")).alias("by_popularity")
        )
        return self._look_up(per_key, popular_items, self.scope).withColumns(
            {name: array_union(name, "by_popularity") for name in ("recs", "by_count")}
        )

    def lists(self) -> DataFrame:
        """Return the model: one row per key, with all of its level's products ranked in ``recs``."""
        return self.orderings().select(*self.keys, "recs")

    def width(self) -> int:
        """Return the length of the longest recommendation list."""
        return self.popularity.agg(F.max("rank")).first()[0] or 0

    def wide(self) -> DataFrame:
        """Return the model in wide format, with one column per rank of the longest list."""
        return expand_rank_columns(self.lists(), self.width())

    def table(self, depth: int | None = None) -> DataFrame:
        """Return one row per key and product with its statistics and ``rank``, up to ``depth``."""
        recs = col("recs") if depth is None else F.slice("recs", 1, depth)
        n = coalesce(try_element_at("counts", "next_item"), lit(0)).alias("n")
        ranked = explode_ranked(self.orderings(), recs, "rank", "next_item").select(
            *self.keys, "next_item", n, "n_key", "rank"
        )
        return with_lift(self._with_totals(ranked))

    def _with_totals(self, pairs: DataFrame) -> DataFrame:
        join_keys = [*self.scope, "next_item"]
        return self._look_up(
            pairs, self.popularity.select(*join_keys, "n_item", "n_level"), join_keys
        )

    def _look_up(self, df: DataFrame, totals: DataFrame, on: list[str]) -> DataFrame:
        """Join to a table derived from ``popularity``, whose size is checked only once."""
        if self._popularity_is_small:
            return df.join(broadcast(totals), on)
        return lookup_join(df, totals, on, facts_stored=df is self.transitions)

    @cached_property
    def _popularity_is_small(self) -> bool:
        return fits_broadcast(self.popularity)


def _ranking_order() -> list[Column]:
    """Return sort keys: tier, then lift or share. Within a key, lower n_item / n means higher lift."""
    n, tier = col("n"), col("tier")
    return [
        tier,
        when(tier == 1, fraction_sort_key(col("n_item"), n)),
        when(tier == 2, -n),
    ]


def lift_fraction() -> tuple[Column, Column]:
    """Return the exact numerator and denominator of lift from the four count columns."""
    n, n_key, n_item, n_level = map(col, ["n", "n_key", "n_item", "n_level"])
    return exact_product(n, n_level - n_key), exact_product(n_item - n, n_key)


def with_lift(pairs: DataFrame) -> DataFrame:
    """Add ``share``, ``complement_share``, ``lift`` and ``tier`` from the four count columns."""
    n, n_key, n_item, n_level = map(col, ["n", "n_key", "n_item", "n_level"])
    numerator, denominator = lift_fraction()
    has_lift = (n > 0) & (n < n_item)
    return pairs.withColumns(
        {
            "share": percent(n, n_key),
            "complement_share": percent(n_item - n, n_level - n_key),
            "lift": when(
                has_lift, numerator.cast("double") / denominator.cast("double")
            ),
            "tier": when(~has_lift, 3).when(numerator >= denominator, 1).otherwise(2),
        }
    )


def compute_lift_significance(observed: DataFrame, min_customers: int) -> DataFrame:
    """Filter lifts by minimum support and add ``z``, a two-proportion z-score against other keys."""
    n_key, n_level = col("n_key"), col("n_level")
    n_complement = n_level - n_key
    pooled_rate = col("n_item") / n_level
    numerator, denominator = lift_fraction()
    # Subtracting exact products keeps the sign of z consistent with the tier.
    difference = (numerator - denominator).cast("double") / n_key / n_complement
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_key + 1 / n_complement)
    )
    supported = observed.filter((col("tier") < 3) & (col("n") >= min_customers))
    return supported.withColumn("z", try_divide(difference, standard_error))


def train_model(
    histories: DataFrame,
    rules: Rules = DEFAULT_RULES,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Rank next products for every prefix with an observed transition at the given levels."""
    transitions = count_transitions(histories, rules)
    if levels is not None:
        if not set(levels) <= set(rules.levels):
            raise ValueError(f"levels must lie between 2 and {rules.slots}")
        transitions = transitions.filter(col("level").isin(*levels))
    return Ranking(transitions).lists()


def train_band_models(
    cleaned: DataFrame,
    percentiles: Sequence[float] = QUARTILES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a separate model per customer ``band``, based on the price of the first purchase."""
    histories = build_histories(cleaned, rules, entry_price=min_by("price", "slot"))
    banded = with_band(
        checkpoint(histories.select("items", "entry_price")), "entry_price", percentiles
    )
    return Ranking(
        count_transitions(banded, rules, by=["band"]), scope=["band", "level"]
    ).lists()
