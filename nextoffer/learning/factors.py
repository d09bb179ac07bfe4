"""Learn latent customer and product factors from purchase counts by alternating least squares.

This is the implicit-feedback model of Hu, Koren and Volinsky (2008). MLlib's ALS solves each
product in one task that receives all its buyers' factors, which does not scale for a product that
most customers buy. Here the normal equations are sums that Spark partially aggregates before the
shuffle, both factor matrices are DataFrames, and only observed purchases are materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    log1p,
    md5,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import top_n_per_group
from nextoffer.session import checkpoint

_BLOCK_PRODUCTS = 50_000
_SCORED_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class Factors:
    """A fitted ALS model. Customers with identical purchases share a ``basket``, solved only once.

    The schemas are ``customer_id, basket``; ``basket, owned, factors``; and ``item, factors``.
    """

    customers: DataFrame
    baskets: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls,
        purchases: DataFrame,
        rank: int = 4,
        passes: int = 6,
        alpha: float = 10.0,
        penalty: float = 0.3,
    ) -> "Factors":
        """Fit the model. ``alpha`` scales the extra confidence given to observed purchases."""
        contents = sort_array(collect_list(struct("item", "count"))).alias("contents")
        counts = purchases.groupBy("customer_id", "item").count()
        customers = counts.groupBy("customer_id").agg(contents)
        customers = checkpoint(customers.withColumn("basket", md5(to_json("contents"))))
        baskets = customers.groupBy("basket", "contents").agg(
            count("*").alias("customers")
        )
        baskets = checkpoint(baskets)
        interactions = baskets.select("basket", "customers", inline("contents"))
        solver = _FactorSolver(interactions, rank, alpha, penalty)

        init_factors = array(
            *(xxhash64("item", lit(dim)) / 2.0**62 for dim in range(rank))
        )
        products = interactions.select("item").distinct()
        products = checkpoint(
            products.withColumns({"weight": lit(1), "factors": init_factors})
        )
        basket_factors = solver.solve("basket", F.max("customers"), products)
        for _ in range(passes):
            products = solver.solve("item", lit(1), basket_factors)
            basket_factors = solver.solve("basket", F.max("customers"), products)
        owned = baskets.select("basket", col("contents.item").alias("owned"))
        return cls(
            customers.drop("contents"),
            checkpoint(owned.join(basket_factors.drop("weight"), "basket")),
            products.drop("weight"),
        )

    def customer_factors(self) -> DataFrame:
        """Return each customer's latent factors as ``customer_id, factors``."""
        return self._per_customer(self.baskets.drop("owned"))

    def offers(self, places: int) -> DataFrame:
        """Return each customer's top unowned products, ranked by the dot product of the factors.

        Products are broadcast in blocks of bounded size, and the per-block top results are merged.
        """
        num_blocks = max(math.ceil(self.products.count() / _BLOCK_PRODUCTS), 1)
        block_id = pmod(xxhash64("item"), lit(num_blocks))
        candidates = [
            self._best_of(self.products.where(block_id == i), places)
            for i in range(num_blocks)
        ]
        order_by = [desc("score"), asc("item")]
        top_n = top_n_per_group(
            reduce(DataFrame.union, candidates), ["basket"], order_by, places
        )
        return self._per_customer(checkpoint(top_n)).select(
            "customer_id", "place", "item", "score"
        )

    def _per_customer(self, df: DataFrame) -> DataFrame:
        return lookup_join(self.customers, df, ["basket"], facts_stored=True).drop(
            "basket"
        )

    def _best_of(self, products: DataFrame, places: int) -> DataFrame:
        products_bc = products.sparkSession.sparkContext.broadcast(
            products.toArrow().sort_by("item")
        )

        def rank_unowned_items(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            items = pd.Index(products_bc.value["item"].to_pylist())
            if items.empty:
                return
            item_factors = np.array(products_bc.value["factors"].to_pylist())
            step = _SCORED_AT_ONCE // len(items)
            for chunk in (
                b.iloc[i : i + step] for b in batches for i in range(0, len(b), step)
            ):
                scores = np.stack(chunk.factors) @ item_factors.T
                owned_rows = np.repeat(np.arange(len(chunk)), chunk.owned.map(len))
                owned_cols = items.get_indexer(np.concatenate(chunk.owned.values))
                scores[owned_rows[owned_cols >= 0], owned_cols[owned_cols >= 0]] = (
                    -np.inf
                )
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :places]
                row_idx, rank_idx = np.nonzero(
                    np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
                )
                item_idx = top_idx[row_idx, rank_idx]
                yield pd.DataFrame(
                    {
                        "basket": chunk.basket.values[row_idx],
                        "item": items[item_idx],
                        "score": scores[row_idx, item_idx],
                    }
                )

        return self.baskets.mapInPandas(
            rank_unowned_items, "basket string, item string, score double"
        )


@dataclass(frozen=True)
class _FactorSolver:
    """Solves one ALS side with the other fixed. ``cells`` has ``basket, customers, item, count``."""

    cells: DataFrame
    rank: int
    trust: float
    penalty: float

    def solve(self, key: str, weight: Column, fixed_df: DataFrame) -> DataFrame:
        """Return ``key, weight, factors``, given the fixed side's DataFrame of the same shape.

        Every pair contributes a baseline "not purchased" term. These sum to one small Gram matrix
        shared by all the normal equations.
        """
        rank, fixed_weight = self.rank, col("weight")
        factors = [col("factors")[dim] for dim in range(rank)]
        gram_terms = [fixed_weight * x * y for x, y in product(factors, repeat=2)]
        sums = fixed_df.agg(
            *(zeroifnull(F.sum(term)) for term in [fixed_weight, *gram_terms])
        ).first()
        regularized_gram = np.reshape(sums[1:], (rank, rank)) + self.penalty * sums[
            0
        ] * np.eye(rank)

        @pandas_udf("array<double>")
        def solve_udf(lhs: pd.Series, rhs: pd.Series) -> pd.Series:
            systems = np.stack(lhs).reshape(-1, rank, rank) + regularized_gram
            return pd.Series(
                list(np.linalg.solve(systems, np.stack(rhs)[..., None])[..., 0])
            )

        extra_confidence = self.trust * log1p("count")
        lhs = array(*(F.sum(extra_confidence * term) for term in gram_terms))
        rhs = array(
            *(
                F.sum((1 + extra_confidence) * fixed_weight * factor)
                for factor in factors
            )
        )
        joined = lookup_join(
            self.cells, fixed_df, fixed_df.columns[:1], facts_stored=True
        )
        equations = joined.groupBy(key).agg(
            weight.alias("weight"), lhs.alias("a"), rhs.alias("b")
        )
        return checkpoint(
            equations.select(key, "weight", solve_udf("a", "b").alias("factors"))
        )
