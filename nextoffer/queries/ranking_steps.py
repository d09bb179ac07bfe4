"""Queries that expose each intermediate training step for debugging product rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from nextoffer.functions.lists import as_json
from nextoffer.operators import transitions
from nextoffer.plans.training import train
from nextoffer.queries import inputs
from nextoffer.queries.histories import HISTORIES_SQL
from nextoffer.queries.training import (
    COUNT_PATHS_SQL,
    RANKING_SQL,
    TRANSITIONS_SQL,
    count_paths,
)
from nextoffer.session import make_unique_path
from nextoffer.sources import tables

_PAIR_SQL = "level, to_json(prefix)::VARCHAR AS prefix, next_item"


def _select_transitions(df: DataFrame, *columns) -> DataFrame:
    return df.select("level", as_json("prefix"), "next_item", *columns)


def split_prefix_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prefix of each customer's history with the next product, if any."""
    return _select_transitions(
        transitions.split_prefix_next(inputs.histories(spark, data_dir)), "customer_id"
    )


SPLIT_PREFIX_NEXT_SQL = f"""
SELECT level, to_json(items[1:level - 1])::VARCHAR AS prefix, items[level] AS next_item, customer_id
FROM (SELECT customer_id, items, unnest(range(2, 12))::INT AS level FROM ({HISTORIES_SQL}))
WHERE level - 1 <= len(items)"""


def drop_ended_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase paths used for training: those whose last item is not null."""
    return count_paths(spark, data_dir).filter(~col("ended")).drop("ended")


DROP_ENDED_PATHS_SQL = f"SELECT level, path, n FROM ({COUNT_PATHS_SQL}) WHERE NOT ended"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct history prefixes used as model keys."""
    keys = inputs.transitions(spark, data_dir).select("level", "prefix").distinct()
    return keys.withColumn("prefix", as_json("prefix"))


DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT level, to_json(prefix)::VARCHAR AS prefix FROM ({TRANSITIONS_SQL})"""


def conditional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's percentage of the transitions from each prefix."""
    return _select_transitions(
        transitions.with_share(inputs.transitions(spark, data_dir)), "share"
    )


CONDITIONAL_SHARE_SQL = f"SELECT {_PAIR_SQL}, share FROM ({RANKING_SQL}) WHERE n > 0"


def complement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each prefix, count transitions to each product from other prefixes of the same length."""
    complement_count = (col("n_item") - col("n")).alias("n_elsewhere")
    return _select_transitions(
        inputs.build_ranking(spark, data_dir).table(), complement_count
    ).filter("n_elsewhere > 0")


COMPLEMENT_COUNTS_SQL = f"""
SELECT level, to_json(own.prefix)::VARCHAR AS prefix, next_item, sum(n)::BIGINT AS n_elsewhere
FROM (SELECT DISTINCT level, prefix FROM ({TRANSITIONS_SQL})) own
JOIN ({TRANSITIONS_SQL}) other USING (level) WHERE own.prefix <> other.prefix GROUP BY ALL"""


def complement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each prefix, compute each product's percentage of transitions from other prefixes."""
    rankings = inputs.build_ranking(spark, data_dir).table()
    return _select_transitions(
        rankings.filter(col("complement_share") > 0), "complement_share"
    )


COMPLEMENT_SHARE_SQL = f"""
SELECT level, prefix, next_item,
       100 * n_elsewhere / sum(n_elsewhere) OVER (PARTITION BY prefix) AS complement_share
FROM ({COMPLEMENT_COUNTS_SQL})"""


def _get_transitions_with_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.build_ranking(spark, data_dir).observed().filter(col("tier") < 3)


def join_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditional and complement shares of transitions where both are nonzero."""
    return _select_transitions(
        _get_transitions_with_lift(spark, data_dir), "share", "complement_share"
    )


JOIN_SHARES_SQL = f"""
SELECT * FROM ({CONDITIONAL_SHARE_SQL})
JOIN ({COMPLEMENT_SHARE_SQL}) USING (level, prefix, next_item)"""


def lift_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transition's lift: its conditional share divided by its complement share."""
    return _select_transitions(_get_transitions_with_lift(spark, data_dir), "lift")


LIFT_RATIO_SQL = f"""
SELECT level, prefix, next_item, share / complement_share AS lift FROM ({JOIN_SHARES_SQL})"""


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier and within-tier score (lift or share) of each transition that has a lift."""
    score = when(col("tier") == 1, col("lift")).otherwise(col("share"))
    return _select_transitions(
        _get_transitions_with_lift(spark, data_dir), "tier", score.alias("score")
    )


ASSIGN_TIERS_SQL = f"""
SELECT {_PAIR_SQL}, tier, CASE tier WHEN 1 THEN lift ELSE share END AS score
FROM ({RANKING_SQL}) WHERE tier < 3"""


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks in tiers 1 and 2, which are based on the prefix's observed transitions."""
    return _select_transitions(
        inputs.build_ranking(spark, data_dir).candidates(), "tier", "rank"
    )


RANK_CANDIDATES_SQL = (
    f"SELECT {_PAIR_SQL}, tier, rank FROM ({RANKING_SQL}) WHERE tier < 3"
)


def backfill_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prefix's backfill products (tier 3) and the popularity counts that rank them."""
    rankings = inputs.build_ranking(spark, data_dir).table()
    return _select_transitions(rankings.filter(col("tier") == 3), "n_item", "rank")


BACKFILL_POPULAR_SQL = (
    f"SELECT {_PAIR_SQL}, n_item, rank FROM ({RANKING_SQL}) WHERE tier = 3"
)


def missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each prefix, return the products at its level that are not ranked in tier 1 or 2."""
    return backfill_popular(spark, data_dir).select("level", "prefix", "next_item")


MISSING_ITEMS_SQL = f"""
SELECT level, prefix, next_item FROM ({DISTINCT_VALUES_SQL})
JOIN (SELECT DISTINCT level, next_item FROM ({TRANSITIONS_SQL})) USING (level)
EXCEPT SELECT level, prefix, next_item FROM ({RANK_CANDIDATES_SQL})"""


def pivot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the model to one column per rank, sized to its longest recommendation list."""
    return (
        inputs.build_ranking(spark, data_dir)
        .wide()
        .withColumn("prefix", as_json("prefix"))
    )


def stack_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and prior matrices, filling missing rank columns with nulls."""
    stored = tables.stored_matrix(spark, data_dir).select(
        lit("stored").alias("version"), "*"
    )
    prior = tables.prior_matrix(spark, data_dir).select(
        lit("prior").alias("version"), "*"
    )
    return stored.unionByName(prior, allowMissingColumns=True)


STACK_RANKINGS_SQL = """
SELECT 'stored' AS version, * FROM stored_matrix
UNION ALL BY NAME SELECT 'prior' AS version, * FROM prior_matrix"""


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then explode it to one row per prefix and rank."""
    model = train(
        tables.subscriptions(spark, data_dir), make_unique_path(spark, "model")
    )
    ranks = model.select("*", posexplode("recs").alias("index", "next_item"))
    return _select_transitions(ranks, (col("index") + 1).alias("rank"))


LOAD_MODEL_SQL = f"SELECT {_PAIR_SQL}, rank FROM ({RANKING_SQL})"
