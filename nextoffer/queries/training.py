"""Training queries for purchase paths, transitions, rankings and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from nextoffer.functions.lists import as_json
from nextoffer.functions.numeric import percent
from nextoffer.operators import ranking, transitions
from nextoffer.operators.matrix import non_null_recs
from nextoffer.plans import training
from nextoffer.queries import inputs
from nextoffer.queries.histories import CONSECUTIVE_SQL, HISTORIES_SQL
from nextoffer.session import make_unique_path
from nextoffer.sources import tables

# These queries expect relations named "histories", "transitions" and "ranking". The "part" column
# partitions the counts by band or fold.
TRANSITIONS_OF_HISTORIES_SQL = """
SELECT part, level, items[1:level - 1] AS prefix, items[level] AS next_item, count(*) AS n
FROM (SELECT part, items, unnest(range(2, 12))::INT AS level FROM histories)
WHERE items[level] IS NOT NULL GROUP BY ALL"""
RANKING_OF_TRANSITIONS_SQL = """
SELECT *, row_number() OVER (PARTITION BY part, level, prefix ORDER BY tier,
    CASE tier WHEN 1 THEN lift WHEN 2 THEN n ELSE n_item END DESC, next_item)::INT AS rank
FROM (
    SELECT *, 100 * n / n_key AS share,
           100 * (n_item - n) / nullif(n_level - n_key, 0) AS complement_share,
           CASE WHEN 0 < n AND n < n_item
                THEN n * (n_level - n_key) / (n_key * (n_item - n)) END AS lift,
           CASE WHEN lift >= 1 THEN 1 WHEN lift < 1 THEN 2 ELSE 3 END AS tier
    FROM (
        SELECT part, level, prefix, next_item, coalesce(n, 0) AS n, n_key, n_item, n_level
        FROM (SELECT part, level, prefix, sum(n)::BIGINT AS n_key FROM transitions GROUP BY ALL)
        JOIN (SELECT part, level, next_item, sum(n)::BIGINT AS n_item FROM transitions GROUP BY ALL)
            USING (part, level)
        JOIN (SELECT part, level, sum(n)::BIGINT AS n_level FROM transitions GROUP BY ALL)
            USING (part, level)
        LEFT JOIN transitions USING (part, level, prefix, next_item)
    )
)"""
LISTS_OF_RANKING_SQL = """
SELECT part, level, prefix, list(next_item ORDER BY rank) AS recs FROM ranking GROUP BY ALL"""

TRANSITIONS_SQL = f"""
WITH histories AS (SELECT *, 0 AS part FROM ({HISTORIES_SQL})) {TRANSITIONS_OF_HISTORIES_SQL}"""
RANKING_SQL = f"WITH transitions AS ({TRANSITIONS_SQL}) {RANKING_OF_TRANSITIONS_SQL}"
MODEL_SQL = f"WITH ranking AS ({RANKING_SQL}) {LISTS_OF_RANKING_SQL}"


def count_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per purchase path, including paths that have ended."""
    paths = transitions.count_paths(inputs.histories(spark, data_dir))
    return paths.withColumn("path", as_json("path"))


COUNT_PATHS_SQL = f"""
SELECT level, to_json(list_resize(items, level))::VARCHAR AS path, count(*) AS n,
       items[level] IS NULL AS ended
FROM (SELECT items, unnest(range(2, 12))::INT AS level FROM ({HISTORIES_SQL})) GROUP BY ALL"""


def count_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each history prefix to the next product, with conditional shares."""
    shares = transitions.with_share(inputs.transitions(spark, data_dir))
    return shares.withColumn("prefix", as_json("prefix"))


COUNT_TRANSITIONS_SQL = f"""
SELECT level, to_json(prefix)::VARCHAR AS prefix, next_item, n,
       100 * n / sum(n) OVER (PARTITION BY prefix) AS share
FROM ({TRANSITIONS_SQL})"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by transition count at each level, which determines the backfill order."""
    return transitions.compute_item_popularity(
        inputs.transitions(spark, data_dir)
    ).select(
        "level",
        "next_item",
        col("n_item").alias("n"),
        "prefixes",
        percent(col("n_item"), col("n_level")).alias("share"),
        "rank",
    )


ITEM_POPULARITY_SQL = f"""
SELECT *, 100 * n / sum(n) OVER (PARTITION BY level) AS share,
       row_number() OVER (PARTITION BY level ORDER BY n DESC, next_item)::INT AS rank
FROM (SELECT level, next_item, sum(n)::BIGINT AS n, count(DISTINCT prefix) AS prefixes
      FROM ({TRANSITIONS_SQL}) GROUP BY ALL)"""


def rank_next_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products for each prefix in three tiers, ordered by lift, share and popularity."""
    metric_columns = ["n", "share", "complement_share", "lift", "tier", "rank"]
    rankings = inputs.build_ranking(spark, data_dir).table()
    return rankings.select("level", as_json("prefix"), "next_item", *metric_columns)


RANK_NEXT_ITEMS_SQL = f"""
SELECT level, to_json(prefix)::VARCHAR AS prefix, next_item, n, share, complement_share, lift, tier,
       rank
FROM ({RANKING_SQL})"""


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model that maps each prefix to ranked next products."""
    model = training.train(
        tables.subscriptions(spark, data_dir), make_unique_path(spark, "train")
    )
    return model.select("level", as_json("prefix"), as_json("recs"))


TRAIN_MODEL_SQL = f"""
SELECT level, to_json(prefix)::VARCHAR AS prefix, to_json(recs)::VARCHAR AS recs
FROM ({MODEL_SQL})"""


def train_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendations per level and string key; ``serves`` flags rows used for scoring."""
    export = tables.subscriptions(spark, data_dir)
    wide_matrix = training.train_wide_matrix(export, make_unique_path(spark, "matrix"))
    return wide_matrix.withColumn("recs", non_null_recs(wide_matrix)).select(
        "level", "history_key", size("recs").alias("width"), as_json("recs"), "serves"
    )


TRAIN_WIDE_MATRIX_SQL = f"""
WITH transitions AS (
    SELECT part, level,
           array_to_string(list_transform(prefix, lambda slot: coalesce(slot, 'fim')), '')
               AS prefix,
           next_item, sum(n)::BIGINT AS n
    FROM ({TRANSITIONS_SQL}) GROUP BY ALL
), ranking AS ({RANKING_OF_TRANSITIONS_SQL})
SELECT level, prefix AS history_key, len(recs)::INT AS width, to_json(recs)::VARCHAR AS recs,
       row_number() OVER (PARTITION BY prefix ORDER BY n_key DESC, level) = 1 AS serves
FROM ({LISTS_OF_RANKING_SQL})
JOIN (SELECT DISTINCT level, prefix, n_key FROM ranking) USING (level, prefix)"""


def train_band_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by first-purchase price quartile and train one model per segment."""
    models = ranking.train_band_models(inputs.cleaned(spark, data_dir))
    return models.select("band", "level", as_json("prefix"), as_json("recs"))


TRAIN_BAND_MODELS_SQL = f"""
WITH histories AS (
    SELECT items, 1 + len(list_filter(cuts, lambda cut: cut <= entry_price)) AS part
    FROM (SELECT *, quantile_cont(entry_price, [0.25, 0.5, 0.75]) OVER () AS cuts
          FROM ({HISTORIES_SQL}))
), transitions AS ({TRANSITIONS_OF_HISTORIES_SQL}), ranking AS ({RANKING_OF_TRANSITIONS_SQL})
SELECT part::INT AS band, level, to_json(prefix)::VARCHAR AS prefix, to_json(recs)::VARCHAR AS recs
FROM ({LISTS_OF_RANKING_SQL})"""


def lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a significance z-score for each lift supported by at least five customers."""
    z_scores = ranking.compute_lift_significance(
        inputs.build_ranking(spark, data_dir).observed(), min_customers=5
    )
    return z_scores.select("level", as_json("prefix"), "next_item", "n", "lift", "z")


LIFT_SIGNIFICANCE_SQL = f"""
SELECT level, to_json(prefix)::VARCHAR AS prefix, next_item, n, lift,
       (n / n_key - (n_item - n) / m) / nullif(sqrt(p * (1 - p) * (1 / n_key + 1 / m)), 0) AS z
FROM (SELECT *, n_level - n_key AS m, n_item / n_level AS p FROM ({RANKING_SQL}))
WHERE tier < 3 AND n >= 5"""


def last_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank next products using only the last purchase, for histories not found in any matrix."""
    counts = transitions.count_last_item_transitions(inputs.cleaned(spark, data_dir))
    rankings = ranking.Ranking(counts, key="last_item").table()
    return rankings.select("last_item", "next_item", "n", "lift", "tier", "rank")


LAST_ITEM_RANKING_SQL = f"""
WITH transitions AS (
    SELECT 0 AS part, 2 AS level, last_item AS prefix, next_item, count(*) AS n
    FROM ({CONSECUTIVE_SQL}) GROUP BY last_item, next_item
)
SELECT prefix AS last_item, next_item, n, lift, tier, rank FROM ({RANKING_OF_TRANSITIONS_SQL})"""


def expected_next_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many current customers will buy each product next, based on transition rates."""
    return transitions.expected_next_demand(inputs.histories(spark, data_dir))


EXPECTED_NEXT_DEMAND_SQL = f"""
WITH starts AS (
    SELECT items[1:k] AS prefix, count(*) AS reached, count(*) FILTER (k = len(items)) AS waiting
    FROM (SELECT items, unnest(range(1, len(items) + 1)) AS k FROM ({HISTORIES_SQL})) GROUP BY ALL
)
SELECT next_item, sum(waiting)::BIGINT AS prospects, sum(waiting * n / reached) AS expected_buyers
FROM ({TRANSITIONS_SQL}) JOIN starts USING (prefix) WHERE waiting > 0 GROUP BY next_item"""
