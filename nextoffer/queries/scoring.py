"""Queries that generate customer recommendations from the stored matrix or a retrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from nextoffer.functions.lists import as_json
from nextoffer.operators import scoring, smoothing
from nextoffer.plans import recommendation
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import CLEANED_SQL, EXCLUDED_SQL
from nextoffer.queries.histories import AS_OF_DATE_SQL, HISTORIES_SQL
from nextoffer.queries.matrix import IMPORT_STORED_MATRIX_SQL, STORED_LISTS_SQL
from nextoffer.queries.revenue import POST_EXPORT_DATE, SUBSCRIPTION_SURVIVAL_SQL
from nextoffer.queries.training import MODEL_SQL, RANKING_SQL, TRANSITIONS_SQL
from nextoffer.session import make_unique_path
from nextoffer.sources.tables import stored_matrix, subscriptions, table_path


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's recommendations in the stored matrix and flag unmatched customers."""
    scores = recommendation.store_scores(
        inputs.histories(spark, data_dir),
        stored_matrix(spark, data_dir),
        make_unique_path(spark, "scores"),
    )
    return scores.withColumn("recs", as_json("recs"))


SCORE_CUSTOMERS_SQL = f"""
SELECT customer_id, history_key, recs IS NOT NULL AS matched, to_json(recs)::VARCHAR AS recs
FROM ({HISTORIES_SQL}) LEFT JOIN ({STORED_LISTS_SQL}) USING (history_key)"""


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, train, score and export in one resumable run."""
    recommendations = recommendation.train_and_recommend(
        spark,
        table_path(data_dir, "subscriptions"),
        make_unique_path(spark, "train-and-recommend"),
    )
    return recommendations.withColumn("recs", as_json("recs"))


TRAIN_AND_RECOMMEND_SQL = f"""
SELECT customer_id, history_key, to_json(recs)::VARCHAR AS recs,
       (SELECT stamp FROM ({AS_OF_DATE_SQL})) AS stamp
FROM ({HISTORIES_SQL}) JOIN ({MODEL_SQL}) USING (prefix)"""


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matrix row for each matched customer in the export, without saving it."""
    return scoring.recommend(
        subscriptions(spark, data_dir), stored_matrix(spark, data_dir)
    )


RECOMMEND_SQL = f"""
SELECT COLUMNS('^rec_'), history_key, customer_id
FROM ({HISTORIES_SQL}) JOIN stored_matrix USING (history_key)"""


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export matched customers' recommendations to a dated CSV and read it as a consumer would."""
    return recommendation.export_recommendations(
        inputs.cleaned(spark, data_dir),
        stored_matrix(spark, data_dir),
        make_unique_path(spark, "csv"),
    )


EXPORT_RECOMMENDATIONS_SQL = f"""
SELECT *, (SELECT stamp FROM ({AS_OF_DATE_SQL})) AS stamp FROM ({RECOMMEND_SQL})"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the ``recommend`` output."""
    recommendations = recommend(spark, data_dir)
    column_count = lit(len(recommendations.columns)).alias("column_count")
    return recommendations.agg(count("*").alias("row_count"), column_count)


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE {RECOMMEND_SQL})) AS column_count
FROM ({RECOMMEND_SQL})"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend by longest prefix match on each customer history, falling back to best sellers."""
    recommendations = scoring.recommend_with_fallback(
        inputs.cleaned(spark, data_dir), stored_matrix(spark, data_dir)
    )
    return recommendations.withColumn("recs", as_json("recs"))


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH lists AS (
    SELECT history_key, list(item ORDER BY rank) AS recs
    FROM ({IMPORT_STORED_MATRIX_SQL}) GROUP BY history_key
), best_sellers AS (
    SELECT coalesce(list(item ORDER BY sold DESC, item), []) AS recs
    FROM (SELECT item, count(*) AS sold FROM ({CLEANED_SQL}) WHERE item IS NOT NULL GROUP BY item)
), starts AS (
    SELECT customer_id, prefix, unnest(range(len(prefix) + 1))::INT AS k FROM ({HISTORIES_SQL})
)
SELECT customer_id, k AS used_length, to_json(coalesce(recs, (FROM best_sellers)))::VARCHAR AS recs
FROM starts
LEFT JOIN lists ON history_key = CASE WHEN k > 0 THEN array_to_string(prefix[1:k], '') END
WHERE k = 0 OR recs IS NOT NULL QUALIFY k = max(k) OVER (PARTITION BY customer_id)"""


def top_unowned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three eligible recommendations, excluding owned products."""
    cleaned = inputs.cleaned(spark, data_dir)
    return scoring.top_unowned_offers(cleaned, stored_matrix(spark, data_dir))


TOP_UNOWNED_OFFERS_SQL = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY rank)::INT AS offer_no,
       item, rank AS matrix_rank
FROM ({HISTORIES_SQL}) JOIN ({IMPORT_STORED_MATRIX_SQL}) USING (history_key)
ANTI JOIN ({CLEANED_SQL}) USING (customer_id, item)
WHERE NOT {EXCLUDED_SQL} QUALIFY offer_no <= 3"""


def rollout_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sequence of offers per customer, assuming each previous offer is accepted."""
    return scoring.rollout_offers(
        inputs.histories(spark, data_dir), stored_matrix(spark, data_dir)
    )


ROLLOUT_OFFERS_SQL = f"""
WITH RECURSIVE series(customer_id, step, item, assumed) AS (
    SELECT customer_id, 0, NULL::VARCHAR, prefix FROM ({HISTORIES_SQL})
    UNION ALL
    SELECT customer_id, step + 1, offer, list_append(assumed, offer) FROM (
        SELECT *, list_filter(recs, lambda cell: NOT list_contains(assumed, cell))[1] AS offer
        FROM series JOIN ({STORED_LISTS_SQL})
            ON history_key = coalesce(array_to_string(assumed, ''), '')
    ) WHERE len(assumed) <= 10 AND offer IS NOT NULL
)
SELECT customer_id, step, item FROM series WHERE step > 0"""


def smoothed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three most likely next products, with smoothing for rare histories."""
    return smoothing.rank_smoothed_offers(inputs.histories(spark, data_dir))


CHANCES_SQL = f"""
WITH counts AS (SELECT prefix, prefix[-1] AS last, next_item AS item, n FROM ({TRANSITIONS_SQL})),
chances AS (
    SELECT customer_id, item,
           (coalesce(n_last, 0) + 50 * overall) / (coalesce(all_last, 0) + 50) AS after_last,
           (coalesce(n, 0) + 50 * after_last) / (coalesce(all_own, 0) + 50) AS chance
    FROM (SELECT *, prefix[-1] AS last, unnest((SELECT list(DISTINCT item) FROM counts)) AS item
          FROM ({HISTORIES_SQL}))
    JOIN (SELECT item, sum(n) / sum(sum(n)) OVER () AS overall FROM counts GROUP BY item)
        USING (item)
    LEFT JOIN (SELECT last, item, sum(n) AS n_last FROM counts GROUP BY ALL) USING (last, item)
    LEFT JOIN (SELECT last, sum(n) AS all_last FROM counts GROUP BY ALL) USING (last)
    LEFT JOIN (SELECT prefix, item, n FROM counts) USING (prefix, item)
    LEFT JOIN (SELECT prefix, sum(n) AS all_own FROM counts GROUP BY ALL) USING (prefix)
)
SELECT customer_id, item, chance FROM chances"""

SMOOTHED_OFFERS_SQL = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY chance DESC, item)::INT AS place,
       item, chance
FROM ({CHANCES_SQL}) QUALIFY place <= 3"""


def offers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three unowned products by expected first-year revenue."""
    output_dir = make_unique_path(spark, "offers-by-value")
    return recommendation.store_offers_by_value(
        subscriptions(spark, data_dir), output_dir, POST_EXPORT_DATE
    )


OFFERS_BY_VALUE_SQL = f"""
WITH worth AS (
    SELECT item, price, sum(coalesce(survival, 1)) AS months
    FROM (SELECT item, avg(price) AS price, unnest(range(12)) AS age_months
          FROM ({CLEANED_SQL}) GROUP BY item)
    ASOF LEFT JOIN ({SUBSCRIPTION_SURVIVAL_SQL}) USING (item, age_months) GROUP BY ALL
), valued AS (
    SELECT *, chance * price * months AS value FROM ({CHANCES_SQL}) JOIN worth USING (item)
    ANTI JOIN ({CLEANED_SQL}) USING (customer_id, item)
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY value DESC, item)::INT AS place,
       item, chance, price, months, value
FROM valued QUALIFY place <= 3"""


def explain_top_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top recommendation with its ranking metrics."""
    return scoring.explain_top_offer(inputs.cleaned(spark, data_dir))


EXPLAIN_TOP_OFFER_SQL = f"""
SELECT customer_id, next_item AS item, tier, n, n_key AS peers, share, lift,
       EXISTS (FROM ({CLEANED_SQL}) c WHERE c.customer_id = h.customer_id AND c.item = next_item)
           AS owned
FROM ({HISTORIES_SQL}) h JOIN ({RANKING_SQL}) USING (prefix) WHERE rank = 1"""


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's campaign audience from the top 1,000 customers by lift."""
    cleaned = inputs.cleaned(spark, data_dir)
    return recommendation.store_audiences(cleaned, make_unique_path(spark, "audiences"))


CAMPAIGN_AUDIENCES_SQL = f"""
SELECT item, row_number() OVER (PARTITION BY item ORDER BY lift DESC, customer_id)::INT AS place,
       customer_id, lift
FROM ({HISTORIES_SQL}) JOIN (SELECT *, next_item AS item FROM ({RANKING_SQL})) USING (prefix)
ANTI JOIN ({CLEANED_SQL}) USING (customer_id, item)
WHERE tier = 1 AND n >= 5 QUALIFY place <= 1000"""
