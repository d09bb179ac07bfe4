"""Queries that evaluate how well the ranking and the stored matrix predict purchases."""

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators import evaluation
from nextoffer.plans import release
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import ACTIVE_SQL, CLEANED_SQL, ITEM_SQL, PRICE_SQL
from nextoffer.queries.features import IN_WINDOW_SQL, PURCHASES_SQL
from nextoffer.queries.histories import HISTORIES_OF_CLEANED_SQL, HISTORIES_SQL
from nextoffer.queries.matrix import IMPORT_STORED_MATRIX_SQL, RANKS_OF_MATRIX_SQL
from nextoffer.queries.training import (
    RANKING_OF_TRANSITIONS_SQL,
    TRAIN_WIDE_MATRIX_SQL,
    TRANSITIONS_OF_HISTORIES_SQL,
)
from nextoffer.session import make_unique_path
from nextoffer.sources import tables

NEW_PURCHASES_SQL = f"""
SELECT customer_id, update_id, {ITEM_SQL} AS item, changed_at
FROM subscription_updates ANTI JOIN subscriptions USING (subscription_id)
WHERE subscription_id IS NOT NULL AND {ACTIVE_SQL} AND {PRICE_SQL} > 0"""


def backtest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lift, count and popularity rankings: train before the cut-off, test after it."""
    cleaned = inputs.cleaned(spark, data_dir)
    return evaluation.backtest_ranking(cleaned, inputs.CUTOFF, inputs.WINDOW_MONTHS)


BACKTEST_RANKING_SQL = f"""
WITH cleaned AS (SELECT * FROM ({CLEANED_SQL}) WHERE installed_at < '2017-01-01'),
histories AS (SELECT *, 0 AS part FROM ({HISTORIES_OF_CLEANED_SQL})),
transitions AS ({TRANSITIONS_OF_HISTORIES_SQL}),
lists AS (
    SELECT level, prefix, unnest(['lift', 'count', 'popularity']) AS method,
           unnest([list(next_item ORDER BY rank),
                   list(next_item ORDER BY n DESC, n_item DESC, next_item),
                   list(next_item ORDER BY n_item DESC, next_item)]) AS recs
    FROM ({RANKING_OF_TRANSITIONS_SQL}) GROUP BY level, prefix
), targets AS (
    SELECT customer_id, first(item ORDER BY installed_at, subscription_id NULLS LAST) AS target
    FROM ({PURCHASES_SQL}) WHERE {IN_WINDOW_SQL} GROUP BY customer_id
)
SELECT method, level, count(*) AS cases, count(*) FILTER (place <= 1) AS hits_1,
       count(*) FILTER (place <= 3) AS hits_3, count(*) FILTER (place <= 5) AS hits_5,
       avg(coalesce(1 / place, 0)) AS mrr
FROM (SELECT method, level, list_position(recs, target) AS place
      FROM histories JOIN targets USING (customer_id) JOIN lists USING (prefix))
GROUP BY ALL"""


def cross_validate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ranking with five-fold cross-validation, split by customer."""
    return evaluation.cross_validate_ranking(inputs.histories(spark, data_dir))


CROSS_VALIDATE_RANKING_SQL = f"""
WITH folded AS (SELECT items, (customer_id % 5 + 5) % 5 AS fold FROM ({HISTORIES_SQL})),
transitions AS (
    WITH histories AS (FROM (SELECT *, unnest(range(5)) AS part FROM folded) WHERE part <> fold)
    {TRANSITIONS_OF_HISTORIES_SQL}
), held_out AS (
    WITH histories AS (SELECT items, fold AS part FROM folded) {TRANSITIONS_OF_HISTORIES_SQL}
), ranks AS (SELECT part, prefix, next_item, rank FROM ({RANKING_OF_TRANSITIONS_SQL}))
SELECT part::INT AS fold, level, sum(n)::BIGINT AS cases, sum(if(known, n, 0))::BIGINT AS covered,
       sum(if(rank <= 1, n, 0))::BIGINT AS hits_1, sum(if(rank <= 3, n, 0))::BIGINT AS hits_3,
       sum(coalesce(n / rank, 0)) / sum(n) AS mrr
FROM held_out LEFT JOIN ranks USING (part, prefix, next_item)
LEFT JOIN (SELECT DISTINCT part, prefix, true AS known FROM ranks) USING (part, prefix)
GROUP BY ALL"""


def offer_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the stored matrix's offers by product and rank."""
    purchases = evaluation.get_new_purchases(
        tables.subscription_updates(spark, data_dir),
        tables.subscriptions(spark, data_dir),
    )
    return evaluation.offer_conversions(
        inputs.histories(spark, data_dir),
        tables.stored_matrix(spark, data_dir),
        purchases,
    )


OFFER_CONVERSIONS_SQL = f"""
SELECT item, rank, count(*) AS offers, count(bought) AS converted, converted / offers AS rate
FROM ({HISTORIES_SQL}) JOIN ({IMPORT_STORED_MATRIX_SQL}) USING (history_key)
LEFT JOIN (SELECT DISTINCT customer_id, item, true AS bought FROM ({NEW_PURCHASES_SQL}))
    USING (customer_id, item)
GROUP BY item, rank"""


def offer_auc_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored matrix's ROC AUC and F1 per product, using later purchases as labels."""
    return evaluation.offer_quality(offer_conversions(spark, data_dir))


OFFER_AUC_BY_ITEM_SQL = f"""
WITH conversions AS ({OFFER_CONVERSIONS_SQL}), areas AS (
    SELECT item, sum(a.converted * (b.offers - b.converted) * (sign(b.rank - a.rank) + 1) / 2)
                 / nullif(sum(a.converted * (b.offers - b.converted)), 0) AS auc
    FROM conversions a JOIN conversions b USING (item) GROUP BY item
)
SELECT item, sum(offers)::BIGINT AS offers, sum(converted)::BIGINT AS converted, auc,
       2 * sum(if(rank <= 3, converted, 0))
           / nullif(sum(if(rank <= 3, offers, 0)) + sum(converted), 0) AS f1
FROM conversions JOIN areas USING (item) GROUP BY item, auc"""


def promote_best_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored, retrained and prior matrices on later purchases and promote the best."""
    return release.promote_best_matrix(
        spark,
        tables.table_path(data_dir, "subscriptions"),
        tables.table_path(data_dir, "subscription_updates"),
        {
            name: tables.table_path(data_dir, f"{name}_matrix")
            for name in ("stored", "prior")
        },
        make_unique_path(spark, "releases"),
    )


PROMOTE_BEST_MATRIX_SQL = f"""
WITH cases AS (
    SELECT history_key, arg_min(item, update_id) AS item
    FROM ({NEW_PURCHASES_SQL}) JOIN ({HISTORIES_SQL}) USING (customer_id)
    WHERE item IS NOT NULL GROUP BY customer_id, history_key
), ranks AS (
    SELECT 'stored' AS version, history_key, rank, item FROM ({IMPORT_STORED_MATRIX_SQL})
    UNION ALL
    SELECT 'prior', history_key, rank, item
    FROM (WITH matrix AS (FROM prior_matrix) {RANKS_OF_MATRIX_SQL})
    UNION ALL
    SELECT 'trained', history_key, generate_subscripts(items, 1), unnest(items)
    FROM (SELECT *, recs::JSON::VARCHAR[] AS items FROM ({TRAIN_WIDE_MATRIX_SQL}) WHERE serves)
)
SELECT version, count(item) AS cases, count(listed) AS covered,
       count(*) FILTER (rank <= 1) AS hits_1, count(*) FILTER (rank <= 3) AS hits_3,
       sum(coalesce(1 / rank, 0)) / nullif(count(item), 0) AS mrr,
       row_number() OVER (ORDER BY hits_3 DESC, precedence) = 1 AS promoted
FROM (VALUES ('stored', 1), ('trained', 2), ('prior', 3)) versions(version, precedence)
LEFT JOIN cases ON true LEFT JOIN ranks USING (version, history_key, item)
LEFT JOIN (SELECT DISTINCT version, history_key, true AS listed FROM ranks)
    USING (version, history_key)
GROUP BY version, precedence"""
