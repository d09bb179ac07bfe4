"""Purchase behaviour queries: product affinity, sequential patterns, timing and buyer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json

from nextoffer.functions.lists import as_json
from nextoffer.operators import affinity, reach, timing
from nextoffer.queries import inputs
from nextoffer.queries.cleaning import CLEANED_SQL
from nextoffer.queries.features import PURCHASES_SQL
from nextoffer.queries.histories import CONSECUTIVE_SQL, HISTORIES_SQL
from nextoffer.sources import tables

MIN_SUPPORT, MIN_CUSTOMERS = 0.005, 5

# Enumerates every subsequence of the "sequence" column in a relation named "sequences".
PATTERNS_OF_SEQUENCES_SQL = """
SELECT to_json(pattern)::VARCHAR AS pattern, len(pattern)::INT AS length,
       count(DISTINCT customer_id) AS customers,
       customers / (SELECT count(*) FROM sequences) AS support
FROM (
    SELECT customer_id, list_filter(sequence, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS pattern
    FROM (SELECT *, unnest(range(1 << len(sequence))) AS mask FROM sequences)
) subsequences
WHERE len(pattern) > 1 GROUP BY subsequences.pattern
HAVING customers >= 5 AND customers * 200 >= (SELECT count(*) FROM sequences)"""


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-ownership lift per product pair, comparing owners with non-owners."""
    return affinity.item_pair_lift(inputs.cleaned(spark, data_dir))


ITEM_PAIR_LIFT_SQL = f"""
WITH owns AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS item_owners
    FROM (SELECT DISTINCT customer_id, item FROM ({CLEANED_SQL}))
    WHERE customer_id IS NOT NULL AND item IS NOT NULL
)
SELECT a.item, b.item AS other_item, count(*) AS owners, 100 * owners / a.item_owners AS share,
       100 * (b.item_owners - owners) / nullif(max(total) - a.item_owners, 0) AS complement_share,
       share / nullif(complement_share, 0) AS lift
FROM (SELECT *, count(DISTINCT customer_id) OVER () AS total FROM owns) a
JOIN owns b USING (customer_id) WHERE a.item <> b.item
GROUP BY a.item, b.item, a.item_owners, b.item_owners"""


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in purchase histories as candidate product bundles."""
    itemsets = affinity.frequent_bundles(
        inputs.histories(spark, data_dir), MIN_SUPPORT, MIN_CUSTOMERS
    )
    bundle = to_json("pattern").alias("bundle")
    size = F.size("pattern").alias("size")
    return itemsets.select(bundle, size, "customers", "support")


FREQUENT_BUNDLES_SQL = f"""
WITH sequences AS (
    SELECT customer_id, list_sort(list_distinct(items)) AS sequence FROM ({HISTORIES_SQL})
)
SELECT pattern AS bundle, length AS size, customers, support FROM ({PATTERNS_OF_SEQUENCES_SQL})"""


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequential patterns at any position in the purchase histories."""
    histories = inputs.histories(spark, data_dir)
    patterns = affinity.frequent_sequences(histories, MIN_SUPPORT, MIN_CUSTOMERS)
    length = F.size("pattern").alias("length")
    return patterns.select(as_json("pattern"), length, "customers", "support")


FREQUENT_SEQUENCES_SQL = f"""
WITH sequences AS (
    SELECT customer_id, list_filter(items, lambda item: item IS NOT NULL) AS sequence
    FROM ({HISTORIES_SQL})
) {PATTERNS_OF_SEQUENCES_SQL}"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the months between consecutive purchases for each product pair."""
    return timing.purchase_gaps(inputs.cleaned(spark, data_dir))


PURCHASE_GAPS_SQL = f"""
SELECT last_item AS item, next_item, count(*) AS pairs, count(*) FILTER (gap = 0) AS same_month,
       avg(gap) AS mean_months, median(gap) AS median_months
FROM (SELECT *, datediff('month', last_at, next_at) AS gap FROM ({CONSECUTIVE_SQL}))
WHERE gap IS NOT NULL GROUP BY ALL"""


def cohort_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first cross-sell by monthly cohort and first product."""
    return timing.cohort_cross_sell(inputs.purchases(spark, data_dir))


COHORT_CROSS_SELL_SQL = f"""
WITH started AS (
    SELECT *, first(item) OVER w AS first_item, first(installed_at) OVER w AS first_at
    FROM ({PURCHASES_SQL})
    WINDOW w AS (PARTITION BY customer_id ORDER BY installed_at, subscription_id NULLS LAST)
), waits AS (
    SELECT customer_id, date_trunc('month', first_at)::DATE AS cohort, first_item,
           min(datediff('month', first_at, installed_at)) FILTER (item <> first_item) AS wait
    FROM started GROUP BY ALL
)
SELECT cohort, first_item, count(*) AS customers, count(*) FILTER (wait <= 3) AS within_3,
       count(*) FILTER (wait <= 6) AS within_6, count(*) FILTER (wait <= 12) AS within_12,
       count(wait) AS ever
FROM waits GROUP BY ALL"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyer count per month, per year and overall."""
    return reach.estimate_distinct_buyers(tables.subscriptions(spark, data_dir))
