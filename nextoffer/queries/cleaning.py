"""Export cleaning queries: the full job, its audits and the individual cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextoffer.functions.billing import state_of
from nextoffer.operators import accounts, cleaning, spellings
from nextoffer.operators.ordering import keep_last
from nextoffer.plans.incremental import records_from_export
from nextoffer.plans.preparation import store_clean
from nextoffer.session import make_unique_path
from nextoffer.sources.tables import subscriptions

_RECORD_COLUMNS = ("source_order", "subscription_id", "customer_id", "item")

PRICE_SQL = """CASE WHEN regexp_full_match(monthly_price, ' *-?[0-9]{1,9}([,.][0-9]+)? *')
    THEN replace(trim(monthly_price), ',', '.')::DOUBLE END"""
CENTS_SQL = "round(replace(trim(monthly_price), ',', '.')::DECIMAL(33, 24) * 100)"
ACTIVE_SQL = """coalesce(status IN
    ('Ativo', 'Atendido', 'Em ativação', 'Aguardando ativação'), false)"""
STATE_SQL = f"CASE WHEN {ACTIVE_SQL} THEN 'ativo' ELSE 'inativo' END"
EXCLUDED_SQL = """coalesce(item IN
    ('Descontinuados', 'Parcerias', 'One Drive', 'STREAMING_AUDIO_VIDEO', 'Orago', 'WR'), false)"""
ITEM_SQL = "CASE item WHEN 'PABX Virtual ' THEN 'PABX Virtual' ELSE item END"
PRICED_SQL = f"SELECT *, {PRICE_SQL} AS price FROM subscriptions"

# Cleans a relation named "records".
CLEAN_RECORDS_SQL = f"""
SELECT * REPLACE ({ITEM_SQL} AS item) FROM (
    SELECT * FROM records WHERE price > 0 AND {ACTIVE_SQL}
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY source_order DESC) = 1
) WHERE NOT {EXCLUDED_SQL}"""
CLEANED_SQL = f"WITH records AS ({PRICED_SQL}) {CLEAN_RECORDS_SQL}"


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return active, paid, deduplicated subscriptions to offer-eligible products."""
    return store_clean(subscriptions(spark, data_dir), make_unique_path(spark, "clean"))


CLEAN_SUBSCRIPTIONS_SQL = f"""
SELECT source_order, subscription_id, customer_id, item, price, billing_period, installed_at
FROM ({CLEANED_SQL})"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported records by outcome: dropped by a given rule or kept in a history."""
    return cleaning.cleaning_funnel(subscriptions(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH places AS (
    SELECT source_order, row_number() OVER (
        PARTITION BY customer_id ORDER BY installed_at, subscription_id) AS slot
    FROM ({CLEANED_SQL})
), fates AS (
    SELECT customer_id, CASE
        WHEN NOT {ACTIVE_SQL} THEN 'inactive'
        WHEN price IS NULL THEN 'no_price'
        WHEN price <= 0 THEN 'unpaid'
        WHEN source_order < max(source_order) FILTER (price > 0 AND {ACTIVE_SQL})
            OVER (PARTITION BY subscription_id) THEN 'superseded'
        WHEN {EXCLUDED_SQL} THEN 'excluded'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN slot > 11 THEN 'over_cap'
        ELSE 'kept' END AS met
    FROM ({PRICED_SQL}) LEFT JOIN places USING (source_order)
)
SELECT fate, count(met) AS records, count(DISTINCT customer_id) AS customers
FROM (SELECT unnest(['inactive', 'no_price', 'unpaid', 'superseded', 'excluded', 'no_customer',
                     'over_cap', 'kept']) AS fate)
LEFT JOIN fates ON met = fate GROUP BY fate"""


def stale_active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that pass cleaning although their latest record is inactive or unpaid."""
    return cleaning.stale_active_subscriptions(subscriptions(spark, data_dir))


STALE_ACTIVE_SUBSCRIPTIONS_SQL = f"""
WITH last_records AS (
    SELECT subscription_id, source_order AS last_order, status AS last_status,
           CASE WHEN {ACTIVE_SQL} THEN 'unpaid' ELSE 'inactive' END AS reason
    FROM subscriptions
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY source_order DESC) = 1
)
SELECT subscription_id, customer_id, item, price, source_order AS kept_order, last_order,
       last_status, reason
FROM ({CLEANED_SQL}) JOIN last_records USING (subscription_id) WHERE source_order <> last_order"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by subscription transfers, which split their purchase histories."""
    return accounts.find_linked_accounts(subscriptions(spark, data_dir))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM subscriptions a JOIN subscriptions b USING (subscription_id)
    WHERE a.customer_id <> b.customer_id
), reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM subscriptions
    WHERE customer_id NOT IN (SELECT one FROM links WHERE other < one) AND customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the export onto the narrow schema it shares with the update feed."""
    records = records_from_export(subscriptions(spark, data_dir))
    return records.select("origin", "record_id", *_RECORD_COLUMNS[1:], "installed_at")


PROJECT_COLUMNS_SQL = """
SELECT 'export' AS origin, source_order AS record_id, subscription_id, customer_id, item,
       installed_at
FROM subscriptions"""


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's status to the active or inactive state."""
    state = state_of(col("status")).alias("state")
    return subscriptions(spark, data_dir).select("source_order", "status", state)


NORMALIZE_STATUS_SQL = (
    f"SELECT source_order, status, {STATE_SQL} AS state FROM subscriptions"
)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw price string and its parsed numeric value."""
    priced = cleaning.with_price(subscriptions(spark, data_dir))
    return priced.select("source_order", "monthly_price", "price")


PARSE_DECIMAL_COMMA_SQL = (
    f"SELECT source_order, monthly_price, price FROM ({PRICED_SQL})"
)


def filter_active_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an active status and a positive price."""
    return cleaning.filter_active_paid(subscriptions(spark, data_dir)).select(
        *_RECORD_COLUMNS, "price"
    )


FILTER_ACTIVE_PAID_SQL = f"""
SELECT source_order, subscription_id, customer_id, item, price
FROM ({PRICED_SQL}) WHERE price > 0 AND {ACTIVE_SQL}"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscriptions, keeping the last record in export order regardless of status."""
    records = subscriptions(spark, data_dir).select(*_RECORD_COLUMNS, "status")
    return keep_last(records, ["subscription_id"], ["source_order"])


DEDUP_KEEP_LAST_SQL = """
SELECT source_order, subscription_id, customer_id, item, status FROM subscriptions
WHERE source_order IN (SELECT max(source_order) FROM subscriptions GROUP BY subscription_id)"""


def exclude_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records for products that are excluded from offers."""
    return cleaning.exclude_items(subscriptions(spark, data_dir)).select(
        *_RECORD_COLUMNS
    )


EXCLUDE_ITEMS_SQL = f"""
SELECT source_order, subscription_id, customer_id, item FROM subscriptions
WHERE NOT {EXCLUDED_SQL}"""


def alias_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace known product misspellings with their canonical names."""
    return cleaning.alias_items(subscriptions(spark, data_dir)).select(*_RECORD_COLUMNS)


ALIAS_ITEMS_SQL = f"""
SELECT source_order, subscription_id, customer_id, {ITEM_SQL} AS item FROM subscriptions"""


def drop_null_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null ``item``."""
    return (
        subscriptions(spark, data_dir)
        .filter(col("item").isNotNull())
        .select(*_RECORD_COLUMNS)
    )


DROP_NULL_ITEMS_SQL = """
SELECT source_order, subscription_id, customer_id, item FROM subscriptions WHERE item IS NOT NULL"""


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, status and billing labels that differ only in case, accents or spaces."""
    return spellings.label_spellings(subscriptions(spark, data_dir))


LABEL_SPELLINGS_SQL = """
SELECT field, spelling, folded,
       first(spelling) OVER (same ORDER BY records DESC, spelling) AS usual,
       records, (sum(records) OVER same)::BIGINT AS group_records
FROM (
    SELECT field, spelling, count(*) AS records,
           regexp_replace(trim(lower(strip_accents(spelling)), ' '), ' +', ' ', 'g') AS folded
    FROM (UNPIVOT subscriptions ON item, status, billing_period INTO NAME field VALUE spelling)
    GROUP BY field, spelling
) WINDOW same AS (PARTITION BY field, folded) QUALIFY count(*) OVER same > 1"""
