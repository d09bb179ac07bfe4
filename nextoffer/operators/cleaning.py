"""Clean exported records into subscriptions that count as purchases, and audit the cleaning.

Records have ``subscription_id``, ``customer_id``, ``item``, ``status``, an ordering column, and
either a numeric ``price`` or a string ``monthly_price``. Other columns pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from nextoffer.functions.billing import (
    normalize_item,
    is_active,
    is_active_paid,
    is_excluded,
)
from nextoffer.functions.parsing import is_malformed, fail_if_malformed, parse_price
from nextoffer.operators.ordering import keep_last
from nextoffer.rules import DEFAULT_RULES, Rules


def with_price(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add a numeric ``price`` column if missing. With ``strict``, fail on malformed prices."""
    if "price" in records.columns:
        return records
    raw_price = col("monthly_price")
    price = parse_price(raw_price)
    return records.withColumn(
        "price", fail_if_malformed(raw_price, price) if strict else price
    )


def unreadable_prices(records: DataFrame) -> DataFrame:
    """Return records whose price is present but cannot be parsed as a number."""
    raw_price = col("monthly_price")
    return records.filter(is_malformed(raw_price, parse_price(raw_price)))


def filter_active_paid(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep records of active, paid subscriptions."""
    return with_price(records).filter(_is_active_paid_record(rules))


def exclude_items(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop products that are never offered. Records with a null product are kept."""
    return records.filter(~is_excluded(col("item"), rules))


def alias_items(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Correct known misspellings of product names."""
    return records.withColumn("item", normalize_item(col("item"), rules))


def last_records(records: DataFrame) -> DataFrame:
    """Return the latest record per non-null subscription ID, regardless of status or price."""
    records_with_id = records.filter(col("subscription_id").isNotNull())
    return keep_last(records_with_id, ["subscription_id"], ["source_order"])


def get_latest_active_paid_records(
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order: Sequence[str] = ("source_order",),
) -> DataFrame:
    """Return the latest active, paid record per subscription. Null IDs form a single group."""
    return keep_last(filter_active_paid(records, rules), ["subscription_id"], order)


def filter_offerable(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop excluded products and normalize the remaining product names."""
    return alias_items(exclude_items(records, rules), rules)


def clean_subscriptions(
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order: Sequence[str] = ("source_order",),
) -> DataFrame:
    """Return active, paid, deduplicated subscriptions of products that may be offered.

    The order of the steps matters: a later cancellation does not remove an earlier active record,
    but a later active, paid record of an excluded product does.
    """
    return filter_offerable(
        get_latest_active_paid_records(records, rules, order), rules
    )


def cleaning_funnel(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the records and customers for each cleaning outcome (``fate``).

    Avoids ranking records by subscription or customer. Superseded and capped counts are derived
    from differences between per-customer counts, which are partially aggregated before the shuffle.
    """
    price = col("price")
    billing_status = (
        when(~is_active(col("status"), rules), "inactive")
        .when(price.isNull(), "no_price")
        .when(price <= 0, "unpaid")
        .otherwise("active_paid")
    )
    item_status = when(is_excluded(col("item"), rules), "excluded").otherwise("clean")
    statuses = ("inactive", "no_price", "unpaid", "active_paid", "excluded", "clean")
    customer_counts = (
        with_price(records)
        .select("customer_id", billing_status.alias("mark"))
        .unionByName(
            get_latest_active_paid_records(records, rules).select(
                "customer_id", item_status.alias("mark")
            )
        )
        .groupBy("customer_id")
        .agg(*[count_if(col("mark") == status).alias(status) for status in statuses])
    )

    owned_count = when(col("customer_id").isNotNull(), col("clean")).otherwise(0)
    retained_count = least(owned_count, lit(rules.slots))
    outcome_counts = {
        "inactive": col("inactive"),
        "no_price": col("no_price"),
        "unpaid": col("unpaid"),
        "superseded": col("active_paid") - col("excluded") - col("clean"),
        "excluded": col("excluded"),
        "no_customer": col("clean") - owned_count,
        "over_cap": owned_count - retained_count,
        "kept": retained_count,
    }
    totals = [
        struct(
            lit(outcome).alias("fate"),
            coalesce(F.sum(count), lit(0)).alias("records"),
            F.count(when(count > 0, col("customer_id"))).alias("customers"),
        )
        for outcome, count in outcome_counts.items()
    ]
    return customer_counts.agg(array(*totals).alias("fates")).select(inline("fates"))


def stale_active_subscriptions(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return subscriptions that pass cleaning but whose latest record is cancelled or unpaid."""
    paid_order = when(_is_active_paid_record(rules), col("source_order"))
    stale = (
        with_price(records)
        .filter(col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            max_by(struct("customer_id", "item", "price"), paid_order).alias("kept"),
            F.max(paid_order).alias("kept_order"),
            F.max("source_order").alias("last_order"),
            max_by("status", "source_order").alias("last_status"),
        )
        .filter(col("kept_order") < col("last_order"))
        .select("subscription_id", "kept.*", "kept_order", "last_order", "last_status")
    )
    reason = when(is_active(col("last_status"), rules), "unpaid").otherwise("inactive")
    return filter_offerable(stale, rules).withColumn("reason", reason)


def _is_active_paid_record(rules: Rules) -> Column:
    return is_active_paid(col("status"), col("price"), rules)
