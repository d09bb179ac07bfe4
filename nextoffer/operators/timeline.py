"""Convert the subscription update feed into validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from nextoffer.functions.billing import is_active
from nextoffer.operators.cleaning import with_price
from nextoffer.operators.ordering import (
    following,
    with_window_measures,
    previous_value,
    count_preceding,
)
from nextoffer.rules import DEFAULT_RULES, Rules

TRACKED_COLUMNS = ("customer_id", "item", "active", "price")


def subscription_timeline(
    updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of a subscription's tracked columns."""
    group_cols = ["subscription_id"]
    order = ["update_id"]
    distinct_updates = (
        with_price(updates.dropna(subset=group_cols))
        .withColumn("active", is_active(col("status"), rules))
        .select(
            *group_cols, *order, *TRACKED_COLUMNS, col("changed_at").alias("valid_from")
        )
        .distinct()
    )
    tracked_values = struct(*TRACKED_COLUMNS)
    changes = (
        with_window_measures(
            distinct_updates, group_cols, order, before=previous_value(tracked_values)
        )
        .filter(~tracked_values.eqNullSafe(col("before")))
        .drop("before")
    )
    periods = with_window_measures(
        changes,
        group_cols,
        order,
        earlier=count_preceding(),
        valid_to=following(col("valid_from")),
    )
    version = (col("earlier") + 1).cast("int").alias("version")
    return periods.select(
        *group_cols, version, *TRACKED_COLUMNS, "valid_from", "valid_to"
    )
