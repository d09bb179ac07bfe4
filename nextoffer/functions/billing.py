"""Business rules as column expressions. The predicates never return null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from nextoffer.rules import ACTIVE_STATE, DEFAULT_RULES, INACTIVE_STATE, Rules


def is_active(status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the status indicates an active subscription."""
    return status.isNotNull() & status.isin(*rules.active_statuses)


def is_active_paid(
    status: Column, price: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return whether a record counts as a purchase: active, with a positive price."""
    return is_active(status, rules) & (price > 0).eqNullSafe(True)


def is_excluded(item: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the product is excluded from offers. A null product is not excluded."""
    return item.isNotNull() & item.isin(*rules.excluded_items)


def state_of(status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a billing status to the active or inactive state."""
    return when(is_active(status, rules), ACTIVE_STATE).otherwise(INACTIVE_STATE)


def normalize_item(item: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Correct known misspellings of product names. Other values are not trimmed."""
    return _map_values(item, rules.item_aliases, default=item)


def period_months(label: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the billing period in months; unknown and null labels default to 1."""
    return _map_values(label, rules.period_months, default=lit(1))


def _map_values(value: Column, mapping: Mapping, default: Column) -> Column:
    return coalesce(
        *[when(value == key, result) for key, result in mapping.items()], default
    )
