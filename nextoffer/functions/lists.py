"""Helpers that convert product lists, stored internally as arrays, to keys, columns and strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    collect_list,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    when,
)

from nextoffer.rules import EMPTY_SLOT


def concat_key(items: Column) -> Column:
    """Build the wide matrix key: names joined with no separator, with nulls as ``EMPTY_SLOT``."""
    return array_join(items, "", EMPTY_SLOT)


def array_to_columns(items: Column, prefix: str, width: int) -> list[Column]:
    """Expand an array into columns ``<prefix>_1`` to ``<prefix>_<width>``, padded with nulls."""
    return [get(items, i).alias(f"{prefix}_{i + 1}") for i in range(width)]


def collect_ordered(
    value: Column, *order_by: Column, where: Column | None = None
) -> Column:
    """Collect a bounded group's values, including nulls, ascending by ``order_by``, then value."""
    sort_keys = [key.alias(f"key_{i}") for i, key in enumerate(order_by)]
    entry = struct(*sort_keys, value.alias("value"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def item_position(items: Column, item: Column) -> Column:
    """Return the 1-based index of the first occurrence of ``item``, or null if it is absent."""
    return nullif(array_position(items, item), lit(0)).cast("int")


def as_json(name: str) -> Column:
    """Serialise the array column ``name`` to compact JSON, keeping the column name."""
    return to_json(name).alias(name)
