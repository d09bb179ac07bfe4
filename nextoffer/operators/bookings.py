"""Purchase counts per customer and product over a window of months starting at a cut-off date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from nextoffer.functions.dates import in_month_window
from nextoffer.operators.joins import cross_join_products
from nextoffer.session import checkpoint


def bookings(cleaned: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Return purchases with a non-null ``item`` in the ``months`` months starting at ``cutoff``."""
    in_window = in_month_window(col("installed_at"), cutoff, months)
    return cleaned.filter(in_window & col("item").isNotNull())


class BookingCounts:
    """Purchase counts for every customer and product in ``purchases``, including zero counts."""

    def __init__(self, purchases: DataFrame):
        counts = checkpoint(
            purchases.dropna(subset="item").groupBy("customer_id", "item").count()
        )
        self._products = checkpoint(counts.select("item").distinct())
        self._customers = (
            counts.dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(
                map_from_entries(collect_list(struct("item", "count"))).alias("counts")
            )
        )

    def cells(self) -> DataFrame:
        """Return ``customer_id, item, bought`` in long format. Scales to any catalogue size."""
        bought = zeroifnull(try_element_at("counts", "item")).alias("bought")
        return cross_join_products(self._customers, self._products).select(
            "customer_id", "item", bought
        )

    def wide(self, items: Sequence[str] | None = None) -> DataFrame:
        """Pivot to one row per customer, with a ``bought_<item>`` column for each of ``items``.

        ``items`` defaults to all products, collected to the driver because columns are part of the
        query plan. Each column's metadata stores the exact product name, since names that differ
        only in case need a suffix to be unique.
        """
        if items is None:
            items = sorted(item for (item,) in self._products.collect())
        counts = col("counts")
        count_columns = [
            zeroifnull(counts[item]).alias(name, metadata={"item": item})
            for item, name in _column_names(items).items()
        ]
        return self._customers.select("customer_id", *count_columns)


def rolling_booking_counts(
    cleaned: DataFrame, cutoffs: Sequence[date], months: int
) -> DataFrame:
    """Compute long-format booking counts for multiple cut-offs in one pass over the purchases."""
    installed = col("installed_at")
    matches = [
        when(in_month_window(installed, day, months), day) for day in set(cutoffs)
    ]
    return (
        cleaned.dropna(subset=["customer_id", "item"])
        .withColumn("cutoff", explode(array(*matches)))
        .filter(col("cutoff").isNotNull())
        .groupBy("cutoff", "customer_id", "item")
        .agg(count("*").alias("bought"))
    )


def _column_names(items: Sequence[str]) -> dict[str, str]:
    names, seen = {}, set()
    for item in items:
        name = f"bought_{item}"
        while name.casefold() in seen:
            name += "_"
        seen.add(name.casefold())
        names[item] = name
    return names
