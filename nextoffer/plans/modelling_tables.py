"""Jobs that write the input tables for purchase models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from nextoffer.operators.bookings import BookingCounts, bookings, rolling_booking_counts
from nextoffer.operators.features import get_complete_purchases, customer_features
from nextoffer.sources.storage import OutputFolder


def store_booking_counts(
    cleaned: DataFrame, folder: str, cutoff: date, months: int
) -> tuple[DataFrame, DataFrame]:
    """Write ``booking_counts``, a customer-by-product table of purchase counts in the window.

    Returns the counts in both wide and long format.
    """
    counts = BookingCounts(bookings(cleaned, cutoff, months))
    wide_counts = OutputFolder(cleaned.sparkSession, folder).write(
        "booking_counts", counts.wide()
    )
    return wide_counts, counts.cells()


def store_customer_features(
    cleaned: DataFrame, folder: str, cutoff: date, months: int
) -> DataFrame:
    """Write ``customer_features``: features before ``cutoff`` and purchases in the following window."""
    features = customer_features(get_complete_purchases(cleaned), cutoff, months)
    return OutputFolder(cleaned.sparkSession, folder).write(
        "customer_features", features
    )


def backfill_booking_counts(
    cleaned: DataFrame, folder: str, cutoffs: Sequence[date], months: int
) -> DataFrame:
    """Write or overwrite the ``rolling_bookings`` partitions for ``cutoffs``; return the full table.

    Other partitions are left unchanged.
    """
    counts = rolling_booking_counts(cleaned, cutoffs, months)
    output = OutputFolder(cleaned.sparkSession, folder)
    return output.write_days("rolling_bookings", counts, "cutoff", cutoffs)
