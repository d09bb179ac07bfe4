"""Strict parsers for the string values in an export. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

_PRICE_PATTERN = r"\A *-?[0-9]{1,9}([,.][0-9]+)? *\z"
_ID_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_price(text: Column) -> Column:
    """Parse a price with a decimal comma or point. Thousands separators and ``NaN`` are invalid."""
    return when(
        text.rlike(_PRICE_PATTERN), _normalize_decimal_separator(text).cast("double")
    )


def parse_cents(text: Column) -> Column:
    """Parse a price to integer cents, rounding half up without converting to floating point."""
    truncated_price = regexp_extract(
        _normalize_decimal_separator(text), r"-?[0-9]+(\.[0-9]{1,3})?", 0
    )
    cents = F.round(truncated_price.cast("decimal(12,3)") * 100)
    return when(text.rlike(_PRICE_PATTERN), cents.cast("long"))


def parse_id(text: Column) -> Column:
    """Parse a digits-only id that fits in a bigint."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("long"))


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` with a Spark ``pattern``; defaults to ISO date, optional time."""
    if pattern:
        is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return whether a non-null value failed to parse."""
    return text.isNotNull() & parsed.isNull()


def fail_if_malformed(text: Column, parsed: Column) -> Column:
    """Return ``parsed``, failing the job on malformed input instead of returning null."""
    error = raise_error(concat(lit("unreadable value: "), text))
    return when(is_malformed(text, parsed), error).otherwise(parsed)


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(text, lit(","), lit("."))
