"""Exact arithmetic on very large counts, and bucketing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, isnan, try_divide, when

_STEP_DIGITS = 6


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the truncated integer quotient, without converting to floating point."""
    return call_function("div", dividend, divisor)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since the product can overflow a bigint."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def fraction_sort_key(
    numerator: Column, denominator: Column, digits: int = 12
) -> Column:
    """Build an exact sort key for positive fractions, avoiding floating-point rounding errors.

    Two distinct fractions whose denominators have at most ``digits`` digits differ within the
    first ``2 * digits`` decimal places. The key is the integer part plus those decimals, computed
    by long division. Bigints suffice for up to 12 digits; longer denominators must be decimals.
    """
    digit_groups = [integer_divide(numerator, denominator)]
    for _ in range(math.ceil(2 * digits / _STEP_DIGITS)):
        numerator = numerator % denominator * 10**_STEP_DIGITS
        digit_groups.append(integer_divide(numerator, denominator))
    return array(*digit_groups)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return try_divide(part * 100, total)


def bucketize(value: Column, splits: Sequence[Column | float]) -> Column:
    """Return 1 plus the number of splits (in any order) <= ``value``; null for null and NaN."""
    if not splits:
        raise ValueError("banding needs at least one cut")
    bucket_index = sum((value >= split).cast("int") for split in splits)
    return when(~isnan(value), bucket_index + 1)
