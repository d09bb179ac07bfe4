"""Statistical randomness tests for short encoded strings, implemented as Spark SQL expressions.

Each test returns a p-value under the null hypothesis that symbols are i.i.d. uniform over the
encoding's alphabet. Random keys pass, while words, identifiers and counters get tiny p-values.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    cbrt,
    exp,
    get,
    greatest,
    instr,
    length,
    lit,
    log,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from nextoffer.llm.spans import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# The alphabet of each encoding, smallest first.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": "234567" + _UPPER,
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": "+/" + _DIGITS + _UPPER + _LOWER,
    "base64url": "-_" + _DIGITS + _UPPER + _LOWER,
}
# Short strings have too few symbols to cover an alphabet, so uniformity is also tested over these
# character classes. Letters are split into those most frequent in prose and the rest.
_CLASSES = (
    _DIGITS + "+/-_",
    "acdehilnorstu",
    "bfgjkmpqvwxyz",
    "ACDEHILNORSTU",
    "BFGJKMPQVWXYZ",
)
_MIN_P_VALUE = 1e-300


def run_randomness_tests(token: Column) -> Column:
    """Return the token's inferred ``encoding`` and the combined ``p_value`` of all tests.

    The encoding is the smallest alphabet that covers the token; both fields are null if none does.
    """
    encodings = array(
        *(
            struct(lit(k).alias("name"), lit(v).alias("alphabet"))
            for k, v in ENCODINGS.items()
        )
    )
    matching_encodings = F.filter(
        encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""
    )

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        symbol_indices = transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - 1
        )
        alphabet_size = length(alphabet)
        p_values = let(
            symbol_indices,
            lambda indices: array(
                class_uniformity_p_value(token, alphabet),
                symbol_uniformity_p_value(token, alphabet),
                runs_p_value(indices, alphabet_size),
                serial_correlation_p_value(indices, alphabet_size),
            ),
        )
        p_value = when(encoding.isNotNull(), _combine_p_values(p_values))
        return struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(get(matching_encodings, 0), run_tests)


def symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test for uniform symbol frequencies."""
    token_length = octet_length(token)
    alphabet_size = length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda s: token_length - octet_length(replace(token, s))
    )
    sum_of_squares = _array_sum(transform(counts, lambda count: F.pow(count, 2)))
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / token_length - token_length, alphabet_size - 1
    )


def class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for character class proportions against the alphabet's."""

    def class_proportion(text: Column, symbols: str) -> Column:
        return 1 - length(translate(text, symbols, "")) / length(text)

    def chi_squared_p_value(cells: Column) -> Column:
        terms = transform(
            cells, lambda c: F.pow(c["seen"] - c["expected"], 2) / c["expected"]
        )
        return _chi_squared_tail(length(token) * _array_sum(terms), size(cells) - 1)

    cells = [
        struct(
            class_proportion(token, symbols).alias("seen"),
            class_proportion(alphabet, symbols).alias("expected"),
        )
        for symbols in _CLASSES
    ]
    return let(
        F.filter(array(*cells), lambda cell: cell["expected"] > 0), chi_squared_p_value
    )


def runs_p_value(symbol_indices: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test that adjacent symbols switch alphabet halves at rate 0.5."""
    num_transitions = _sum_adjacent_pairs(
        symbol_indices,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast(
            "double"
        ),
    )
    num_pairs = size(symbol_indices) - 1
    return 2 * _normal_tail(F.abs(2 * num_transitions - num_pairs) / sqrt(num_pairs))


def serial_correlation_p_value(symbol_indices: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = _sum_adjacent_pairs(
        symbol_indices, lambda a, b: (a - mean) * (b - mean)
    )
    return 2 * _normal_tail(
        F.abs(sum_of_products) / variance / sqrt(size(symbol_indices) - 1)
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    next_values = F.slice(values, 2, size(values))
    return _array_sum(
        transform(next_values, lambda value, i: pair_fn(values[i], value))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's approximation (1977)."""
    return let(z, lambda x: 1 / (1 + exp(1.5976 * x * (1 + 0.04417 * x * x))))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability (Wilson-Hilferty approximation, 1931)."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _combine_p_values(p_values: Column) -> Column:
    """Combine p-values using Fisher's method with Brown's (1975) correction for dependent tests.

    The runs and serial correlation tests are strongly correlated, so the four tests count as three.
    """
    neg_log_sum = _array_sum(
        transform(p_values, lambda p: -log(greatest(p, lit(_MIN_P_VALUE))))
    )
    return let(neg_log_sum * 3 / 4, lambda x: exp(-x) * (1 + x + x * x / 2))
