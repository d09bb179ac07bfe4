import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from nextoffer import Rules
from nextoffer.functions import billing, dates, numeric, parsing
from nextoffer.operators.cleaning import with_price
from tests.support import create_df


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_parse_price_accepts_decimal_comma_or_point(spark):
    prices = {
        "12,5": 12.5,
        "7": 7.0,
        " 3.25 ": 3.25,
        "-0,50": -0.5,
        "999999999": 999999999.0,
    }
    assert evaluate_column_function(spark, parsing.parse_price, prices) == list(
        prices.values()
    )


def test_parse_price_returns_null_for_invalid_input(spark):
    invalid_prices = [
        None,
        "",
        "1.234,56",
        "NaN",
        "1e3",
        "5,",
        ",5",
        "+5",
        "1234567890",
        "5\n",
        "\t5",
        "５",
    ]
    assert evaluate_column_function(spark, parsing.parse_price, invalid_prices) == [
        None
    ] * len(invalid_prices)


def test_with_price_raises_on_invalid_input_in_strict_mode(spark):
    valid_df = create_df(spark, [("1,5",), (None,)], "monthly_price string")
    assert [row.price for row in with_price(valid_df, strict=True).collect()] == [
        1.5,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable value: 1.234,56"):
        with_price(
            create_df(spark, [("1.234,56",)], "monthly_price string"), strict=True
        ).collect()


def test_parse_cents_rounds_exact_decimal_half_up(spark):
    cents = {
        "1,005": 101,
        "1,00499999999999999999": 100,
        " 2.675 ": 268,
        "7": 700,
        "x": None,
    }
    assert evaluate_column_function(spark, parsing.parse_cents, cents) == list(
        cents.values()
    )


def test_parse_id_accepts_only_digits_within_long_range(spark):
    ids = {
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "-1": None,
        " 1": None,
    }
    assert evaluate_column_function(spark, parsing.parse_id, ids) == list(ids.values())


def test_parse_time_requires_valid_iso_date(spark):
    timestamps = {
        "2017-03-09": datetime(2017, 3, 9),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2017-02-30": None,
        "2017-03-09 24:00:00": None,
        "2017-3-9": None,
        "09/03/2017": None,
        "2017-03-09T14:05:00": None,
        "0000-01-01": None,
    }
    assert evaluate_column_function(spark, parsing.parse_time, timestamps) == list(
        timestamps.values()
    )


def test_parse_time_supports_custom_pattern(spark):
    parsed = evaluate_column_function(
        spark, lambda t: parsing.parse_time(t, "dd/MM/yyyy"), ["15/10/2017", "soon"]
    )
    assert parsed == [datetime(2017, 10, 15), None]


def test_month_diff_ignores_day_of_month(spark):
    pairs = [
        (datetime(2017, 3, 1), datetime(2017, 2, 28)),
        (datetime(2017, 3, 31), datetime(2017, 3, 1)),
        (datetime(2016, 12, 31), datetime(2017, 1, 1)),
        (None, datetime(2017, 1, 1)),
    ]
    df = create_df(spark, pairs, "end timestamp_ntz, start timestamp_ntz")
    months = df.select(dates.month_diff(col("end"), col("start"))).collect()
    assert [value for (value,) in months] == [1, 0, -1, None]


def test_shift_months_clamps_to_month_end_and_preserves_time(spark):
    timestamps = [
        datetime(2017, 1, 31, 9, 30),
        datetime(2017, 2, 28),
        datetime(2017, 9, 15),
    ]
    shifted = evaluate_column_function(
        spark, lambda t: dates.shift_months(t, lit(1)), timestamps, "timestamp_ntz"
    )
    assert shifted == [
        datetime(2017, 2, 28, 9, 30),
        datetime(2017, 3, 28),
        datetime(2017, 10, 15),
    ]
    assert dates.add_months(date(2017, 3, 31), -13) == date(2016, 2, 29)


def test_date_stamp_is_not_zero_padded(spark):
    stamps = evaluate_column_function(
        spark, dates.date_stamp, [datetime(2017, 3, 9, 23), None], "timestamp_ntz"
    )
    assert stamps == ["2017_3_9", None]


def test_billing_period_labels_map_to_months(spark):
    labels = ["Trienal", "Anual", "Semestral", "Trimestral", "anual", None]
    assert evaluate_column_function(spark, billing.period_months, labels) == [
        36,
        12,
        6,
        3,
        1,
        1,
    ]
    rules = Rules(period_months={"Bienal": 24})
    assert evaluate_column_function(
        spark, lambda c: billing.period_months(c, rules), ["Bienal"]
    ) == [24]


@pytest.mark.parametrize(
    ("cuts", "values", "bands"),
    [
        ([17.5, 25, 32.5], [10, 17.5, 25, 32.5, 40], [1, 2, 3, 4, 4]),
        ([17.5], [None, float("nan")], [None, None]),
        ([5, 5, 9], [4, 5, 9], [1, 3, 4]),
    ],
)
def test_bucketize_assigns_boundary_values_to_upper_bucket(spark, cuts, values, bands):
    assert (
        evaluate_column_function(
            spark, lambda value: numeric.bucketize(value, cuts), values, "double"
        )
        == bands
    )


@pytest.mark.parametrize(("digits", "kind"), [(12, "long"), (24, "decimal(37,0)")])
def test_fraction_sort_key_preserves_order_beyond_double_precision(spark, digits, kind):
    max_value, rng = 10**digits - 1, random.Random(1)
    fractions = [(max_value - i - 1, max_value - i) for i in range(20)] + [
        (1, 3),
        (2, 6),
        (max_value, max_value // 3),
    ]
    fractions += [
        (rng.randrange(max_value), rng.randrange(1, max_value)) for _ in range(20)
    ]
    df = create_df(spark, fractions, f"a {kind}, b {kind}")
    keys = [
        k for (k,) in df.select(numeric.fraction_sort_key(df.a, df.b, digits)).collect()
    ]

    exact = [Fraction(*fraction) for fraction in fractions]
    assert len(set(map(float, exact))) < len(set(exact))
    assert [sorted(keys).index(k) for k in keys] == [
        sorted(exact).index(f) for f in exact
    ]
