import random

import duckdb

from nextoffer.operators import offer_value
from nextoffer.operators.joins import BROADCAST_LIMIT_SETTING
from nextoffer.queries.scoring import OFFERS_BY_VALUE_SQL, offers_by_value
from tests.support import (
    assert_rows_equal,
    measure_shuffle_bytes,
    day,
    create_export_df,
    make_purchase_records,
    record,
)


def make_priced_purchases(histories):
    """Build purchase records from the histories, with a different price for each product."""
    records = make_purchase_records(histories)
    items = dict.fromkeys(row["item"] for row in records)
    prices = {item: f"{10 + 3 * index},{index % 7}" for index, item in enumerate(items)}
    return [row | {"monthly_price": prices[row["item"]]} for row in records]


def write_test_data(spark, input_dir, records):
    create_export_df(spark, records).write.parquet(
        str(input_dir / "subscriptions.parquet")
    )
    return str(input_dir)


def test_does_not_shuffle_full_catalogue_per_history(spark, tmp_path, configure):
    configure(BROADCAST_LIMIT_SETTING, "500000")
    rng = random.Random(3)
    products = [f"product {i}" for i in range(150)]
    histories = {customer: rng.sample(products, 2) for customer in range(2000)}
    input_dir = write_test_data(spark, tmp_path, make_priced_purchases(histories))
    cross_join_bytes = 8 * len(histories) * len(products)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: offers_by_value(spark, input_dir))
        < cross_join_bytes
    )


def test_offers_match_reference_sql_with_long_histories_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(offer_value, "_COMMON_PREFIXES", 5)
    full_prefix = "a" * 10
    histories = [
        "ab",
        "ac",
        "ad",
        "ae",
        "af",
        "ag",
        "ah",
        *"aaaaa",
        [None],
        ["a", None, "b"],
    ]
    histories += [
        full_prefix,
        full_prefix + "h",
        full_prefix + "ahgfe",
        full_prefix + "bcdefgh",
        "b" * 11 + "hg",
    ]
    histories += [["a", *[None] * 10, "h", "g"]]
    records = make_priced_purchases(dict(enumerate(histories)))
    records += records[:5] + [
        record(None, 90, "b", monthly_price="99"),
        record(30, None, "c"),
        record(31, None, "d", None),
        record(32, 91, "e", deactivated_at=day(70)),
        record(33, 92, "f", deactivated_at=day(70)),
        record(33, 92, "f", deactivated_at=day(40), monthly_price=None),
        record(34, 93, "g", day(50), deactivated_at=day(10)),
        record(35, 94, "h", deactivated_at=day(40), reactivated_at=day(50)),
    ]
    input_dir = write_test_data(spark, tmp_path, records)

    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/subscriptions.parquet/*.parquet").create(
        "subscriptions"
    )
    assert_rows_equal(
        offers_by_value(spark, input_dir),
        connection.sql(OFFERS_BY_VALUE_SQL).fetchall(),
    )


def test_empty_export_returns_no_offers(spark, tmp_path):
    assert offers_by_value(spark, write_test_data(spark, tmp_path, [])).collect() == []
