from datetime import datetime

import pytest

from nextoffer import Rules
from nextoffer.operators.cleaning import clean_subscriptions, cleaning_funnel
from nextoffer.operators.histories import as_of, build_histories, wide_histories
from nextoffer.operators.ranking import train_model
from nextoffer.operators.scoring import score_customers
from tests.support import (
    assert_rows_equal,
    collect_as_dict,
    day,
    create_export_df,
    make_purchase_records,
    record,
)

SAMPLE_RECORDS = [
    record(1, 1, "Email", day(41)),
    record(1, 2, "Site", day(32), status="Atendido"),
    record(1, 1, "Email", day(15), monthly_price="12,00"),
    record(1, 1, "Email", day(61), status="Cancelado"),
    record(2, 3, "Email", day(5), status="Em ativação"),
    record(2, 4, "Site", day(36), monthly_price="0,00"),
    record(3, 5, "Site", day(20), status="Aguardando ativação"),
    record(3, 6, "PABX Virtual ", None),
    record(3, 7, "Parcerias"),
    record(4, 8, "Email", day(92)),
    record(4, 8, "WR", day(93)),
    record(5, 9, None, day(2)),
    record(5, 10, "Site", day(69)),
    record(None, 11, "Email", day(122)),
    record(7, 13, "Email", None),
    record(8, 14, "Site", status=None),
]


def create_histories_df(spark, records, rules=Rules()):
    return build_histories(
        clean_subscriptions(create_export_df(spark, records), rules), rules
    )


def test_cleaning_rules_apply_in_order(spark):
    assert collect_as_dict(
        create_histories_df(spark, SAMPLE_RECORDS), "customer_id", "items"
    ) == {
        1: ["Email", "Site"],
        2: ["Email"],
        3: ["Site", "PABX Virtual"],
        5: [None, "Site"],
        7: ["Email"],
    }


def test_as_of_timestamp_uses_only_records_in_histories(spark):
    assert_rows_equal(
        as_of(create_histories_df(spark, SAMPLE_RECORDS)),
        [(datetime(2016, 3, 9), "2016_3_9")],
    )


def test_only_histories_with_observed_transitions_are_scored(spark):
    histories = create_histories_df(spark, SAMPLE_RECORDS)
    scored = score_customers(histories, train_model(histories))
    expected = dict.fromkeys([2, 5, 7], ["Site", "PABX Virtual"])
    assert collect_as_dict(scored, "customer_id", "recs") == expected


def test_cleaning_funnel_accounts_for_every_record(spark):
    expected = [
        ("inactive", 2, 2),
        ("no_price", 0, 0),
        ("unpaid", 1, 1),
        ("superseded", 2, 2),
        ("excluded", 2, 2),
        ("no_customer", 1, 0),
        ("over_cap", 0, 0),
        ("kept", 8, 5),
    ]
    assert_rows_equal(
        cleaning_funnel(create_export_df(spark, SAMPLE_RECORDS)), expected
    )


def test_null_subscription_ids_are_deduplicated_as_one_key(spark):
    cleaned = clean_subscriptions(
        create_export_df(spark, [record(1, None, "a"), record(2, None, "b")])
    )
    assert collect_as_dict(cleaned, "customer_id", "item") == {2: "b"}


def test_build_histories_derives_history_key_and_next_level(spark):
    records = make_purchase_records(
        {1: "abcdefghijkl", 2: "aa", 3: ["Serafim"], 4: [None]}
    )
    records += [record(5, None, "c"), record(5, 2, "b"), record(5, 1, "a")]
    histories = create_histories_df(spark, records)
    assert_rows_equal(
        histories.select("customer_id", "items", "history_key", "next_level"),
        [
            (1, list("abcdefghijk"), "abcdefghij", 12),
            (2, ["a", "a"], "aa", 3),
            (3, ["Serafim"], "Serafim", 2),
            (4, [None], "", 2),
            (5, ["a", "b", "c"], "abc", 4),
        ],
    )


def test_wide_histories_sort_empty_slots_last(spark):
    rules = Rules(slots=2)
    histories = create_histories_df(
        spark, make_purchase_records({1: "a", 2: "azb", 3: [None, "a"], 4: "Z"}), rules
    )
    assert [tuple(row) for row in wide_histories(histories, rules).collect()] == [
        (4, 1, "Z", "fim"),
        (2, 2, "a", "z"),
        (1, 3, "a", "fim"),
        (3, 4, "fim", "a"),
    ]


def test_custom_rules_are_applied_and_validated(spark):
    rules = Rules(active_statuses=("on",), excluded_items=(), item_aliases={"b": "c"})
    records = [
        record(1, 1, "WR", status="on"),
        record(1, 2, "b", status="on"),
        record(1, 3, "d"),
    ]
    assert collect_as_dict(
        create_histories_df(spark, records, rules), "customer_id", "items"
    ) == {1: ["WR", "c"]}
    with pytest.raises(ValueError, match="two slots"):
        Rules(slots=1)
