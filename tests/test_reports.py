"""Test report and offer queries on a small synthetic dataset against hand-computed results.

After a, customers bought b three times and c once. After d, they bought b once and c twice. So b
has a lift of (3/4) / (1/3) after a, and c has a lift of (2/3) / (1/4) after d.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from nextoffer.queries import get_named_queries
from tests.support import (
    assert_rows_equal,
    day,
    create_export_df,
    create_matrix_df,
    record,
    update,
    create_updates_df,
)

JANUARY, MARCH, SEPTEMBER = (datetime(2016, month, 9) for month in (1, 3, 9))
NEXT_YEAR = datetime(2017, 2, 9)
SECOND_PURCHASE_DATES = {1: MARCH, 2: MARCH, 3: SEPTEMBER, 7: NEXT_YEAR}
HISTORIES = {
    1: "ab",
    2: "ab",
    3: "ab",
    4: "ac",
    5: "db",
    6: "dc",
    7: "dc",
    8: "a",
    9: "d",
    10: ["ab"],
}
RECORDS = [
    record(
        customer,
        10 * customer + position,
        item,
        SECOND_PURCHASE_DATES.get(customer, JANUARY) if position else JANUARY,
        **(
            {"monthly_price": "30,00", "billing_period": "Anual"} if item == "d" else {}
        ),
    )
    for customer, items in HISTORIES.items()
    for position, item in enumerate(items)
] + [
    record(8, 80, "Á ", JANUARY, status="ATIVO"),
    record(9, 90, "d", JANUARY, monthly_price="0"),
]
UPDATES = [
    update(1, 8, 500, "c", changed_at=day(701)),
    update(2, 8, 500, "c", changed_at=day(702), monthly_price="10"),
    update(3, 8, 500, "c", changed_at=day(703), status=None),
    update(4, 9, 90, "b", changed_at=day(704)),
]
STORED_MATRIX = {"a": "aac", "d": ["WR", "b", "c"], "ac": [None, "b"], "dc": []}
PRIOR_MATRIX = {"a": "ca", "ac": "b", "gone": "b"}


def listed(items):
    return json.dumps(list(items), separators=(",", ":"))


# Maps each query name to a filter predicate on its result and the expected matching rows.
EXPECTED = {
    "count_paths": (
        "level = 2",
        [
            *[
                (2, listed(path), n, False)
                for path, n in {"ab": 3, "ac": 1, "db": 1, "dc": 2}.items()
            ],
            *[(2, listed([item, None]), 1, True) for item in ("a", "d", "ab")],
        ],
    ),
    # Before 2017, b and c tie after d by count, and b is more popular. Only lift ranks c first.
    "backtest_ranking": (
        "true",
        [
            ("lift", 2, 1, 1, 1, 1, 1.0),
            ("count", 2, 1, 0, 1, 1, 0.5),
            ("popularity", 2, 1, 0, 1, 1, 0.5),
        ],
    ),
    # With customer 5 held out, b follows only a and ranks last after d. Likewise for customer 4 and c.
    "cross_validate_ranking": (
        "true",
        [
            *[(fold, 2, 1, 1, 0, 1, 0.5) for fold in (0, 4)],
            *[(fold, 2, 2, 2, 2, 2, 1.0) for fold in (1, 2)],
            (3, 2, 1, 1, 1, 1, 1.0),
        ],
    ),
    "offer_conversions": (
        "item IN ('b', 'c')",
        [
            ("b", 1, 1, 0, 0.0),
            ("b", 2, 1, 0, 0.0),
            ("c", 2, 1, 1, 1.0),
            ("c", 3, 1, 0, 0.0),
        ],
    ),
    "offer_auc_by_item": (
        "item IN ('b', 'c')",
        [("b", 2, 0, None, 0.0), ("c", 2, 1, 1.0, 2 / 3)],
    ),
    "recommend_with_fallback": (
        "customer_id IN (1, 4, 6, 10)",
        [
            (1, 1, listed("ac")),
            (4, 2, listed("b")),
            (6, 1, listed(["WR", "b", "c"])),
            (10, 0, listed([*"abdc", "ab"])),
        ],
    ),
    "top_unowned_offers": (
        "true",
        [(4, 1, "b", 1), (8, 1, "c", 2), (9, 1, "b", 2), (9, 2, "c", 3)],
    ),
    "rollout_offers": ("true", [(4, 1, "b"), (8, 1, "c"), (8, 2, "b"), (9, 1, "WR")]),
    "explain_top_offer": (
        "true",
        [
            (8, "b", 1, 3, 4, 75.0, 9 / 4, False),
            (9, "c", 1, 2, 3, 200 / 3, 8 / 3, False),
        ],
    ),
    # c has no transitions, so the probability of b is its overall share. b costs 10 and never churns.
    "offers_by_value": ("customer_id = 4", [(4, 1, "b", 4 / 7, 10.0, 12.0, 480 / 7)]),
    "matrix_drift": (
        "true",
        [
            ("a", "changed", "c", "a", 2, 1.0),
            ("ac", "same", "b", "b", 1, 0.0),
            ("d", "added", None, "WR", 0, None),
            ("dc", "added", None, None, 0, None),
            ("gone", "removed", "b", None, 0, None),
        ],
    ),
    "matrix_coverage": ("true", [(1, 3, 3, 2, 2, 1), (2, 7, 4, 3, 0, 4)]),
    "subscription_timeline": (
        "subscription_id = 500",
        [
            (500, 1, 8, "c", True, 10.0, day(701), day(703)),
            (500, 2, 8, "c", False, 10.0, day(703), None),
        ],
    ),
    "item_pair_lift": (
        "item = 'a'",
        [("a", "b", 3, 60.0, 20.0, 3.0), ("a", "c", 1, 20.0, 40.0, 0.5)],
    ),
    "purchase_gaps": (
        "true",
        [
            ("a", "b", 3, 0, 4.0, 2.0),
            ("a", "c", 1, 1, 0.0, 0.0),
            ("d", "b", 1, 1, 0.0, 0.0),
            ("d", "c", 2, 1, 6.5, 6.5),
        ],
    ),
    "cohort_cross_sell": (
        "first_item <> 'ab'",
        [
            (date(2016, 1, 1), "a", 5, 3, 3, 4, 4),
            (date(2016, 1, 1), "d", 4, 2, 2, 2, 3),
        ],
    ),
    # Four customers own one product and six own two, so the band boundaries are 1, 2 and 2.
    "band_uptake": (
        "feature = 'owned'",
        [("owned", 2, 1, 1, 4, 1, 0.25), ("owned", 4, 2, 2, 6, 0, 0.0)],
    ),
    # The entry price is 10 for six customers and 30 for four, so the band boundaries are 10, 10 and 30.
    "train_band_models": (
        "true",
        [(3, 2, listed("a"), listed("bc")), (4, 2, listed("d"), listed("cb"))],
    ),
    "last_item_ranking": (
        "true",
        [
            ("a", "b", 3, 9 / 4, 1, 1),
            ("a", "c", 1, 3 / 8, 2, 2),
            ("d", "c", 2, 8 / 3, 1, 1),
            ("d", "b", 1, 4 / 9, 2, 2),
        ],
    ),
    "expected_next_demand": (
        "true",
        [("b", 2, 3 / 5 + 1 / 4), ("c", 2, 1 / 5 + 2 / 4)],
    ),
    "stale_active_subscriptions": (
        "true",
        [
            (80, 8, "a", 10.0, 14, 17, "ATIVO", "inactive"),
            (90, 9, "d", 30.0, 15, 18, "Ativo", "unpaid"),
        ],
    ),
    "history_key_collisions": (
        "true",
        [("ab", listed("ab"), 3, 4, 2), ("ab", listed(["ab"]), 1, 4, 2)],
    ),
    "approx_top_histories": ("customers > 1", [("ab", 4, 10), ("dc", 2, 10)]),
    "contract_values": (
        "item IN ('a', 'd')",
        [("a", 1, 5, 50.0, 50.0), ("d", 12, 4, 120.0, 1440.0)],
    ),
    "label_spellings": (
        "true",
        [
            ("item", "a", "a", "a", 5, 6),
            ("item", "Á ", "a", "a", 1, 6),
            ("status", "Ativo", "ativo", "Ativo", 18, 19),
            ("status", "ATIVO", "ativo", "Ativo", 1, 19),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("company")
    tables = {
        "subscriptions": create_export_df(spark, RECORDS),
        "subscription_updates": create_updates_df(spark, UPDATES),
        "stored_matrix": create_matrix_df(spark, STORED_MATRIX),
        "prior_matrix": create_matrix_df(spark, PRIOR_MATRIX),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))

    def run_query(name):
        return (
            get_named_queries()[name](spark, str(input_dir))
            .filter(EXPECTED[name][0])
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name][1])


def test_bundles_ignore_order_and_sequences_allow_gaps(spark, tmp_path):
    histories = ["aba"] * 3 + ["acba"] * 2 + ["ba", "bc", "c"]
    records = [
        record(customer, 10 * customer + position, item, day(position))
        for customer, items in enumerate(histories)
        for position, item in enumerate(items)
    ]
    create_export_df(spark, records).write.parquet(
        str(tmp_path / "subscriptions.parquet")
    )
    queries = get_named_queries()
    assert_rows_equal(
        queries["frequent_bundles"](spark, str(tmp_path)), [(listed("ab"), 2, 6, 6 / 8)]
    )
    assert_rows_equal(
        queries["frequent_sequences"](spark, str(tmp_path)),
        [
            (listed(p), len(p), n, n / 8)
            for p, n in {"ab": 5, "aa": 5, "ba": 6, "aba": 5}.items()
        ],
    )


def test_offers_by_value_considers_all_unowned_products(spark, tmp_path):
    histories = (
        ["ab"] * 5
        + ["ac"] * 4
        + ["ad"] * 3
        + ["ae", "af", "ag", "a", "abcd", "abcdefg"]
    )
    prices = dict.fromkeys("abcdef", "10,00") | {"g": "100,00"}
    records = [
        record(
            customer,
            10 * customer + position,
            item,
            day(position),
            monthly_price=prices[item],
        )
        for customer, items in enumerate(histories)
        for position, item in enumerate(items)
    ]
    create_export_df(spark, records).write.parquet(
        str(tmp_path / "subscriptions.parquet")
    )
    offers = get_named_queries()["offers_by_value"](spark, str(tmp_path))
    # The most likely items are b, c and d. Customer 15 owns none of them, 16 all three, and 17 every item.
    expected = {15: "gbc", 16: "gef"}
    assert_rows_equal(
        offers.filter("customer_id >= 15").select("customer_id", "place", "item"),
        [
            (c, rank, item)
            for c, items in expected.items()
            for rank, item in enumerate(items, 1)
        ],
    )
