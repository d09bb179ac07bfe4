"""Test that the ML queries recover a known pattern from a small synthetic export with edge cases.

Customers with even IDs buy hosting, then mail, then renew certificates repeatedly. Customers with
odd IDs buy a domain, then a shop, and nothing else. Each group also has a new customer who has made
only the first purchase.
"""

from datetime import datetime

import pytest

from nextoffer.queries import learning, scoring
from tests.support import (
    collect_as_dict,
    create_export_df,
    make_purchase_records,
    record,
    compute_roc_auc,
)

NEW_HOST, NEW_REGISTRANT = 100, 101
EDGE_CASE_RECORDS = [
    record(None, 1, "Host"),
    record(200, 2, None),
    record(201, 3, "Host", None),
    record(202, 4, "Host", monthly_price="isento"),
    record(None, None, None, None, status=None, monthly_price=None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    patterns = [["Host", "Mail"], ["Domain", "Shop"]]
    histories = {customer: patterns[customer % 2] for customer in range(1, 61)}
    records = make_purchase_records(
        histories | {NEW_HOST: ["Host"], NEW_REGISTRANT: ["Domain"]}
    )
    renewal_dates = [datetime(2016, 5, 1), datetime(2016, 11, 1), datetime(2017, 5, 1)]
    records += [
        record(customer, customer * 1000 + 10 + i, "Certificate", renewed_at)
        for customer in range(2, 61, 2)
        for i, renewed_at in enumerate(renewal_dates)
    ]
    input_dir = tmp_path_factory.mktemp("planted")
    export_df = create_export_df(spark, records + records[:20] + EDGE_CASE_RECORDS)
    export_df.write.parquet(str(input_dir / "subscriptions.parquet"))
    return str(input_dir)


def test_repeat_buyers_score_highest(spark, data_dir):
    scored = learning.purchase_propensity(spark, data_dir).toPandas()
    assert len(scored) == 62 and compute_roc_auc(scored.score, scored.label) == 1
    assert scored.score.nunique() == 3


@pytest.mark.parametrize(
    "query", [learning.next_item_classifier, scoring.smoothed_offers]
)
def test_new_customers_are_offered_next_item_in_pattern(spark, data_dir, query):
    top_offers = collect_as_dict(
        query(spark, data_dir).where("place = 1"), "customer_id", "item"
    )
    assert (top_offers[NEW_HOST], top_offers[NEW_REGISTRANT]) == ("Mail", "Shop")


def test_latent_factors_recommend_items_owned_by_similar_customers(spark, data_dir):
    offers = (
        learning.latent_factor_offers(spark, data_dir).toPandas().sort_values("place")
    )
    offers_by_customer = offers.groupby("customer_id").item.agg(list)
    assert set(offers_by_customer[NEW_HOST][:2]) == {"Mail", "Certificate"}
    assert offers_by_customer[NEW_REGISTRANT][0] == "Shop"
    assert set(offers_by_customer[2]) == {"Domain", "Shop"}


def test_segments_match_customer_groups(spark, data_dir):
    segments = learning.customer_segments(spark, data_dir).toPandas()
    members = segments.groupby("segment").customer_id.agg(sorted)
    assert sorted(members) == [
        [*range(1, 61, 2)],
        [*range(2, 61, 2)],
        [NEW_HOST, NEW_REGISTRANT],
    ]
    assert segments.distance.max() < 1e-9
