from datetime import date, datetime

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.retention import (
    compute_recurring_revenue,
    compute_survival_curves,
)
from nextoffer.operators.revenue import build_renewal_schedule
from tests.support import assert_rows_equal, create_export_df, record

AS_OF = date(2016, 7, 1)
JANUARY, FEBRUARY, APRIL, MAY, AUGUST = (
    datetime(2016, month, 5) for month in (1, 2, 4, 5, 8)
)
LIFECYCLE_RECORDS = [
    record(1, 1, "a", JANUARY),
    record(1, 1, "a", JANUARY, deactivated_at=FEBRUARY, status="Cancelado"),
    record(2, 2, "a", JANUARY, deactivated_at=APRIL),
    record(3, 3, "a", JANUARY, deactivated_at=FEBRUARY, reactivated_at=APRIL),
    record(4, 4, "a", MAY, deactivated_at=AUGUST),
    record(5, 5, "a", MAY, deactivated_at=JANUARY),
    record(6, 6, "a", JANUARY, monthly_price="0"),
    record(7, 7, "a", AUGUST),
]


def test_renewals_are_scheduled_from_installation_date(spark):
    records = [
        record(1, 1, "a", datetime(2017, 1, 31, 8)),
        record(1, 2, "a", datetime(2014, 2, 15), billing_period="Trienal"),
        record(1, 3, "a", datetime(2016, 4, 15), billing_period="Anual"),
        record(1, 4, "a", datetime(2017, 3, 20)),
        record(1, 5, "a", None),
    ]
    renewals_df = build_renewal_schedule(
        clean_subscriptions(create_export_df(spark, records)), date(2017, 2, 15), 2
    )
    assert_rows_equal(
        renewals_df.drop("source_order"),
        [
            (1, 1, datetime(2017, 2, 28, 8), 10.0),
            (2, 1, datetime(2017, 3, 31, 8), 10.0),
            (1, 2, datetime(2017, 2, 15), 360.0),
        ],
    )


def test_survival_curves_right_censor_active_subscriptions(spark):
    assert_rows_equal(
        compute_survival_curves(create_export_df(spark, LIFECYCLE_RECORDS), AS_OF).drop(
            "item"
        ),
        [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375), (6, 1, 0, 0.375)],
    )


def test_recurring_revenue_tracks_new_and_churned_subscriptions(spark):
    assert_rows_equal(
        compute_recurring_revenue(
            create_export_df(spark, LIFECYCLE_RECORDS), AS_OF
        ).drop("item"),
        [
            (date(2016, 1, 1), 3000, 0, 3000),
            (date(2016, 2, 1), 0, 1000, 2000),
            (date(2016, 4, 1), 0, 1000, 1000),
            (date(2016, 5, 1), 1000, 0, 2000),
        ],
    )
