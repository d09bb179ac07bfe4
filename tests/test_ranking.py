import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from nextoffer.operators.ranking import Ranking, compute_lift_significance, train_model
from tests.support import assert_rows_equal, create_df

WORKED_COUNTS = {
    "A": {"B": 3, "C": 1, "D": 3, "E": 2, "X": 1},
    "B": {"A": 2, "C": 1, "D": 5, "E": 2},
    "C": {"B": 4, "D": 3, "E": 3},
}


def create_ranking(spark, counts):
    rows = [
        (2, [key], item, n)
        for key, item_counts in counts.items()
        for item, n in item_counts.items()
    ]
    return Ranking(
        create_df(
            spark, rows, "level int, prefix array<string>, next_item string, n long"
        )
    )


def brute_force_ranking(counts, key):
    """Rank the items for one key, summing explicitly over the other keys and using exact fractions."""
    key_counts = Counter(counts[key])
    complement_counts = sum(
        (
            Counter(item_counts)
            for other_key, item_counts in counts.items()
            if other_key != key
        ),
        Counter(),
    )

    def sort_key(item):
        if not (key_counts[item] and complement_counts[item]):
            return 3, -key_counts[item] - complement_counts[item], item
        lift = Fraction(key_counts[item], key_counts.total()) / Fraction(
            complement_counts[item], complement_counts.total()
        )
        return (1, -lift, item) if lift >= 1 else (2, -key_counts[item], item)

    return sorted(key_counts + complement_counts, key=sort_key)


def test_ranking_table_matches_worked_example(spark):
    ranking_df = (
        create_ranking(spark, WORKED_COUNTS).table().filter(col("prefix")[0] == "A")
    )
    assert_rows_equal(
        ranking_df.select(
            "rank", "next_item", "n", "share", "complement_share", "lift", "tier"
        ),
        [
            (1, "C", 1, 10.0, 5.0, 2.0, 1),
            (2, "B", 3, 30.0, 20.0, 1.5, 1),
            (3, "D", 3, 30.0, 40.0, 0.75, 2),
            (4, "E", 2, 20.0, 25.0, 0.8, 2),
            (5, "A", 0, 0.0, 10.0, None, 3),
            (6, "X", 1, 10.0, 0.0, None, 3),
        ],
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (WORKED_COUNTS, {"A": "CBDEAX", "B": "CDEBAX", "C": "BEDACX"}),
        (
            {"A": {"B": 1, "C": 3, "D": 1}, "B": {"B": 2, "C": 7, "D": 1}},
            {"A": "DBC", "B": "CBD"},
        ),
        ({"A": {"B": 1, "C": 2}}, {"A": "CB"}),
        ({}, {}),
    ],
    ids=["three tiers", "lift of exactly one", "a single key", "no transitions"],
)
def test_recommendation_lists_are_in_rank_order(spark, counts, expected):
    rows = create_ranking(spark, counts).lists().collect()
    assert {row.prefix[0]: "".join(row.recs) for row in rows} == expected


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    large_n = 4 * 10**11
    counts = {
        "k": {"A": large_n + 2, "B": large_n + 1, "C": 1},
        "m": {"A": large_n + 1, "B": large_n, "C": large_n},
    }
    assert (large_n + 2) / (large_n + 1) == (large_n + 1) / large_n
    recs_by_key = {
        row.prefix[0]: row.recs
        for row in create_ranking(spark, counts).lists().collect()
    }
    assert recs_by_key == {key: brute_force_ranking(counts, key) for key in counts}
    assert recs_by_key["k"] == ["B", "A", "C"]


def test_wide_format_has_one_column_per_rank(spark):
    wide_df = create_ranking(spark, {"A": {"B": 1, "C": 2}}).wide()
    assert wide_df.columns == ["level", "prefix", "rec_1", "rec_2"]
    assert_rows_equal(wide_df, [(2, ["A"], "C", "B")])


def test_z_score_is_exactly_zero_when_lift_is_one(spark):
    observed_df = create_ranking(
        spark, {"A": {"x": 7, "y": 14}, "B": {"x": 11, "y": 22}}
    ).observed()
    assert [row.z for row in compute_lift_significance(observed_df, 5).collect()] == [
        0.0
    ] * 4


def test_train_model_matches_brute_force(spark, many_partitions, nothing_broadcast):
    rng = random.Random(5)
    item_names = ["A", "AB", "B", "BC", "C", "É", "a", "", None]
    histories = [
        rng.choices(
            item_names, [9, 5, 5, 3, 3, 2, 1, 1, 1], k=rng.choice([1, 2, 3, 4, 11])
        )
        for _ in range(300)
    ]
    expected = []
    for level in range(2, 12):
        counts = {}
        for items in histories:
            if len(items) >= level and items[level - 1] is not None:
                counts.setdefault(tuple(items[: level - 1]), Counter())[
                    items[level - 1]
                ] += 1
        expected += [
            (level, list(key), brute_force_ranking(counts, key)) for key in counts
        ]
    histories_df = create_df(
        spark, [(items,) for items in histories], "items array<string>"
    )
    assert_rows_equal(train_model(histories_df), expected)


def test_train_model_rejects_out_of_range_levels(spark):
    with pytest.raises(ValueError, match="between 2 and 11"):
        train_model(create_df(spark, [], "items array<string>"), levels=[1, 2])
