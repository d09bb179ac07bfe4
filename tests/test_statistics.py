"""Test distributed statistics against brute-force results on small datasets."""

import math
import random

import numpy as np
import pytest

from nextoffer.operators.accounts import find_linked_accounts
from nextoffer.operators.correlation import kendall_tau
from nextoffer.operators.matrix import decode_keys
from nextoffer.operators.metrics import (
    compute_classifier_metrics,
    build_score_histogram,
)
from nextoffer.operators.percentiles import (
    compute_approx_percentiles,
    compute_percentiles,
)
from nextoffer.operators.reach import estimate_distinct_buyers
from tests.support import (
    assert_rows_equal,
    day,
    create_export_df,
    create_df,
    brute_force_kendall_tau,
    create_matrix_df,
    record,
    compute_roc_auc,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_quartiles_interpolate_and_skip_missing_values(spark):
    values_df = create_df(
        spark, [(v,) for v in (10, 20, 30, 40, None, math.nan)], "value double"
    )
    quartiles_df = compute_percentiles(values_df, "value", [25, 50, 75])
    assert_rows_equal(quartiles_df, [(25, 17.5, 4), (50, 25.0, 4), (75, 32.5, 4)])
    with pytest.raises(ValueError, match="from 0 to 100"):
        compute_percentiles(values_df, "value", [101])


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=700),
        "tied": rng.choice([-1.0, 0.0, 9.9], size=300),
        None: np.array([4.0]),
    }
    percentiles = [0.0, 0.1, 12.5, 50.0, 99.9, 100.0]
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    result_df = compute_percentiles(
        create_df(spark, rows, "name string, x double"), "x", percentiles, by=["name"]
    )
    actual = {(row.name, row.percentile): row.cut for row in result_df.collect()}
    expected = {
        (name, p): np.percentile(groups[name], p)
        for name in groups
        for p in percentiles
    }
    assert actual == pytest.approx(expected)


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark):
    prices = np.random.default_rng(1).lognormal(size=60_000).round(2) - 1
    rows = [("a", float(price)) for price in prices] + [
        ("a", None),
        ("b", 5.0),
        ("c", None),
    ]
    prices_df = create_df(spark, rows, "item string, price double")
    estimates = compute_approx_percentiles(
        prices_df, "price", [1, 50, 99], by=["item"]
    ).collect()
    assert len(estimates) == 6
    for item, percentile, estimate, n in estimates:
        values = prices if item == "a" else np.array([5.0])
        quantile = percentile / 100
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_distinct_buyer_estimates_are_within_tolerance_per_period(spark):
    randrange = random.Random(4).randrange
    rows = [(randrange(20_000), "a", day(randrange(-40, 60))) for _ in range(60_000)]
    rows += [(1, "b", day(1)), (1, "b", day(2))]
    buyers = {}
    for customer, item, installed_at in rows:
        for period in (f"{installed_at:%Y-%m}", f"{installed_at:%Y}", "all"):
            buyers.setdefault((item, period), []).append(customer)
    incomplete_rows = [(None, "a", day(1)), (1, None, day(1)), (1, "a", None)]
    schema = "customer_id long, item string, installed_at timestamp_ntz"

    estimates = estimate_distinct_buyers(
        create_df(spark, rows + incomplete_rows, schema)
    ).collect()
    assert len(estimates) == len(buyers)
    for item, period, record_count, estimate in estimates:
        assert record_count == len(buyers[item, period])
        assert estimate == pytest.approx(len(set(buyers[item, period])), rel=0.03)


def test_kendall_tau_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-3, 9, 300)
    columns = {
        "constant": np.full(300, 4),
        "few": base,
        "opposed": -base + rng.integers(0, 6, 300),
        "wide": base * 10**11 + rng.integers(0, 10**12, 300),
        "wider": rng.integers(-(10**15), 10**15, 300),
    }
    rows = np.column_stack(list(columns.values())).tolist() + [(1, None, 1, 1, 1)]
    df = create_df(spark, rows, ", ".join(f"{name} long" for name in columns))
    assert_rows_equal(kendall_tau(df, list(columns)), brute_force_kendall_tau(columns))
    assert_rows_equal(
        kendall_tau(df.limit(0), ["few", "wide"]), [("few", "wide", None, 0)]
    )


def test_computes_roc_auc_and_f1(spark):
    rng = np.random.default_rng(3)
    scores = rng.random(400).round(2)
    labels = (rng.random(400) < scores).astype(int)
    rows = [("mixed", *sample) for sample in zip(scores.tolist(), labels.tolist())] + [
        ("none", 0.1, 0)
    ]
    scored_df = create_df(spark, rows, "name string, score double, label int")
    metrics_df = compute_classifier_metrics(scored_df, ["name"])
    f1 = 2 * labels[scores >= 0.5].sum() / ((scores >= 0.5).sum() + labels.sum())
    expected_mixed = (
        "mixed",
        400,
        int(labels.sum()),
        float(compute_roc_auc(scores, labels)),
        float(f1),
    )
    assert_rows_equal(metrics_df, [expected_mixed, ("none", 1, 0, None, None)])


def test_binning_negatives_preserves_roc_auc(spark, many_partitions):
    rng = np.random.default_rng(4)
    edge_case_scores = [0.25] * 1500 + [np.nextafter(0.25, 1)] * 500 + [0.0, 1.0] * 20
    scores = np.concatenate([rng.random(4000).round(4), edge_case_scores])
    labels = (rng.random(len(scores)) < scores / 50).astype(int)
    rows = [("a", *sample) for sample in zip(scores.tolist(), labels.tolist())]
    rows += [("b", None, 0), ("b", None, 1), ("b", 0.3, 0), ("b", float("nan"), 1)]
    scored_df = create_df(spark, rows, "name string, score double, label int")
    assert (
        build_score_histogram(scored_df, ["name"], 0.5).count() < len(set(scores)) / 10
    )

    f1 = 2 * labels[scores >= 0.5].sum() / ((scores >= 0.5).sum() + labels.sum())
    expected_a = (
        "a",
        len(scores),
        int(labels.sum()),
        float(compute_roc_auc(scores, labels)),
        float(f1),
    )
    assert_rows_equal(
        compute_classifier_metrics(scored_df, ["name"]),
        [expected_a, ("b", 4, 2, 2.5 / 4, 2 / 3)],
    )


def test_accounts_link_through_long_chains_and_hubs(spark, configure):
    configure("spark.sql.shuffle.partitions", "2")
    chain = random.Random(6).sample(range(-20, 40), 60)
    chain_edges = [
        (customer, i + step) for i, customer in enumerate(chain) for step in (0, 1)
    ]
    hub_edges = [(customer, 1000 + i) for i in range(30) for customer in (500, 100 + i)]
    shared_edges = [(customer, 2000) for customer in (601, 600, 602, 602)]
    unlinked_pairs = [(700, None), (701, None), (702, 3000), (None, 3000), (None, 2000)]
    records = [
        record(*pair, "a")
        for pair in chain_edges + hub_edges + shared_edges + unlinked_pairs
    ]

    components = [chain, [500, *range(100, 130)], [600, 601, 602], [700], [701], [702]]
    expected = [
        (customer, min(members), len(members))
        for members in components
        for customer in members
    ]
    assert_rows_equal(find_linked_accounts(create_export_df(spark, records)), expected)


def test_keys_decode_to_at_most_ten_tokens(spark):
    expected_by_key = {
        "CloudfimCloud": ("unique", ["Cloud", None, "Cloud"]),
        "CloudBackup": ("ambiguous", None),
        "CloudBackup" * 10: ("unique", ["CloudBackup"] * 10),
        "Cloud" * 11: ("unknown", None),
        "cloud": ("unknown", None),
        "CloudB": ("unknown", None),
        "🙂é🙂é": ("unique", ["🙂é", "🙂é"]),
        "a" * 20: ("ambiguous", None),
        "a" * 30: ("unique", ["aaa"] * 10),
        "": ("unknown", None),
    }
    vocabulary = ["Cloud", "Backup", "CloudBackup", "a", "aa", "aaa", "🙂é", ""]
    decoded_df = decode_keys(
        create_matrix_df(spark, dict.fromkeys(expected_by_key, vocabulary), width=9)
    )
    assert_rows_equal(
        decoded_df, [(key, *expected) for key, expected in expected_by_key.items()]
    )
