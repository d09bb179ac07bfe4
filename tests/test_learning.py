"""ML model tests: held-out accuracy on the sample tables and brute-force checks on small inputs."""

import re
from datetime import date, datetime
from threading import Barrier

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, count, lit

from nextoffer.learning import factors, kdtree, neighbours
from nextoffer.learning.churn import churn_propensity
from nextoffer.learning.classifiers import (
    Forest,
    Logistic,
    Neighbours,
    fit_and_save,
    load_model,
)
from nextoffer.learning.neighbours import (
    find_nearest_neighbours,
    find_similar_customers,
)
from nextoffer.learning.next_item import predict_next_items
from nextoffer.learning.propensity import out_of_fold_scores, with_label
from nextoffer.operators.bookings import BookingCounts
from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.features import (
    FEATURES,
    get_complete_purchases,
    filter_purchases_before,
)
from nextoffer.operators.joins import BROADCAST_LIMIT_SETTING
from nextoffer.plans import learning as jobs
from nextoffer.queries import inputs, learning
from nextoffer.queries.features import (
    CUSTOMER_FEATURES_SQL,
    IN_WINDOW_SQL,
    PURCHASES_SQL,
)
from nextoffer.queries.revenue import PERIOD_SQL
from nextoffer.session import checkpoint
from nextoffer.sources.storage import OutputFolder, observed
from tests.support import (
    assert_rows_equal,
    collect_as_dict,
    connect_duckdb,
    create_export_df,
    create_df,
    get_physical_plan,
    make_purchase_records,
    record,
    report,
    compute_roc_auc,
)

CUTOFF = date(2017, 1, 1)
CUSTOMER_SCHEMA = ", ".join(
    f"{name} long" for name in ("customer_id", *FEATURES, "bought")
)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def customers(sample):
    return connect_duckdb(sample).execute(CUSTOMER_FEATURES_SQL).df()


@pytest.fixture(scope="module")
def earlier(sample):
    return (
        connect_duckdb(sample)
        .execute(f"{PURCHASES_SQL} AND installed_at < '2017-01-01'")
        .df()
    )


@pytest.fixture(scope="module")
def later(sample):
    holdout_sql = (
        f"{PURCHASES_SQL} AND {IN_WINDOW_SQL} ORDER BY installed_at, subscription_id"
    )
    return connect_duckdb(sample).execute(holdout_sql).df()


@pytest.fixture
def after_an_observation(spark):
    """Observe a metric, after which the session can no longer be serialized into a task."""
    df, observation = observed(spark.range(3), rows=count("*"))
    assert len(df.collect()) == observation.get["rows"]


def standardize_features(features):
    log_values = np.log1p(np.asarray(features, dtype=float))
    return (log_values - log_values.mean(axis=0)) / np.where(
        np.ptp(log_values, axis=0) > 0, log_values.std(axis=0), np.inf
    )


def compute_pairwise_distances(queries, points):
    return np.linalg.norm(queries[:, None] - points, axis=2)


def rank_items_by_customer_count(purchases):
    return list(
        purchases.groupby("item")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )


def create_purchases_df(spark, records):
    return get_complete_purchases(clean_subscriptions(create_export_df(spark, records)))


def test_purchase_propensity_beats_recency_baseline(spark, sample, customers, tmp_path):
    scores = jobs.train_purchase_propensity(
        inputs.purchases(spark, sample), str(tmp_path), CUTOFF, 6
    )
    scored = customers.merge(scores.toPandas(), how="left")
    assert (
        scored.score.between(0, 1).all() and (scored.label == (scored.bought > 0)).all()
    )
    auc = compute_roc_auc(scored.score, scored.label)
    assert auc >= compute_roc_auc(scored.recent, scored.label) + 0.02
    assert report(tmp_path, "quality")["auc"] == pytest.approx(auc)


def test_cross_validation_is_stratified_and_beats_recency_baseline(
    spark, sample, customers, tmp_path
):
    scores = jobs.cross_validate_propensity(
        inputs.customers(spark, sample), str(tmp_path)
    )
    scored = customers.merge(scores.toPandas(), how="left")
    fold_sizes = scored.groupby(["label", "fold"]).size().unstack()
    assert (
        fold_sizes.shape == (2, 5) and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )
    assert (
        compute_roc_auc(scored.score, scored.label)
        >= compute_roc_auc(scored.recent, scored.label) + 0.02
    )
    auc_by_fold = {
        fold: compute_roc_auc(rows.score, rows.label)
        for fold, rows in scored.groupby("fold")
    }
    metrics_df = spark.read.parquet(str(tmp_path / "fold_quality"))
    assert collect_as_dict(metrics_df, "fold", "auc") == pytest.approx(auc_by_fold)


def test_cross_validation_runs_after_observation(spark, after_an_observation, tmp_path):
    rows = [(i, 1, i % 2, 100, 1, 1, i % 2) for i in range(20)]
    customers_df = create_df(spark, rows, CUSTOMER_SCHEMA)
    scored = jobs.cross_validate_propensity(
        customers_df, str(tmp_path), folds=2
    ).toPandas()
    assert len(scored) == 20 and compute_roc_auc(scored.score, scored.label) == 1


def test_concurrent_fits_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    class ConstantClassifier:
        def fit(self, customers):
            sc.setLocalProperty("fit", str(id(customers)))
            barrier.wait()
            assert sc.getLocalProperty("fit") == str(id(customers))
            return self

        def score(self, customers):
            return customers.withColumn("score", lit(0.5))

    labelled_df = create_df(
        spark, [(i, i % 2) for i in range(4)], "customer_id long, label int"
    )
    assert out_of_fold_scores(labelled_df, [ConstantClassifier()], 2).count() == 4


def test_item_propensity_beats_recency_baseline(
    spark, sample, customers, earlier, tmp_path
):
    scores = jobs.item_propensity(
        inputs.purchases(spark, sample), str(tmp_path), CUTOFF, 6
    )
    scored = customers.merge(scores.toPandas())
    assert len(scored) == len(customers) * earlier.item.nunique()
    assert scored.score.between(0, 1).all()
    assert scored.score.mean() == pytest.approx(scored.label.mean(), rel=0.2)
    frequent_item_groups = [
        rows for _, rows in scored.groupby("item") if rows.label.sum() >= 100
    ]
    auc_gains = [
        compute_roc_auc(r.score, r.label) - compute_roc_auc(r.recent, r.label)
        for r in frequent_item_groups
    ]
    assert np.mean(auc_gains) >= 0.02
    auc_by_item = {
        item: compute_roc_auc(r.score, r.label)
        for item, r in scored.groupby("item")
        if r.label.any()
    }
    metrics_df = spark.read.parquet(str(tmp_path / "item_quality")).dropna()
    assert collect_as_dict(metrics_df, "item", "auc") == pytest.approx(
        auc_by_item, abs=1e-12
    )


def test_item_scoring_does_not_shuffle_by_item_with_many_baskets(spark, configure):
    baskets = {
        c: [item for bit, item in enumerate("abcde") if c >> bit & 1]
        for c in range(1, 32)
    }
    target_records = [
        record(c, 10**6 + c, "abxy"[c % 4], datetime(2016, 9, 1)) for c in baskets
    ]
    purchases = create_purchases_df(
        spark, make_purchase_records(baskets) + target_records
    )
    model, customers_df = jobs.fit_item_propensity(purchases, CUTOFF, 6)
    expected = model.score(customers_df).collect()

    configure(BROADCAST_LIMIT_SETTING, "2500")
    scores = model.score(customers_df)
    shuffles = re.findall(r"hashpartitioning\(.*", get_physical_plan(scores))
    assert shuffles and not any("item" in keys for keys in shuffles)
    assert_rows_equal(scores, expected)


def test_next_item_classifier_beats_popularity_baseline(spark, sample, earlier, later):
    predictions = (
        learning.next_item_classifier(spark, sample).toPandas().sort_values("place")
    )
    per_customer = predictions.groupby("customer_id")
    assert set(predictions.customer_id) == set(earlier.customer_id)
    assert (per_customer.item.nunique() == 3).all() and (
        per_customer.score.sum() <= 1
    ).all()
    assert per_customer.score.is_monotonic_decreasing.all()
    targets = later[later.customer_id.isin(predictions.customer_id)].drop_duplicates(
        "customer_id"
    )
    baseline = targets.item.isin(rank_items_by_customer_count(earlier)[:3]).mean()
    assert len(targets.merge(predictions)) / len(targets) >= baseline + 0.03


def test_next_item_prediction_uses_earlier_purchases_in_large_catalogue(
    spark, many_partitions
):
    filler_histories = {100 + i: [f"m{i}"] for i in range(70)}
    histories = {
        c: [["a", "hub", "after a"], ["z", "hub", "after z"]][c % 2] for c in range(40)
    }
    records = make_purchase_records(
        filler_histories | histories | {50: ["a", "hub"], 51: ["z", "hub"]}
    )
    top_predictions = predict_next_items(create_purchases_df(spark, records), places=1)
    actual = top_predictions.where("customer_id IN (50, 51)")
    assert collect_as_dict(actual, "customer_id", "item") == {
        50: "after a",
        51: "after z",
    }


def test_models_handle_over_ten_thousand_distinct_items(spark, monkeypatch):
    monkeypatch.setattr(factors, "_BLOCK_PRODUCTS", 4_000)
    num_items, num_customers = 10_020, 30
    records = [
        record(i % num_customers, i, f"p{i}", datetime(2016, 1 + 7 * (i < 60), 1))
        for i in range(num_items)
    ]
    purchases = checkpoint(create_purchases_df(spark, records))

    cells = BookingCounts(purchases).cells()
    assert_rows_equal(
        cells.groupBy("bought").count(),
        [(0, num_items * (num_customers - 1)), (1, num_items)],
    )
    model, customers_df = jobs.fit_item_propensity(purchases, CUTOFF, 6)
    assert (
        model.score(customers_df).where("score BETWEEN 0 AND 1").count()
        == num_items * num_customers
    )
    assert model.importance(customers_df).select("item").distinct().count() == num_items
    assert predict_next_items(purchases).count() == 3 * num_customers
    assert (
        factors.Factors.fit(purchases, passes=1).offers(5).count() == 5 * num_customers
    )


def test_latent_factor_offers_match_saved_factors(
    spark, sample, earlier, later, tmp_path
):
    train_df = filter_purchases_before(inputs.purchases(spark, sample), CUTOFF)
    offers = (
        jobs.build_latent_factor_offers(train_df, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    item_factors = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/product_factors"), "item", "factors"
    )
    customer_factors = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/customer_factors"), "customer_id", "factors"
    )
    owned, holdout_items = (
        rows.groupby("customer_id").item.agg(set) for rows in (earlier, later)
    )
    assert set(offers.customer_id) == set(owned.index)

    hits = baseline_hits = 0
    items_by_popularity = rank_items_by_customer_count(earlier)
    for customer, customer_offers in offers.groupby("customer_id"):
        unowned = [item for item in items_by_popularity if item not in owned[customer]]
        scores = {
            item: np.dot(item_factors[item], customer_factors[customer])
            for item in unowned
        }
        assert list(customer_offers.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )
        assert list(customer_offers.score) == pytest.approx(
            [scores[item] for item in customer_offers.item]
        )
        hits += not holdout_items.get(customer, set()).isdisjoint(customer_offers.item)
        baseline_hits += not holdout_items.get(customer, set()).isdisjoint(unowned[:5])
    assert hits >= 0.8 * baseline_hits


def test_segments_are_compact(spark, sample, customers, tmp_path):
    segments = jobs.customer_segments(inputs.customers(spark, sample), str(tmp_path))
    segmented = customers.merge(segments.toPandas(), how="left")
    points = standardize_features(segmented[list(FEATURES)])
    centroid_distances = compute_pairwise_distances(
        points, [points[segmented.segment == s].mean(axis=0) for s in range(1, 7)]
    )
    assert list(segmented.distance) == pytest.approx(
        centroid_distances[segmented.index, segmented.segment - 1]
    )
    assert (centroid_distances.argmin(axis=1) + 1 == segmented.segment).mean() >= 0.95
    assert (segmented.distance**2).sum() <= 0.35 * (points**2).sum()
    profiles = spark.read.parquet(str(tmp_path / "segment_profiles"))
    assert (
        collect_as_dict(profiles, "segment", "customers")
        == segmented.segment.value_counts().to_dict()
    )


def test_churn_propensity_matches_or_beats_billing_period_baseline(spark, sample):
    periods = connect_duckdb(sample).execute(
        f"SELECT subscription_id, arg_max({PERIOD_SQL}, source_order) AS period"
        " FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY ALL"
    )
    scored = learning.churn_propensity(spark, sample).toPandas().merge(periods.df())
    assert scored.score.between(0, 1).all()
    assert compute_roc_auc(scored.score, scored.label) >= compute_roc_auc(
        -scored.period, scored.label
    )


def test_churn_labels_on_edge_case_records(spark):
    records = [
        record(1, 1, None, monthly_price="isento", deactivated_at=datetime(2017, 1, 1)),
        record(1, 2, "a", monthly_price="-5", deactivated_at=datetime(2017, 7, 1)),
        record(1, 3, "a"),
        record(1, 3, "a", status=None, deactivated_at=datetime(2016, 12, 31)),
        record(1, 4, "a", datetime(2017, 1, 1)),
        record(1, 5, "a", None),
        record(1, None, "a"),
    ]
    scored = churn_propensity(create_export_df(spark, records), CUTOFF, 6)
    assert collect_as_dict(
        scored.where("score BETWEEN 0 AND 1"), "subscription_id", "label"
    ) == {1: 1, 2: 0}


def test_churn_scoring_runs_after_observation(spark, after_an_observation):
    churned_records = [
        record(i, i, "a", deactivated_at=datetime(2016, 9, 1)) for i in range(3, 9)
    ]
    export_df = create_export_df(
        spark, [record(1, 1, "a"), record(2, 2, "b"), *churned_records]
    )
    scores = collect_as_dict(
        churn_propensity(export_df, CUTOFF, 6), "subscription_id", "score"
    )
    assert set(scores) == {1, 2} and 1 > scores[1] > scores[2] > 0


def test_item_propensity_ranks_causal_features_first_without_data_leakage(spark):
    initial_records = make_purchase_records(
        {customer: "ab"[customer % 2] for customer in range(80)}
    )
    target_records = [
        record(c, 10**6 + c, "x", datetime(2016, 9, 1)) for c in range(0, 60, 2)
    ]
    future_records = [
        record(c, 2 * 10**6 + c, "xy"[c % 2], datetime(2017, 1, 1)) for c in range(80)
    ]

    model, customers_df = jobs.fit_item_propensity(
        create_purchases_df(spark, initial_records + target_records), CUTOFF, 6
    )
    top_features = model.importance(customers_df).where("item = 'x' AND place < 3")
    effects = collect_as_dict(top_features, "feature", "effect")
    assert effects["owns a"] > 0 > effects["owns b"]

    refit_model, refit_customers_df = jobs.fit_item_propensity(
        create_purchases_df(spark, initial_records + target_records + future_records),
        CUTOFF,
        6,
    )
    assert_rows_equal(
        refit_model.score(refit_customers_df).drop("label"),
        model.score(customers_df).drop("label").collect(),
    )


def test_importance_covers_all_features_even_for_rare_and_unsold_items(spark):
    initial_records = make_purchase_records(
        {customer: "ab"[customer % 2] for customer in range(80)}
    )
    target_records = [
        record(c, 10**6 + c, "xy"[c == 0], datetime(2016, 9, 1))
        for c in range(0, 60, 2)
    ]
    model, customers_df = jobs.fit_item_propensity(
        create_purchases_df(spark, initial_records + target_records), CUTOFF, 6
    )
    importances = model.importance(customers_df).toPandas().sort_values("place")

    baskets = [row.owned_items for row in customers_df.collect()]
    dilutions = collect_as_dict(model.products, "item", "dilution")
    boosts = {(owned, item): boost for owned, item, boost in model.pairs.collect()}
    assert len(importances) == 4 * (len(FEATURES) + 4)
    for item, rows in importances.groupby("item"):
        effects = dict(zip(rows.feature, rows.effect))
        magnitudes = rows.effect.abs()
        for owned in "abxy":
            feature_std = np.std(
                [(owned in basket) / len(basket) for basket in baskets]
            )
            coefficient = boosts.get((owned, item), 0) - dilutions[owned]
            assert effects[f"owns {owned}"] == pytest.approx(coefficient * feature_std)
        assert list(rows.importance) == pytest.approx(
            list(magnitudes / magnitudes.sum())
        )
        assert magnitudes.is_monotonic_decreasing


@pytest.mark.parametrize(
    "records", [[], [record(1, 1, "a")]], ids=["no rows", "one purchase"]
)
def test_models_handle_empty_and_single_row_input(spark, tmp_path, records):
    purchases = create_purchases_df(spark, records)
    output_dir = str(tmp_path)
    score_dfs = [
        jobs.train_purchase_propensity(purchases, output_dir, CUTOFF, 6),
        jobs.item_propensity(purchases, output_dir, CUTOFF, 6),
        predict_next_items(purchases),
    ]
    for scored in score_dfs:
        assert [0 <= row.score <= 1 for row in scored.collect()] == [True] * len(
            records
        )
    assert jobs.build_latent_factor_offers(purchases, output_dir).collect() == []

    customers_df = create_df(
        spark, [(1, 1, 1, 1, 1, 1, 0)] * len(records), CUSTOMER_SCHEMA
    )
    assert find_similar_customers(customers_df).collect() == []
    assert_rows_equal(
        jobs.customer_segments(customers_df, output_dir), [(1, 1, 0.0)] * len(records)
    )


def test_model_selection_saves_best_model(spark, tmp_path):
    # Only mid-tenure customers buy, so the classes are not linearly separable.
    rows = [(i, 1, 0, 100, i % 60, 1, int(10 <= i % 60 < 30)) for i in range(360)]
    customers_df = create_df(spark, rows, CUSTOMER_SCHEMA)
    candidates = [Logistic(), Forest(trees=5)]
    comparison = jobs.select_propensity_model(
        customers_df, str(tmp_path), candidates, folds=2
    )
    expected = {repr(candidates[0]): False, repr(candidates[1]): True}
    assert collect_as_dict(comparison, "model", "selected") == expected

    scored = (
        load_model(OutputFolder(spark, str(tmp_path))).score(customers_df).toPandas()
    )
    assert compute_roc_auc(scored.score, scored.bought) > 0.95


def test_model_selection_cross_validates_all_default_candidates(spark, tmp_path):
    rows = [(i, 1, 0, 100, i % 60, 1, int(10 <= i % 60 < 30)) for i in range(600)]
    ranked = jobs.select_propensity_model(
        create_df(spark, rows, CUSTOMER_SCHEMA), str(tmp_path), folds=2
    )
    ranked = ranked.toPandas().sort_values("place")
    assert sorted(ranked.model) == sorted(map(repr, jobs.CANDIDATE_CLASSIFIERS))
    assert ranked.auc.min() > 0.95 and ranked.auc.is_monotonic_decreasing
    assert list(ranked.selected) == [True, False, False, False]


def test_forest_model_selection_runs_after_observation(
    spark, after_an_observation, tmp_path
):
    rows = [(i, 1, i % 2, 100, 1, 1, i % 2) for i in range(40)]
    customers_df = create_df(spark, rows, CUSTOMER_SCHEMA)
    ranked = jobs.select_propensity_model(
        customers_df, str(tmp_path), [Forest(trees=3)], folds=2
    )
    assert_rows_equal(ranked.select("auc", "selected"), [(1.0, True)])


def test_knn_classifier_scores_correctly_after_save_and_load(spark, tmp_path):
    labelled_spends = [(1, 1), (1, 0), (1, 1), (40, 0), (900, 1), (1000, 1)]
    rows = [
        (i, 1, 0, spend, 1, 1, bought)
        for i, (spend, bought) in enumerate(labelled_spends)
    ]
    customers_df = create_df(spark, rows, CUSTOMER_SCHEMA)
    output = OutputFolder(spark, str(tmp_path))
    fit_and_save(Neighbours(k=2), with_label(customers_df), output)
    scored = load_model(output).score(customers_df)
    expected = {1: 2 / 3, 40: 2 / 4, 900: 1.0, 1000: 1.0}
    assert collect_as_dict(scored, "spend_cents", "score") == pytest.approx(expected)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 2**32), st.integers(1, 900), st.integers(1, 200), st.integers(2, 50)
)
def test_kdtree_knn_matches_brute_force(seed, num_points, k, cardinality):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(cardinality, size=(n, 3)) ** 3 / 7 for n in (num_points, 60)
    )
    indices, distances = kdtree.query_knn(points, queries, k)
    pairwise_distances = compute_pairwise_distances(queries, points)
    assert np.allclose(np.sort(distances), np.sort(pairwise_distances)[:, :k])
    assert np.allclose(
        distances, np.take_along_axis(pairwise_distances, indices, axis=1)
    )
    assert all(len(set(row)) == len(row) for row in indices)


@pytest.mark.parametrize(
    "most_cells", [100, 7], ids=["small cells", "cells dealt into parts"]
)
def test_neighbours_are_exact_across_cells(spark, monkeypatch, most_cells):
    monkeypatch.setattr(neighbours, "_MAX_CELLS", most_cells)
    rng = np.random.default_rng(7)
    points = rng.lognormal(size=(400, 3))
    queries = rng.normal(size=(150, 3)) * 4
    queries_df, points_df = (
        create_df(
            spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
        )
        for vectors in (queries, points)
    )
    actual = find_nearest_neighbours(queries_df, points_df, k=12, cell_size=20).select(
        "id", "place", "point_id"
    )
    expected_ids = compute_pairwise_distances(queries, points).argsort(axis=1)[:, :12]
    assert_rows_equal(
        actual,
        [
            (i, rank + 1, int(point))
            for (i, rank), point in np.ndenumerate(expected_ids)
        ],
    )


def test_weighted_knn_stops_when_cumulative_weight_reaches_k(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(200, 2))
    weights = rng.integers(1, 6, size=200).tolist()
    rows = list(zip(range(200), points.tolist(), weights))
    points_df = create_df(spark, rows, "id long, vector array<double>, cases long")
    actual = find_nearest_neighbours(
        points_df, points_df, k=10, cell_size=25, carry=["cases"], weight="cases"
    )
    expected = [
        (i, rank + 1, point, weights[point])
        for i, sorted_ids in enumerate(
            compute_pairwise_distances(points, points).argsort(axis=1).tolist()
        )
        for rank, point in enumerate(sorted_ids[:10])
        if sum(weights[neighbour_id] for neighbour_id in sorted_ids[:rank]) < 10
    ]
    assert_rows_equal(actual.select("id", "place", "point_id", "cases"), expected)
    assert "Window" not in get_physical_plan(actual)


def test_cell_size_is_bounded_with_millions_of_points(spark):
    num_points, width = 2_000_000, 1_000
    vector = array(col("id") % width, col("id") / width).alias("vector")
    cells, partitions_per_cell = neighbours._partition_into_cells(
        spark.range(num_points).select(vector), None
    )
    ids = np.arange(num_points)
    cell_assignments = kdtree.group_by_enclosing_node(
        cells, np.column_stack([ids % width, ids / width])
    )
    assert max(len(rows) for _, rows in cell_assignments) / partitions_per_cell < 50_000


def test_customers_with_identical_features_are_neighbours(spark):
    rng = np.random.default_rng(8)
    features = np.vstack([np.ones((40, 5), int), rng.integers(3, size=(160, 5))])
    features[:, 1] = 4
    rows = [(i, *values, 0) for i, values in enumerate(features.tolist())]
    actual = find_similar_customers(create_df(spark, rows, CUSTOMER_SCHEMA)).toPandas()
    actual = actual.sort_values(["customer_id", "place"])

    pairwise_distances = compute_pairwise_distances(
        standardize_features(features), standardize_features(features)
    ) + np.diag([np.inf] * 200)
    assert list(actual.distance) == pytest.approx(
        np.sort(pairwise_distances)[:, :5].ravel()
    )
    assert list(actual.distance) == pytest.approx(
        pairwise_distances[actual.customer_id, actual.neighbour_id]
    )
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
