import math

import numpy as np
import pytest
from pyspark.sql.functions import array_size, avg, zeroifnull

from nextoffer.llm import embeddings
from nextoffer.llm.embeddings import measure_recall, find_near_duplicate_vectors
from nextoffer.llm.quantisation import fit_quantiser, learn_rotation
from nextoffer.llm.tiles import map_tiles
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors):
    return with_conflicting_columns(create_df(spark, list(enumerate(vectors)), SCHEMA))


def compute_exact_adjacency(vectors):
    return (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)


def test_dense_cluster_with_outliers_matches_brute_force(
    spark, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 8)
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(103, 32)), [90, 5, 2, *[1] * 100], axis=0)
    vectors = centres + rng.uniform(0, 0.3, (len(centres), 1)) * rng.normal(
        size=centres.shape
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors[:3], vectors[:2], 3 * vectors[-2:]])
    )
    adjacency = compute_exact_adjacency(vectors)
    labels = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), label, i == label) for i, label in labels.items()
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(table(spark, vectors.tolist()), recall=1), expected
    )


def test_tight_cluster_is_counted_without_pairwise_block_comparison(spark, monkeypatch):
    avg_tile_counts = []

    def spy_map_tiles(df, *args):
        avg_tile_counts.append(df.agg(avg(zeroifnull(array_size("tiles")))).first()[0])
        return map_tiles(df, *args)

    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 32)
    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    vectors = 1 + 0.05 * np.random.default_rng(3).normal(size=(3000, 16))
    result = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), sample_rows=200
    )
    assert_rows_equal(result, [(i, 2999, 0, i == 0) for i in range(3000)])
    assert avg_tile_counts[0] <= 1


def test_fetches_only_vectors_with_similar_binary_codes(spark, monkeypatch):
    fetched_counts = []

    def spy_map_tiles(df, *args):
        fetched_counts.append(df.count() if "embedding" in df.columns else 0)
        return map_tiles(df, *args)

    monkeypatch.setattr(embeddings, "map_tiles", spy_map_tiles)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors[-50:] = vectors[:50] + 0.1 * rng.normal(size=(50, 64))
    result = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), sample_rows=500
    )
    assert_rows_equal(
        result.where("NOT kept"), [(2950 + i, 1, i, False) for i in range(50)]
    )
    assert 100 <= sum(fetched_counts) < len(vectors) / 2


def test_recall_near_threshold_with_anisotropic_embeddings(spark):
    rng = np.random.default_rng(1)
    std_devs = np.linspace(0.2, 2, 96)
    originals = 1 + std_devs * rng.normal(size=(2000, 96))
    vectors = np.vstack(
        [originals, originals + 0.42 * std_devs * rng.normal(size=originals.shape)]
    )
    df = table(spark, vectors.tolist())
    result = find_near_duplicate_vectors(df, sample_rows=500)
    degrees = result.toPandas().sort_values("vec_id").n_links.to_numpy()
    true_degrees = compute_exact_adjacency(vectors).sum(axis=1)
    assert 1000 < true_degrees.sum() < 3600 and (degrees <= true_degrees).all()
    assert degrees.sum() >= 0.98 * true_degrees.sum()
    assert measure_recall(df, result) == pytest.approx(
        degrees[::50].sum() / true_degrees[::50].sum()
    )


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(
            [*invalid_vectors, [1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0]]
        ),
        (None, [1.0, 1.0]),
    ]
    result = find_near_duplicate_vectors(create_df(spark, rows + rows[-3:], SCHEMA))
    singletons = [(i, 0, i, True) for i in [*range(12), 14]]
    assert_rows_equal(result, [*singletons, (12, 1, 12, True), (13, 1, 12, False)])


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)) * np.geomspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()

    shifted = normalize_vectors(points + 0.7)
    keys = fit_quantiser(shifted, 8, 0.95, 0.99).substrings(shifted)
    assert all(0.4 < (keys[:, 0] >> bit & 1).mean() < 0.6 for bit in range(8))
