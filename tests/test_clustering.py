"""Tests for clustering, silhouette scores and PCA, in single-task and distributed modes."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrhythm.functions.curves import CURVE_SLOTS
from roadrhythm.operators import clustering, kmeans, large_groups, numerics
from roadrhythm.operators.clustering import (
    KMEANS,
    WARD,
    cluster_small_groups,
    kmeans_by_group,
    mark_best_model,
    model_scores,
)
from roadrhythm.operators.pca import pca_by_group
from roadrhythm.scratch import materialize
from roadrhythm.session import MAX_TASK_VALUES_SETTING
from tests import brute_force
from tests.compare import assert_same_rows, tuples

# Draw points from a coarse grid so that duplicates and exact ties are common.
grid_point_strategy = st.tuples(
    st.integers(0, 4).map(float), st.integers(0, 3).map(float)
)
grid_points_strategy = st.lists(grid_point_strategy, min_size=1, max_size=14).map(
    np.array
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_points_df(spark, groups):
    rows = [
        (key, i, point.tolist())
        for key, matrix in groups.items()
        for i, point in enumerate(matrix)
    ]
    return materialize(
        spark.createDataFrame(rows, "key string, i int, vector array<double>")
    )


def make_blobs(n_samples, n_features, seed, noise=0.6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 3, (4, n_features))
    return centres[rng.integers(4, size=n_samples)] + rng.normal(
        0, noise, (n_samples, n_features)
    )


@hypothesis_settings
@given(grid_points_strategy)
def test_ward_matches_brute_force(points):
    k_values = range(1, brute_force.count_distinct(points) + 1)
    expected = brute_force.ward(points)
    for k, labels in zip(k_values, numerics.ward_labels(points, k_values)):
        assert list(numerics.relabel_by_first_appearance(labels)) == expected[k]


@hypothesis_settings
@given(grid_points_strategy, st.integers(1, 9))
def test_seeded_kmeans_converges_without_empty_clusters(points, k):
    labels = numerics.relabel_by_first_appearance(
        kmeans.label_points(points, [k], kmeans.InitMethod(0))[0]
    )
    distances = np.linalg.norm(
        points - numerics.cluster_means(points, labels)[labels], axis=1
    )
    brute_force.assert_kmeans_fit(points, labels, distances, k)


@hypothesis_settings
@given(grid_points_strategy, st.sampled_from([0, None]), st.integers(1, 5))
def test_labels_are_independent_of_block_size_and_other_k_values(
    points, seed, block_size
):
    _, expected, _ = kmeans.label_points(points / 3, [2, 4, 7], kmeans.InitMethod(seed))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kmeans, "_BLOCK_POINTS", block_size)
        assert list(
            kmeans.label_points(points / 3, [4], kmeans.InitMethod(seed))[0]
        ) == list(expected)


def test_kmeans_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDED_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        kmeans.label_points(
            make_blobs(500, 2, seed=1, noise=9), [6], kmeans.InitMethod(seed=0)
        )


def test_clustering_matches_hand_computed_example(spark):
    points_df = make_points_df(spark, {"line": np.array([[0.0], [1], [4], [5], [20]])})
    fitted_df = cluster_small_groups(
        points_df, ["key"], ["i"], [KMEANS, WARD], [2, 3], silhouettes=True
    )
    for (_, k), model in fitted_df.toPandas().sort_values("i").groupby(["method", "k"]):
        assert list(model.period) == {2: [0, 0, 0, 0, 1], 3: [0, 0, 1, 1, 2]}[k]
    scores_df = (
        model_scores(fitted_df, ["key"])
        .where("k = 3")
        .select("method", "score", "within_ss")
    )
    assert_same_rows(
        scores_df, [(KMEANS, 0.5968253968, 1.0), (WARD, 0.5968253968, 1.0)]
    )


def test_rejects_unknown_clustering_method(spark):
    with pytest.raises(ValueError, match="bisecting"):
        cluster_small_groups(spark.range(1), ["id"], ["id"], ["bisecting"], [2])


def test_best_model_tie_break_prefers_smaller_k_then_kmeans(spark):
    rows = [
        (1, WARD, 3, 0.6 + 1e-12),
        (1, KMEANS, 4, 0.6),
        (1, KMEANS, 3, 0.6),
        (1, WARD, 2, 0.5),
    ]
    scores_df = spark.createDataFrame(
        rows, "key int, method string, k int, score double"
    )
    assert tuples(
        mark_best_model(scores_df, ["key"]).where("chosen"), "method", "k"
    ) == [(KMEANS, 3)]


def test_distributed_repeatable_fit_matches_single_task(spark, configure):
    groups = {
        "long": make_blobs(300, 3, seed=1, noise=1.5),
        "wide": make_blobs(12, 60, seed=2),
        "two values": np.tile([[0.0, 1], [1, 0]], (150, 1)),
        "one value": np.ones((300, 2)),
        "small": make_blobs(20, 2, seed=3),
    }
    points_df = make_points_df(spark, groups)

    def fit():
        return kmeans_by_group(
            points_df, ["key"], ["i"], [2, 4], repeatable=True, silhouettes=True
        )

    single_task_result = fit().toArrow()
    configure(MAX_TASK_VALUES_SETTING, 500)
    assert_same_rows(fit(), single_task_result)


def test_distributed_seeded_fit_matches_single_task_and_has_low_inertia(
    spark, configure, monkeypatch
):
    groups = {
        "long": make_blobs(600, 3, seed=4, noise=2.5),
        "rare values": np.vstack([np.zeros((400, 2)), [[5, 0], [0, 5], [5, 5]]]),
        "ties": np.random.default_rng(1).integers(4, size=(400, 2)) / 3,
        "small": make_blobs(20, 2, seed=5),
    }
    points_df = make_points_df(spark, groups)
    single_task_result = kmeans_by_group(points_df, ["key"], ["i"], [4]).toArrow()
    configure(MAX_TASK_VALUES_SETTING, 700)
    monkeypatch.setattr(large_groups, "GROUPS_PER_PASS", 2)
    distributed_result = kmeans_by_group(points_df, ["key"], ["i"], [4]).toArrow()
    assert_same_rows(distributed_result, single_task_result)
    fitted_pdf = distributed_result.to_pandas()
    assert len(fitted_pdf) == sum(map(len, groups.values()))
    for key, group in fitted_pdf.sort_values("i").groupby("key"):
        brute_force.assert_kmeans_fit(groups[key], group.period, group.distance, 4)
        assert (group.distance**2).sum() <= 1.1 * brute_force.find_min_inertia(
            groups[key], 4
        ) + 1e-9


def test_distributed_fit_converges_with_large_coordinates(spark, configure):
    points = np.tile([[1e12 / 3, 0.1], [-1e12 / 7, 0.7]], (150, 1))
    configure(MAX_TASK_VALUES_SETTING, 400)
    fitted_df = kmeans_by_group(
        make_points_df(spark, {"huge": points}), ["key"], ["i"], [3]
    )
    assert tuples(fitted_df, "i", "period", "periods") == [
        (i, i % 2, 2) for i in range(300)
    ]


def test_sampled_silhouette_is_accurate_and_consistent_across_execution_paths(
    spark, configure, monkeypatch
):
    points = make_blobs(2500, 3, seed=6)
    points_df = make_points_df(spark, {"long": points})

    def fit():
        return kmeans_by_group(
            points_df, ["key"], ["i"], [4], silhouettes=True, probes=300
        ).toArrow()

    single_task_result = fit()
    monkeypatch.setattr(clustering, "MAX_TASK_PAIRS", 1000)
    assert_same_rows(fit(), single_task_result)
    configure(MAX_TASK_VALUES_SETTING, 4000)
    assert_same_rows(fit(), single_task_result)
    fitted_pdf = single_task_result.to_pandas()
    exact_score = brute_force.compute_silhouettes(
        points, fitted_pdf.sort_values("i").period
    )[1].mean()
    assert 200 < fitted_pdf.silhouette.count() < 400
    assert fitted_pdf.silhouette.mean() == pytest.approx(exact_score, abs=0.02)


def run_pca(spark, features, variance_threshold):
    rows = [("key", i, curve.tolist()) for i, curve in enumerate(features.T)]
    curves_df = spark.createDataFrame(
        rows, "key string, feature bigint, curve array<double>"
    )
    return pca_by_group(materialize(curves_df), ["key"], variance_threshold).first()


@pytest.mark.parametrize(("long_axis", "kept"), [(4, 1), (2, 2)])
def test_pca_retains_components_until_variance_threshold_is_exceeded(
    spark, long_axis, kept
):
    features = np.tile(
        [[long_axis, 0.0], [-long_axis, 0], [0, 1], [0, -1]], (CURVE_SLOTS // 4, 1)
    )
    assert len(run_pca(spark, features, 0.9).variances) == kept


def test_distributed_pca_preserves_distances_and_duplicate_points(spark, configure):
    features = make_blobs(CURVE_SLOTS, 1500, seed=7)
    features[40] = features[3]
    configure(MAX_TASK_VALUES_SETTING, 1000)
    scores = np.array(run_pca(spark, features, 1.0).scores)
    expected = brute_force.pairwise_distances(features, features)
    np.testing.assert_allclose(
        brute_force.pairwise_distances(scores, scores), expected, atol=1e-8
    )
    assert (scores[40] == scores[3]).all()
