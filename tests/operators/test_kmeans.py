"""Tests for k-means and the operators built on it, using synthetic clusters."""

import math

import numpy as np
import pytest

from segmentry.operators import clusters
from segmentry.operators.kmeans import kmeans_fit, kmeans_refine
from segmentry.operators.segments import Segmentation, Segmenter
from tests import brute_force
from tests.support import assert_rows_equal, collect_column, get_physical_plan

XY = ["x", "y"]


@pytest.fixture
def points_table(table):
    return lambda points: table(
        "x double, y double", map(tuple, np.asarray(points).tolist())
    )


def make_blobs(centres, sizes, seed=0):
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal(centre, 1, (size, 2))
            for centre, size in zip(centres, sizes, strict=True)
        ]
    )


def test_finds_small_distant_cluster_despite_heavily_duplicated_point(points_table):
    true_centres = [(0, 0), (0, 30), (30, 0), (5000, 5000)]
    points = np.vstack(
        [make_blobs(true_centres, [6000, 6000, 6000, 3]), np.zeros((9000, 2))]
    )
    model = kmeans_fit(points_table(points), XY, 4)
    assert sorted(model.sizes) == [3, 6000, 6000, 15_000]
    assert model.inertia == pytest.approx(
        brute_force.squared_distances(points, model.centres).min(axis=1).sum()
    )


@pytest.mark.usefixtures("any_size")
def test_inertia_on_heavy_tailed_data_is_close_to_best_of_ten_runs(points_table):
    points = np.random.default_rng(3).lognormal(size=(4000, 2))
    assert kmeans_fit(
        points_table(points), XY, 6
    ).inertia <= 1.02 * brute_force.best_inertia(points, 6)


def test_fit_is_independent_of_partitioning(points_table, request):
    df = points_table(np.random.default_rng(0).random((3000, 2)))
    single_task_centres = kmeans_fit(df, XY, 5).centres
    request.getfixturevalue("as_if_huge")
    assert np.allclose(
        kmeans_fit(df.repartition(5), XY, 5).centres, single_task_centres
    )


def test_centre_count_is_capped_at_distinct_point_count(table):
    df = table(
        "x double, y double",
        [(1, 1), (1, 1), (2, 5), (None, 1), (math.inf, 1), (math.nan, 1)],
    )
    model = kmeans_fit(df, XY, 4)
    assert model.centres.tolist() == [[1, 1], [2, 5]] and model.inertia == 0
    assert collect_column(clusters.kmeans_assign(df, XY, model.centres), "cluster") == [
        0,
        0,
        1,
        None,
        None,
        None,
    ]


def test_ties_use_lowest_index_and_empty_cluster_keeps_its_centre(table):
    df = table("x double", [0, 1, 2])
    assert collect_column(
        clusters.kmeans_assign(df, ["x"], np.array([[2.0], [0.0]])), "cluster"
    ) == [1, 0, 0]
    model = kmeans_refine(df, ["x"], [[0], [2], [99]])
    assert model.centres.tolist() == [[0.5], [2], [99]] and model.sizes.tolist() == [
        2,
        1,
        0,
    ]
    assert model.inertias.tolist() == [0.5, 0, 0] and model.iterations == 2


def test_refine_stops_at_max_iterations(points_table):
    points = np.random.default_rng(0).random((500, 2))
    initial_centres = np.array([[0, 0], [0.1, 0]])
    centres, labels, _ = brute_force.lloyd(points, initial_centres, limit=2)
    model = kmeans_refine(points_table(points), XY, initial_centres, max_iterations=2)
    assert model.iterations == 2 and np.allclose(model.centres, centres)
    assert model.inertia == pytest.approx(((points - centres[labels]) ** 2).sum())


def test_elbow_curve_handles_k_from_one_to_above_point_count(table):
    curve_df = clusters.kmeans_elbow(
        table("x int", [0, 2, 10, 12]), {"line": ["x"]}, range(1, 6)
    )
    assert_rows_equal(
        curve_df,
        [
            ("line", k, 4, float(inertia))
            for k, inertia in enumerate([104, 4, 2, 0, 0], start=1)
        ],
    )


def test_find_elbow_returns_true_cluster_count(points_table):
    df = points_table(make_blobs([(0, 0), (0, 20), (20, 0), (20, 20)], [200] * 4))
    curve_df = clusters.kmeans_elbow(df, {"plane": XY}, range(1, 10))
    assert clusters.find_elbow({row.k: row.inertia for row in curve_df.collect()}) == 4


def test_groups_are_clustered_independently(table):
    df = table(
        "g string, x int",
        [("a", 0), ("a", 2), ("a", 50), ("b", 0), ("b", 2), ("c", None), (None, 1)],
    )
    labelled_df = clusters.kmeans_by_group(df, ["x"], 2, "g", ["a", "b", "c"])
    assert collect_column(labelled_df, "cluster") == [0, 0, 1, 0, 1, None, None]
    assert collect_column(labelled_df, "sq_distance") == pytest.approx(
        [1, 1, 0, 0, 0, None, None]
    )


def test_overlap_between_two_clusterings(points_table):
    df = points_table([(0.0, 0.0)] * 5 + [(0, 9)] * 2 + [(9, 9)] * 3)
    comparison_df = clusters.compare_clusterings(
        df, {"by_x": ["x"], "by_y": ["y"]}, 2, []
    )
    expected = [
        ("by_x", 0, 7, 5),
        ("by_x", 1, 3, 3),
        ("by_y", 0, 5, 5),
        ("by_y", 1, 5, 3),
    ]
    assert_rows_equal(comparison_df.drop("inertia"), expected)


def test_saved_segmentation_labels_holdout_without_python_udfs(
    spark, points_table, tmp_path
):
    true_centres = [(0, 0), (15, 40), (30, 0)]
    model_path = str(tmp_path / "model.json")
    model = Segmenter(points_table(make_blobs(true_centres, [300] * 3)), XY).fit(3)
    with pytest.raises(FileNotFoundError):
        Segmentation.load(spark, model_path)
    model.save(spark, model_path)
    holdout_df = points_table(make_blobs(true_centres, [50] * 3, seed=1)).repartition(2)
    labelled_df = Segmentation.load(spark, model_path).transform(holdout_df)
    assert collect_column(labelled_df, "cluster") == [0] * 50 + [1] * 50 + [2] * 50
    assert_rows_equal(labelled_df, model.transform(holdout_df).collect(), tolerance=0)
    assert "Python" not in get_physical_plan(
        labelled_df
    ) and "Arrow" not in get_physical_plan(labelled_df)


@pytest.mark.parametrize("k", [4, 33, 200])
def test_refine_and_assign_break_ties_by_lowest_index_for_any_k(table, k):
    centres = np.array([*range(0, 2 * k - 2, 2), 1001.0])[:, None]
    midpoints_df = table("x double", map(float, range(1, 2 * k - 4, 2)))
    labels = collect_column(
        clusters.kmeans_assign(midpoints_df, ["x"], centres), "cluster"
    )
    updated_centres = kmeans_refine(
        midpoints_df, ["x"], centres, max_iterations=1
    ).centres
    assert labels == list(range(k - 2))
    assert (updated_centres - centres).ravel().tolist() == [1] * (k - 2) + [0, 0]
