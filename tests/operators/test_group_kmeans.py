"""Tests for per-group k-means on skewed groups, checked against a brute-force reference."""

import math

import numpy as np
import pandas as pd
import pytest

from segmentry.ml.storage import load_model
from segmentry.operators import point_blocks
from segmentry.operators.group_kmeans import GroupSegmentation
from segmentry.plans.properties.clusters import (
    LOCATION_AGE_SIZE_FEATURES,
    segment_every_zip,
)
from segmentry.scratch import MAX_LOCAL_ROWS
from segmentry.sources.parquet import read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_column,
    run_sql_to_pandas,
    get_physical_plan,
    watching_driver,
)

XY = ["x", "y"]


def assert_valid_clusters(group_pdf, features, centres, k=3):
    """Assert that a group has nearest-centre labels and converged, near-optimal centres."""
    points = brute_force.standardise(group_pdf[features], group_pdf[features]).to_numpy(
        float
    )
    distances = brute_force.squared_distances(points, np.array(centres))
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    assert (group_pdf.n_clusters == len(centres)).all()
    assert np.allclose(group_pdf.sq_distance, distances.min(axis=1))
    assert np.allclose(
        group_pdf.sq_distance, distances[range(len(group_pdf)), group_pdf.cluster]
    )
    for cluster, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[group_pdf.cluster == cluster].mean(axis=0) - centre)
            < 0.011
        )
    assert (
        group_pdf.sq_distance.sum() <= 1.05 * brute_force.best_inertia(points, k) + 1e-9
    )


def collect_centres(groups_df):
    return {row[0]: row.centres for row in groups_df.collect()}


@pytest.fixture(scope="module")
def unequal(spark):
    rng = np.random.default_rng(0)
    groups = {
        "dominant": rng.normal(size=(6000, 2)) + rng.choice([0, 4, 9], (6000, 1)),
        "with an outlier": np.vstack([rng.normal(size=(900, 2)), [[0, 60]]]),
        "mostly one point": np.vstack([np.ones((4000, 2)), rng.normal(size=(500, 2))]),
        "huge values": rng.normal(size=(300, 2)) * [1, 1e-3] + [6e7, 0],
        "constant x": np.column_stack([np.full(50, 0.1), rng.normal(size=50)]),
        "two points": np.array([[1.0, 2], [3, 2]] * 4),
        "one row": np.array([[5.0, 5]]),
    }
    frames = [
        pd.DataFrame(points, columns=XY).assign(g=name)
        for name, points in groups.items()
    ]
    return spark.createDataFrame(pd.concat(frames))


@pytest.mark.usefixtures("any_size")
def test_multi_block_groups_match_reference_kmeans(unequal):
    model = GroupSegmentation.fit(unequal, XY, 3, ["g"], block_points=320)
    labelled_df = model.transform(unequal)
    centres = collect_centres(model.groups)
    assert len(centres) == 7 and "Arrow" not in get_physical_plan(labelled_df)
    for name, group_pdf in labelled_df.toPandas().groupby("g"):
        assert_valid_clusters(group_pdf, XY, centres[name])


def test_group_fit_is_independent_of_other_groups_and_row_order(unequal):
    single_group_df = unequal.where("g = 'dominant'").repartition(5)
    fits = [
        GroupSegmentation.fit(df, XY, 3, ["g"]).groups
        for df in (unequal, single_group_df)
    ]
    assert np.allclose(*[collect_centres(groups_df)["dominant"] for groups_df in fits])


def test_empty_clusters_are_reinitialised(unequal, monkeypatch):
    def init_distant_centres(k, seed, batches):
        for batch in batches:
            centres = [[[0.0, 0.0], [99.0, 0.0], [0.0, 99.0]]] * len(batch)
            yield batch.drop_columns("_numbers").append_column("_centres", centres)

    monkeypatch.setattr(point_blocks, "cluster_each", init_distant_centres)
    df = unequal.where("g = 'dominant'")
    labelled_df = GroupSegmentation.fit(df, XY, 3, ["g"]).transform(df)
    assert labelled_df.select("cluster").distinct().count() == 3


def test_high_cardinality_groups_are_not_collected_to_driver(spark):
    n_groups = 3 * MAX_LOCAL_ROWS
    df = spark.range(3 * n_groups).selectExpr(
        "id div 3 AS g", "g + 7 * least(id % 3, 1) AS x"
    )
    with watching_driver() as fetched_row_counts:
        labelled_df = GroupSegmentation.fit(df, ["x"], 2, ["g"]).transform(df)
        assert (
            labelled_df.where("cluster = int(x > g) AND sq_distance = 0").count()
            == 3 * n_groups
        )
    assert max(fetched_row_counts) <= MAX_LOCAL_ROWS + 1


def test_transform_handles_unseen_groups_ties_and_missing_values(table):
    schema = "`a.b` string, n int, x double"
    train_df = table(
        schema, [("a", 1, 0.0), ("a", 1, 2.0), ("a", 2, 7.0), (None, 1, 1.0)]
    )
    model = GroupSegmentation.fit(train_df, ["x"], 2, ["a.b", "n"], standardise=False)
    new_rows = [("a", 1, x) for x in (1.0, 5.0, None, math.inf)] + [
        ("a", 2, 4.0),
        ("b", 1, 0.0),
    ]
    labelled_df = model.transform(table(schema, [*new_rows, (None, 1, 1.0)]))
    assert labelled_df.columns == [
        "id",
        "a.b",
        "n",
        "x",
        "cluster",
        "sq_distance",
        "n_clusters",
    ]
    assert collect_column(labelled_df, "cluster") == [0, 1, None, None, 0, None, None]
    assert collect_column(labelled_df, "sq_distance") == [
        1,
        9,
        None,
        None,
        9,
        None,
        None,
    ]
    assert collect_column(labelled_df, "n_clusters") == [2, 2, 2, 2, 1, None, None]


def test_every_zip_code_matches_reference_kmeans(spark, data_dir, tmp_path):
    features = LOCATION_AGE_SIZE_FEATURES
    labelled_pdf = segment_every_zip(spark, data_dir, str(tmp_path)).toPandas()
    source_pdf = run_sql_to_pandas(data_dir, "FROM properties_2017")[
        ["id", "regionidzip", *features]
    ]
    merged_pdf = (
        source_pdf.dropna().merge(labelled_pdf).astype(dict.fromkeys(features, float))
    )
    assert len(merged_pdf) == len(labelled_pdf) == len(source_pdf.dropna()) > 0

    centres = collect_centres(
        load_model(spark, f"{tmp_path}/regionidzip_model").tables["groups"]
    )
    for zip_code, group_pdf in merged_pdf.groupby("regionidzip"):
        assert_valid_clusters(group_pdf, features, centres[zip_code])
    expected_profiles = [
        (int(zip_code), cluster, len(group_pdf), *group_pdf[features].mean())
        for (zip_code, cluster), group_pdf in merged_pdf.groupby(
            ["regionidzip", "cluster"]
        )
    ]
    assert_rows_equal(
        read_table(spark, str(tmp_path), "regionidzip_profiles"), expected_profiles
    )


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert segment_every_zip(spark, empty_dir, group="fips").collect() == []
