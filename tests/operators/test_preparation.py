"""Tests for missing-value pruning, imputation, dataset splitting, encoding and scaling."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from segmentry.operators import encoding, missing, scaling, splitting
from tests.support import assert_rows_equal, collect_column


@pytest.mark.parametrize(
    ("share", "total", "needed"),
    [(0.75, 6, 4), (0.75, 2, 2), (0.5, 5, 2), (0.5, 7, 4), (0.35, 90, 32)],
)
def test_thresholds_round_half_to_even(share, total, needed):
    assert missing.min_non_null_count(share, total) == needed


def test_row_pruning_considers_only_retained_columns(table):
    df = table(
        "a int, b int, c int, sparse int, unwanted int",
        [
            (1, 1, 1, None, None),
            (1, 1, None, None, 1),
            (1, None, None, 1, 1),
            (None, 1, 1, None, 1),
        ],
    )
    pruned_df = missing.prune_missing(df, ["unwanted"])
    assert pruned_df.columns == ["id", "a", "b", "c"] and collect_column(
        pruned_df, "id"
    ) == [0, 1, 3]
    assert collect_column(
        missing.prune_missing(df, ["unwanted"], drop_remaining=True), "id"
    ) == [0]
    assert "sparse" in missing.drop_sparse_columns(df, fit_on="id = 2").columns


@pytest.mark.parametrize(
    ("impute", "filling"),
    [
        (missing.impute_mean, 3.0),
        (missing.impute_median, 2.5),
        (missing.impute_mode, 1),
    ],
)
def test_imputation_is_fitted_on_training_rows_only(table, impute, filling):
    values = [3, 3, 1, 1, 2, 8, None, 1000, 1000, 1000, None]
    df = table(
        "x int, late int", [(x, x if i > 6 else None) for i, x in enumerate(values)]
    )
    imputed_df = impute(df, ["x", "late"], "id <= 6")
    assert collect_column(imputed_df, "x") == [
        filling if x is None else x for x in values
    ]
    assert collect_column(imputed_df, "late") == collect_column(df, "late")


def test_only_positive_infinity_is_capped(table):
    df = table("x double", [1.5, math.inf, None, -math.inf, 9])
    assert collect_column(missing.cap_infinite(df, ["x"], "id < 4"), "x") == [
        1.5,
        1.5,
        None,
        -math.inf,
        9,
    ]


def test_hash_split_approximates_fractions_and_is_deterministic(spark):
    splits = collect_column(
        splitting.assign_split(spark.range(20_000), "id", seed=1), "split"
    )
    fractions = {name: count / len(splits) for name, count in Counter(splits).items()}
    assert fractions == pytest.approx(
        {"train": 0.56, "validate": 0.24, "test": 0.2}, abs=0.01
    )
    assert (
        collect_column(
            splitting.assign_split(spark.range(99).repartition(5), "id", seed=1),
            "split",
        )
        == splits[:99]
    )
    assert set(
        collect_column(
            splitting.assign_split(spark.range(99), "id", 1, test=1), "split"
        )
    ) == {"test"}


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, (0, 0, 1)), (2, (0, 1, 1)), (15, (8, 4, 3)), (13, (7, 3, 3))]
)
def test_exact_split_rounds_holdout_sizes_up(spark, n, sizes):
    split_dfs = splitting.split_tables(
        splitting.assign_exact_split(spark.range(n), "id", seed=1)
    )
    assert tuple(df.count() for df in split_dfs.values()) == sizes


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    def collect_splits(df, seed):
        return collect_column(splitting.assign_exact_split(df, "id", seed), "split")

    baseline = collect_splits(spark.range(5000), 1)
    reseeded = collect_splits(spark.range(5000), 2)
    assert collect_splits(spark.range(5000).repartition(7), 1) == baseline != reseeded
    assert (
        Counter(baseline)
        == Counter(reseeded)
        == {"train": 2800, "validate": 1200, "test": 1000}
    )
    assert baseline[:1000].count("test") == pytest.approx(200, abs=40)


def test_exact_split_preserves_sizes_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda seed, key: key % 3 * 2**20)
    splits = collect_column(
        splitting.assign_exact_split(spark.range(100), "id", seed=1), "split"
    )
    assert Counter(splits) == {"train": 56, "validate": 24, "test": 20}


@pytest.mark.usefixtures("any_size")
def test_ordinal_codes_follow_sort_order_of_column_type(table):
    df = table(
        "text string, number int, day date",
        [
            ("9", 9, None),
            ("10", 10, None),
            ("", 9, None),
            ("new", 1, date(2017, 1, 1)),
            (None, None, None),
        ],
    )
    encoded_df = encoding.ordinal_encode(df, ["text", "number", "day"], "id < 3")
    assert_rows_equal(
        encoded_df,
        [(0, 2, 0, -1), (1, 1, 1, -1), (2, 0, 0, -1), (3, -1, -1, -1), (4, -1, -1, -1)],
    )
    assert collect_column(encoding.rank_encode(df), "number") == [1, 2, 1, 0, -1]


def test_codes_follow_explicit_level_order(table):
    df = table("day string", ["Sun", "Thur", "sun", None])
    assert collect_column(
        encoding.encode_with_levels(df, {"day": ["Thur", "Sun"]}), "day"
    ) == [1, 0, -1, -1]


def test_one_hot_adds_indicator_column_per_level(table):
    encoded_df = encoding.one_hot(table("g string", ["b.c", "a", "A", None]), "g")
    assert encoded_df.columns == ["id", "g_A", "g_a_", "g_b.c"]
    assert_rows_equal(
        encoded_df, [(0, 0, 0, 1), (1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 0, 0)]
    )


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="levels"):
        encoding.one_hot(spark.range(20_000), "id")


def test_minmax_scaling_does_not_clip(table):
    df = table(
        "x double, flat int, blank int",
        [(2, 5, None), (4, 5, None), (-math.inf, None, None), (6, 7, 1)],
    )
    scaled_df = scaling.minmax_scale(df, ["x", "flat", "blank"], "id < 3").drop("id")
    assert_rows_equal(
        scaled_df,
        [(0.0, 0.0, None), (1.0, 0.0, None), (-math.inf, None, None), (2.0, 2.0, None)],
    )


def test_standard_scaling_uses_population_stddev_and_maps_constants_to_zero(table):
    df = table("x int, flat double", [(x, 0.1) for x in (1, 2, 3, 4)] * 9).repartition(
        7
    )
    scaled_df = scaling.standard_scale(df, ["x", "flat"], suffix="_z")
    assert collect_column(scaled_df, "x_z")[0] == pytest.approx(-1.3416408)
    assert set(collect_column(scaled_df, "flat_z")) == {0}


@pytest.mark.usefixtures("any_size")
def test_each_group_is_scaled_by_its_own_range(table):
    df = table(
        "g string, x int",
        [("a", 0), ("a", 10), ("b", 5), ("a", 5), ("b", 7), ("c", 1), (None, 1)],
    )
    scaled_df = scaling.minmax_scale_by_group(df, ["x"], ["g"], "id < 3")
    assert collect_column(scaled_df, "x") == [0, 1, 0, 0.5, 2, None, None]
