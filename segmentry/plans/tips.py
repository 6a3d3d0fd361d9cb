"""Exploratory analysis jobs for the restaurant tips dataset."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.aggregates import group_mean, group_size
from segmentry.operators.correlation import corr_matrix
from segmentry.operators.distributions import (
    box_stats,
    histogram,
    joint_histogram,
    pair_histograms,
)
from segmentry.operators.encoding import encode_with_levels
from segmentry.operators.inference import (
    chi2_from_cells,
    expected_counts,
    ttest_student,
)
from segmentry.operators.joins import join_summary
from segmentry.operators.outliers import add_outlier_distances, outlier_summary
from segmentry.operators.profile import profile
from segmentry.operators.splitting import assign_split, split_tables
from segmentry.plans import job
from segmentry.scratch import create_local_table
from segmentry.sources.tables import load_table

NUMERIC_COLUMNS = ["total_bill", "tip", "diners"]

# Valid levels of each categorical column. A level's position determines its code.
CATEGORY_LEVELS = {
    "sex": ["Male", "Female"],
    "smoker": ["Yes", "No"],
    "day_name": ["Thur", "Fri", "Sat", "Sun"],
    "meal_time": ["Lunch", "Dinner"],
}


@job
def tips_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, missing values and summary statistics."""
    return profile(_load_tips(spark, data_dir)).columns


@job
def tips_encode_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories in their declared order, with -1 for unknown ones, and assign splits."""
    return _split_bills(
        encode_with_levels(
            _load_tips(spark, data_dir), CATEGORY_LEVELS, suffix="_code"
        ).drop(*CATEGORY_LEVELS)
    )


@job
def tips_outlier_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric value's distance above its column's upper IQR fence."""
    return add_outlier_distances(
        _load_tips(spark, data_dir).drop(*CATEGORY_LEVELS), NUMERIC_COLUMNS
    )


@job
def tips_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many values per numeric column exceed the upper IQR fence, and by how much."""
    return outlier_summary(
        _load_tips(spark, data_dir), NUMERIC_COLUMNS, {"inner": 1.5}
    ).drop("fence")


@job
def tips_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric and encoded categorical columns, treating unknown categories as null."""
    return corr_matrix(
        encode_with_levels(_load_tips(spark, data_dir), CATEGORY_LEVELS, unknown=None),
        [*NUMERIC_COLUMNS, *CATEGORY_LEVELS],
    )


@job
def tips_means_by_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bill, tip and party size by ``smoker``, including unknown categories."""
    return group_mean(
        _load_tips(spark, data_dir), ["smoker"], NUMERIC_COLUMNS
    ).withColumnRenamed("n", "n_bills")


@job
def tips_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bin histograms of the train split's numeric and encoded categorical columns."""
    encoded_df = encode_with_levels(
        _load_train_split(spark, data_dir), CATEGORY_LEVELS, unknown=None
    )
    return histogram(encoded_df, [*NUMERIC_COLUMNS, *CATEGORY_LEVELS], bins=5)


@job
def tips_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for bill, tip and party size."""
    return box_stats(_load_tips(spark, data_dir), NUMERIC_COLUMNS)


@job
def tips_joint_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint histogram of bill and tip. Marginal rows use -1 for the other bin."""
    cells = joint_histogram(
        _load_tips(spark, data_dir), "total_bill", "tip", bins=20, margins=True
    )
    return cells.selectExpr(
        "CASE WHEN y_bin IS NULL THEN 'bill' WHEN x_bin IS NULL THEN 'tip' ELSE 'cell' END AS kind",
        "coalesce(x_bin, -1) AS bill_bin",
        "coalesce(y_bin, -1) AS tip_bin",
        "n",
    )


@job
def tips_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise histograms of bill, tip and party size, grouped by the payer's sex."""
    bills = _load_tips(spark, data_dir)
    return pair_histograms(
        bills.filter(bills.sex.isin(CATEGORY_LEVELS["sex"])),
        NUMERIC_COLUMNS,
        bins=10,
        hue=["sex"],
    )


@job
def tips_party_size_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on the tips of parties of two versus four in the train split."""
    return ttest_student(
        _load_train_split(spark, data_dir), "tip", "diners", [(2, 4)]
    ).drop("group_a", "group_b")


@job
def tips_sex_smoker_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between ``sex`` and ``smoker`` on the train split.

    Returns one row per contingency table cell. The test is undefined, so its results are null,
    unless both levels of both columns occur.
    """
    grid = create_local_table(
        spark,
        product(CATEGORY_LEVELS["sex"], CATEGORY_LEVELS["smoker"]),
        "sex string, smoker string",
    )
    counts = grid.join(
        group_size(_load_train_split(spark, data_dir), grid.columns),
        grid.columns,
        "left",
    )
    cells = expected_counts(counts.fillna(0), "sex", "smoker")
    test_result = chi2_from_cells(cells, "sex", "smoker").selectExpr(
        *[
            f"IF(dof = 1, {name}, NULL) AS {name}"
            for name in ("chi2", "p_value", "reject")
        ]
    )
    return join_summary(
        cells.select("sex", "smoker", "observed", "expected"), test_result
    )


def _load_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "restaurant_tips")


def _split_bills(bills: DataFrame) -> DataFrame:
    return assign_split(bills, "bill_id", seed=123)


def _load_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tables(_split_bills(_load_tips(spark, data_dir)))["train"]
