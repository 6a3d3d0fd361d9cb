"""Hypothesis tests for differences in pricing error by location and property attributes."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.binning import cut
from segmentry.functions.scalar import cast_int, map_codes_to_labels
from segmentry.operators.aggregates import group_moments
from segmentry.operators.duplicates import union_all
from segmentry.operators.inference import (
    anova_from_moments,
    anova_oneway,
    chi2_independence,
    compare_means,
    corr_test,
    levene,
    ttest_groups_vs_overall,
    ttest_welch,
)
from segmentry.operators.joins import join_summary
from segmentry.operators.reshape import stack_labels, with_all_levels
from segmentry.plans import job
from segmentry.plans.properties.acquire import county_errors, latest_sales
from segmentry.plans.properties.domain import (
    BUILDING_PERIOD_EDGES,
    COUNTIES,
    FLOOR_AREA,
    load_properties,
)
from segmentry.plans.properties.exploration import load_exploration_train
from segmentry.scratch import checkpoint, materialize

# Significance level for tests of the mean pricing error.
ALPHA = 0.01

COUNTY_PAIRS = list(combinations(sorted(COUNTIES.values()), 2))
ERROR_MOMENT_NAMES = {"mean": "mean_logerror", "variance": "var_logerror"}


@job
def county_error_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of pricing error by county and join the result to the county means."""
    county_moments = materialize(
        group_moments(county_errors(spark, data_dir), "logerror", ["county"])
    )
    anova = anova_from_moments(county_moments, alpha=ALPHA).drop("n", "n_groups")
    return join_summary(county_moments.withColumnsRenamed(ERROR_MOMENT_NAMES), anova)


@job
def county_pair_mean_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean pricing error for each county pair, using Levene's test to select the t-test."""
    errors = checkpoint(county_errors(spark, data_dir))
    tests = compare_means(errors, "logerror", "county", COUNTY_PAIRS, alpha=ALPHA)
    return _rename_county_pair_columns(tests.drop("mean_a", "mean_b"))


@job
def county_pair_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's unequal-variance t-test on pricing error for all county pairs in one pass."""
    errors = county_errors(spark, data_dir)
    return _rename_county_pair_columns(
        ttest_welch(errors, "logerror", "county", COUNTY_PAIRS, alpha=ALPHA)
    )


@job
def zip_error_levene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Levene's test for equal pricing error variance across zip codes within each county."""
    errors = checkpoint(county_errors(spark, data_dir, "regionidzip"))
    return levene(errors, "logerror", "regionidzip", ["county"], alpha=0.05).selectExpr(
        "county", "n", "n_groups AS n_zips", "w_statistic", "p_value", "reject"
    )


@job
def zip_error_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each zip code's mean pricing error differs from the overall mean."""
    tests = ttest_groups_vs_overall(
        latest_sales(spark, data_dir), "logerror", "regionidzip", ALPHA
    )
    return tests.withColumnsRenamed(ERROR_MOMENT_NAMES).drop("reject")


@job
def year_built_error_anova_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of pricing error by building period within each zip code."""
    period = cut("yearbuilt", BUILDING_PERIOD_EDGES)
    sales = latest_sales(spark, data_dir).withColumn("period", period)
    return anova_oneway(sales, "logerror", "period", ["regionidzip"], ALPHA).selectExpr(
        "regionidzip", "n", "n_groups AS n_bins", "f_statistic", "p_value", "reject"
    )


@job
def area_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Pearson and Spearman correlations between floor area and pricing error by county."""
    errors = checkpoint(county_errors(spark, data_dir, FLOOR_AREA))
    tests = [
        corr_test(errors, FLOOR_AREA, "logerror", method, ["county"], ALPHA)
        for method in ("pearson", "spearman")
    ]
    return union_all(tests)


@job
def zip_land_use_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared independence test of land use and zip code over the full tax roll."""
    properties = load_properties(spark, data_dir)
    test = chi2_independence(properties, "regionidzip", "propertylandusetypeid")
    return test.withColumnsRenamed({"levels_a": "n_zips", "levels_b": "n_land_uses"})


@job
def explore_error_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether training-split pricing error differs by county, bedrooms, area or year built.

    The last three tests are restricted to Orange County. Two-group comparisons use the t-test
    selected by Levene's test; comparisons of more groups use a one-way ANOVA.
    """
    in_orange = F.col("county") == "Orange"
    anova_groupings = {
        "county": F.col("county"),
        "year_built": F.when(in_orange, cut("yearbuilt", BUILDING_PERIOD_EDGES)),
    }
    t_test_groupings = {
        "la_ventura": map_codes_to_labels(
            "county", {"Los Angeles": "a", "Ventura": "b"}
        ),
        "bedrooms": F.when(in_orange, _label_by_threshold(F.col("bedroomcnt"), 3)),
        "area": F.when(in_orange, _label_by_threshold(cast_int(FLOOR_AREA), 4200)),
    }
    columns = ["logerror", "county", "bedroomcnt", "yearbuilt", FLOOR_AREA]
    train = checkpoint(load_exploration_train(spark, data_dir, columns))

    anova_input = stack_labels(train, anova_groupings, "question", "level")
    anovas = anova_oneway(
        anova_input, "logerror", "level", ["question"], ALPHA
    ).selectExpr(
        "*",
        "IF(f_statistic IS NULL, NULL, 'anova') AS test_name",
        "f_statistic AS statistic",
    )
    t_test_input = stack_labels(train, t_test_groupings, "question", "side")
    t_tests = compare_means(
        t_test_input, "logerror", "side", [("a", "b")], ["question"], ALPHA
    )
    t_tests = t_tests.selectExpr("*", "n_a + n_b AS n", "t_statistic AS statistic")
    results = union_all([anovas, t_tests]).select(
        "question", "test_name", "n", "levene_p", "statistic", "p_value", "reject"
    )
    return with_all_levels(
        results, "question", [*anova_groupings, *t_test_groupings], zero=["n"]
    )


def _label_by_threshold(value: Column, threshold: int) -> Column:
    return F.when(value <= threshold, "a").when(value > threshold, "b")


def _rename_county_pair_columns(tests: DataFrame) -> DataFrame:
    return tests.withColumnsRenamed({"group_a": "county_a", "group_b": "county_b"})
