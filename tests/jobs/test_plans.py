"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re
import uuid

import pytest

from segmentry.operators.profile import describe
from segmentry.plans import periods, tips
from segmentry.plans.properties import (
    exploration,
    features,
    hypotheses,
    modelling,
    plots,
    profiling,
    selection,
    workflow,
)
from segmentry.sources.tables import load_table
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def full_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(plan):
    return {
        column
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", read_schema)
    }


def test_anova_job_reads_only_required_columns(spark, sample_dir):
    plan = get_physical_plan(
        hypotheses.year_built_error_anova_by_zip(spark, sample_dir)
    )
    feed_columns = {"id", "parcelid", "logerror", "transactiondate"}
    assert get_scanned_columns(plan) == feed_columns | {
        "latitude",
        "longitude",
        "regionidzip",
        "yearbuilt",
    }
    assert (
        plan.index("ArrowEvalPython") < plan.index("HashAggregate")
        and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (selection.filter_plausible_properties, "LessThan(regionidzip,100000)"),
        (selection.filter_with_missing_values, "IsNull(garagecarcnt)"),
        (profiling.distinct_zips_by_county, "In(fips, [6037,6059,6111])"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, job, condition):
    assert (
        condition
        in re.search(
            r"PushedFilters: .*", get_physical_plan(job(spark, sample_dir))
        ).group()
    )


@pytest.mark.parametrize(
    "job",
    [
        features.exact_size_split,
        features.impute_from_train,
        features.standard_scale_properties,
        selection.iqr_filter_properties,
        tips.tips_outlier_distances,
    ],
)
def test_fitted_parameters_are_applied_without_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [profiling.top_values_per_column, plots.sample_errors_by_county]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_expensive_expressions_are_evaluated_once(spark, sample_dir):
    assert (
        get_physical_plan(tips.tips_encode_and_split(spark, sample_dir)).count("md5(")
        == 1
    )
    readings = periods.parse_lines(load_table(spark, sample_dir, "period_csv")).filter(
        "x > 0"
    )
    assert (
        get_physical_plan(readings).count("RLIKE")
        == get_physical_plan(readings).count("split(")
        == 1
    )


def count_spark_jobs(spark, build_df):
    """Count the Spark jobs triggered by building and collecting a DataFrame."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "")
    build_df().collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))


def test_describe_job_count_does_not_scale_with_column_count(spark):
    def count_describe_jobs(n_columns):
        df = spark.range(5000).selectExpr(
            *[f"id * {i + 1} AS c{i}" for i in range(n_columns)]
        )
        return count_spark_jobs(spark, lambda: describe(df))

    assert 0 < count_describe_jobs(60) < 1.5 * count_describe_jobs(2)


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (exploration.prepare_exploration_table, 26),
        (modelling.prepare_model_matrix, 22),
        (workflow.model_matrix_with_target, 32),
    ],
)
def test_pipelines_stay_within_spark_job_limit(spark, sample_dir, tmp_path, job, most):
    assert (
        0
        < count_spark_jobs(spark, lambda: job(spark, sample_dir, str(tmp_path)))
        <= most
    )
    assert not (tmp_path / "exploration").exists()
