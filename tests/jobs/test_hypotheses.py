"""Compare the hypothesis testing jobs with textbook formulas applied to the same data."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from segmentry.plans import periods, tips
from segmentry.plans.periods_sql import WITH_READINGS
from segmentry.plans.properties import hypotheses
from segmentry.plans.properties.acquire_sql import WITH_SALES
from segmentry.plans.properties.exploration_sql import WITH_EXPLORATION
from segmentry.plans.tips_sql import WITH_BILLS
from tests import brute_force
from tests.brute_force import rejects_null
from tests.support import assert_rows_equal, run_sql_to_pandas

COUNTY_PAIRS = list(combinations(["Los Angeles", "Orange", "Ventura"], 2))
PERIOD_EDGES = [-math.inf, 1940, 1960, 1980, 2000, 2020]
AREA = "calculatedfinishedsquarefeet"


@pytest.fixture
def errors(data_dir):
    return run_sql_to_pandas(data_dir, f"{WITH_SALES} FROM county_errors")


@pytest.fixture
def sales(data_dir):
    return run_sql_to_pandas(
        data_dir, f"{WITH_SALES} FROM sales WHERE logerror IS NOT NULL"
    )


def group_errors_by(df, key):
    return [group for _, group in df.groupby(key, observed=True).logerror]


def test_county_anova(spark, data_dir, errors):
    f, p = brute_force.anova(group_errors_by(errors, "county"))
    expected = [
        (
            county,
            len(group),
            group.mean(),
            group.var(),
            2,
            len(errors) - 3,
            f,
            p,
            p < 0.01,
        )
        for county, group in errors.groupby("county").logerror
    ]
    assert_rows_equal(hypotheses.county_error_anova(spark, data_dir), expected)


def test_pairwise_county_t_tests(spark, data_dir, errors):
    expected_mean_tests, expected_welch = [], []
    for pair in COUNTY_PAIRS:
        a, b = (errors.logerror[errors.county == county] for county in pair)
        stats = brute_force.compare_means(a, b)
        expected_mean_tests.append(
            (*pair, len(a), len(b), *stats, rejects_null(stats[-1], 0.01))
        )
        stats = brute_force.t_test(a, b, pooled=False)
        expected_welch.append(
            (
                *pair,
                len(a),
                len(b),
                a.mean(),
                b.mean(),
                *stats,
                rejects_null(stats[-1], 0.01),
            )
        )
    assert_rows_equal(
        hypotheses.county_pair_mean_tests(spark, data_dir), expected_mean_tests
    )
    assert_rows_equal(
        hypotheses.county_pair_welch_tests(spark, data_dir), expected_welch
    )


@pytest.mark.usefixtures("any_size")
def test_levene_across_zip_codes(spark, data_dir, errors):
    expected = []
    for county, county_df in errors.dropna(subset="regionidzip").groupby("county"):
        w, p = brute_force.levene(group_errors_by(county_df, "regionidzip"))
        expected.append(
            (
                county,
                len(county_df),
                county_df.regionidzip.nunique(),
                w,
                p,
                rejects_null(p, 0.05),
            )
        )
    assert_rows_equal(hypotheses.zip_error_levene(spark, data_dir), expected)


def test_one_sample_t_test_by_zip_code(spark, data_dir, sales):
    overall_mean, expected = sales.logerror.mean(), []
    for zip_code, group in sales.groupby("regionidzip").logerror:
        t = p = verdict = None
        if group.nunique() > 1:
            t = (group.mean() - overall_mean) / group.sem()
            p = brute_force.f_tail(t * t, 1, len(group) - 1)
            verdict = "same" if p >= 0.01 else "high" if t > 0 else "low"
        expected.append(
            (int(zip_code), len(group), group.mean(), overall_mean, t, p, verdict)
        )
    assert_rows_equal(hypotheses.zip_error_tests(spark, data_dir), expected)


def test_year_built_anova_by_zip_code(spark, data_dir, sales):
    expected = []
    for zip_code, zip_df in sales[sales.yearbuilt <= 2020].groupby("regionidzip"):
        groups = group_errors_by(zip_df, pd.cut(zip_df.yearbuilt, PERIOD_EDGES))
        f, p = brute_force.anova(groups)
        expected.append(
            (int(zip_code), len(zip_df), len(groups), f, p, rejects_null(p, 0.01))
        )
    assert_rows_equal(
        hypotheses.year_built_error_anova_by_zip(spark, data_dir), expected
    )


@pytest.mark.usefixtures("any_size")
def test_area_error_correlation(spark, data_dir, errors):
    expected = []
    for county, county_df in errors.dropna(subset=AREA).groupby("county")[
        [AREA, "logerror"]
    ]:
        for method in ("pearson", "spearman"):
            n = len(county_df)
            r = county_df.corr(method).iloc[0, 1]
            p = brute_force.f_tail(r * r * (n - 2) / (1 - r * r), 1, n - 2)
            expected.append((county, method, n, r, p, p < 0.01))
    assert_rows_equal(hypotheses.area_error_correlation(spark, data_dir), expected)


@pytest.mark.usefixtures("any_size")
def test_zip_code_land_use_chi2(spark, data_dir):
    properties = run_sql_to_pandas(data_dir, "FROM properties_2017")
    observed = pd.crosstab(
        properties.regionidzip, properties.propertylandusetypeid
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi2 = ((observed - expected) ** 2 / expected).sum()
    dof = math.prod(n - 1 for n in observed.shape)
    p = brute_force.chi2_tail(chi2, dof)
    result = hypotheses.zip_land_use_chi2(spark, data_dir)
    assert_rows_equal(
        result, [(observed.sum(), *observed.shape, dof, chi2, p, p < 0.05)]
    )


def test_exploration_questions(spark, data_dir):
    train = run_sql_to_pandas(
        data_dir, f"{WITH_EXPLORATION} FROM explored WHERE logerror IS NOT NULL"
    )
    orange = train[train.county == "Orange"]
    expected = []
    for question, groups in {
        "county": group_errors_by(train, "county"),
        "year_built": group_errors_by(orange, pd.cut(orange.yearbuilt, PERIOD_EDGES)),
    }.items():
        f, p = brute_force.anova(groups)
        expected.append(
            (question, "anova", sum(map(len, groups)), None, f, p, p < 0.01)
        )
    for question, (a, b) in {
        "la_ventura": (
            train[train.county == "Los Angeles"],
            train[train.county == "Ventura"],
        ),
        "bedrooms": (orange[orange.bedroomcnt <= 3], orange[orange.bedroomcnt > 3]),
        "area": (orange[orange[AREA] < 4201], orange[orange[AREA] >= 4201]),
    }.items():
        levene_p, test_name, t, _, p = brute_force.compare_means(a.logerror, b.logerror)
        expected.append(
            (
                question,
                test_name,
                len(a) + len(b),
                levene_p,
                t,
                p,
                rejects_null(p, 0.01),
            )
        )
    assert_rows_equal(hypotheses.explore_error_questions(spark, data_dir), expected)


def test_tips_party_size_t_test(spark, data_dir):
    train = run_sql_to_pandas(
        data_dir, f"{WITH_BILLS} FROM bills WHERE split = 'train' AND tip IS NOT NULL"
    )
    a = train.tip[train.diners == 2]
    b = train.tip[train.diners == 4]
    t, dof, p = brute_force.t_test(a, b, pooled=True)
    expected = (len(a), len(b), a.mean(), b.mean(), t, dof, p, p < 0.05)
    assert_rows_equal(tips.tips_party_size_ttest(spark, data_dir), [expected])


def test_sex_smoker_chi2(spark, data_dir):
    train = run_sql_to_pandas(
        data_dir, f"{WITH_BILLS} FROM bills WHERE split = 'train'"
    )
    contingency = pd.crosstab(train.sex, train.smoker).loc[
        ["Male", "Female"], ["Yes", "No"]
    ]
    observed = contingency.to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi2 = (np.maximum(abs(observed - expected) - 0.5, 0) ** 2 / expected).sum()
    p = brute_force.chi2_tail(chi2, 1)
    expected_rows = [
        (sex, smoker, observed[i, j], expected[i, j], chi2, p, p < 0.05)
        for i, sex in enumerate(contingency.index)
        for j, smoker in enumerate(contingency.columns)
    ]
    assert_rows_equal(tips.tips_sex_smoker_chi2(spark, data_dir), expected_rows)


def test_period_change_t_test(spark, data_dir):
    readings = run_sql_to_pandas(
        data_dir, f"{WITH_READINGS} FROM readings WHERE x IS NOT NULL"
    )
    groups = {f"group_{name}": readings[readings.group_name == name] for name in "ab"}
    expected = []
    for segment, segment_df in {"all": readings, **groups}.items():
        a = segment_df.x[segment_df.period == "one"]
        b = segment_df.x[segment_df.period == "two"]
        t, dof, p = brute_force.t_test(a, b, pooled=True)
        expected.append(
            (segment, len(a), len(b), a.mean(), b.mean(), t, dof, p, p < 0.05)
        )
    assert_rows_equal(periods.period_change_ttest(spark, data_dir), expected)


def pad_rows(width, *rows):
    return [(*row, *[None] * (width - len(row))) for row in rows]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (hypotheses.county_error_anova, []),
        (
            hypotheses.county_pair_mean_tests,
            pad_rows(10, *[(*pair, 0, 0) for pair in COUNTY_PAIRS]),
        ),
        (hypotheses.zip_error_levene, []),
        (hypotheses.zip_error_tests, []),
        (hypotheses.year_built_error_anova_by_zip, []),
        (hypotheses.area_error_correlation, []),
        (hypotheses.zip_land_use_chi2, [(0, 0, 0, 0, 0.0, 1.0, False)]),
        (
            hypotheses.explore_error_questions,
            pad_rows(
                7,
                *[
                    (q, None, 0)
                    for q in ("county", "la_ventura", "bedrooms", "area", "year_built")
                ],
            ),
        ),
        (tips.tips_party_size_ttest, pad_rows(8, (0, 0))),
        (
            tips.tips_sex_smoker_chi2,
            pad_rows(
                7,
                *[
                    (sex, smoker, 0, 0.0)
                    for sex in ("Male", "Female")
                    for smoker in ("Yes", "No")
                ],
            ),
        ),
        (
            periods.period_change_ttest,
            pad_rows(9, ("all", 0, 0), ("group_a", 0, 0), ("group_b", 0, 0)),
        ),
    ],
)
def test_empty_input_reports_no_significant_results(spark, empty_dir, job, expected):
    assert_rows_equal(job(spark, empty_dir), expected)
