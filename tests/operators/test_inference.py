"""Checks of the statistical hypothesis tests against hand-calculated results."""

import pytest

from segmentry.operators import inference

PAIR = [("a", "b")]


@pytest.fixture
def samples(table):
    def build_from_groups(**groups):
        return table(
            "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
        ).repartition(3)

    return build_from_groups


@pytest.fixture
def counted(table):
    def build_from_counts(*contingency_rows):
        observations = [
            (a, b)
            for a, row in enumerate(contingency_rows)
            for b, count in enumerate(row)
            for _ in range(count)
        ]
        return table("a int, b int", observations)

    return build_from_counts


def outcome(result_df, *columns):
    return tuple(result_df.select(*columns).first())


def test_student_and_welch_t_tests(samples):
    df = samples(a=[1, 3, None], b=[4, 8], other=[99])
    columns = ("t_statistic", "dof", "p_value")
    assert outcome(
        inference.ttest_student(df, "x", "g", PAIR), *columns
    ) == pytest.approx((-1.7888544, 2, 0.2155355))
    assert outcome(inference.ttest_welch(df, "x", "g", PAIR), *columns)[
        :2
    ] == pytest.approx((-1.7888544, 1.4705882))


@pytest.mark.parametrize(
    "test", [inference.ttest_student, inference.ttest_welch, inference.compare_means]
)
@pytest.mark.parametrize(
    "groups",
    [{"a": [1], "b": [4, 8, 9]}, {"a": [1, 2]}, {"a": [0.1] * 9, "b": [0.7] * 9}],
)
def test_t_test_requires_two_values_per_group_and_nonzero_variance(
    samples, test, groups
):
    result_df = test(samples(**groups), "x", "g", PAIR)
    assert outcome(result_df, "n_a", "t_statistic", "dof", "p_value", "reject") == (
        len(groups["a"]),
        *[None] * 4,
    )


@pytest.mark.parametrize("offset", [0, 1e8])
def test_anova_is_shift_invariant(samples, offset):
    df = samples(a=[1, 2, 3], b=[2, 3, 4], c=[6, 7, 8]).selectExpr(
        "g", f"x + {offset} AS x"
    )
    result = outcome(
        inference.anova_oneway(df, "x", "g"),
        "f_statistic",
        "dof_between",
        "dof_within",
        "p_value",
    )
    assert result == pytest.approx((21, 2, 6, 1 / 512))


def test_two_group_anova_f_equals_t_squared(samples):
    df = samples(a=[1, 2, 7], b=[4, 8, 9, 15])
    t, p = outcome(
        inference.ttest_student(df, "x", "g", PAIR), "t_statistic", "p_value"
    )
    assert outcome(
        inference.anova_oneway(df, "x", "g"), "f_statistic", "p_value"
    ) == pytest.approx((t * t, p))


@pytest.mark.parametrize(
    "groups", [{"a": [1, 2]}, {"a": [1], "b": [2]}, {"a": [0.1] * 9, "b": [0.7] * 9}]
)
def test_anova_requires_two_groups_and_within_group_variance(samples, groups):
    result_df = inference.anova_oneway(samples(**groups), "x", "g")
    assert outcome(result_df, "f_statistic", "p_value", "reject") == (None, None, None)


def test_levene_centres_on_the_median(samples):
    result_df = inference.levene(samples(a=[1, 2, 3], b=[2, 4, 9]), "x", "g")
    assert outcome(
        result_df, "w_statistic", "dof_between", "dof_within"
    ) == pytest.approx((1.25, 1, 4))


def test_levene_is_null_for_groups_of_at_most_two_values(samples):
    result_df = inference.levene(samples(a=[0.1, 0.7], b=[0.2, 1.3], c=[5]), "x", "g")
    assert outcome(result_df, "w_statistic", "p_value") == (None, None)


@pytest.mark.parametrize(("stretch", "chosen"), [(1, "student"), (30, "welch")])
def test_compare_means_selects_t_test_by_variance_equality(samples, stretch, chosen):
    df = samples(a=range(12), b=[stretch * x for x in range(9)])
    expected_df = getattr(inference, f"ttest_{chosen}")(df, "x", "g", PAIR)
    test_name, *result = outcome(
        inference.compare_means(df, "x", "g", PAIR), "test_name", "dof", "p_value"
    )
    assert test_name == chosen and result == pytest.approx(
        outcome(expected_df, "dof", "p_value")
    )


def test_groups_are_classified_against_overall_mean(samples):
    df = samples(a=[9, 10, 11], b=[-9, -10, -11], c=[-1, 1], d=[0, 0], e=[0])
    verdicts_df = inference.ttest_groups_vs_overall(df, "x", "g").select("g", "verdict")
    assert dict(verdicts_df.collect()) == {
        "a": "high",
        "b": "low",
        "c": "same",
        "d": None,
        "e": None,
    }


def test_nonlinear_monotonic_correlation_is_perfect_only_for_spearman(table):
    df = table("y double", [1, 4, 9, 100, None])
    assert outcome(
        inference.corr_test(df, "id", "y", "spearman"), "n", "r", "p_value"
    ) == (4, 1, 0)
    assert inference.corr_test(df, "id", "y").first().r < 0.9
    assert outcome(
        inference.corr_test(df.filter("id < 2"), "id", "y"), "r", "p_value"
    ) == (None, None)


def test_yates_correction_applies_at_one_degree_of_freedom_only(counted):
    def run_chi2(*contingency_rows):
        return outcome(
            inference.chi2_independence(counted(*contingency_rows), "a", "b"),
            "dof",
            "chi2",
            "p_value",
        )

    assert run_chi2((10, 20), (30, 40)) == pytest.approx((1, 0.4464286, 0.5040359))
    assert run_chi2((4, 0), (0, 4))[:2] == pytest.approx((1, 4.5))
    assert run_chi2((3, 3), (3, 4)) == (1, 0, 1)
    assert run_chi2((2, 0, 0), (0, 2, 0), (0, 0, 2))[:2] == pytest.approx((4, 12))
    assert run_chi2((3, 5)) == (0, 0, 1)
