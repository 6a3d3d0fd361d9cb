"""Test the column expression helpers."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from segmentry.functions import scalar
from segmentry.functions.binning import cut, equal_width_bin
from segmentry.functions.predicates import all_finite, compare
from segmentry.functions.sql_text import double, quote, text
from segmentry.functions.tails import chi2_p_value, f_p_value, t_p_value
from tests import brute_force
from tests.support import collect_column


def evaluate(df, expression):
    return collect_column(df.withColumn("result", expression), "result")


def test_unmapped_codes_get_null_labels_but_are_kept_by_replace_values(table):
    df = table("x string", ["one", "two", "One", None])
    assert evaluate(df, scalar.map_codes_to_labels("x", {"one": 1, "two": 2})) == [
        1,
        2,
        None,
        None,
    ]
    assert evaluate(df, scalar.replace_values("x", {"one": 1, "two": 2})) == [
        "1",
        "2",
        "One",
        None,
    ]
    assert evaluate(df, scalar.replace_values("x", {"one": "two", "two": None})) == [
        "two",
        None,
        "One",
        None,
    ]
    assert evaluate(
        df.filter("id < 2"), scalar.replace_values("x", {"one": 1, "two": 2}, "int")
    ) == [1, 2]


def test_safe_divide_handles_division_by_zero(table):
    df = table(
        "a double, b double",
        [(3, 2), (4, 0), (-4, 0), (4, -0.0), (0, 0), (None, 0), (1, None)],
    )
    assert evaluate(df, scalar.safe_divide("a", "b")) == [
        1.5,
        math.inf,
        -math.inf,
        math.inf,
        None,
        None,
        None,
    ]


def test_truncating_and_rounding(table):
    df = table("x double", [2.5, -2.999, 0.125, 0.135, 2.675, math.inf, None])
    assert evaluate(df, scalar.cast_int("x")) == [2, -2, 0, 0, 2, None, None]
    assert evaluate(df, scalar.round_values("x", 2)) == [
        2.5,
        -3,
        0.12,
        0.14,
        2.68,
        math.inf,
        None,
    ]


def test_exact_percentage_rounds_half_to_even(table):
    counts = [(1, 200_000), (3, 200_000), (1, 3), (7, 7), (10**7 + 1, 2 * 10**12)]
    df = table("part bigint, whole bigint", [*counts, (0, 0)])
    expected = [float(round(Fraction(100 * part, whole), 3)) for part, whole in counts]
    assert evaluate(df, scalar.exact_percentage("part", "whole", 3)) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("comparison", "passing"),
    [
        ("==", [2]),
        ("!=", [1, 3, None]),
        ("<", [1]),
        ("<=", [1, 2]),
        (">", [3]),
        (">=", [2, 3]),
    ],
)
def test_comparison_and_negation_are_complementary(table, comparison, passing):
    values = [1, 2, 3, None]
    df = table("x int", values)
    condition = compare("x", comparison, 2)
    assert collect_column(df.filter(condition), "x") == passing
    assert collect_column(df.filter(~condition), "x") == [
        x for x in values if x not in passing
    ]


def test_all_finite_is_false_for_null_nan_and_infinity(table):
    df = table("x double", [0, None, math.nan, math.inf, -math.inf])
    assert evaluate(df, all_finite(["id", "x"])) == [True, False, False, False, False]


def test_cut_bins_are_right_closed(table):
    df = table("x double", [0, 3, 4, 9, 10, None])
    assert evaluate(df, cut("x", [0, 3, 9])) == [
        None,
        "(0, 3]",
        "(3, 9]",
        "(3, 9]",
        None,
        None,
    ]
    assert evaluate(df, cut("x", [-math.inf, 3]))[:3] == [
        "(-inf, 3]",
        "(-inf, 3]",
        None,
    ]
    with pytest.raises(ValueError, match="rising"):
        cut("x", [3, 3])


def test_equal_width_bin_assigns_max_value_to_last_bin(table):
    df = table("x double", [0, 1.99, 2, 10, None])
    assert evaluate(df, equal_width_bin("x", F.lit(0), F.lit(10), 5)) == [
        0,
        0,
        1,
        4,
        None,
    ]


def test_identifiers_and_literals_round_trip_through_sql(spark):
    special_chars = "it's `a` \\ b.c"
    numbers = [0.1 + 0.2, 5e-324, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(
            f"{text(special_chars)} AS {quote(special_chars)}", *map(double, numbers)
        )
        .first()
    )
    assert row[special_chars] == special_chars and list(row[1:]) == numbers


def test_f_p_value_matches_commons_math(table):
    cases = [
        (f, dof_between, dof_within)
        for f in (1e-4, 0.3, 1, 1.1, 4, 60)
        for dof_between in (1, 2, 7, 399)
        for dof_within in (1, 1.47, 30, 9_999, 25_000)
    ]
    df = table("f double, between double, within double", cases)
    expected = [brute_force.f_tail(*case) for case in cases]
    actual = evaluate(df, f_p_value(df.f, df["between"], df.within))
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_chi2_p_value_matches_commons_math(table):
    cases = [
        (dof * ratio, dof)
        for dof in (1, 2, 15, 5600, 10**6)
        for ratio in (0.01, 0.999, 1, 1.004, 1.5, 9)
    ]
    df = table("chi2 double, dof bigint", cases)
    expected = [brute_force.chi2_tail(*case) for case in cases]
    assert evaluate(df, chi2_p_value(df.chi2, df.dof)) == pytest.approx(
        expected, rel=1e-7, abs=1e-300
    )


def test_t_p_value_converges_to_normal_for_large_samples(table):
    statistics = [1e-9, 0.5, -1.7, 1.96, 6, -30]
    df = table("t double", statistics)
    expected = [math.erfc(abs(t) / math.sqrt(2)) for t in statistics]
    assert evaluate(df, t_p_value(df.t, F.lit(10**15))) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_t_p_value_edge_cases(table):
    df = table(
        "t double, dof double",
        [(0, 5), (math.inf, 5), (1e150, 50), (None, 5), (1, None), (1, 0)],
    )
    assert evaluate(df, t_p_value(df.t, df.dof)) == [1, 0, 0, None, None, None]
