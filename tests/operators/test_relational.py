"""Tests for column selection, filtering, joins, ordering and deduplication."""

import math
import re
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentry.operators import columns, duplicates, filters, joins, ordering
from segmentry.operators.skew import HotKeys
from segmentry.scratch import stage
from tests.support import (
    assert_rows_equal,
    collect_column,
    max_partition_share,
    get_physical_plan,
)


def test_selects_columns_by_name_and_type(table):
    df = table("`bed.cnt` double, bath_cnt int, note_cnt string", [(math.nan, 2, "x")])
    assert columns.select_numeric(df).columns == ["id", "bed.cnt", "bath_cnt"]
    assert columns.select_columns(df, ["bed.cnt", "id"]).columns == ["bed.cnt", "id"]
    assert columns.select_by_suffix(df, "_cnt", also=["id"]).columns == [
        "id",
        "bath_cnt",
        "note_cnt",
    ]
    assert columns.drop_by_suffix(df, "cnt").columns == ["id"]
    assert columns.rename_columns(df, list("abcd")).columns == list("abcd")
    assert (
        columns.rename_columns(df, {"id": "bath_cnt", "bath_cnt": "id"}).first().id == 2
    )
    assert_rows_equal(columns.nan_to_null(df), [(0, None, 2, "x")])
    assert_rows_equal(
        columns.conform_to_schema(df, "bath_cnt string, other date"), [("2", None)]
    )


def test_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(table("x int", []), ["x", "typo"])
    with pytest.raises(ValueError, match="typo"):
        columns.rename_columns(table("x int", []), {"typo": "y"})


def test_joining_features_and_target_restores_input(table):
    df = table("x int, y int", [(1, 10), (2, None), (None, 30)])
    features_df, target_df = columns.split_xy(df, "y", ["id"])
    assert (features_df.columns, target_df.columns) == (["id", "x"], ["id", "y"])
    assert_rows_equal(
        joins.join_missing_columns(features_df, target_df, ["id"]), df.collect()
    )
    assert collect_column(
        joins.join_missing_columns(features_df, target_df.where("id = 0"), ["id"]), "y"
    ) == [
        10,
        None,
        None,
    ]


def test_date_range_includes_entire_end_date(table):
    timestamps = [
        datetime(2016, 12, 31, 23),
        datetime(2017, 1, 1),
        datetime(2017, 12, 31, 23),
        None,
    ]
    filtered_df = filters.filter_date_range(
        table("at timestamp_ntz", timestamps),
        "at",
        date(2017, 1, 1),
        date(2017, 12, 31),
    )
    assert collect_column(filtered_df, "id") == [1, 2]


def test_null_fails_only_the_rule_on_its_column(table):
    df = table("a int, b int", [(1, 1), (None, 1), (1, None), (0, None)])
    rules = {"by_a": df.a > 0, "by_b": df.b > 0}
    assert collect_column(filters.filter_any(df, rules), "first_rule") == [
        "by_a",
        "by_b",
        "by_a",
    ]
    assert collect_column(filters.filter_rules(df, rules.values()), "id") == [0]
    assert collect_column(filters.segment_by_value(df, "a", [1, None])[None], "id") == [
        1
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_filter_by_keys_ignores_duplicate_and_null_keys(table, as_table):
    df = table("key int", [1, 2, 3, None])
    key_values = [1, 1, None, 9]
    keys = table("key int", key_values) if as_table else key_values
    assert collect_column(filters.filter_by_keys(df, "key", keys), "key") == [1]
    assert collect_column(
        filters.filter_by_keys(df, "key", keys, exclude=True), "key"
    ) == [2, 3, None]


@pytest.mark.usefixtures("any_size")
def test_chained_lookup_joins_keep_unmatched_rows(table):
    codes = [1] * 30 + [None] * 20 + [2] * 10 + [3, 4]
    df = table("code int", codes)
    kinds_df = table("code bigint, kind string", [(1, "a"), (2, "b"), (3, None)])
    sizes_df = table("kind string, size int", [("a", 7)]).drop("id")
    joined_df = joins.join_lookups(
        df, [(kinds_df.drop("id"), ["code"]), (sizes_df, ["kind"])]
    )
    expected = {1: ("a", 7), 2: ("b", None)}
    assert_rows_equal(
        joined_df,
        [(i, code, *expected.get(code, (None, None))) for i, code in enumerate(codes)],
    )
    assert joins.join_inner(df, kinds_df.drop("id"), ["code"]).count() == 41


def test_only_a_small_lookup_is_broadcast(spark):
    df = spark.range(10)
    small_df, large_df = (
        stage(spark.range(n).withColumn("text", F.expr("md5(string(id))")))
        for n in (10, 500_000)
    )
    assert joins.fits_broadcast(small_df) and not joins.fits_broadcast(large_df)
    assert "Broadcast" in get_physical_plan(
        joins.join_lookups(df, [(small_df, ["id"])])
    )
    assert "Broadcast" not in get_physical_plan(
        joins.join_lookups(df, [(large_df, ["id"])])
    )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_spread_across_partitions(spark):
    events_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 0, id) AS key", "1 AS day"
    )
    entities_df = spark.range(3000).selectExpr("id AS key", "-id AS attribute")
    assert_rows_equal(
        entities_df.where(HotKeys.find(events_df, ["key"]).is_hot), [(0, 0)]
    )
    for joined_df in joins.join_inner(
        events_df, entities_df, ["key"]
    ), joins.join_latest(events_df, entities_df, "key", "day"):
        assert joined_df.count() == 3000 and max_partition_share(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_huge")
def test_partitions_stay_below_twice_mean_size_with_duplicate_hot_key_rows(spark):
    df = spark.range(3000, numPartitions=8).selectExpr("IF(id % 3 > 0, -1, id) AS key")
    lookup_df = spark.range(-1, 3000).selectExpr("id AS key", "-id AS attribute")
    joined_df = joins.join_inner(df, lookup_df, ["key"])
    assert joined_df.count() == 3000
    assert max_partition_share(joined_df) < 2 / joined_df.rdd.getNumPartitions()


@pytest.mark.usefixtures("as_if_huge")
def test_detects_hundreds_of_hot_keys(spark):
    df = spark.range(7000).selectExpr("IF(id < 6000, id % 600, id) AS key")
    hot_keys = HotKeys.find(df, ["key"])
    assert (hot_keys.count, df.where(hot_keys.is_hot).count()) == (600, 6000)


def test_detects_hot_key_from_sample(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id % 100) AS key")
    assert_rows_equal(df.where(HotKeys.find(df, ["key"]).is_hot).distinct(), [(None,)])


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_matches_above_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("segmentry.operators.skew.MAX_BROADCAST_PARTNERS", 39)
    df, lookup_df = (
        spark.range(40).selectExpr("id div 40 AS key", f"id AS {c}") for c in "ab"
    )
    joined_df = joins.join_inner(df, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 1600


@pytest.mark.usefixtures("as_if_huge")
def test_join_latest_shuffles_events_once_despite_hot_key(spark):
    events_df = spark.range(3000).selectExpr(
        "id", "IF(id < 1000, 0, id) AS key", "id % 7 AS day"
    )
    entities_df = spark.range(3000).selectExpr("id AS key", "-id AS attribute")
    plan = get_physical_plan(
        joins.join_latest(events_df, stage(entities_df), "key", "day")
    )
    regular_plan, hot_key_plan = plan.split("BroadcastHashJoin", 1)
    # Events and entities are each shuffled once; hot-key events are filtered without a shuffle.
    assert len(re.findall("Exchange hashpartitioning", regular_plan)) == 2
    assert (
        "LeftSemi" in hot_key_plan
        and "Window" not in hot_key_plan
        and "SortMergeJoin" not in hot_key_plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(key,0\)", hot_key_plan)


@pytest.mark.usefixtures("any_size")
def test_latest_per_key_keeps_ties_and_drops_duplicates(table):
    hot_key_rows = [
        (key, day, sale) for key in (7, 8, 9) for day in (1, 2) for sale in "aabc"
    ]
    events_df = table(
        "key int, day int, sale string",
        [*hot_key_rows, (1, 5, None), (1, None, "x"), (None, 9, "x")],
    )
    expected = [(key, 2, sale) for key in (7, 8, 9) for sale in "abc"]
    assert_rows_equal(
        joins.latest_per_key(events_df.drop("id"), "key", "day"),
        [*expected, (1, 5, None)],
    )


@pytest.mark.usefixtures("any_size")
def test_sorting_puts_nulls_last_and_breaks_ties_by_key(table):
    df = table("x int", [5, None, 1, 5, None, -2]).repartition(3)
    assert collect_column(ordering.sort_values(df, ["x"], "id"), "place") == [
        3,
        5,
        2,
        4,
        6,
        1,
    ]
    assert collect_column(ordering.head(df, "id", 2), "id") == [0, 1]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_rows_per_group(spark, k):
    df = spark.range(3000).selectExpr("id", "IF(id = 0, NULL, id % 2) AS side")
    top_df = ordering.top_per_group(df, ["side"], [F.desc("id")], k)
    assert_rows_equal(
        top_df,
        [
            (3000 - 2 * rank + side, side, rank)
            for side in (0, 1)
            for rank in range(1, k + 1)
        ],
    )


@pytest.mark.usefixtures("any_size")
def test_tied_values_get_average_rank(table):
    values = [
        ("ab"[i % 2], None if i % 11 == 0 else 4 if i % 3 == 0 else i % 17)
        for i in range(90)
    ]
    ranked_df = ordering.average_ranks(
        table("side string, x int", values), ["x"], ["side"]
    )
    expected = pd.DataFrame(values, columns=["side", "x"]).groupby("side").x.rank()
    assert collect_column(ranked_df, "x") == [
        None if math.isnan(rank) else rank for rank in expected
    ]


def test_dedupe_follows_source_priority_and_preserves_nulls(table):
    first_df = table("a int", [None])
    second_df = table("b int, a int", [(5, 6), (7, 8)])
    union_df = duplicates.union_all([first_df, second_df], "source")
    assert_rows_equal(
        duplicates.dedupe_by_key(union_df, ["id"], ["source"]),
        [(0, None, 1, None), (1, 8, 2, 7)],
    )
    assert_rows_equal(
        duplicates.dedupe_by_key(union_df, ["id"], ["source"], last=True),
        [(0, 6, 2, 5), (1, 8, 2, 7)],
    )
    with pytest.raises(ValueError, match="comes 2 times"):
        duplicates.require_unique(union_df, ["id"])


@pytest.mark.usefixtures("as_if_huge")
def test_duplicates_of_one_row_are_spread_across_partitions(table):
    df = table("a int, b int", [(1, None)] * 701 + [(2, 2)] * 2 + [(3, 3)]).drop("id")
    duplicates_df = duplicates.duplicate_rows(df)
    assert_rows_equal(duplicates_df, [(1, None)] * 700 + [(2, 2)])
    assert max_partition_share(duplicates_df) < 0.3


@pytest.mark.usefixtures("any_size")
def test_rows_are_repeated_and_numbered(table):
    counts = [2, 0, None, 30]
    repeated_df = duplicates.repeat_rows(table("n int", counts), "n", "copy")
    assert_rows_equal(
        repeated_df,
        [(i, n, copy) for i, n in enumerate(counts) for copy in range(n or 0)],
    )
