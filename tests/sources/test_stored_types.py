"""Test that a file passes footer validation only if Spark reads its values unchanged."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmentry.sources.footers import find_first_file_error

NOON = datetime(2017, 1, 2, 12)
OWNERS_TYPE = "array<struct<name: string, share: double>>"


def write_and_validate_table(spark, output_dir, columns, column_names, declared_type):
    path = str(output_dir / "file.parquet")
    pq.write_table(pa.table(columns, column_names), path)
    df = spark.read.schema(f"x {declared_type}").parquet(path)
    return df, find_first_file_error(df, path)


@pytest.mark.parametrize(
    ("value", "stored", "declared"),
    [
        (NOON, pa.timestamp("s"), "timestamp_ntz"),
        (NOON, pa.timestamp("us"), "timestamp_ntz"),
        (timedelta(1), pa.duration("us"), "interval day to second"),
        (Decimal("1.25"), pa.decimal128(5, 2), "decimal(12,3)"),
        ("a", pa.dictionary(pa.int8(), pa.string()), "string"),
        ([1.5], pa.list_(pa.float32(), 1), "array<double>"),
        ([[1], None], pa.large_list(pa.list_(pa.int16())), "array<array<bigint>>"),
        ({"a": 1}, pa.map_(pa.string(), pa.int32()), "map<string, bigint>"),
        (
            [{"name": "a", "share": 0.5}],
            pa.list_(
                pa.struct(
                    {"extra": pa.int8(), "share": pa.float32(), "name": pa.string()}
                )
            ),
            OWNERS_TYPE,
        ),
    ],
)
def test_compatible_types_are_read_unchanged(spark, tmp_path, value, stored, declared):
    df, error = write_and_validate_table(
        spark, tmp_path, [pa.array([value], stored)], ["X"], declared
    )
    assert error is None and df.first().asDict(recursive=True) == {"x": value}


@pytest.mark.parametrize(
    ("value", "stored", "declared", "complaint"),
    [
        (
            NOON,
            pa.timestamp("ns"),
            "timestamp",
            "holds x as timestamp[ns], not timestamp",
        ),
        (
            timedelta(1),
            pa.duration("s"),
            "interval day to second",
            "holds x as duration[s]",
        ),
        (Decimal(1), pa.decimal128(5, 2), "decimal(12,1)", "holds x as decimal(5,2)"),
        (Decimal(1), pa.decimal128(5, 2), "decimal(5,3)", "holds x as decimal(5,2)"),
        ([{"NAME": "a"}], None, OWNERS_TYPE, "lacks the columns: x.element.share ("),
        (
            [{"name": 1, "share": 0.5}],
            None,
            OWNERS_TYPE,
            "holds x.element.name as bigint, not string (",
        ),
        ({"name": "a"}, None, OWNERS_TYPE, "holds x as struct, not array ("),
    ],
)
def test_error_identifies_invalid_field(
    spark, tmp_path, value, stored, declared, complaint
):
    _, error = write_and_validate_table(
        spark, tmp_path, [pa.array([value], stored)], ["x"], declared
    )
    assert error.startswith(complaint)


def test_duplicate_columns_are_rejected_only_if_declared_in_schema(spark, tmp_path):
    _, error = write_and_validate_table(
        spark, tmp_path, [[1], [2]], ["x", "X"], "bigint"
    )
    assert error.startswith("holds x as bigint and as bigint")
    df, error = write_and_validate_table(
        spark, tmp_path, [[1], [2], [3]], ["y", "Y", "x"], "bigint"
    )
    assert error is None and df.first().x == 3


def test_timestamps_written_by_spark_pass_validation(spark, tmp_path):
    path = str(tmp_path / "own")
    spark.range(1).selectExpr(
        "timestamp_seconds(id) AS x", "array(x) AS xs"
    ).write.parquet(path)
    assert find_first_file_error(spark.read.parquet(path), path) is None
