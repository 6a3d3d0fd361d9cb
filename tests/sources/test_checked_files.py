"""Test per-file schema validation of Parquet sources."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import FileSystem
from pyspark.sql.types import StructType

from segmentry import cli
from segmentry.plans.properties.imports import load_daily_feed
from segmentry.sources.deliveries import Rule, load_deliveries
from segmentry.sources.footers import MAX_FILES_ON_DRIVER, validate_files
from segmentry.sources.parquet import read_table
from segmentry.sources.tables import load_table, table_path
from tests.support import assert_rows_equal

SCHEMA = "id bigint, x double"

FILES = {
    "plain/0.parquet": {"id": [1, 1], "x": [0.5, 0.5]},
    "plain/deeper/1.parquet": {
        "extra": ["a"],
        "X": [None],
        "ID": pa.array([2], pa.int32()),
    },
    "day=a+b [1] 5%20/0.parquet": {"id": [3], "x": pa.array([0.25], pa.float32())},
    "single.parquet": {"id": [4], "x": [4.0], **{f"wide{i}": [i] for i in range(1500)}},
    "lacking/good.parquet": {"id": [5], "x": [5.0]},
    "lacking/bad.parquet": {"id": [6, 7]},
    "lacking/text.parquet": {"id": [8], "x": ["8"]},
    "typed/bad.parquet": {"id": [9.5], "x": [9]},
    "hollow/bad.parquet": {"x": pa.array([], pa.float64())},
}


@pytest.fixture
def delivered(tmp_path):
    for name, columns in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "in" / name)
    # Truncate a file to simulate an interrupted upload.
    file_bytes = (tmp_path / "in" / "single.parquet").read_bytes()
    (tmp_path / "in" / "cut.parquet").write_bytes(file_bytes[:-20])
    (tmp_path / "in" / "_SUCCESS").write_text("no data")
    return str(tmp_path / "in")


@pytest.mark.parametrize("n_files", [2, MAX_FILES_ON_DRIVER + 30])
def test_load_table_raises_if_any_file_is_invalid(spark, odd_dir, tmp_path, n_files):
    name = "mall_customers"
    customers = pq.read_table(table_path(odd_dir, name))
    table_dir = tmp_path / f"{name}.parquet"
    table_dir.mkdir()
    for i in range(n_files):
        pq.write_table(customers, table_dir / f"part-{i}.parquet")
    assert load_table(spark, str(tmp_path), name).count() == n_files * len(customers)

    without_age = customers.drop_columns("age")
    error_cases = {
        "lacks the columns: age": without_age,
        "holds age as string, not bigint": without_age.append_column(
            "age", customers["gender"]
        ),
    }
    for message, invalid_table in error_cases.items():
        pq.write_table(invalid_table, table_dir / "part-1.parquet")
        with pytest.raises(ValueError, match=f"{name} {message} .*/part-1.parquet"):
            load_table(spark, str(tmp_path), name)


@pytest.mark.parametrize(
    ("read", "skipped"),
    [(["a"], "late/b"), ([], "late/b"), (["day=1/a", "day=2/a"], "z")],
)
def test_load_table_raises_if_spark_would_skip_a_file(spark, tmp_path, read, skipped):
    name = "unique_properties"

    def write_file(file):
        path = tmp_path / "year=2017" / f"{name}.parquet" / f"{file}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"parcelid": [1]}), path)

    for expected_count, file in enumerate(read, 1):
        write_file(file)
        assert (
            load_table(spark, f"{tmp_path}/year=2017", name).count() == expected_count
        )
    write_file(skipped)
    with pytest.raises(ValueError, match=f"would not be read .*/{skipped}.parquet"):
        load_table(spark, f"{tmp_path}/year=2017", name)


@pytest.mark.usefixtures("any_size")
def test_loads_only_fully_valid_deliveries(spark, delivered, tmp_path):
    result = load_deliveries(spark, delivered, SCHEMA, str(tmp_path), "rows")
    assert result.rows.dtypes == [("id", "bigint"), ("x", "double")]
    assert_rows_equal(result.rows, [(1, 0.5), (1, 0.5), (2, None), (3, 0.25), (4, 4.0)])
    expected = [
        ("plain", "ok", None, 3, 2),
        ("a+b [1] 5%20", "ok", None, 1, 1),
        ("single.parquet", "ok", None, 1, 1),
        ("lacking", "missing_column", "x", 4, 3),
        ("typed", "wrong_type", "id", 1, 1),
        ("hollow", "missing_column", "id", 0, 1),
        ("cut.parquet", "unreadable", None, 0, 1),
    ]
    assert_rows_equal(result.deliveries, expected)
    rejected_files = read_table(spark, str(tmp_path), "rows_refused_files").collect()
    assert {row.file.split("/in/")[1]: row.fault for row in rejected_files} == {
        "lacking/bad.parquet": "lacks the columns: x",
        "lacking/text.parquet": "holds x as string, not double",
        "typed/bad.parquet": "holds id as double, not bigint; x as bigint, not double",
        "hollow/bad.parquet": "lacks the columns: id",
        "cut.parquet": "has no readable Parquet footer",
    }


def test_validation_results_unchanged_when_executors_cannot_open_files(
    spark, delivered, monkeypatch
):
    schema = StructType.fromDDL(SCHEMA)
    expected = validate_files(spark, delivered, schema).collect()
    unsupported_fs = SimpleNamespace(
        from_uri=lambda uri: FileSystem.from_uri(f"unknown{uri}")
    )
    monkeypatch.setattr("segmentry.sources.listing.FileSystem", unsupported_fs)
    assert_rows_equal(validate_files(spark, delivered, schema), expected)


def test_footers_are_read_on_executors(spark, delivered, monkeypatch):
    monkeypatch.setattr("segmentry.sources.footers.read_tail", None)
    assert (
        validate_files(spark, delivered, StructType.fromDDL(SCHEMA)).count()
        == len(FILES) + 1
    )


def test_empty_input_directory_returns_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    result = load_deliveries(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path), "rows")
    assert [df.count() for df in result] == [0, 0, 0] and result.rows.columns == [
        "id",
        "x",
    ]


def test_daily_feed_is_reconciled(spark, table, tmp_path):
    days = ["2017-01-02", "2017-01-02", "2017-01-03", None]
    sales = zip([7] * 4, [0.1, None] * 2, days, strict=True)
    feed_df = table("parcelid bigint, logerror double, day string", sales)
    feed_df = feed_df.selectExpr(
        "* EXCEPT (day)", "date(day) transactiondate", "nvl(day, 'undated') day"
    )
    feed_df.filter("id != 2").write.parquet(f"{tmp_path}/in", partitionBy="day")
    feed_df.filter("id = 2").drop("logerror").write.parquet(
        f"{tmp_path}/in", "append", "day"
    )
    expected = [
        ("2017-01-02", "ok", None, 2, 2, 1),
        ("2017-01-03", "missing_column", "logerror", 1, 0, 0),
        ("undated", "ok", None, 1, 1, 0),
    ]
    assert_rows_equal(load_daily_feed(spark, f"{tmp_path}/in", str(tmp_path)), expected)


def test_cli_reports_rejected_files(spark, delivered, tmp_path, capsys):
    args = ["--files", delivered, "--schema", SCHEMA, "--output", str(tmp_path)]
    cli.main(["load", "parquet", "rows", *args])
    assert "typed/bad.parquet" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), "rows").count() == 5


@pytest.mark.usefixtures("any_size")
def test_single_rule_violation_rejects_delivery(spark, delivered, tmp_path):
    table_with_nulls = pa.table({"id": [None, None, 7], "x": [0.5, 2.0, None]})
    pq.write_table(table_with_nulls, f"{delivered}/day=a+b [1] 5%20/gaps.parquet")
    schema = "id bigint NOT NULL, x double"
    rules = [Rule("x", "x < 1")]
    result = load_deliveries(spark, delivered, schema, str(tmp_path), "rows", rules)
    assert_rows_equal(result.rows, [(1, 0.5), (1, 0.5), (2, None)])
    expected = [
        (
            "a+b [1] 5%20",
            "id",
            "breaks `id` IS NOT NULL in 2 of its rows; x < 1 in 1 of its rows",
        ),
        ("single.parquet", "x", "breaks x < 1 in 1 of its rows"),
    ]
    violations_df = result.refused_files.filter("status = 'broken_rule'")
    assert_rows_equal(violations_df.select("delivery", "bad_column", "fault"), expected)
    assert result.refused_files.count() == 7


def test_cli_rule_can_reject_all_deliveries(spark, delivered, tmp_path, capsys):
    args = ["--files", delivered, "--schema", SCHEMA, "--output", str(tmp_path)]
    cli.main(["load", "parquet", "rows", *args, "--rule", "id", "id > 100"])
    assert "breaks id > 100" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path), "rows").isEmpty()
