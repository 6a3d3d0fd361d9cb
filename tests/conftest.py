"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from segmentry.scratch import create_local_table
from segmentry.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        # Any join that degenerates into a Cartesian product fails its test.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for small DataFrames, with the row index as a leading ``id`` column."""

    def create_df(schema: str, rows: Iterable) -> DataFrame:
        indexed_rows = [
            (i, *row) if isinstance(row, tuple) else (i, row)
            for i, row in enumerate(rows)
        ]
        return create_local_table(spark, indexed_rows, f"id bigint, {schema}")

    return create_df


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables: nulls, ties, duplicates, zero divisors, dirty text."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr("segmentry.scratch.MAX_LOCAL_ROWS", 2)
    monkeypatch.setattr("segmentry.operators.skew.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("segmentry.operators.joins.ALWAYS_BROADCAST_BYTES", 0)
    monkeypatch.setattr("segmentry.operators.quantiles.MAX_SORTED_ROWS", 20)
    monkeypatch.setattr("segmentry.operators.quantiles.PARTS_PER_CELL", 8)
    monkeypatch.setattr("segmentry.operators.duplicates.COPIES_PER_PORTION", 7)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
