"""Helpers for building small tables and comparing results."""

import math
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from segmentry.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def run_sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, query).to_pandas()


def collect_column(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect a column's values into a list, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query, tables)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:9]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate data loss by unregistering each shuffle's output once, as soon as any is written."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, lost_ids = threading.Event(), set()
    first_id = spark.sparkContext._jsc.sc().newShuffleId()

    def unregister_outputs():
        while not stop_event.wait(0.002):
            for shuffle_id in (
                set(range(first_id, max(lost_ids, default=first_id) + 8)) - lost_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=unregister_outputs)
    fault_injector.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        fault_injector.join()


@contextmanager
def watching_driver() -> Iterator[list[int]]:
    """Record the row count of every result collected to the driver."""
    row_counts = []

    def record_row_counts(action):
        def wrapper(df):
            row_counts.append(len(rows := action(df)))
            return rows

        return wrapper

    patched_actions = {
        name: record_row_counts(getattr(ClassicDataFrame, name))
        for name in ("collect", "toArrow")
    }
    with patch.multiple(
        ClassicDataFrame, **patched_actions, toPandas=None, toLocalIterator=None
    ):
        yield row_counts


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b
