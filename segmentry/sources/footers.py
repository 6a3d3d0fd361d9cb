"""Validate Parquet files against a declared schema using only their footers.

Spark reads a missing column as null and fails on a type mismatch only when a task reaches that
file. Reading each file's footer detects both problems up front without scanning any rows.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.scratch import materialize, create_local_table
from segmentry.sources.files import path_depth, read_tail
from segmentry.sources.listing import (
    resolve_arrow_path,
    parse_partition_values,
    get_relative_folders,
    list_input_files,
    list_files,
)
from segmentry.sources.stored_types import DeclaredTypes, flatten_schema, misfits

# Pickle this module by value so tasks can run on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
MAX_FILES_ON_DRIVER = 16

VALIDATION_RESULT_SCHEMA = (
    "file string, status string, bad_column string, fault string, n_rows bigint"
)

_READER_THREADS = 32
_FOOTER_PREFETCH_BYTES = 1 << 16


class ValidationResult(NamedTuple):
    """The result of validating one file's footer; see ``validate_files``."""

    file: str
    status: str | None = None
    bad_column: str | None = None
    fault: str | None = None
    n_rows: int | None = None


def validate_files(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Recursively validate the files under a location, returning one row per ``file``.

    ``status`` is ``missing_column``, ``wrong_type`` or ``ok``, in that order of precedence, or
    ``unreadable`` if the file is truncated or not Parquet. ``bad_column`` is the first declared
    column with that error, ``fault`` is the error message, and ``n_rows`` is the footer's row
    count. Differences in column order and case, extra columns, all-null columns and narrower types
    that Spark widens are accepted. The same rules apply inside structs, arrays and maps, whose
    fields are reported as paths like ``owners.element.name``. A duplicate field name
    (case-insensitive) is reported as ``wrong_type``.

    If Arrow cannot open a file system from an executor, those footers are read through the Spark
    driver instead.
    """
    return _validate_files(spark, location, flatten_schema(schema))


def find_first_file_error(df: DataFrame, location: str) -> str | None:
    """Return an error message naming the first file that Spark would misread or skip, if any."""
    spark, files, partition_cols = df.sparkSession, df._jdf.inputFiles(), set()
    is_single_file = len(files) == 1 and unquote(files[0]).endswith(location)
    if not is_single_file:
        files, depth = list_input_files(list_files(spark, location)), path_depth(
            spark, location
        )
        if skipped := _find_skipped_files(files, depth):
            return f"has a file in a place where it would not be read (see {unquote(skipped[0])})"
        partition_cols = {
            key.lower()
            for file in files[:1]
            for key in parse_partition_values(file, depth)
        }
    declared = flatten_schema(
        f for f in df.schema if f.name.lower() not in partition_cols
    )

    if len(files) <= MAX_FILES_ON_DRIVER:
        results = [_validate_on_driver(spark, declared, file) for file in files]
        failures = [result for result in results if result.fault]
    else:
        results = _validate_files(spark, location, declared)
        failures = results.where("fault IS NOT NULL").orderBy("file").take(1)
    return (
        f"{failures[0].fault} (see {unquote(failures[0].file)})" if failures else None
    )


def _find_skipped_files(files: list[str], depth: int) -> list[str]:
    """Return the files that Spark's partition discovery would skip.

    If ``key=value`` subdirectories exist, Spark reads only those. Otherwise it reads only
    top-level files.
    """
    unpartitioned = [file for file in files if not parse_partition_values(file, depth)]
    if len(unpartitioned) < len(files):
        return unpartitioned
    return [file for file in files if get_relative_folders(file, depth)]


def _validate_files(
    spark: SparkSession, location: str, declared: DeclaredTypes
) -> DataFrame:
    validate_fn = partial(
        _validate_on_executor,
        declared,
        to_arrow_schema(StructType.fromDDL(VALIDATION_RESULT_SCHEMA)),
    )
    results_df = materialize(
        list_files(spark, location).mapInArrow(validate_fn, VALIDATION_RESULT_SCHEMA)
    )

    fallback_files = [
        file for (file,) in results_df.where("status IS NULL").select("file").collect()
    ]
    with ThreadPoolExecutor(_READER_THREADS) as pool:
        driver_results = list(
            pool.map(partial(_validate_on_driver, spark, declared), fallback_files)
        )
    return results_df.where("status IS NOT NULL").union(
        create_local_table(spark, driver_results, VALIDATION_RESULT_SCHEMA)
    )


def _validate_on_executor(
    declared: DeclaredTypes, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def validate_file(file: str) -> ValidationResult:
        try:
            file_system, path = resolve_arrow_path(file)
            with file_system.open_input_file(path) as handle:
                size = handle.size()
                footer = _read_footer(
                    lambda n_bytes: handle.read_at(n_bytes, max(size - n_bytes, 0))
                )
        except (OSError, pa.ArrowException):
            return ValidationResult(file)
        return _validate_footer(file, footer, declared)

    for batch in batches:
        results = [validate_file(file)._asdict() for file in batch["file"].to_pylist()]
        yield pa.RecordBatch.from_pylist(results, schema)


def _validate_on_driver(
    spark: SparkSession, declared: DeclaredTypes, file: str
) -> ValidationResult:
    return _validate_footer(
        file, _read_footer(partial(read_tail, spark, unquote(file))), declared
    )


def _read_footer(read_last_bytes: Callable[[int], bytes]) -> bytes:
    """Read enough of a Parquet file's tail to cover the footer, its length and the magic number."""
    tail = read_last_bytes(_FOOTER_PREFETCH_BYTES)
    required_bytes = (
        int.from_bytes(tail[-8:-4], "little") + 8 if tail.endswith(b"PAR1") else 0
    )
    return tail if required_bytes <= len(tail) else read_last_bytes(required_bytes)


def _validate_footer(
    file: str, footer: bytes, declared: DeclaredTypes
) -> ValidationResult:
    try:
        # Spark can read its own INT96 timestamps, which Arrow reports as nanoseconds by default.
        parquet_file = pq.ParquetFile(
            pa.BufferReader(footer), coerce_int96_timestamp_unit="us"
        )
    except (OSError, pa.ArrowException):
        return ValidationResult(
            file, "unreadable", fault="has no readable Parquet footer"
        )

    mismatches = misfits(parquet_file.schema_arrow, declared)
    n_rows = parquet_file.metadata.num_rows
    if missing_cols := [
        mismatch.field for mismatch in mismatches if not mismatch.stored
    ]:
        message = f"lacks the columns: {', '.join(missing_cols)}"
        return ValidationResult(
            file, "missing_column", missing_cols[0], message, n_rows
        )
    if mismatches:
        details = [
            f"{name} as {' and as '.join(actual)}, not {expected}"
            for name, expected, actual in mismatches
        ]
        return ValidationResult(
            file,
            "wrong_type",
            mismatches[0].field,
            f"holds {'; '.join(details)}",
            n_rows,
        )
    return ValidationResult(file, "ok", n_rows=n_rows)
