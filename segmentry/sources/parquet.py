"""Write and read job output as versioned Parquet tables."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.functions.sql_text import quote
from segmentry.operators.columns import split_xy
from segmentry.scratch import new_scratch_path
from segmentry.session import run_concurrently
from segmentry.sources.listing import list_input_files
from segmentry.sources.versions import Version, get_current_version, write_version


class CorruptTableError(OSError):
    """Raised when a table's files do not match its manifest, e.g. after a partial copy."""


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def write_table(
    df: DataFrame,
    base_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    metadata: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table ``<base_dir>/<name>`` and read it back.

    With ``partition_by``, each value gets a subdirectory that can be read independently. The data
    is not repartitioned first, so a skewed value is never shuffled to a single task. ``metadata``
    is added to the version's manifest.
    """
    spark = df.sparkSession
    write_fn = partial(write_files, df, partition_by=partition_by)
    return read_version(
        spark,
        write_version(spark, f"{base_dir}/{name}", write_fn, dict(metadata or {})),
    )


def write_features_and_target(
    df: DataFrame, target: str, key: str, base_dir: str, name: str
) -> None:
    """Write ``<name>_features`` and ``<name>_target``, partitioned by split and keyed by ``key``."""
    features_df, target_df = split_xy(df, target, [key, "split"])
    run_concurrently(
        df.sparkSession,
        lambda: write_table(features_df, base_dir, f"{name}_features", ["split"]),
        lambda: write_table(target_df, base_dir, f"{name}_target", ["split"]),
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the latest version that ``write_table`` committed to ``<base_dir>/<name>``."""
    return read_version(spark, get_current_version(spark, f"{base_dir}/{name}"))


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read a committed version with its original types and column order, even if it is empty."""
    return read_files(spark, version.path, version.record)


def write_files(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> dict[str, Any]:
    """Write ``df`` to a new directory and return its manifest (schema and file fingerprint)."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return {"schema": df.schema.jsonValue(), "files": _fingerprint_files(written_df)}


def read_files(
    spark: SparkSession, path: str, manifest: Mapping[str, Any]
) -> DataFrame:
    """Read the output of ``write_files``, even if its directory has moved.

    Raises ``CorruptTableError`` if data files were added or removed.
    """
    schema = StructType.fromJson(manifest["schema"])
    df = spark.read.schema(schema).parquet(path)
    if (expected := manifest.get("files")) and expected != (
        actual := _fingerprint_files(df)
    ):
        raise CorruptTableError(
            f"{path} has {actual['count']} data files, not the {expected['count']} that were written"
        )
    return df.selectExpr(*map(quote, schema.names))


def _fingerprint_files(df: DataFrame) -> dict[str, Any]:
    """Return the number of data files and a hash of their names.

    Names are sufficient: Spark makes them unique per write, and a truncated file fails on read.
    """
    names = sorted(file.rpartition("/")[2] for file in list_input_files(df))
    return {
        "count": len(names),
        "digest": hashlib.sha256("/".join(names).encode()).hexdigest(),
    }
