"""Table versioning for atomic, non-destructive overwrites.

Each write goes to a new subdirectory ``v1``, ``v2``, ... of the table and commits by writing a
manifest. Readers use the latest committed version, so they never see a partial table, and an
interrupted write leaves existing data intact. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from segmentry.sources.files import list_names, read_json, write_json

MANIFEST_FILENAME = "_version.json"


class Version(NamedTuple):
    """A version's directory and its manifest (``record``), which is None if uncommitted."""

    path: str
    record: dict[str, Any] | None


def write_version(
    spark: SparkSession,
    table_dir: str,
    write_fn: Callable[[str], dict | None],
    manifest: dict[str, Any],
) -> Version:
    """Write the next version with ``write_fn``, merge its result into ``manifest`` and commit."""
    path = f"{table_dir}/v{max(_numbers(spark, table_dir), default=0) + 1}"
    manifest = manifest | (write_fn(path) or {})
    write_json(spark, f"{path}/{MANIFEST_FILENAME}", manifest)
    return Version(path, manifest)


def list_versions(spark: SparkSession, table_dir: str) -> Iterator[Version]:
    """Yield the table's versions, newest first, including uncommitted ones."""
    for number in sorted(_numbers(spark, table_dir), reverse=True):
        path = f"{table_dir}/v{number}"
        yield Version(path, read_json(spark, f"{path}/{MANIFEST_FILENAME}"))


def get_current_version(spark: SparkSession, table_dir: str) -> Version:
    """Return the latest committed version."""
    for version in list_versions(spark, table_dir):
        if version.record is not None:
            return version
    raise FileNotFoundError(f"{table_dir} holds no complete version")


def list_superseded_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """List the version directories older than the current one, for a retention job to delete."""
    paths = [version.path for version in list_versions(spark, table_dir)]
    return paths[paths.index(get_current_version(spark, table_dir).path) + 1 :]


def _numbers(spark: SparkSession, table_dir: str) -> list[int]:
    return [
        int(name[1:])
        for name in list_names(spark, table_dir)
        if re.fullmatch(r"v[1-9]\d*", name)
    ]
