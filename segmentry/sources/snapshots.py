"""Cache source query results as snapshots and rebuild them only when necessary."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.parquet import CorruptTableError, read_version, write_table
from segmentry.sources.versions import list_versions


class Snapshot(NamedTuple):
    """A persisted DataFrame and a build ID (``stamp``) that changes on every rebuild."""

    rows: DataFrame
    stamp: str


def snapshot_name(prefix: str, source: str) -> str:
    """Build a directory name with a hash of ``source`` so different queries do not collide."""
    return f"{prefix}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def get_or_build_snapshot(
    spark: SparkSession,
    base_dir: str,
    name: str,
    source: str,
    build_fn: Callable[[], DataFrame],
    *,
    refresh: bool = False,
    partition_by: Sequence[str] = (),
) -> Snapshot:
    """Return the snapshot ``<base_dir>/<name>``, calling ``build_fn`` only if it cannot be reused.

    ``source`` is the cache key identifying the input, such as the query text or another snapshot's
    ``stamp``. The latest version is reused if it is committed, its files match the manifest, its
    source is the same and ``refresh`` is false. Otherwise a new version supersedes it.
    """
    latest = next(list_versions(spark, f"{base_dir}/{name}"), None)
    if (
        latest
        and latest.record
        and latest.record.get("source") == source
        and not refresh
    ):
        with suppress(CorruptTableError):
            return Snapshot(read_version(spark, latest), latest.record["stamp"])

    build_id = uuid.uuid4().hex
    metadata = {"source": source, "stamp": build_id}
    return Snapshot(
        write_table(build_fn(), base_dir, name, partition_by, metadata), build_id
    )
