"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import json
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def write_json(spark: SparkSession, file: str, record: dict[str, Any] | None) -> None:
    """Write a record as JSON, overwriting any existing file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.create(path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, file: str) -> dict[str, Any] | None:
    """Read a JSON record, returning None if the file is missing or only partially written."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_tail(spark: SparkSession, file: str, count: int) -> bytes:
    """Read the last ``count`` bytes of a file, or the whole file if it is shorter."""
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        stream.seek(max(file_system.getFileStatus(path).getLen() - count, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in a location's absolute path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def escape_glob_path(uri: str) -> str:
    """Decode a URI reported by Spark and escape glob characters so readers treat it literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
