"""Detect CSV file layouts from their headers. Tasks read only the start of each file."""

import codecs
import csv
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.scratch import materialize
from segmentry.sources.files import escape_glob_path, path_depth
from segmentry.sources.listing import (
    resolve_arrow_path,
    parse_partition_values,
    list_files,
)

# Pickle this module by value so that tasks can run on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEADER_PREFETCH_BYTES = 1 << 12
_FIRST_LINE_PATTERN = re.compile(
    r"(?:[ \t]*[\r\n])*+(?P<line>[^\r\n]*)(?P<end>[\r\n]?)"
)
_HEADER_SCHEMA = "file string, header string, encoding string"

# Extensions of compressed files that Spark can decompress but Arrow cannot.
_SPARK_ONLY_CODEC_SUFFIXES = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")


class HeaderOptions(NamedTuple):
    """Header parsing options. See ``csv.read_csv`` for their meanings."""

    separators: str
    row_id: str
    aliases: Mapping[str, str]
    legacy_encoding: str | None


class ParseSpec(NamedTuple):
    """The settings needed to parse a file. Files with the same spec can share a scan."""

    separator: str
    width: int
    ends_in_return: bool
    header_encoding: str


class Layout(NamedTuple):
    """Files that share a header, each with the partition values from its path.

    ``names`` lists the header columns, followed by the partition columns.
    """

    shape: ParseSpec
    header: str
    names: list[str]
    files: dict[str, list[str | None]]

    @property
    def has_folder_values(self) -> bool:
        """Whether any column comes from partition directory names."""
        return len(self.names) > self.shape.width


def find_layouts(
    spark: SparkSession, path: str, options: HeaderOptions
) -> list[Layout]:
    """Return the layouts of all files under ``path`` in a deterministic order.

    Only file names are collected, which Spark's own file listing already loads on the driver.
    """
    depth = path_depth(spark, path)
    files_by_layout = defaultdict(dict)
    headers = read_file_headers(spark, path, options.legacy_encoding)
    files_by_header = headers.groupBy("header", "encoding").agg(F.collect_list("file"))
    for line, encoding, files in files_by_header.collect():
        for file in sorted(files):
            partition_values = parse_partition_values(file, depth)
            files_by_layout[line, encoding, *partition_values][file] = partition_values
    return [
        _build_layout(*key[:2], files_by_layout[key], options)
        for key in sorted(files_by_layout)
    ]


def read_file_headers(
    spark: SparkSession, path: str, legacy_encoding: str | None = None
) -> DataFrame:
    """Return each ``file`` with its ``header`` and the header's ``encoding``.

    The header is the first non-blank line, including any trailing CR. Files that Arrow cannot
    access or decompress fall back to Spark's reader, at the cost of a full scan.
    """
    read_batches = partial(_read_headers, legacy_encoding)
    headers = materialize(
        list_files(spark, path).mapInArrow(read_batches, _HEADER_SCHEMA)
    )
    if fallback_paths := [
        escape_glob_path(row.file) for row in headers.filter("header IS NULL").collect()
    ]:
        headers = headers.union(
            _read_first_lines_with_spark(spark, fallback_paths).mapInArrow(
                read_batches, _HEADER_SCHEMA
            )
        )
    return headers.filter("header != ''")


def _read_headers(
    legacy_encoding: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file's header, which is empty for a blank file and null if Arrow cannot read it."""

    def read_header_record(file: str, opening: bytes | None = None) -> dict[str, str]:
        try:
            with (
                _open_input_stream(file)
                if opening is None
                else pa.BufferReader(opening)
            ) as stream:
                header, encoding = _read_header(stream, legacy_encoding)
        except (OSError, pa.ArrowException):
            return {"file": file}
        return {"file": file, "header": header, "encoding": encoding}

    schema = pa.schema(dict.fromkeys(_HEADER_SCHEMA.split()[::2], pa.string()))
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [read_header_record(**row) for row in batch.to_pylist()], schema
        )


def _open_input_stream(file: str) -> pa.NativeFile:
    if file.endswith(_SPARK_ONLY_CODEC_SUFFIXES):
        raise OSError(f"Arrow cannot unpack {file}")
    file_system, path = resolve_arrow_path(file)
    return file_system.open_input_stream(path)


def _read_header(stream: pa.NativeFile, legacy_encoding: str | None) -> tuple[str, str]:
    buffer = stream.read(_HEADER_PREFETCH_BYTES).removeprefix(codecs.BOM_UTF8)
    if buffer.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return _read_first_line(buffer, stream, "utf-16"), "utf-16"
    line = _read_first_line(buffer, stream, "latin-1").encode("latin-1")
    try:
        return line.decode(), "utf-8"
    except UnicodeDecodeError:
        encoding = legacy_encoding or "utf-8"
        return line.decode(encoding, "replace"), encoding


def _read_first_line(buffer: bytes, stream: pa.NativeFile, encoding: str) -> str:
    match = _FIRST_LINE_PATTERN.match(buffer.decode(encoding, "ignore"))
    if not match["end"] and (chunk := stream.read(len(buffer))):
        return _read_first_line(buffer + chunk, stream, encoding)
    return (
        match["line"] + match["end"].removesuffix("\n") if match["line"].strip() else ""
    )


def _read_first_lines_with_spark(spark: SparkSession, paths: list[str]) -> DataFrame:
    numbered_lines = (
        spark.read.text(paths, lineSep="\n")
        .filter(r"_metadata.file_block_start = 0 AND value RLIKE '\\S'")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS place"
        )
    )
    # With collect_set, Spark uses hash aggregation; min_by on a string alone would sort all lines.
    first_lines = numbered_lines.groupBy("file_path").agg(
        F.collect_set("file_path")[0].alias("file"),
        F.min_by("value", "place").alias("line"),
    )
    return first_lines.selectExpr("file", "binary(line) AS opening")


def _build_layout(
    line: str, encoding: str, files: Mapping[str, Mapping], options: HeaderOptions
) -> Layout:
    header = line.removesuffix("\r")
    separators = options.separators
    if "\N{REPLACEMENT CHARACTER}" in header:
        raise ValueError(
            f"The header of {min(files)} is not {encoding}; give its legacy_encoding"
        )
    unquoted = re.sub('"[^"]*"', "", header)
    separator = next((sep for sep in separators if sep in unquoted), separators[0])
    try:
        (raw_names,) = csv.reader([header], delimiter=separator, strict=True)
    except csv.Error as error:
        raise ValueError(
            f"The header of {min(files)} is not one whole line of CSV"
        ) from error

    aliases = {alias.strip().lower(): name for alias, name in options.aliases.items()}
    resolved_names = _resolve_column_names(
        [name.strip() for name in raw_names], options.row_id
    )
    names = [aliases.get(name.lower(), name) for name in resolved_names]
    if len(lowercase_names := {*map(str.lower, names)}) < len(names):
        raise ValueError(
            f"{min(files)} has a column under two of its names: {resolved_names}"
        )
    partition_columns = {
        key: aliases.get(key.lower(), key) for key in files[min(files)]
    }
    partition_columns = {
        key: name
        for key, name in partition_columns.items()
        if name.lower() not in lowercase_names
    }
    partition_values = {
        file: [values[key] for key in partition_columns]
        for file, values in files.items()
    }
    spec = ParseSpec(separator, len(names), header != line, encoding)
    return Layout(spec, header, [*names, *partition_columns.values()], partition_values)


def _resolve_column_names(header: Sequence[str], row_id: str) -> list[str]:
    names = []
    used_names = set()
    header_names = {*map(str.lower, header)}
    for position, raw_name in enumerate(header):
        name = base = raw_name or (f"unnamed_{position}" if position else row_id)
        suffixes = count(1)
        while name.lower() in used_names or (
            name != raw_name and name.lower() in header_names
        ):
            name = f"{base}.{next(suffixes)}"
        names.append(name)
        used_names.add(name.lower())
    return names
