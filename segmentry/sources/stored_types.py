"""Check that Spark can read a Parquet file's fields, including nested ones, as the declared types.

Both schemas are flattened to one type per field path, such as ``("owners", "element", "name")``.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Pickle this module by value so tasks can run on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FieldPath = tuple[str, ...]
DeclaredTypes = Mapping[FieldPath, str]

# For each declared type, the other stored types that Spark converts to it losslessly.
_SMALL_INTEGERS = {"void", "tinyint", "uint8", "smallint"}
_READABLE_AS = {
    "smallint": _SMALL_INTEGERS,
    "int": {*_SMALL_INTEGERS, "uint16"},
    "bigint": {*_SMALL_INTEGERS, "uint16", "int", "uint32"},
    "double": {*_SMALL_INTEGERS, "uint16", "int", "float"},
    "string": {"binary"},
    "date": {"void"},
    "timestamp_ntz": {"timestamp", "date"},
}


class FieldMismatch(NamedTuple):
    """A declared field and its stored types: none (missing), one (wrong) or several (duplicated)."""

    field: str
    declared: str
    stored: list[str]


def flatten_schema(fields: Iterable[StructField]) -> DeclaredTypes:
    """Map every field path in a schema to its type, listing parents before their children."""
    return dict(
        entry
        for field in fields
        for entry in _walk_declared_type((field.name,), field.dataType)
    )


def misfits(stored_schema: pa.Schema, declared: DeclaredTypes) -> list[FieldMismatch]:
    """Return the missing, duplicated or type-incompatible fields, in declared order."""
    types_by_path, mismatches = defaultdict(list), {}
    for field in stored_schema:
        for path, type_name in _walk_stored_type((field.name.lower(),), field.type):
            types_by_path[path].append(type_name)
    for path, type_name in declared.items():
        stored_types = types_by_path[tuple(map(str.lower, path))]
        is_compatible = len(stored_types) == 1 and _is_readable(
            stored_types[0], type_name
        )
        if not is_compatible and not any(
            path[:depth] in mismatches for depth in range(len(path))
        ):
            mismatches[path] = FieldMismatch(".".join(path), type_name, stored_types)
    return list(mismatches.values())


def _walk_declared_type(
    path: FieldPath, data_type: DataType
) -> Iterator[tuple[FieldPath, str]]:
    children = {}
    if isinstance(data_type, StructType):
        children = {field.name: field.dataType for field in data_type}
    elif isinstance(data_type, MapType):
        children = {"key": data_type.keyType, "value": data_type.valueType}
    elif isinstance(data_type, ArrayType):
        children = {"element": data_type.elementType}
    yield path, data_type.typeName() if children else data_type.simpleString()
    for name, child_type in children.items():
        yield from _walk_declared_type((*path, name), child_type)


def _walk_stored_type(
    path: FieldPath, data_type: pa.DataType
) -> Iterator[tuple[FieldPath, str]]:
    if pa.types.is_struct(data_type):
        type_name = "struct"
        children = [(field.name.lower(), field.type) for field in data_type]
    elif pa.types.is_map(data_type):
        type_name = "map"
        children = [("key", data_type.key_type), ("value", data_type.item_type)]
    elif pa.types.is_nested(data_type):
        type_name = "array"
        children = [("element", data_type.value_type)]
    else:
        type_name = _to_spark_type_name(data_type)
        children = []
    yield path, type_name
    for name, child_type in children:
        yield from _walk_stored_type((*path, name), child_type)


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name, or the Arrow name if Spark's Parquet reader does not support it.

    The reader fails on nanosecond precision and interprets every duration as microseconds.
    """
    supported_units = {"us", "ms"} if pa.types.is_timestamp(arrow_type) else {"us"}
    if getattr(arrow_type, "unit", "us") not in supported_units:
        return str(arrow_type)
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def _is_readable(stored: str, declared: str) -> bool:
    decimal_matches = [
        re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        for type_name in (stored, declared)
    ]
    if all(decimal_matches):
        (precision, scale), (declared_precision, declared_scale) = (
            map(int, m.groups()) for m in decimal_matches
        )
        return (
            scale <= declared_scale
            and precision - scale <= declared_precision - declared_scale
        )
    return stored in {declared, *_READABLE_AS.get(declared, ())}
