"""Lossless decoding and strict type casting of CSV fields.

Spark's own reader replaces invalid UTF-8 bytes, and its casts are lenient: ``4f`` is a double,
``2017`` is a date, and decimals are rounded. Here a value must also match its type's format.
"""

import codecs

from pyspark.sql.types import DataType, DecimalType, IntegralType

from segmentry.functions.sql_text import text

# This encoding maps each byte to one character, so reading with it is lossless.
RAW_BYTES_ENCODING = "ISO-8859-1"

_INTEGER_PATTERN = r"[-+]?\d+"
_FLOAT_PATTERN = r"[-+]?((\d+(\.\d*)?|\.\d+)(e[-+]?\d+)?|inf|infinity|nan)"
_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"

# Patterns that values must match in columns declared with these types.
_DECLARED_TYPE_PATTERNS = {
    "date": rf"{_DATE_PATTERN}([ T]00:00(:00(\.0+)?)?)?",
    "timestamp": rf"{_DATE_PATTERN}([ T].*)?",
    "timestamp_ntz": rf"{_DATE_PATTERN}([ T][\d:.]*)?",
}

# Candidate types for schema inference, narrowest first, with the patterns their values must match.
_INFERRED_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(38,0)": _INTEGER_PATTERN,
    "double": _FLOAT_PATTERN,
    "boolean": "true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d([ T]\d\d:.*)?",
}


def decode_field(field: str, legacy_encoding: str | None) -> str:
    """Build SQL that decodes a field read with ``RAW_BYTES_ENCODING``.

    UTF-8 is tried first, then ``legacy_encoding``. Without a legacy encoding, invalid bytes are
    left unchanged for ``parse_field`` to reject.
    """
    decode_expr = f"string(encode({field}, '{RAW_BYTES_ENCODING}'))"
    if legacy_encoding:
        raw_chars, legacy_chars = (
            text(_decode_high_bytes(encoding))
            for encoding in (RAW_BYTES_ENCODING, legacy_encoding)
        )
        decode_expr = f"nvl(try_validate_utf8({decode_expr}), translate({field}, {raw_chars}, {legacy_chars}))"
    return f"IF(length({field}) < octet_length({field}), {decode_expr}, {field})"


def format_for_display(field: str) -> str:
    """Build SQL that formats ``decode_field`` output for reports, byte by byte if invalid UTF-8."""
    return f"coalesce(try_validate_utf8({field}), decode(binary({field}), '{RAW_BYTES_ENCODING}'))"


def parse_field(field: str, data_type: DataType) -> str:
    """Build SQL that parses a field as ``data_type``, returning null for invalid values.

    Integers may end in ``.0``, which is how DataFrame libraries write them in columns with nulls.
    """
    type_name = data_type.simpleString()
    if type_name == "string":
        return f"try_validate_utf8({field})"
    if isinstance(data_type, IntegralType):
        # A failed cast throws a costly JVM exception, so avoid casting text with a decimal point.
        # The common ".0" suffix is stripped without the regex, which is slower than the cast.
        zero_fraction_pattern = text(r"\.0*\s*\z")
        digits_expr = (
            f"CASE WHEN endswith({field}, '.0') THEN left({field}, octet_length({field}) - 2)"
            f" WHEN NOT contains({field}, '.') THEN {field}"
            f" WHEN {field} RLIKE {zero_fraction_pattern} THEN regexp_replace({field}, {zero_fraction_pattern}, '') END"
        )
        return f"try_cast({digits_expr} AS {type_name})"
    cast_expr = f"try_cast({field} AS {type_name})"
    pattern = _DECLARED_TYPE_PATTERNS.get(type_name)
    if type_name in ("float", "double"):
        # Only Java type suffixes and hex literals need the regex, which is slower than the cast.
        needs_regex_check = " OR ".join(
            f"contains({field}, '{letter}')" for letter in "dDfFxX"
        )
        return f"IF(({needs_regex_check}) AND NOT {_matches_pattern(field, _FLOAT_PATTERN)}, NULL, {cast_expr})"
    if isinstance(data_type, DecimalType):
        pattern = rf"[-+]?\d*(\.\d{{0,{data_type.scale}}}0*)?"
    return (
        f"IF({_matches_pattern(field, pattern)}, {cast_expr}, NULL)"
        if pattern
        else cast_expr
    )


def infer_narrowest_type(field: str) -> str:
    """Build a SQL aggregate that infers the narrowest type for a field, falling back to string."""
    when_clauses = [
        f"WHEN every({_matches_pattern(field, pattern)} AND try_cast({field} AS {type_name}) IS NOT NULL)"
        f" FILTER (WHERE {field} IS NOT NULL) THEN '{type_name}'"
        for type_name, pattern in _INFERRED_TYPE_PATTERNS.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 'string' END"


def _decode_high_bytes(encoding: str) -> str:
    """Decode bytes 128-255. Undefined bytes map to the same-numbered code point, as on Windows."""
    decoder_cls = codecs.getincrementaldecoder(encoding)
    ascii_chars = [*map(chr, range(128))]
    chars = [decoder_cls("replace").decode(bytes([byte])) for byte in range(256)]
    if not all(chars) or chars[:128] != ascii_chars:
        raise ValueError(f"{encoding} is no single-byte extension of ASCII")
    high_chars = enumerate(chars[128:], 128)
    return "".join(
        char.replace("\N{REPLACEMENT CHARACTER}", chr(byte))
        for byte, char in high_chars
    )


def _matches_pattern(field: str, pattern: str) -> str:
    return f"{field} RLIKE {text(rf'(?i)\A\s*({pattern})\s*\z')}"
