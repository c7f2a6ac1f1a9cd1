"""Read semi-structured JSON using Spark's variant type."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Any JSON object, and no other value, can be cast to this type.
ANY_OBJECT_TYPE = "struct<>"
# Variants are built and serialized recursively. They are limited to 128 MB, which 32 MB of JSON text can reach.
MAX_DEPTH = 2_000
MAX_SAFE_BYTES = 32 * 2**20

_UNLIMITED = 2**31 - 1
_NEXT_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_MAX_SERIALIZED_BYTES = 2**20
_MAX_DECIMAL_DIGITS = 38
# Unlike Python, Spark sorts keys by UTF-16 code unit and replaces unpaired surrogates.
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff\U00010000-\U0010ffff]")


def parse_large_json(text: Column) -> Column:
    """Like ``try_parse_json``, but without string and number length limits, and with nesting up to ``MAX_DEPTH``."""
    return _parse_json_strict(
        F.concat(F.lit('{"value":'), text, F.lit("}")), "value variant", MAX_DEPTH
    )["value"]


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether text rejected by :func:`parse_large_json` is a valid JSON value that is too large or deep."""
    is_valid = _is_single_json_value(
        F.regexp_replace(text, _NEXT_STRING_PATTERN, '$1""'), _UNLIMITED
    )
    return is_valid & (
        (F.octet_length(text) > MAX_SAFE_BYTES)
        | ~_is_single_json_value(text, MAX_DEPTH)
    )


def get_json_field(
    value: Column | str, *segments: str | int, as_type: str = "string"
) -> Column:
    """Extract the value at a path of field names and array indexes. Returns null if missing or of the wrong type.

    Within an array or struct type, only the mismatched element becomes null, so positions are preserved. Extracting
    a large value as ``variant`` costs as much as reparsing it; extracting a struct reads only the named fields.
    """

    def format_segment(segment: str | int) -> str:
        if isinstance(segment, int):
            return f"[{segment}]"
        return f"['{segment}']" if '"' in segment else f'["{segment}"]'

    return F.try_variant_get(
        value, "$" + "".join(map(format_segment, segments)), as_type
    )


def build_struct_type(string_fields: Iterable[str] = (), /, **typed_fields: str) -> str:
    """Build a struct DDL string for ``as_type``, with ``string_fields`` as strings and ``typed_fields`` as given."""
    fields = dict.fromkeys(string_fields, "string") | typed_fields
    return (
        "struct<"
        + ", ".join(
            f"`{name.replace('`', '``')}`: {data_type}"
            for name, data_type in fields.items()
        )
        + ">"
    )


def variant_to_int(value: Column) -> Column:
    """Cast a variant to int only if it is a JSON integer. A plain cast would also accept ``"3"``, 3.5 and true."""
    return F.to_json(value).try_cast("int")


def extract_fields_as_json(
    text: Column, dotted_path: Column, field_name: str
) -> Column:
    """Extract ``field_name`` from each object in the array at ``dotted_path``, serialized like a Spark variant.

    This is several times faster than Spark, which initializes its JSON library for every key and string in a variant.
    Returns null for large inputs and any that Spark might serialize differently; use :func:`get_json_field` for those.
    """

    def serialize_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_float=_normalize_number, parse_int=_normalize_number
        ).decode
        encode = json.JSONEncoder(
            ensure_ascii=False,
            check_circular=False,
            sort_keys=True,
            separators=(",", ":"),
        ).encode

        def serialize_row(content: bytes | None, path: str) -> list[str] | None:
            try:
                value = decode((content or b"").decode())
                for segment in path.split("."):
                    value = value[segment]
                serialized = [
                    encode(entry.get(field_name))
                    for entry in value
                    if isinstance(entry, dict)
                ]
            except (ValueError, LookupError, TypeError, RecursionError):
                return None
            may_differ_from_spark = any(
                "\\u00" in item
                or (not item.isascii() and _SURROGATE_PATTERN.search(item))
                for item in serialized
            )
            return None if may_differ_from_spark else serialized

        return pa.array(
            map(serialize_row, texts.to_pylist(), paths.to_pylist()),
            pa.list_(pa.string()),
        )

    content = F.when(F.octet_length(text) <= _MAX_SERIALIZED_BYTES, text.cast("binary"))
    return F.arrow_udf(serialize_batch, "array<string>")(content, dotted_path)


def _normalize_number(digits: str) -> int | float:
    """Parse a JSON number so that Python serializes it as Spark does: without an exponent or trailing zeros."""
    if len(digits) <= _MAX_DECIMAL_DIGITS:
        integer_part, _, fraction = digits.partition(".")
        if not fraction.strip("0"):
            return int(integer_part)
        if fraction.isdigit() and repr(float(digits)) == digits.rstrip("0"):
            return float(digits)
    raise ValueError("The number has no plain form.")


def _is_single_json_value(text: Column, max_depth: int) -> Column:
    """Return whether ``text`` is exactly one JSON value.

    Only a single complete value is valid both as a field value and as an array's contents. The parser skips both
    copies without materializing them.
    """
    wrapped_json = F.concat(
        F.lit('[{"member":'),
        text,
        F.lit('},{"list":['),
        text,
        F.lit(']},{"last":true}]'),
    )
    return F.get(
        _parse_json_strict(wrapped_json, "array<struct<last: boolean>>", max_depth), 2
    )["last"].eqNullSafe(True)


def _parse_json_strict(text: Column, schema: str, max_depth: int) -> Column:
    limits = {
        "maxStringLen": str(_UNLIMITED),
        "maxNumLen": str(_UNLIMITED),
        "maxNestingDepth": str(max_depth),
    }
    return F.from_json(
        text,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", **limits},
    )
