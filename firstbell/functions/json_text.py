"""Strict JSON validation and extraction of object arrays from documents with no fixed schema."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The parser's default limits reject deep nesting and long numbers.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}

# Matches a value with a fraction or an exponent, a negative zero, or an integer that may overflow 64 bits.
_REFORMATTED_NUMBER = r'"\s*+:\s*+(?:-?\d++[.eE]|-0|-?\d{19})'
_NEXT_UNQUOTED_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def is_one_value(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON value.

    Spark's parsers stop after the first value, so they accept trailing garbage. Only a single value is valid both
    inside an array and after an object key, so the text is embedded in both positions. Its hash is appended as a
    sentinel to confirm that the parser reached the end. All other fields are validated but not materialized.
    """
    sentinel = xxhash64(text)
    parts = (
        lit('{"element":['),
        text,
        lit('],"member":'),
        text,
        lit(',"stamp":'),
        sentinel,
        lit("}"),
    )
    return from_json(concat(*parts), "stamp bigint", _STRICT_PARSER_OPTIONS)[
        "stamp"
    ].eqNullSafe(sentinel)


def preserve_number_literals(text: Column) -> Column:
    """Quote the numbers in a valid JSON string if parsing would reformat them, e.g. 1.50 to 1.5."""
    return when(
        text.rlike(_REFORMATTED_NUMBER),
        regexp_replace(text, _NEXT_UNQUOTED_NUMBER, '$1"$2"'),
    ).otherwise(text)


def parse_document(text: Column) -> Column:
    """Parse a valid JSON string once, for use with :func:`extract_objects` and :func:`has_value_at`.

    The variant type does not support duplicate keys, very long strings or very deep nesting. Such documents are kept
    as strings and fall back to a slower parser without those limits.
    """
    variant = try_parse_json(text)
    return struct(variant.alias("tree"), when(variant.isNull(), text).alias("text"))


def extract_objects(document: Column, path: str, keys: Sequence[str]) -> Column:
    """Extract the array at ``path`` as structs with one string field per case-sensitive key.

    Non-object elements become null and keep their position. Returns null if the value is not an array.
    """
    item_schema = "struct<" + ", ".join(f"{key}: string" for key in keys) + ">"
    from_variant = try_variant_get(document["tree"], path, f"array<{item_schema}>")
    items = _extract_field(document["text"], path, "array<string>")
    from_text = transform(
        items,
        lambda item: when(
            item.startswith("{"),
            from_json(item, item_schema, _UNLIMITED_PARSER_OPTIONS),
        ),
    )
    # The last fallback handles very deeply nested elements, which the parser can skip but cannot return as strings.
    return coalesce(
        from_variant,
        from_text,
        _extract_field(document["text"], path, f"array<{item_schema}>"),
    )


def has_value_at(document: Column, path: str) -> Column:
    """Check whether ``path`` exists and is not JSON null."""
    variant = try_variant_get(document["tree"], path, "variant")
    return (variant.isNotNull() & ~is_variant_null(variant)) | _extract_field(
        document["text"], path, "string"
    ).isNotNull()


def _extract_field(text: Column, path: str, data_type: str) -> Column:
    """Extract the value at a path of object keys, such as ``$.a.b``."""
    keys = ["root", *path.split(".")[1:]]
    schema = reduce(
        lambda inner, key: f"struct<{key}: {inner}>", reversed(keys), data_type
    )
    parsed = from_json(
        concat(lit('{"root":'), text, lit("}")), schema, _UNLIMITED_PARSER_OPTIONS
    )
    return reduce(operator.getitem, keys, parsed)
