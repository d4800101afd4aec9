"""Strict JSON parsing.

``from_json`` stops after the first value, wraps a single object when it expects an array, and recovers
from syntax errors inside declared fields. Payloads that are truncated or have trailing content must be
rejected, so each payload is parsed as the first element of a two-element array that ends in a sentinel.
The parser returns the sentinel as the second element only if the payload is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_END_SENTINEL = "skyledger_end_of_body"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json(text: Column, schema: StructType | str, **options: str) -> Column:
    """Parse standard JSON with ``from_json``, also allowing unquoted ``NaN`` and ``Infinity``."""
    return from_json(text, schema, _JSON_OPTIONS | options)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, without materialising its contents."""
    parsed = parse_json(
        _wrap_with_sentinel(text, f'{{"{_END_SENTINEL}":true}}'),
        f"array<struct<{_END_SENTINEL}:boolean>>",
    )
    expected = f"array(named_struct('{_END_SENTINEL}', boolean(NULL)), named_struct('{_END_SENTINEL}', true))"
    return parsed.eqNullSafe(expr(expected))


def json_array_elements(text: Column) -> Column:
    """Return the array elements as strings, or null unless ``text`` is exactly one JSON array."""
    parsed = parse_json(
        _wrap_with_sentinel(text, f'["{_END_SENTINEL}"]'), "array<array<string>>"
    )
    validated = F.filter(
        array(parsed), lambda parts: get(parts, 1) == array(lit(_END_SENTINEL))
    )
    return get(get(validated, 0), 0)


def json_array_records(text: Column) -> Column:
    """Like :func:`json_array_elements`, but null out strings that could be mistaken for non-empty objects.

    The parser returns the same value for an object and a string containing its JSON. Such a string has escaped quotes,
    so only payloads with escaped quotes are parsed again, with all strings emptied, to distinguish the two.
    """
    has_escaped_quotes = text.contains('\\"') | text.contains("\\u0022")
    masked_elements = when(
        has_escaped_quotes,
        parse_json(regexp_replace(text, _JSON_STRING_PATTERN, '""'), "array<string>"),
    )
    return zip_with(
        json_array_elements(text),
        coalesce(masked_elements, array()),
        lambda element, masked: when(~masked.eqNullSafe(""), element),
    )


def quote_infinities(text: Column) -> Column:
    """Quote each bare ``Infinity`` in ``text``. Otherwise, parsing it as a string adds literal quotes to the value."""
    return when(
        text.contains("Infinity"), _replace_unquoted(text, "-?Infinity", '"$2"')
    ).otherwise(text)


def _wrap_with_sentinel(text: Column, sentinel: str) -> Column:
    # Spark's parser also accepts -INF, +INF and +Infinity as numbers. Rewrite them to force a syntax error.
    needs_rewrite = text.contains("INF") | text.contains("+Inf")
    strict_text = when(
        needs_rewrite, _replace_unquoted(text, r"INF|\+Inf", "?")
    ).otherwise(text)
    return concat(lit("["), strict_text, lit(f",{sentinel}]"))


def _replace_unquoted(text: Column, pattern: str, replacement: str) -> Column:
    """Replace matches of ``pattern`` outside JSON strings. ``replacement`` can refer to the match as ``$2``."""
    return regexp_replace(
        text,
        rf'\G((?:{_JSON_STRING_PATTERN}|(?!{pattern})[^"])*+)({pattern})',
        f"$1{replacement}",
    )
