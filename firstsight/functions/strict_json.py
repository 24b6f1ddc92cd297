"""JSON parsing that accepts exactly one complete value.

By itself, ``from_json`` ignores trailing content and returns partial results for malformed input.
This module parses the text as the first element of an array whose second element is a sentinel.
The sentinel only appears at that index if the text was exactly one complete value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = "end_of_value_7c1f09d2"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_json(text: Column | str) -> Column:
    """Return whether the text is a single JSON value of any type."""
    return _parse_with_sentinel(
        text, "string", f'"{_SENTINEL}"', lambda element: element == _SENTINEL
    ).isNotNull()


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse a struct with the DDL ``fields``; null unless the text is one conforming object."""
    schema = f"struct<{fields}, {_SENTINEL} boolean>"
    return F.get(
        _parse_with_sentinel(
            text, schema, f'{{"{_SENTINEL}":true}}', lambda element: element[_SENTINEL]
        ),
        0,
    )


def parse_object_array(text: Column | str, fields: str) -> Column:
    """Parse a struct array with the DDL ``fields``; null unless the text is an array of objects."""
    schema = f"array<struct<{fields}, {_SENTINEL} boolean>>"
    parsed = _parse_with_sentinel(
        text,
        schema,
        f'[{{"{_SENTINEL}":true}}]',
        lambda element: F.get(element, 0)[_SENTINEL],
    )
    return _null_unless(F.get(parsed, 0), lambda objects: ~has_null(objects))


def has_null(array: Column | str) -> Column:
    return F.exists(array, lambda element: element.isNull())


def string_value(variant: Column | str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(variant) == "STRING", F.variant_get(variant, "$", "string")
    )


def integer_value(variant: Column | str, sql_type: str = "bigint") -> Column:
    """Return a variant's value if it is a JSON integer that fits ``sql_type``, otherwise null."""
    is_integer = F.schema_of_variant(variant) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(variant, "$", sql_type))


def _parse_with_sentinel(
    text: Column | str,
    schema: str,
    sentinel_json: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Return the array [value, sentinel], or null if the text does not parse to that structure."""
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}"))
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, corrupt string", _OPTIONS
    )

    def is_complete(result: Column) -> Column:
        return result["corrupt"].isNull() & is_sentinel(F.get(result[_SENTINEL], 1))

    return _null_unless(parsed, is_complete)[_SENTINEL]


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Like ``when(predicate(value), value)``, but evaluates the value only once."""
    return F.get(F.filter(F.array(value), predicate), 0)
