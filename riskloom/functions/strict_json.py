"""Strict JSON parsing that matches the scoring service. ``from_json`` alone is too permissive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_document"


def _build_string_schema(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{field}` string" for field in fields) + ">"


def _preserve_json_types(document: Column) -> Column:
    """Rewrite a JSON document so that value types remain distinguishable when parsed as strings.

    With a string schema, ``true`` looks like ``"true"`` and ``{}`` like ``"{}"``. Boolean fields therefore become
    1 and 0, and strings that start like an object or array get a leading space. Neither change affects the
    document's validity or any string containing just a number or a plain name.
    """
    rewritten = regexp_replace(document, r":[ \t\r\n]*+true(?=[ \t\r\n,}])", ":1")
    rewritten = regexp_replace(rewritten, r":[ \t\r\n]*+false(?=[ \t\r\n,}])", ":0")
    return regexp_replace(rewritten, r'"(?=[{\[]|\\u00[57][bB])', '" ')


def parse_json_object(document: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` as strings, with booleans as 1 and 0. Return null unless ``document`` is exactly one object.

    ``from_json`` ignores content after the first value. To detect trailing content, the document is wrapped in an
    array that ends with a sentinel. The sentinel holds the document's own hash, so the document cannot spoof it.
    """
    checksum = xxhash64(document).cast("string")
    wrapped = concat(
        lit("["),
        _preserve_json_types(document),
        lit(f',{{"{_END_SENTINEL}":'),
        checksum,
        lit("}]"),
    )
    parsed = from_json(
        wrapped,
        f"array<{_build_string_schema([*fields, _END_SENTINEL])}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            get(values, 1)[_END_SENTINEL] == checksum,
            get(values, 0).dropFields(_END_SENTINEL),
        )

    # Bind the array to a lambda argument so that it is parsed once despite being referenced twice.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_json_array(json_array: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from each object in a JSON array string extracted by ``parse_json_object``.

    Non-object elements become null. Returns null if the input is not an array.
    """
    schema = _build_string_schema(fields)
    per_element = transform(
        from_json(json_array, "array<string>"),
        lambda element: when(element.startswith("{"), from_json(element, schema)),
    )
    # A single non-object element fails the direct parse of the whole array; only then fall back to per-element parsing.
    return when(
        json_array.startswith("["),
        coalesce(from_json(json_array, f"array<{schema}>"), per_element),
    )
