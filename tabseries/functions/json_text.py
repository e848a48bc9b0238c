"""JSON string validation and numeric field extraction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tabseries.frames import ColumnOrName
from tabseries.functions.numbers import parse_exact_decimal, parse_scientific_decimal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parsers stop after the first value and so accept trailing garbage. To rule that out,
# the text is parsed as the first element of an array whose second element is this marker.
_END_MARKER = uuid4().hex


def _wrap_in_json_array(text: ColumnOrName, last_element: str) -> Column:
    return concat(lit("["), text, lit(f",{last_element}]"))


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one well-formed JSON object. The result is never null."""
    wrapped = _wrap_in_json_array(text, f'{{"{_END_MARKER}":1}}')
    parsed = from_json(
        wrapped, f"array<struct<`{_END_MARKER}`:int>>", _STRICT_JSON_OPTIONS
    )
    expected = [
        struct(lit(value).cast("int").alias(_END_MARKER)) for value in (None, 1)
    ]
    return parsed.eqNullSafe(array(*expected))


def to_single_line_json(text: ColumnOrName) -> Column:
    """Strip line breaks from a single well-formed JSON value; return null for any other input.

    The JSON is not reserialized, so duplicate keys and arbitrary-precision numbers are preserved.
    Stripping is safe because well-formed JSON has line breaks only between tokens.
    """
    parsed = from_json(
        _wrap_in_json_array(text, f'"{_END_MARKER}"'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return when(get(parsed, 1) == _END_MARKER, regexp_replace(text, r"[\r\n]", ""))


def extract_json_decimal(text: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract a quoted or unquoted number at a dotted path as a decimal, rounding HALF_UP."""
    # VARIANT preserves full precision but rejects documents with duplicate keys.
    exact_value = try_variant_get(try_parse_json(text), f"$.{path}", "string")
    return parse_exact_decimal(
        coalesce(exact_value, get_json_object(text, f"$.{path}")), data_type
    )


def with_json_numbers(
    df: DataFrame, text: ColumnOrName, paths: Mapping[str, str]
) -> DataFrame:
    """Add one double column per dotted path, parsing each document once.

    Numbers may be quoted. Missing, non-numeric or infinite values and malformed JSON yield null.
    """
    schema = _build_schema_from_paths(path.split(".") for path in paths.values())
    numeric_cols = {
        name: parse_scientific_decimal(f"_json.{path}") for name, path in paths.items()
    }
    parsed_df = df.withColumn("_json", from_json(text, schema, _STRICT_JSON_OPTIONS))
    return parsed_df.withColumns(numeric_cols).drop("_json")


def _build_schema_from_paths(paths: Iterable[list[str]]) -> DataType:
    """Build the minimal nested schema with a string field at each path."""
    children: dict[str, list[list[str]]] = {}
    for head, *rest in filter(None, paths):
        children.setdefault(head, []).append(rest)
    fields = [
        StructField(name, _build_schema_from_paths(rest))
        for name, rest in children.items()
    ]
    return StructType(fields) if fields else StringType()
