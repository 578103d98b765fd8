"""JSON text handled as text.

Spark's JSON reader functions accept text of any size and keep repeated keys,
but also accept text that goes on after a value. So a text is checked first,
and values are then taken from it with `from_json`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value; false for NULL.

    In brackets it must give one element, which rules out text like `[][]` or
    `1,2`; as a field's value it must leave the object whole, which rules out
    trailing text.
    """
    t = _column(text)
    listed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "v string, _corrupt string", _STRICT)
    return F.coalesce((F.size(listed) == 1) & field["_corrupt"].isNull(), F.lit(False))


def json_kind(text: str | Column) -> Column:
    """Kind of a text's value: 'array', 'object', 'null', 'string', 'number',
    'bool', or NULL when the text is missing or not valid JSON."""
    t = _column(text)
    first = F.substring(F.ltrim(t, F.lit(" \t\r\n")), 1, 1)
    return F.when(
        is_json(t),
        F.when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "bool")
        .when(first == "n", "null")
        .otherwise("number"),
    )


def array_texts(text: str | Column) -> Column:
    """The elements of a JSON array: strings by their value, others as JSON text on one line."""
    return F.from_json(_column(text), "array<string>")


def record_fields(record: str | Column, fields: list[str]) -> Column:
    """A struct of a record's fields as text: a JSON string gives its value,
    any other value its JSON text (3 gives '3'); missing or null gives NULL.
    Keys are case-sensitive, and of repeated keys the last one counts."""
    return F.from_json(_column(record), T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def field_text(record: str | Column, field: str) -> Column:
    """One of a record's fields as text."""
    return record_fields(record, [field])[field]


def object_entries(record: str | Column) -> Column:
    """The entries of a JSON object as MAP<STRING, VARIANT>; NULL for other kinds."""
    return F.try_variant_get(F.try_parse_json(_column(record)), "$", "map<string,variant>")


def variant_kind(value: Column) -> Column:
    """Kind of a parsed value, as json_kind names it."""
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "bool")
        .otherwise("number")
    )
