"""Parsing and serialization of standard JSON."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression, as_column, ddl

KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
# The sentinel key is random so that input data cannot forge it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Matches the escape sequence of an unpaired surrogate, preceded by an even number of backslashes.
_HIGH = "d[89ab][0-9a-f]{2}"
_LOW = "d[c-f][0-9a-f]{2}"
_LONE_SURROGATE = (
    rf"(?<!\\)((?:\\\\)*+)\\u(?i:{_HIGH}(?!\\u{_LOW})|(?<!\\u{_HIGH}\\u){_LOW})"
)


def parse_object(text: str, fields: Mapping[str, str]) -> Column:
    """Parse exactly one JSON object into a struct of `fields` (name to type). Return null for any other input.

    Undeclared fields are syntax-checked and skipped. Spark's parser ignores anything after the first value, so the text
    is wrapped in an array with a sentinel as its second element. Trailing content then either causes a syntax error or
    shifts the sentinel from its expected index.
    """
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    schema = f"{_SENTINEL} array<struct<{ddl({**fields, _SENTINEL: 'boolean'})}>>, corrupt string"
    is_valid = f"parsed.corrupt IS NULL AND get(parsed.{_SENTINEL}, 1).{_SENTINEL} AND parsed.{_SENTINEL}[0] IS NOT NULL"
    fields_sql = ", ".join(
        f"parsed.{_SENTINEL}[0].`{name}` AS `{name}`" for name in fields
    )
    # Bind the result to a lambda variable via a single-element array to avoid reparsing it on every reference.
    parsed = f"array(from_json({wrapped_json}, '{schema}', {_STRICT}))"
    return F.expr(
        f"transform({parsed}, parsed -> IF({is_valid}, struct({fields_sql}), NULL))[0]"
    )


def is_object(text: str) -> Column:
    """Check whether the text is exactly one complete JSON object, ignoring surrounding whitespace."""
    return parse_object(text, {}).isNotNull()


def replace_lone_surrogates(text: Expression) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD. Spark would otherwise silently parse them as a literal `?`."""
    text = as_column(text)
    has_surrogates = text.contains(r"\ud") | text.contains(r"\uD")
    return F.when(
        has_surrogates, F.regexp_replace(text, _LONE_SURROGATE, r"$1\\ufffd")
    ).otherwise(text)


def to_json_with_nulls(value: Expression) -> Column:
    """Serialize a value to JSON, including null fields."""
    return F.to_json(as_column(value), KEEP_NULLS)


def json_string(variant: Expression) -> Column:
    """Extract a string from a JSON variant. Other types yield null instead of being coerced to text."""
    value = as_column(variant)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
