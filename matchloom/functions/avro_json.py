"""Avro JSON encoding, as used by roster files, JSON topics and console tools.

It differs from plain JSON in two ways: union values are wrapped as `{"<branch>": value}`, and bytes are encoded as
one character per byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.avro import (
    Schema,
    non_null_branches,
    conforms_to_schema,
    type_name,
)
from matchloom.functions.columns import (
    Expression,
    as_column,
    first_failed_rule,
    with_columns_once,
)
from matchloom.functions.json_text import parse_object

# Maps each primitive Avro type to its accepted JSON types and its Spark type. NaN is encoded as a string.
_NUMBER = "BIGINT|DOUBLE|DECIMAL|STRING"
_PRIMITIVE_TYPES = {
    "string": ("STRING", "string"),
    "enum": ("STRING", "string"),
    "boolean": ("BOOLEAN", "boolean"),
    "int": ("BIGINT", "int"),
    "long": ("BIGINT", "bigint"),
    "float": (_NUMBER, "float"),
    "double": (_NUMBER, "double"),
}


def with_json_record(
    df: DataFrame, output_col: str, text: Expression, schema: Schema
) -> DataFrame:
    """Parse Avro JSON into the struct column `output_col` and add the error column `<output_col>_fault`.

    The error is `bad_json`, `bad_<field>`, or null for a valid record. Values of the wrong JSON type become null,
    unknown fields are ignored, and optional fields may be missing. Fields are read as variants because a string
    column would silently coerce numbers and objects to text.
    """
    field_types = {field["name"]: field["type"] for field in schema["fields"]}
    text_df = df.withColumn("_text", as_column(text))
    parsed_df = with_columns_once(
        text_df, _json=parse_object("_text", dict.fromkeys(field_types, "variant"))
    )
    fields_sql = ", ".join(
        f"{_decode_sql(f'_json.`{field}`', field_type)} AS `{field}`"
        for field, field_type in field_types.items()
    )
    records_df = with_columns_once(
        parsed_df, **{output_col: f"IF(_json IS NULL, NULL, struct({fields_sql}))"}
    )

    def build_field_rule(field: str) -> str:
        source_is_null = f"_json.`{field}` IS NULL OR is_variant_null(_json.`{field}`)"
        return f"IF({output_col}.`{field}` IS NULL, {source_is_null}, true) AND {conforms_to_schema(f'{output_col}.`{field}`', field_types[field])}"

    error = first_failed_rule(
        bad_json="_json IS NOT NULL",
        **{f"bad_{field}": build_field_rule(field) for field in field_types},
    )
    return with_columns_once(records_df, **{f"{output_col}_fault": error}).drop(
        "_text", "_json"
    )


def to_avro_json(record: str, schema: Schema) -> Column:
    """Serialize a struct column to single-line Avro JSON. The column must conform to the schema."""
    return F.expr(_write(record, schema))


def _union_branch_key(branch: Schema) -> str:
    """Return the JSON key for a union branch: the full name of a record or enum, otherwise the type name."""
    if type_name(branch) not in ("record", "enum"):
        return type_name(branch)
    return ".".join(branch[key] for key in ("namespace", "name") if key in branch)


def _decode_sql(variant: str, schema: Schema) -> str:
    """Build SQL that converts a JSON variant to the schema's Spark type, or to null on a type mismatch."""
    avro_type = type_name(schema)
    entries = f"try_cast({variant} AS map<string, variant>)"

    def decode_field(key: str, field_schema: Schema) -> str:
        return _decode_sql(f"""variant_get({variant}, '$["{key}"]')""", field_schema)

    if avro_type == "record":
        field_exprs = [
            f"{decode_field(field['name'], field['type'])} AS `{field['name']}`"
            for field in schema["fields"]
        ]
        return f"IF({entries} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    if avro_type == "union":
        first, *rest = branches = non_null_branches(schema)
        value = decode_field(_union_branch_key(first), first)
        if rest:
            value = (
                "struct("
                + ", ".join(
                    f"{decode_field(_union_branch_key(branch), branch)} AS `{branch['name']}`"
                    for branch in branches
                )
                + ")"
            )
        return f"IF(cardinality({entries}) = 1, {value}, NULL)"
    if avro_type == "array":
        return f"transform(try_cast({variant} AS array<variant>), item -> {_decode_sql('item', schema['items'])})"
    if avro_type == "map":
        return f"transform_values({entries}, (key, item) -> {_decode_sql('item', schema['values'])})"
    if avro_type == "bytes":
        text = _decode_sql(variant, "string")
        return rf"encode(IF({text} RLIKE r'[^\x00-\xFF]', NULL, {text}), 'ISO-8859-1')"
    json_types, spark_type = _PRIMITIVE_TYPES[avro_type]
    return f"IF(schema_of_variant({variant}) RLIKE '^({json_types})', try_cast({variant} AS {spark_type}), NULL)"


def _write(value: str, schema: Schema) -> str:
    """Build SQL that serializes a value to Avro JSON.

    `to_json` alone would either write a union's unused branches or drop null fields.
    """
    avro_type = type_name(schema)
    if avro_type == "record" and all(
        type_name(field["type"]) in (*_PRIMITIVE_TYPES, "bytes")
        for field in schema["fields"]
    ):
        # A single `to_json` call avoids the copies of large documents that per-field trim and concat would make.
        field_exprs = [
            (
                field["name"],
                _to_json_primitive(f"{value}.`{field['name']}`", field["type"]),
            )
            for field in schema["fields"]
        ]
        struct_args = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs)
        return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    if avro_type == "record":
        field_exprs = [
            _json_entry_sql(field["name"], f"{value}.`{field['name']}`", field["type"])
            for field in schema["fields"]
        ]
        return "concat('{', concat_ws(',', " + ", ".join(field_exprs) + "), '}')"
    if avro_type == "union":
        branches = non_null_branches(schema)
        branch_exprs = (
            [f"{value}.`{branch['name']}`" for branch in branches]
            if len(branches) > 1
            else [value]
        )
        cases = [
            f"WHEN {expr} IS NOT NULL THEN concat('{{', {_json_entry_sql(_union_branch_key(branch), expr, branch)}, '}}')"
            for expr, branch in zip(branch_exprs, branches)
        ]
        return f"CASE {' '.join(cases)} ELSE 'null' END"
    if avro_type == "array":
        return f"concat('[', array_join(transform({value}, item -> {_write('item', schema['items'])}), ','), ']')"
    if avro_type == "map":
        entry_lambda = f"(key, item) -> concat({_write('key', 'string')}, ':', {_write('item', schema['values'])})"
        return f"concat('{{', array_join(map_values(transform_values({value}, {entry_lambda})), ','), '}}')"
    return f"btrim(to_json(array({_to_json_primitive(value, schema)})), '[]')"


def _to_json_primitive(value: str, schema: Schema) -> str:
    return f"decode({value}, 'ISO-8859-1')" if type_name(schema) == "bytes" else value


def _json_entry_sql(key: str, value: str, schema: Schema) -> str:
    return f"""concat('"{key}":', {_write(value, schema)})"""
