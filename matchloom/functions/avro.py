"""Avro schema utilities: Spark type mapping, validation, schema resolution and binary serialization via spark-avro.

Schemas are represented as parsed Avro JSON with all named types inlined.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.avro import functions as spark_avro

from matchloom.functions.columns import (
    Expression,
    as_column,
    first_failed_rule,
    sql_list,
)

Schema = str | dict | list

_PRIMITIVE_TYPES = {
    "string": StringType(),
    "enum": StringType(),
    "bytes": BinaryType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}


def type_name(schema: Schema) -> str:
    """Return the schema's Avro type name, or `union` for a union."""
    return (
        "union"
        if isinstance(schema, list)
        else schema if isinstance(schema, str) else schema["type"]
    )


def non_null_branches(union: list) -> list:
    """Return the non-null branches of a union."""
    return [branch for branch in union if branch != "null"]


def spark_type(schema: Schema, numbered: bool = False) -> DataType:
    """Convert an Avro schema to a Spark data type.

    A union of records becomes a struct with one field per branch. Fields are named after their records, or follow
    spark-avro's `member0`, `member1`, ... convention if `numbered` is set.
    """
    schema = _unwrap_nullable(schema)
    avro_type = type_name(schema)
    if avro_type in ("record", "union"):
        struct = StructType()
        for index, field in enumerate(_fields(schema)):
            name = (
                f"member{index}" if numbered and avro_type == "union" else field["name"]
            )
            struct.add(name, spark_type(field["type"], numbered))
        return struct
    if avro_type == "array":
        return ArrayType(spark_type(schema["items"], numbered))
    if avro_type == "map":
        return MapType(StringType(), spark_type(schema["values"], numbered))
    if avro_type not in _PRIMITIVE_TYPES:
        raise ValueError(f"unsupported Avro type: {avro_type}")
    return _PRIMITIVE_TYPES[avro_type]


def conforms_to_schema(value: str, schema: Schema) -> str:
    """Build a SQL predicate that checks whether a value conforms to the schema."""
    avro_type = type_name(schema)
    if avro_type == "union" and _unwrap_nullable(schema) != schema:
        return f"({value} IS NULL OR {conforms_to_schema(value, _unwrap_nullable(schema))})"
    if avro_type == "enum":
        return f"{value} IN {sql_list(schema['symbols'])}"
    if avro_type == "array":
        return f"forall({value}, item -> {conforms_to_schema('item', schema['items'])})"
    if avro_type == "map":
        return f"forall(map_values({value}), item -> {conforms_to_schema('item', schema['values'])})"
    conditions = [f"{value} IS NOT NULL"]
    if avro_type in ("record", "union"):
        conditions += [
            conforms_to_schema(f"{value}.`{field['name']}`", field["type"])
            for field in _fields(schema)
        ]
    if avro_type == "union":
        conditions.append(
            " + ".join(
                f"int({value}.`{branch['name']}` IS NOT NULL)" for branch in schema
            )
            + " = 1"
        )
    return "(" + " AND ".join(conditions) + ")"


def schema_error(record: str, schema: Schema) -> Column:
    """Validate a struct column, returning `bad_<field>` for the first invalid field or null if all are valid."""
    rules = {
        f"bad_{field['name']}": conforms_to_schema(
            f"{record}.`{field['name']}`", field["type"]
        )
        for field in _fields(schema)
    }
    return first_failed_rule(**rules)


def has_spark_avro() -> bool:
    """Check whether spark-avro, required for binary message bodies, is on the active session's classpath."""
    jvm_utils = getattr(SparkSession.active()._jvm, "org.apache.spark.util.Utils")
    return jvm_utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def to_avro_bytes(record: Expression, schema: Schema) -> Column:
    """Serialize a column to Avro binary, preserving nulls.

    The column must have the schema's `spark_type` and no `schema_error`.
    """
    _require_spark_avro()
    return spark_avro.to_avro(
        as_column(record).cast(spark_type(schema, numbered=True)),
        to_parser_schema(schema),
    )


def from_avro_bytes(data: Expression, schema: Schema) -> Column:
    """Deserialize an Avro binary column with its writer schema. Malformed input yields a record of nulls."""
    _require_spark_avro()
    return spark_avro.from_avro(
        as_column(data), to_parser_schema(schema), {"mode": "PERMISSIVE"}
    ).cast(spark_type(schema))


def to_parser_schema(schema: Schema) -> str:
    """Serialize a schema to JSON for the Avro parser, defining each named type once and dropping logical types."""
    defined_names: set[str] = set()

    def normalize(node: Schema) -> Schema:
        if not isinstance(node, dict):
            return node if isinstance(node, str) else [normalize(item) for item in node]
        if node["type"] in ("record", "enum"):
            if node["name"] in defined_names:
                return node["name"]
            defined_names.add(node["name"])
        attributes = {key: node[key] for key in ("name", "symbols") if key in node}
        return attributes | {
            key: normalize(node[key])
            for key in ("type", "fields", "items", "values")
            if key in node
        }

    return json.dumps(normalize(schema))


def resolve_to_reader_schema(
    value: Column,
    writer: Schema,
    reader: Schema,
    renames: Mapping[str, str] | None = None,
) -> Column:
    """Convert a decoded value from the writer schema to the reader schema.

    Fields are matched by name after applying `renames`, which maps writer names to reader names. Writer-only fields
    are dropped, and reader-only fields are filled with their defaults.
    """
    renames = renames or {}
    writer, reader = _unwrap_nullable(writer), _unwrap_nullable(reader)
    avro_type = type_name(reader)
    if writer == reader or avro_type in _PRIMITIVE_TYPES:
        return value.try_cast(spark_type(reader))
    if avro_type == "array":
        return F.transform(
            value,
            lambda item: resolve_to_reader_schema(
                item, writer["items"], reader["items"], renames
            ),
        )
    if avro_type == "map":
        return F.transform_values(
            value,
            lambda _, item: resolve_to_reader_schema(
                item, writer["values"], reader["values"], renames
            ),
        )

    writer_fields = {
        renames.get(field["name"], field["name"]): field for field in _fields(writer)
    }

    def resolve_field(field: dict) -> Column:
        if writer_field := writer_fields.get(field["name"]):
            return resolve_to_reader_schema(
                value[writer_field["name"]],
                writer_field["type"],
                field["type"],
                renames,
            )
        if "default" not in field:
            raise ValueError(
                f"the writer's schema lacks the required field {field['name']}"
            )
        return F.lit(field["default"]).cast(spark_type(field["type"]))

    return F.when(
        value.isNotNull(),
        F.struct(
            *(resolve_field(field).alias(field["name"]) for field in _fields(reader))
        ),
    )


def _require_spark_avro() -> None:
    if not has_spark_avro():
        raise RuntimeError(
            "binary bodies need the spark-avro package; add it with --packages, or use JSON bodies"
        )


def _unwrap_nullable(schema: Schema) -> Schema:
    if type_name(schema) != "union":
        return schema
    branches = non_null_branches(schema)
    return branches[0] if len(branches) == 1 else branches


def _fields(schema: Schema) -> list[dict]:
    """Return a record's fields, or one nullable field per branch for a union of records."""
    if type_name(schema) == "record":
        return schema["fields"]
    if type_name(schema) != "union" or any(
        type_name(branch) != "record" for branch in schema
    ):
        raise ValueError(f"expected a record or a union of records, not {schema}")
    return [
        {"name": branch["name"], "type": ["null", branch], "default": None}
        for branch in schema
    ]
