"""Schema drift detection for fetched documents, whose fields the game service changes without notice.

No schema is declared here. Each payload is parsed into a variant and reduced to its shape (the set of its paths and
JSON types) before any shuffle. Most documents share a few shapes, so little more than the distinct shapes is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.domain import DATA_TYPES
from matchloom.functions.columns import aliased, union_all, with_columns_once
from matchloom.functions.json_text import is_object
from matchloom.functions.periods import month_of, utc_date
from matchloom.operators.skew import repartition_small_input
from matchloom.session import setting, stage

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_DEPTH = 1_000
_EMPTY_KINDS = "CAST(array() AS array<string>)"

_CHILDREN_SQL = """flatten(transform(walk.level, node -> IF(
    node.kind = 'object',
    transform(map_entries(CAST(node.value AS map<string, variant>)),
              member -> named_struct('path', node.path || '.' || member.key, 'value', member.value)),
    transform(CAST(node.value AS array<variant>), item -> named_struct('path', node.path || '[]', 'value', item)))))"""
_KIND_SQL = """CASE left(schema_of_variant(child.value), 2) WHEN 'BI' THEN 'number' WHEN 'ST' THEN 'string'
    WHEN 'OB' THEN 'object' WHEN 'AR' THEN 'array' WHEN 'BO' THEN 'boolean' WHEN 'VO' THEN 'null' ELSE 'number' END"""


def infer_field_types(variant_col: str) -> Column:
    """Return a sorted array of the distinct (`path`, `kind`) pairs in a variant object, where `kind` is the JSON type.

    Paths start with `$` and append `.key` for object members and `[]` for array elements. Traversal is breadth-first.
    """
    nodes_sql = f"transform({_CHILDREN_SQL}, child -> named_struct('path', child.path, 'kind', {_KIND_SQL}, 'value', child.value))"
    step_sql = f"""transform(array({nodes_sql}), nodes -> named_struct(
        'level', filter(nodes, node -> node.kind IN ('object', 'array')),
        'seen', array_union(walk.seen, transform(nodes, node -> node.kind || ' ' || node.path))))[0]"""
    initial_sql = f"""named_struct(
        'level', array(named_struct('path', '$', 'kind', 'object', 'value', {variant_col})), 'seen', {_EMPTY_KINDS})"""
    traversal_sql = f"aggregate(sequence(1, {_MAX_DEPTH}), {initial_sql}, (walk, depth) -> IF(size(walk.level) = 0, walk, {step_sql}))"
    field_sql = "named_struct('path', substr(entry, instr(entry, ' ') + 1), 'kind', substring_index(entry, ' ', 1))"
    return F.expr(f"transform(sort_array({traversal_sql}.seen), entry -> {field_sql})")


def profile_payload_fields(envelopes: DataFrame) -> DataFrame:
    """Count `documents` and collect their JSON types (`kinds`) per `data_type`, fetch `month` and `path`.

    Every JSON object payload is counted, even if it is otherwise unusable. Duplicate keys resolve to the last value.
    The root path `$` represents the document itself.
    """
    known_envelopes = repartition_small_input(
        envelopes.filter(F.col("data_type").isin(*DATA_TYPES)), "log_offset"
    )
    with setting(
        envelopes.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        parsed = with_columns_once(
            known_envelopes,
            document=F.when(is_object("payload"), F.try_parse_json("payload")),
        )
        document_shapes = parsed.filter("document IS NOT NULL").select(
            "data_type",
            *aliased(
                month=month_of(utc_date("obtained_at")),
                shape=infer_field_types("document"),
            ),
        )
        shape_counts = stage(
            document_shapes.groupBy(*document_shapes.columns)
            .count()
            .withColumn("shape_id", F.monotonically_increasing_id())
        )
    return (
        shape_counts.selectExpr(
            "* EXCEPT (shape)",
            "inline(shape || array(named_struct('path', '$', 'kind', 'object')))",
        )
        .groupBy("data_type", "month", "path", "shape_id", "count")
        .agg(*aliased(kinds="collect_set(kind)"))
        .selectExpr("*", "posexplode(kinds) AS (place, kind)")
        .groupBy("data_type", "month", "path")
        .agg(
            *aliased(
                documents="sum(IF(place = 0, count, 0))",
                kinds="sort_array(collect_set(kind))",
            )
        )
    )


def detect_schema_drift(field_profiles: DataFrame) -> DataFrame:
    """Compare each month of `profile_payload_fields` output with the previous non-empty month of the same data type.

    A path's `change` is `baseline` in the first month, and `new`, `vanished`, `retyped` or `same` in later months.
    """
    month_window = "OVER (PARTITION BY data_type ORDER BY month)"
    months = field_profiles.filter("path = '$'").selectExpr(
        "data_type",
        "month",
        f"lag(month) {month_window} IS NULL AS is_first",
        f"lead(month) {month_window} AS next_month",
    )
    current_fields = field_profiles.filter("path != '$'").join(
        months, ["data_type", "month"]
    )
    previous_fields = current_fields.selectExpr(
        "data_type", "next_month AS month", "path", "kinds AS previous_kinds"
    ).dropna()
    change = """CASE WHEN is_first THEN 'baseline' WHEN size(previous_kinds) = 0 THEN 'new'
                     WHEN size(kinds) = 0 THEN 'vanished' WHEN kinds != previous_kinds THEN 'retyped' ELSE 'same' END"""
    return (
        union_all(current_fields, previous_fields)
        .groupBy("data_type", "month", "path")
        .agg(
            *aliased(documents="coalesce(max(documents), 0)", is_first="any(is_first)"),
            *aliased(
                **{
                    name: f"coalesce(max({name}), {_EMPTY_KINDS})"
                    for name in ("kinds", "previous_kinds")
                }
            ),
        )
        .selectExpr("* EXCEPT (is_first)", f"{change} AS change")
    )
