"""Validate topic message frames against a schema registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.functions.frames import frame_schema_id, has_header
from matchloom.operators.skew import fits_broadcast, lookup

IS_READABLE = "outcome IN ('current', 'older')"


def classify_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each message's `schema_id`, that schema's `schema_topic`, the message topic's `current_id`, and an `outcome`.

    A frame is `broken` if it has no complete header, `unknown` if its id is not in the registry (`schema_id`, `topic`,
    `schema_json`), and `foreign` if the id belongs to another topic. It is `current` if its schema text matches that of
    the topic's highest id, and `older` otherwise. Schema texts are compared within the registry, so only ids and topics
    are joined to the messages.
    """
    schemas = registry.selectExpr(
        "schema_id", "topic", "sha2(schema_json, 256) AS digest"
    )
    latest_schemas = schemas.groupBy("topic").agg(
        *aliased(current_id="max(schema_id)", latest="max_by(digest, schema_id)")
    )
    versions = lookup(schemas, latest_schemas, "topic").selectExpr(
        "schema_id", "topic AS schema_topic", "digest = latest AS is_current"
    )
    topics = latest_schemas.drop("latest")
    if fits_broadcast(schemas):
        versions = F.broadcast(versions)
        topics = F.broadcast(topics)

    parsed = messages.withColumn(
        "schema_id", F.when(has_header("record_bytes"), frame_schema_id("record_bytes"))
    )
    outcome = """CASE WHEN schema_id IS NULL THEN 'broken' WHEN schema_topic IS NULL THEN 'unknown'
                      WHEN schema_topic != topic THEN 'foreign' WHEN is_current THEN 'current' ELSE 'older' END"""
    joined = lookup(lookup(parsed, versions, "schema_id"), topics, "topic")
    return joined.select(
        *messages.columns,
        *aliased(outcome=outcome),
        "schema_id",
        "schema_topic",
        "current_id",
    )
