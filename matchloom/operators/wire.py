"""Serialize and deserialize feeds as framed JSON or binary Avro messages for external producers and consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.avro import (
    from_avro_bytes,
    resolve_to_reader_schema,
    schema_error,
    spark_type,
    to_avro_bytes,
)
from matchloom.functions.avro_json import to_avro_json, with_json_record
from matchloom.functions.columns import Expression, aliased, with_columns_once
from matchloom.functions.encodings import decode_utf8
from matchloom.functions.frames import frame, frame_body, frame_error, frame_schema_id
from matchloom.functions.json_text import to_json_with_nulls
from matchloom.operators.feeds import (
    build_archive_records,
    build_club_records,
    build_match_feeds,
    build_match_records,
    build_player_records,
)
from matchloom.operators.match_stats import (
    player_rows,
    build_team_rows,
    with_contribution,
)
from matchloom.operators.messages import with_status_record
from matchloom.operators.profiles import build_club_profiles
from matchloom.sources.registry import (
    ENVELOPE_TOPIC,
    FEED_SCHEMAS,
    LOG_FIELDS,
    REQUEST_TOPIC,
    STANDARD_REGISTRY,
    STATUS_TOPIC,
    Registry,
)

REJECTED_TOPIC = "rejected"


def build_log_feeds(
    requests: DataFrame, statuses: DataFrame, envelopes: DataFrame
) -> dict[str, DataFrame]:
    """Convert the three input logs to DataFrames of `log_offset`, `key` and `record`, keyed by topic."""
    keep = ["log_offset"]
    return {
        REQUEST_TOPIC: _to_keyed_records(
            requests, "user_id", keep=keep, **LOG_FIELDS[REQUEST_TOPIC]
        ),
        STATUS_TOPIC: _to_keyed_records(
            with_status_record(statuses), "user_id", "record.*", keep=keep
        ),
        ENVELOPE_TOPIC: _to_keyed_records(
            envelopes, "match_id", keep=keep, **LOG_FIELDS[ENVELOPE_TOPIC]
        ),
    }


def build_pair_feeds(enriched_pairs: DataFrame, *keep: str) -> dict[str, DataFrame]:
    """Build the four feeds with one record per pair, keyed by topic, each with the `keep` columns, `key` and `record`."""
    archive = _to_keyed_records(
        build_archive_records(enriched_pairs, *keep),
        "matchId",
        "matchId",
        "POSTMATCH",
        "BYTIME",
        keep=keep,
    )
    return {"match-to-store": archive} | {
        f"match-{name}-data": _to_keyed_records(
            feed, "matchId", "matchId", "data", keep=keep
        )
        for name, feed in build_match_feeds(enriched_pairs, *keep).items()
    }


def build_statistics_feeds(
    enriched_pairs: DataFrame, players: DataFrame
) -> dict[str, DataFrame]:
    """Build the seven feeds derived from enriched pairs as DataFrames of `key` and `record`, keyed by topic.

    Numeric fields in the schemas are not nullable, so null metrics are dropped from their maps, a null
    contribution becomes NaN, and a null winning team becomes 0.
    """

    def drop_null_values(map_col: str) -> Column:
        return F.expr(f"map_filter({map_col}, (name, value) -> value IS NOT NULL)")

    player_stats = (
        F.col("stats")
        .withField(
            "SpiderGraph.spiderGraph", drop_null_values("stats.SpiderGraph.spiderGraph")
        )
        .withField(
            "SpiderGraph.contribution",
            F.expr("coalesce(stats.SpiderGraph.contribution, double('NaN'))"),
        )
        .withField(
            "Global.contribution",
            F.expr("coalesce(stats.Global.contribution, double('NaN'))"),
        )
    )
    match_stats = F.col("stats").withField(
        "Contribution.winningTeam", F.expr("nvl(stats.Contribution.winningTeam, 0)")
    )
    for field in ("teamContribution", "matchContribution", "dominance"):
        match_stats = match_stats.withField(
            f"Contribution.{field}", drop_null_values(f"stats.Contribution.{field}")
        )

    player_records = build_player_records(
        player_rows(with_contribution(enriched_pairs)), players
    )
    match_records = build_match_records(enriched_pairs)
    club_records = build_club_records(
        build_club_profiles(build_team_rows(enriched_pairs))
    )
    return {
        **build_pair_feeds(enriched_pairs),
        "stats-player": _to_keyed_records(
            player_records,
            "record_key",
            userId="user_id",
            period="period",
            stats=player_stats,
        ),
        "stats-match": _to_keyed_records(
            match_records,
            "matchId",
            "matchId",
            "team100Id",
            "team200Id",
            stats=match_stats,
        ),
        "stats-team-period": _to_keyed_records(
            club_records,
            "teamId",
            "teamId",
            "period",
            spiderGraph=drop_null_values("spiderGraph"),
        ),
    }


def _to_keyed_records(
    rows: DataFrame,
    key: str,
    /,
    *columns: str,
    keep: Sequence[str] = (),
    **fields: Expression,
) -> DataFrame:
    return rows.select(
        *keep,
        F.col(key).alias("key"),
        F.struct(*columns, *aliased(**fields)).alias("record"),
    )


def encode_feed(
    records: DataFrame, topic: str, registry: Registry = STANDARD_REGISTRY
) -> DataFrame:
    """Serialize `key` and `record` rows to `topic`, `key` and `value` messages using the topic's latest schema.

    Records that fail schema validation are routed to `REJECTED_TOPIC` as JSON, with their original topic and the reason.
    Other columns, such as the `log_offset` that determines send order, are passed through.
    """
    fields = spark_type(FEED_SCHEMAS[topic]).names
    if records.schema["record"].dataType.names != fields:
        raise ValueError(
            f"a record of {topic} must have the fields {fields}, in that order"
        )
    schema_id, writer_schema = registry.newest(topic)
    renames = {
        feed_name: registry_name
        for registry_name, feed_name in registry.renames.items()
    }
    resolved = with_columns_once(
        records,
        written=resolve_to_reader_schema(
            F.col("record"), FEED_SCHEMAS[topic], writer_schema, renames
        ),
    )
    body = (to_avro_bytes if registry.binary else to_avro_json)(
        "written", writer_schema
    )
    message = F.when(F.isnull("reason"), frame(schema_id, body))
    rejection = to_json_with_nulls(
        F.struct(*aliased(topic=F.lit(topic), reason="reason", record="written"))
    )
    return with_columns_once(
        resolved, reason=schema_error("written", writer_schema)
    ).select(
        F.when(F.isnull("reason"), topic).otherwise(REJECTED_TOPIC).alias("topic"),
        *aliased(
            key="binary(key)", value=F.coalesce(message, rejection.cast("binary"))
        ),
        *(name for name in records.columns if name not in ("key", "record")),
    )


def decode_feed(
    messages: DataFrame, topic: str, registry: Registry = STANDARD_REGISTRY
) -> DataFrame:
    """Deserialize each message's `value` with its writer schema and resolve it to a `record` in the current feed schema.

    Supports batch and streaming input. `outcome` is `ok`, a framing error, `bad_body`, or the first field that fails
    validation against the current schema.
    """
    writer_schemas = registry.writers[topic]
    reader_schema = FEED_SCHEMAS[topic]
    decoded = messages.withColumn("schema_id", frame_schema_id("value"))
    record_candidates = []
    for schema_id, writer_schema in writer_schemas.items():
        col_name = f"written_{schema_id}"
        body = F.when(F.col("schema_id") == schema_id, frame_body("value"))
        if registry.binary:
            decoded = with_columns_once(
                decoded, **{col_name: from_avro_bytes(body, writer_schema)}
            )
            decoded = decoded.withColumn(
                f"{col_name}_fault", schema_error(col_name, writer_schema)
            )
        else:
            decoded = with_json_record(
                decoded, col_name, decode_utf8(body), writer_schema
            )
        record_candidates.append(
            F.when(
                F.isnull(f"{col_name}_fault"),
                resolve_to_reader_schema(
                    F.col(col_name), writer_schema, reader_schema, registry.renames
                ),
            )
        )
    outcome = F.coalesce(
        frame_error("value", writer_schemas),
        F.expr("IF(record IS NULL, 'bad_body', NULL)"),
        schema_error("record", reader_schema),
        F.lit("ok"),
    )
    return with_columns_once(decoded, record=F.coalesce(*record_candidates)).select(
        *messages.columns, "schema_id", outcome.alias("outcome"), "record"
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the messages rejected by `decode_feed`, with their raw bytes and failure `reason`."""
    return (
        decoded.filter("outcome != 'ok'")
        .drop("record")
        .withColumnRenamed("outcome", "reason")
    )


def feed_to_log_table(decoded: DataFrame, topic: str) -> DataFrame:
    """Convert an input topic's valid messages to the log table that jobs expect. See `undecodable` for the rest."""
    metadata_columns = {
        REQUEST_TOPIC: {"requested_at": "logged_at"},
        STATUS_TOPIC: {"logged_at": "logged_at", "user_id": decode_utf8("key")},
        ENVELOPE_TOPIC: {},
    }
    columns = {
        column: f"record.`{field}`" for field, column in LOG_FIELDS[topic].items()
    }
    return decoded.filter("outcome = 'ok'").select(
        "log_offset", *aliased(**metadata_columns[topic], **columns)
    )
