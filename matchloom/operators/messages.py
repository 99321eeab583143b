"""JSON encoding and decoding of request and status records, for framed topic messages and roster file lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.avro import schema_error
from matchloom.functions.avro_json import to_avro_json, with_json_record
from matchloom.functions.columns import first_failed_rule, aliased
from matchloom.functions.encodings import decode_utf8
from matchloom.functions.frames import frame, frame_body, frame_error, frame_schema_id
from matchloom.operators.skew import with_row_number, offset_block
from matchloom.sources.registry import (
    FEED_SCHEMAS,
    LOG_FIELDS,
    REQUEST_TOPIC,
    STANDARD_IDS,
    STATUS_TOPIC,
)

REQUEST_COLUMNS = ["riot_id", "server", "user_id", "puuid"]
STATUS_COLUMNS = [*REQUEST_COLUMNS, "status", "timestamp_ms", "failure_reason"]

# Some producers write epoch seconds instead of milliseconds. Read as milliseconds, this threshold falls in 1973.
_MAX_EPOCH_SECONDS = 99_999_999_999


def decode_messages(
    messages: DataFrame,
    request_schema_ids: Collection[int] = STANDARD_IDS[REQUEST_TOPIC],
    status_schema_ids: Collection[int] = STANDARD_IDS[STATUS_TOPIC],
) -> DataFrame:
    """Decode `record_bytes` using the schema ID in each frame, adding `kind`, `outcome` and the `STATUS_COLUMNS`.

    The outcome is `ok`, a framing error or `bad_body`; the decoded columns are null unless it is `ok`.
    For status records, `user_id` comes from the message's `record_key`.
    """
    schema_id = frame_schema_id("record_bytes")
    kind = F.when(schema_id.isin(*request_schema_ids), "request").when(
        schema_id.isin(*status_schema_ids), "status"
    )
    records = messages.withColumns({"schema_id": schema_id, "kind": kind})
    for name, topic in (("request", REQUEST_TOPIC), ("status", STATUS_TOPIC)):
        body = F.when(F.col("kind") == name, decode_utf8(frame_body("record_bytes")))
        records = with_json_record(records, name, body, FEED_SCHEMAS[topic])
    error = F.coalesce(
        frame_error("record_bytes", [*request_schema_ids, *status_schema_ids]),
        first_failed_rule(bad_body="request_fault IS NULL OR status_fault IS NULL"),
    )
    return _select_with_outcome(
        records,
        error,
        [*messages.columns, "schema_id", "kind"],
        riot_id="coalesce(request.riotId, status.riotId)",
        server="coalesce(request.server, status.server)",
        user_id="coalesce(request.userId, try_validate_utf8(string(record_key)))",
        puuid="coalesce(request.puuid, status.puuid)",
        status="status.status",
        timestamp_ms="status.timestamp",
        failure_reason="status.failureReason",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number raw lines within each file, returning `file_name`, a 1-based `line_no` and `record_bytes`."""
    numbered = with_row_number(
        lines, ["source_name"], ["record_id"], offset_block("record_id"), "line_no"
    )
    return numbered.selectExpr("source_name AS file_name", "line_no", "record_bytes")


def decode_roster_lines(lines: DataFrame) -> DataFrame:
    """Number raw lines and validate them against the request schema, adding `outcome` and the `REQUEST_COLUMNS`."""
    lines = number_lines(lines)
    records = with_json_record(
        lines, "request", decode_utf8("record_bytes"), FEED_SCHEMAS[REQUEST_TOPIC]
    )
    line_error = first_failed_rule(
        blank=r"string(record_bytes) RLIKE r'[^ \t\r]'",
        bad_json="request IS NOT NULL",
        missing_field="request.riotId IS NOT NULL AND request.server IS NOT NULL AND request.userId IS NOT NULL",
    )
    values = {
        column: f"request.{field}"
        for field, column in LOG_FIELDS[REQUEST_TOPIC].items()
    }
    return _select_with_outcome(
        records, F.coalesce(line_error, "request_fault"), lines.columns, **values
    )


def _select_with_outcome(
    records: DataFrame, error: Column, keep: list[str], **values: str
) -> DataFrame:
    """Select the `keep` columns, `outcome` and the `values` expressions, which are null unless the outcome is `ok`."""
    with_outcome = records.withColumn("outcome", F.coalesce(error, F.lit("ok")))
    value_exprs = [
        f"IF(outcome = 'ok', {value}, NULL) AS {name}" for name, value in values.items()
    ]
    return with_outcome.selectExpr(*keep, "outcome", *value_exprs)


def with_status_record(statuses: DataFrame) -> DataFrame:
    """Add a `record` struct in the status feed's format, normalizing timestamps in seconds to milliseconds."""
    timestamp_ms = (
        f"epoch_time * IF(epoch_time BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, 1000, 1)"
    )
    fields = {**LOG_FIELDS[STATUS_TOPIC], "timestamp": timestamp_ms}
    return statuses.withColumn("record", F.struct(*aliased(**fields)))


def validate_statuses(statuses: DataFrame) -> DataFrame:
    """Validate statuses against their schema, adding a `reason` such as `bad_server` or `bad_reason` (null if valid)."""
    error = schema_error("record", FEED_SCHEMAS[STATUS_TOPIC])
    validated = with_status_record(statuses).withColumn("reason", error).drop("record")
    return validated.replace("bad_failureReason", "bad_reason", "reason")


def encode_statuses(
    statuses: DataFrame, schema_id: int = STANDARD_IDS[STATUS_TOPIC][-1]
) -> DataFrame:
    """Encode valid statuses as messages, with the unframed user ID as `key` and the framed record as `value`."""
    value = frame(schema_id, to_avro_json("record", FEED_SCHEMAS[STATUS_TOPIC]))
    message_columns = aliased(
        topic=F.lit(STATUS_TOPIC), key="binary(user_id)", value=value
    )
    return with_status_record(statuses).select("log_offset", *message_columns)
