"""Queries that decode, publish, load, export and recover messages and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.columns import aliased, union_all
from matchloom.functions.encodings import decode_utf16
from matchloom.functions.metrics import array_sum
from matchloom.jobs.files import export_log, load_rosters, recover_dump, split_dump
from matchloom.jobs.publish import publish_feeds, publish_statuses
from matchloom.operators.messages import REQUEST_COLUMNS, decode_messages
from matchloom.operators.skew import with_row_number, offset_block
from matchloom.operators.wire import REJECTED_TOPIC, decode_feed
from matchloom.plans.common import fresh_run
from matchloom.session import materialize, new_scratch_path
from matchloom.sources.inputs import (
    filter_raw_records,
    read_table,
    read_tables,
    stream_table,
)
from matchloom.sources.outputs import read_output
from matchloom.sources.registry import FEED_SCHEMAS, STATUS_TOPIC
from matchloom.sources.topics import get_earliest_records, read_topic
from matchloom.streaming.downloads import decode_topic
from matchloom.streaming.replay import replay_log
from matchloom.streaming.topics import (
    check_frames,
    publish_topics,
    read_replica,
    replicate_topics,
)


def topic_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of the envelope log."""
    return get_earliest_records(read_table(spark, data_dir, "match_envelopes"))


def topic_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the envelope log as JSON Lines and return each exported record with its payload size and hash."""
    output = new_scratch_path(spark, "export")
    export_log(read_table(spark, data_dir, "match_envelopes"), output)
    return read_output(spark, f"{output}/export").selectExpr(
        "* EXCEPT (payload)",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def topic_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of framed messages and return each message's outcome and decoded fields."""
    run = fresh_run(spark, "decode")
    decode_topic(
        filter_raw_records(stream_table(spark, data_dir, "raw_records"), "topic"), run
    )
    records = _union_outputs_with_outcome(
        spark, run.output, requests="ok", statuses="ok"
    )
    fields = ["user_id", "riot_id", "server", "puuid", "status", "failure_reason"]
    return records.select("record_id", "outcome", "schema_id", *fields)


def status_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish status records as framed messages and return each record's outcome and message fields."""
    output = new_scratch_path(spark, "statuses")
    publish_statuses(read_table(spark, data_dir, "download_statuses"), output)
    messages = read_output(spark, f"{output}/messages").toDF(
        "log_offset", "topic", "record_key", "record_bytes"
    )
    published = decode_messages(messages).selectExpr(
        "log_offset",
        "'published' AS outcome",
        "user_id AS record_key",
        "hex(substring(record_bytes, 1, 5)) AS header_hex",
        "riot_id",
        "status",
        "timestamp_ms",
        "puuid",
        "failure_reason",
    )
    return union_all(
        published,
        read_output(spark, f"{output}/rejected").selectExpr(
            "log_offset", "reason AS outcome"
        ),
    )


def json_feed_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all ten feeds through framed JSON and return record and byte counts per topic and outcome.

    Rows with a null schema ID count the records rejected before publishing.
    """
    output = new_scratch_path(spark, "feeds")
    tables = read_tables(
        spark,
        data_dir,
        "download_requests",
        "download_statuses",
        "match_envelopes",
        "players",
    )
    publish_feeds(*tables, output)
    messages = read_output(spark, f"{output}/messages")
    decoded = [
        decode_feed(messages.filter(F.col("topic") == topic), topic).drop("record")
        for topic in FEED_SCHEMAS
    ]
    rejected = messages.filter(F.col("topic") == REJECTED_TOPIC).selectExpr(
        "json_tuple(string(value), 'topic', 'reason') AS (topic, outcome)"
    )
    return (
        union_all(*decoded, rejected)
        .groupBy("topic", "schema_id", "outcome")
        .agg(
            *aliased(
                records="count(*)", message_bytes="coalesce(sum(length(value)), 0)"
            )
        )
    )


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statuses and pairs to partitioned topics, then consume and return the published messages."""
    run = fresh_run(spark, "topics")
    publish_topics(
        *(
            stream_table(spark, data_dir, log)
            for log in ("download_statuses", "match_envelopes")
        ),
        run,
    )
    array_schema = "array<struct<kills bigint>>"
    struct_schema = "struct<kills bigint>"
    archived_result = F.from_json(
        decode_utf16(f"record.{RESULT}"), f"participants {array_schema}"
    )
    columns_by_topic = {
        STATUS_TOPIC: aliased(status="record.status"),
        "match-to-store": aliased(stats=archived_result.participants),
        "match-player-data": aliased(
            stats=F.from_json("record.data", f"player {array_schema}").player
        ),
        "match-team-data": aliased(
            stats=F.from_json("record.data", f"team {array_schema}").team
        ),
        "match-game-data": aliased(
            stats=F.array(F.from_json("record.data", f"team {struct_schema}").team)
        ),
    }

    def consume_topic(topic: str) -> DataFrame:
        decoded = decode_feed(read_topic(spark, f"{run.output}/topics", topic), topic)
        metadata_columns = aliased(
            record_key="string(key)",
            partition_no="`partition`",
            partition_offset="`offset`",
        )
        return decoded.select(
            F.lit(topic).alias("topic"), *metadata_columns, *columns_by_topic[topic]
        )

    messages = union_all(*map(consume_topic, columns_by_topic)).selectExpr(
        "* EXCEPT (stats)", f"{array_sum('stats.kills')} AS kills"
    )
    key_columns = ["topic", "record_key"]
    order_column = "partition_offset"
    numbered = with_row_number(
        materialize(messages),
        key_columns,
        [order_column],
        offset_block(order_column),
        "key_seq",
    )
    return numbered.select(
        *key_columns, "key_seq", "partition_no", order_column, "status", "kills"
    )


def topic_replica_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all partitioned topics in three runs, compacting statuses, and return the replica's messages."""
    run = fresh_run(spark, "replica")
    arrival_run = F.expr(
        "1 + int(date(appended_at) >= DATE '2024-10-01') + int(date(appended_at) >= DATE '2025-01-01')"
    )
    for run_no, messages in enumerate(
        replay_log(read_table(spark, data_dir, "wire_messages"), arrival_run, 3),
        start=1,
    ):
        replicate_topics(messages, run, run_no=run_no)
    digests = aliased(key_hex="hex(record_key)", value_sha256="sha2(record_bytes, 256)")
    replica = read_replica(spark, run.output)
    return replica.select(
        "topic", "partition_no", "partition_offset", "message_id", "run_no", *digests
    )


def frame_schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed topic messages against the schema registry and return each message's schema status."""
    run = fresh_run(spark, "frames")
    messages = stream_table(spark, data_dir, "wire_messages")
    check_frames(messages, lambda: read_table(spark, data_dir, "wire_schemas"), run)
    rejected = read_output(spark, f"{run.output}/quarantine").withColumnRenamed(
        "reason", "outcome"
    )
    outcomes = union_all(read_output(spark, f"{run.output}/accepted"), rejected)
    return outcomes.select(
        "message_id", "topic", "outcome", "schema_id", "schema_topic", "current_id"
    )


def roster_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load roster files as download requests and return each line's outcome and, if accepted, its request."""
    output = new_scratch_path(spark, "rosters")
    load_rosters(
        filter_raw_records(read_table(spark, data_dir, "raw_records"), "roster"), output
    )
    return _union_outputs_with_outcome(spark, output, requests="ok").select(
        "file_name", "line_no", "outcome", *REQUEST_COLUMNS
    )


def dump_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split mixed dumps into archive and non-archive lines by marker and return counts per file and line type."""
    output = new_scratch_path(spark, "dump-split")
    split_dump(
        filter_raw_records(read_table(spark, data_dir, "raw_records"), "dump"), output
    )
    return read_output(spark, f"{output}/counts")


def dump_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover archived documents from mixed dumps and return each line's outcome and recovered text."""
    output = new_scratch_path(spark, "dump-recovery")
    recover_dump(
        filter_raw_records(read_table(spark, data_dir, "raw_records"), "dump"), output
    )
    return _union_outputs_with_outcome(
        spark, output, archive="recovered", games="game"
    ).selectExpr(
        "record_id",
        "outcome",
        "coalesce(matchId, match_id) AS match_id",
        f"{RESULT} AS result_text",
        f"{TIMELINE} AS timeline_text",
    )


def _union_outputs_with_outcome(
    spark: SparkSession, output: str, **outcome_of_table: str
) -> DataFrame:
    """Union the named outputs, each tagged with its `outcome`, with quarantined rows tagged with their reason."""
    accepted = [
        read_output(spark, f"{output}/{name}").withColumn("outcome", F.lit(outcome))
        for name, outcome in outcome_of_table.items()
    ]
    return union_all(
        *accepted,
        read_output(spark, f"{output}/quarantine").withColumnRenamed(
            "reason", "outcome"
        ),
    )
