"""Tests for the feed wire format, validated against the Apache Avro library bundled with Spark."""

import json
import re
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchloom.functions.avro import (
    non_null_branches,
    to_parser_schema,
    has_spark_avro,
    type_name,
    spark_type,
)
from matchloom.functions.avro_json import to_avro_json, with_json_record
from matchloom.jobs.files import export_feed, load_feed
from matchloom.jobs.publish import publish_feeds
from matchloom.operators.dumps import recover_records
from matchloom.operators.wire import (
    REJECTED_TOPIC,
    decode_feed,
    encode_feed,
    feed_to_log_table,
)
from matchloom.plans.index import load_sql_statements
from matchloom.plans.messages.queries import json_feed_exchange
from matchloom.sources.inputs import read_lines_as_raw_records, read_table, read_tables
from matchloom.sources.outputs import read_output
from matchloom.sources.registry import FEED_SCHEMAS, STANDARD_REGISTRY, Registry
from matchloom.sources.topics import MESSAGE_SCHEMA, read_topic
from matchloom.streaming.aggregates import keep_latest_status
from matchloom.streaming.runner import StreamRun
from tests.builders import read_rows
from tests.compare import assert_same_rows, run_sql


def as_avro_json(value, schema):
    """Convert a collected value to Avro's JSON encoding. NaN is not representable, so it becomes None."""
    avro_type = type_name(schema)
    if value is None:
        return None
    if avro_type == "record":
        return {
            field["name"]: as_avro_json(value[field["name"]], field["type"])
            for field in schema["fields"]
        }
    if avro_type == "union":
        branch, *other_branches = non_null_branches(schema)
        if other_branches:
            (branch,) = (record for record in schema if value[record["name"]])
            value = value[branch["name"]]
        tag = (
            branch
            if isinstance(branch, str)
            else f"{branch.get('namespace', '')}.{branch['name']}".lstrip(".")
        )
        return {tag: as_avro_json(value, branch)}
    if avro_type == "bytes":
        return value.decode("latin-1")
    return None if value != value else value


def round_trip_with_java_avro(spark, text, schema):
    """Decode and re-encode a JSON body with Apache Avro. Avro cannot parse NaN, so a sentinel is substituted."""
    text = text.replace('"NaN"', "-0.5")
    avro = spark._jvm.org.apache.avro
    java_schema = avro.Schema.Parser().parse(json.dumps(schema))
    decoder = avro.io.DecoderFactory.get().jsonDecoder(java_schema, text)
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().jsonEncoder(java_schema, buffer)
    avro.generic.GenericDatumWriter(java_schema).write(
        avro.generic.GenericDatumReader(java_schema).read(None, decoder), encoder
    )
    encoder.flush()
    return bytes(buffer.toByteArray()).replace(b":-0.5", b':"NaN"')


def parse_json_as_float32(text):
    """Parse JSON, rounding floats to the single precision declared by the schemas."""
    return json.loads(text, parse_float=lambda number: float(np.float32(number)))


def frame_message(schema_id, body):
    return b"\0" + schema_id.to_bytes(4, "big") + body


def record_schema(name, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


@pytest.fixture(scope="module")
def messages(spark, odd_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("feeds"))
    tables = read_tables(
        spark,
        odd_dir,
        "download_requests",
        "download_statuses",
        "match_envelopes",
        "players",
    )
    publish_feeds(*tables, output)
    return read_output(spark, f"{output}/messages")


def test_boundary_values_match_apache_avro_and_round_trip(spark):
    schema = record_schema(
        "Extremes",
        small="int",
        large="long",
        flag="boolean",
        real="double",
        text=["string", "null"],
        data="bytes",
        series={"type": "map", "values": {"type": "array", "items": "float"}},
    )
    values = [
        (0, 0, False, 0.0, None, b"", {}),
        (-(2**31), -(2**63), True, -1e300, "", b"\xff\0", {"": []}),
        (2**31 - 1, 2**63 - 1, True, 0.1, "é😀" * 9_000, b"x" * 64, {"a": [0.5] * 200}),
        *(
            (sign * 64, sign * 2**bits, False, 1.0, "x", b"x" * 63, {"b": [1.0]})
            for sign in (1, -1)
            for bits in (13, 55, 62)
        ),
    ]
    records_df = spark.createDataFrame(values, spark_type(schema)).select(
        F.struct("*").alias("record")
    )
    encoded_df = records_df.withColumn("body", to_avro_json("record", schema))
    for row in with_json_record(encoded_df, "back", "body", schema).collect():
        assert json.loads(
            round_trip_with_java_avro(spark, row.body, schema)
        ) == as_avro_json(row.record, schema)
        assert row.back == row.record


@pytest.mark.parametrize("topic", FEED_SCHEMAS)
def test_feed_decodes_and_round_trips_through_apache_avro(spark, messages, topic):
    schema_id, schema = STANDARD_REGISTRY.newest(topic)
    rows = decode_feed(messages.filter(F.col("topic") == topic), topic).collect()
    assert {(row.schema_id, row.outcome) for row in rows} == {(schema_id, "ok")}
    samples = rows[:: len(rows) // 8 + 1]
    reencoded = [
        (
            frame_message(
                schema_id,
                round_trip_with_java_avro(spark, row.value[5:].decode(), schema),
            ),
        )
        for row in samples
    ]
    java_rows = decode_feed(
        spark.createDataFrame(reencoded, "value binary"), topic
    ).collect()
    for java_row, sample in zip(java_rows, samples, strict=True):
        assert parse_json_as_float32(java_row.value[5:]) == parse_json_as_float32(
            sample.value[5:]
        )
    assert [as_avro_json(row.record, schema) for row in java_rows] == [
        as_avro_json(row.record, schema) for row in samples
    ]


@pytest.mark.parametrize(
    "topic", ["download-status", "match-to-store", "stats-player", "stats-match"]
)
def test_feed_round_trips_through_json_lines(spark, messages, output, topic):
    published_df = messages.filter(F.col("topic") == topic)
    export_feed(published_df, f"{output}/exported", topic)
    load_feed(
        read_lines_as_raw_records(spark, f"{output}/exported/lines"),
        f"{output}/loaded",
        topic,
    )
    assert read_output(spark, f"{output}/loaded/quarantine").isEmpty()
    loaded_df = read_output(spark, f"{output}/loaded/messages")
    before, after = (
        sorted(
            json.dumps(json.loads(row.value[5:]), sort_keys=True)
            for row in df.collect()
        )
        for df in (published_df, loaded_df)
    )
    assert before == after

    schema = FEED_SCHEMAS[topic]
    lines = [
        row.line.replace('"NaN"', "null")
        for row in read_output(spark, f"{output}/exported/lines").collect()
    ]
    actual = [parse_json_as_float32(line) for line in lines]
    expected = [
        as_avro_json(row.record, schema)
        for row in decode_feed(loaded_df, topic).collect()
    ]
    assert sorted(json.dumps(record, sort_keys=True) for record in actual) == sorted(
        json.dumps(record, sort_keys=True) for record in expected
    )


def test_recovers_result_text_from_exported_archive(spark, messages, output):
    archive_df = messages.filter("topic = 'match-to-store'")
    export_feed(archive_df, output, "match-to-store")
    recovered_df = recover_records(
        read_lines_as_raw_records(spark, f"{output}/lines")
    ).select("match_id", "result_text")
    records = [
        row.record for row in decode_feed(archive_df, "match-to-store").collect()
    ]
    assert_same_rows(
        recovered_df.collect(),
        [(record.matchId, record.POSTMATCH.decode("utf-16")) for record in records],
    )


def test_every_envelope_round_trips_or_is_rejected(spark, odd_dir, messages):
    envelopes_df = read_table(spark, odd_dir, "match_envelopes").withColumn(
        "log_offset", F.lit(0)
    )
    published_df = messages.filter("topic = 'match-data'").withColumn(
        "log_offset", F.lit(0)
    )
    decoded_df = feed_to_log_table(
        decode_feed(published_df, "match-data"), "match-data"
    )
    assert_same_rows(decoded_df.collect(), envelopes_df.dropna().collect())
    rejected = [
        json.loads(row.value)
        for row in messages.filter(F.col("topic") == REJECTED_TOPIC).collect()
    ]
    reasons = [
        record["reason"] for record in rejected if record["topic"] == "match-data"
    ]
    assert set(reasons) == {"bad_matchId", "bad_data"}
    assert len(reasons) + published_df.count() == envelopes_df.count()


def test_messages_are_written_with_zstd_and_no_topic_sort(spark, odd_dir, output):
    tables = read_tables(
        spark,
        odd_dir,
        "download_requests",
        "download_statuses",
        "match_envelopes",
        "players",
    )
    publish_feeds(*tables, output)
    files = Path(output).glob("messages/batch=0/*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(1).compression for file in files
    } == {"ZSTD"}
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and not re.search(r"topic#\d+ ASC", plan)


def test_json_feed_exchange_reconciles_record_counts(spark, odd_dir):
    def count_query_rows(query_name):
        return len(run_sql(load_sql_statements()[query_name], odd_dir)[1])

    counts_by_topic = dict(
        json_feed_exchange(spark, odd_dir).groupBy("topic").sum("records").collect()
    )
    assert counts_by_topic == {
        "download-start": len(read_rows(odd_dir, "download_requests")),
        "download-status": len(read_rows(odd_dir, "download_statuses")),
        "match-data": len(read_rows(odd_dir, "match_envelopes")),
        "match-to-store": count_query_rows("pair_latest"),
        **dict.fromkeys(
            ["match-player-data", "match-team-data", "match-game-data"],
            count_query_rows("pair_latest"),
        ),
        "stats-player": count_query_rows("player_stats_publish_job"),
        "stats-match": 2 * count_query_rows("pair_latest"),
        "stats-team-period": count_query_rows("team_period_job"),
    }


@pytest.fixture
def registry(tmp_path):
    """Build a registry with two synthetic request schema versions that use `memberId` and share a named enum."""
    server_enum = {
        "type": "enum",
        "name": "Server",
        "namespace": "test",
        "symbols": ["MOON1", "KR"],
    }
    schemas = {
        "servers/1": server_enum,
        "download-start-value/2": record_schema(
            "Start", memberId="string", riotId="string", server="test.Server"
        ),
        "download-start-value/10": record_schema(
            "Start",
            puuid=["string", "null"],
            riotId="string",
            server="test.Server",
            memberId="string",
            priority="int",
        ),
    }
    schemas["download-start-value/10"]["fields"][-1]["default"] = 1
    for name, schema in schemas.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.avsc").write_text(json.dumps(schema))
    return Registry.load(str(tmp_path), {"memberId": "userId"})


def test_decodes_each_message_with_its_writer_schema(spark, registry):
    # Synthetic messages, most of them intentionally malformed.
    old_record = {"memberId": "u", "riotId": "a#b", "server": "KR"}

    def make_body(**overrides):
        return json.dumps(old_record | overrides).encode()

    cases = {
        frame_message(2, make_body()): ("ok", ("a#b", "KR", "u", None)),
        frame_message(10, make_body(puuid={"string": "p"}, priority=7)): (
            "ok",
            ("a#b", "KR", "u", "p"),
        ),
        frame_message(2, make_body(server="MOON1")): (
            "bad_server",
            ("a#b", "MOON1", "u", None),
        ),
        frame_message(2, make_body(server="EUW1")): ("bad_body", None),
        frame_message(10, make_body()): ("bad_body", None),
        frame_message(2, make_body() + b"x"): ("bad_body", None),
        frame_message(2, make_body().replace(b"#", b"\xff")): ("bad_body", None),
        frame_message(2, make_body(riotId=5)): ("bad_body", None),
        frame_message(2, make_body()[:-3]): ("bad_body", None),
        frame_message(2, b""): ("bad_body", None),
        frame_message(3, b""): ("unknown_schema", None),
        b"\x01\0\0\0\x02": ("bad_magic", None),
        None: ("too_short", None),
    }
    raw_df = spark.createDataFrame([(value,) for value in cases], "value binary")
    decoded_df = decode_feed(raw_df, "download-start", registry)
    assert {
        row.value: (row.outcome, row.record) for row in decoded_df.collect()
    } == cases


def test_encodes_messages_with_latest_registered_schema(spark, registry):
    record_expr = "named_struct('riotId', 'a#b', 'server', 'KR', 'userId', 'u', 'puuid', string(NULL))"
    message = encode_feed(
        spark.sql(f"SELECT 'u' AS key, {record_expr} AS record"),
        "download-start",
        registry,
    ).first()
    body = b'{"puuid":null,"riotId":"a#b","server":"KR","memberId":"u","priority":1}'
    assert tuple(message) == ("download-start", b"u", frame_message(10, body))


def test_apache_avro_parses_every_schema(spark):
    colour_enum = {"type": "enum", "name": "Colour", "symbols": ["RED"]}
    for schema in [
        *FEED_SCHEMAS.values(),
        record_schema("Twice", one=colour_enum, other=["null", colour_enum]),
    ]:
        java_schema = spark._jvm.org.apache.avro.Schema.Parser().parse(
            to_parser_schema(schema)
        )
        assert [field.name() for field in java_schema.getFields()] == spark_type(
            schema
        ).names


def test_binary_encoding_round_trips_or_raises_without_spark_avro(spark, messages):
    binary_registry = replace(STANDARD_REGISTRY, binary=True)
    records_df = decode_feed(
        messages.filter("topic = 'download-status'"), "download-status"
    ).select("key", "record")
    if has_spark_avro():
        decoded_df = decode_feed(
            encode_feed(records_df, "download-status", binary_registry),
            "download-status",
            binary_registry,
        )
        assert_same_rows(
            decoded_df.select("key", "record").collect(), records_df.collect()
        )
    else:
        with pytest.raises(RuntimeError, match="spark-avro"):
            encode_feed(records_df, "download-status", binary_registry)


def test_streaming_job_reads_from_topic(spark, tmp_path):
    def make_status_message(offset, status):
        record = {
            "riotId": "a#b",
            "server": "KR",
            "puuid": None,
            "status": status,
            "timestamp": 5,
            "failureReason": None,
        }
        value = frame_message(4, json.dumps(record).encode())
        return (
            b"user",
            value,
            3,
            offset,
            datetime(2024, 9, 8, 0, 30, 0, 1, timezone.utc),
        )

    messages_df = spark.createDataFrame(
        [make_status_message(8, "COMPLETED"), make_status_message(7, "PROCESSING")],
        MESSAGE_SCHEMA,
    )
    messages_df.write.parquet(str(tmp_path / "download-status"))
    assert read_topic(
        spark, str(tmp_path), "download-status"
    ).first().logged_at == datetime(2024, 9, 8, 0, 30, 0, 1)

    stream_df = read_topic(spark, str(tmp_path), "download-status", streaming=True)
    run = StreamRun(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    keep_latest_status(
        feed_to_log_table(decode_feed(stream_df, "download-status"), "download-status"),
        run,
    )
    assert read_output(spark, f"{run.output}/latest").select(
        "user_id", "status"
    ).collect() == [("user", "COMPLETED")]
