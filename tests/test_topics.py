"""Tests for publishing streams to topics and reading job inputs from topics. All messages are synthetic."""

import json
from collections import defaultdict
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from matchloom.cli import main
from matchloom.plans.index import load_sql_statements
from matchloom.plans.messages import queries
from matchloom.sources.inputs import stream_table
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.sources.topics import (
    MAX_PARTITIONS,
    MESSAGE_SCHEMA,
    sort_by_key_and_offset,
    read_topic,
)
from matchloom.streaming.runner import StreamRun
from matchloom.streaming.topics import publish_topics
from tests.builders import add_file, make_envelopes, result
from tests.compare import run_sql
from tests.odd_tables import make_edge_case_tables


def append_messages(spark, topics_dir, messages):
    rows = [
        (None, value, partition, offset, None) for partition, offset, value in messages
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(
        f"{topics_dir}/match-data", mode="append"
    )


def make_envelope_message(match_id):
    record = {
        "matchId": match_id,
        "obtainedAt": 1,
        "userId": "u",
        "puuid": "p",
        "dataType": "BYTIME",
        "data": "{}",
    }
    return b"\0\0\0\0\x06" + json.dumps(record).encode()


def test_publish_preserves_per_key_order_after_crash_and_restart(
    spark, tmp_path, monkeypatch, crash_after
):
    run = StreamRun(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    inbox = f"{tmp_path}/data"
    tables = make_edge_case_tables(seed=3)
    monkeypatch.setattr(queries, "fresh_run", lambda *_: run)
    log_tables = ("download_statuses", "match_envelopes")
    for batch_slice in (slice(120), slice(120, None)):
        for table in log_tables:
            add_file(
                inbox,
                table,
                Random(1).sample(
                    tables[table][batch_slice], len(tables[table][batch_slice])
                ),
            )
        if batch_slice.start:
            with crash_after(3):
                queries.topic_publish_job(spark, inbox)
        publish_topics(
            *(stream_table(spark, inbox, table) for table in log_tables), run
        )
    messages = queries.topic_publish_job(spark, inbox).orderBy("key_seq").collect()

    expected = defaultdict(list)
    actual = defaultdict(list)
    offsets_by_partition = defaultdict(list)
    status_sql, fanout_sql = (
        load_sql_statements()[name]
        for name in ("status_publish_job", "match_fanout_job")
    )
    published_sql = f"SELECT record_key, status FROM ({status_sql}) WHERE outcome = 'published' ORDER BY log_offset"
    for user_id, status in run_sql(published_sql, inbox)[1]:
        expected["download-status", user_id].append((status, None))
    for feed, match_id, kills in run_sql(
        f"SELECT feed, match_id, kills FROM ({fanout_sql}) ORDER BY pair_offset", inbox
    )[1]:
        expected[
            "match-to-store" if feed == "archive" else f"match-{feed}-data", match_id
        ].append((None, kills))
    for message in messages:
        actual[message.topic, message.record_key].append(
            (message.status, message.kills)
        )
        offsets_by_partition[message.topic, message.partition_no].append(
            message.partition_offset
        )
    assert actual == expected
    assert len(
        {
            (message.topic, message.record_key, message.partition_no)
            for message in messages
        }
    ) == len(expected)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    published_count = sum(message.topic == "download-status" for message in messages)
    assert published_count + read_output(spark, f"{run.output}/refused").count() == len(
        tables["download_statuses"]
    )
    with pytest.raises(ValueError, match="another number of partitions"):
        publish_topics(
            *(stream_table(spark, inbox, table) for table in log_tables),
            run,
            partitions=3,
        )


def test_rejects_out_of_order_status_for_same_user(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    inbox = f"{tmp_path}/data"
    record = {"riot_id": "a#b", "server": "KR", "status": "COMPLETED", "epoch_time": 1}
    add_file(inbox, "match_envelopes", [])
    for users_by_offset in ({5: "a"}, {3: "a", 4: "b"}):
        statuses = [
            {**record, "log_offset": offset, "user_id": user_id}
            for offset, user_id in users_by_offset.items()
        ]
        add_file(inbox, "download_statuses", statuses)
        publish_topics(
            *(
                stream_table(spark, inbox, table)
                for table in ("download_statuses", "match_envelopes")
            ),
            run,
        )
    published_df = read_topic(spark, f"{run.output}/topics", "download-status")
    assert sorted(row.key for row in published_df.collect()) == [b"a", b"b"]
    assert read_output(spark, f"{run.output}/refused").select(
        "log_offset", "reason"
    ).collect() == [(3, "out_of_order")]


def test_publish_does_not_cache_messages_or_keep_documents_in_memory(
    spark, run, inbox, monkeypatch
):
    def spy_append(table, df, batch, original_append=OutputTable.append):
        append_result = original_append(table, df, batch)
        if table.path.endswith("topics/match-to-store"):
            cached_rdds = spark.sparkContext._jsc.sc().getRDDStorageInfo()
            observed["memory"] = sum(
                rdd_info.memSize()
                for rdd_info in cached_rdds
                if "timeline" in rdd_info.name()
            )
            observed["from_cache"] = (
                "InMemoryRelation"
                in df._jdf.queryExecution().optimizedPlan().toString()
            )
            observed["files"] = [Path(urlparse(file).path) for file in df.inputFiles()]
        return append_result

    observed = {}
    monkeypatch.setattr(OutputTable, "append", spy_append)
    add_file(inbox, "download_statuses", [])
    add_file(inbox, "match_envelopes", make_envelopes([result(), result()]))
    publish_topics(
        *(
            stream_table(spark, inbox, table)
            for table in ("download_statuses", "match_envelopes")
        ),
        run,
    )
    assert read_topic(spark, f"{run.output}/topics", "match-to-store").count() == 2
    assert (observed["memory"], observed["from_cache"]) == (0, False)
    assert observed["files"] and not any(file.exists() for file in observed["files"])


def test_export_includes_all_messages_from_lagging_partition(spark, tmp_path, output):
    for positions in (
        [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0)],
        [(1, 1), (1, 2), (1, 3)],
    ):
        append_messages(
            spark,
            tmp_path,
            [
                (*position, make_envelope_message(str(position)))
                for position in positions
            ],
        )
        main(["export-envelopes", "--topics", str(tmp_path), "--output", output])
    exported_ids = [
        row.match_id for row in read_output(spark, f"{output}/export").collect()
    ]
    assert len(exported_ids) == len(set(exported_ids)) == 9


@pytest.mark.parametrize("job", ["quarantine", "pair-matches"])
def test_undecodable_messages_are_stored_with_raw_bytes(spark, tmp_path, output, job):
    malformed = {
        b"\0\0": "too_short",
        make_envelope_message("cut off")[:-4]: "bad_body",
    }
    append_messages(
        spark,
        tmp_path,
        [
            (0, offset, value)
            for offset, value in enumerate([make_envelope_message("m"), *malformed])
        ],
    )
    checkpoint_args = (
        ["--checkpoint", f"{output}-state"] if job == "pair-matches" else []
    )
    main([job, "--topics", str(tmp_path), "--output", output, *checkpoint_args])
    assert {
        row.value: row.reason
        for row in read_output(spark, f"{output}/undecodable/match-data").collect()
    } == malformed
    assert [
        row.reason for row in read_output(spark, f"{output}/quarantine").collect()
    ] == ["no_content"]


def test_read_topic_rejects_too_many_partitions(spark, tmp_path):
    append_messages(spark, tmp_path, [(MAX_PARTITIONS, 0, b"")])
    with pytest.raises(Exception, match="at most 4096 partitions"):
        read_topic(spark, str(tmp_path), "match-data").collect()


def test_each_key_is_sent_by_one_task_in_offset_order(spark):
    messages_df = spark.range(0, 500, 1, 4).selectExpr(
        "'t' AS topic",
        "binary(string(id % 7)) AS key",
        "X'00' AS value",
        "id * 37 % 500 AS log_offset",
    )
    offsets_by_key_and_task = defaultdict(list)
    for row in (
        sort_by_key_and_offset(messages_df)
        .selectExpr("key", "spark_partition_id() AS task", "log_offset")
        .collect()
    ):
        offsets_by_key_and_task[row.key, row.task].append(row.log_offset)
    assert len(offsets_by_key_and_task) == 7
    assert all(
        offsets == sorted(offsets) for offsets in offsets_by_key_and_task.values()
    )
