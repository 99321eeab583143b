"""Tests for the command-line interface."""

import inspect
import json
from datetime import datetime

import pytest

from matchloom.cli import main
from matchloom.commands import JOBS
from matchloom.plans.index import discover_queries
from matchloom.sources.outputs import read_output
from matchloom.sources.topics import MESSAGE_SCHEMA
from tests.builders import MATCH, USER, add_file, result, timeline
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", JOBS)
def test_job_signature_accepts_declared_inputs_and_options(name):
    job = JOBS[name]
    inspect.signature(job.run).bind(*job.inputs, "output", **dict.fromkeys(job.options))


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_query_command_writes_output(spark, odd_dir, output):
    main(["query", "queue_depth", "--data", odd_dir, "--output", output])
    assert read_output(spark, output).count() == 15


def test_streaming_job_applies_cli_options(spark, odd_dir, output, tmp_path):
    path_args = [
        "--data",
        odd_dir,
        "--output",
        output,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(
        [
            "plan-backfill",
            *path_args,
            "--lower-month",
            "202503",
            "--include-lower-month",
        ]
    )
    assert {row.month for row in read_output(spark, f"{output}/windows").collect()} == {
        "2025-03",
        "2025-04",
    }


def test_invalid_month_fails_argument_parsing(capsys, output):
    with pytest.raises(SystemExit):
        main(
            [
                "queue-windows",
                "--data",
                "anywhere",
                "--output",
                output,
                "--lower-month",
                "202413",
            ]
        )
    assert "not a month" in capsys.readouterr().err


def test_order_dependent_job_rejects_files_per_batch(capsys, output):
    with pytest.raises(SystemExit):
        main(
            [
                "pair-matches",
                "--output",
                output,
                "--checkpoint",
                output,
                "--files-per-batch",
                "1",
            ]
        )
    assert "unrecognized arguments" in capsys.readouterr().err


def test_load_rosters_reads_files_from_directory(spark, output, tmp_path):
    # A synthetic request, followed by a blank line and a deliberately truncated line.
    line = json.dumps({"riotId": "a#b", "server": "KR", "userId": "u"})
    (tmp_path / "rosters").mkdir()
    (tmp_path / "rosters" / "club.txt").write_bytes(
        f"{line}\r\n\r\n{line[:9]}\n{line}".encode()
    )
    main(["load-rosters", "--files", str(tmp_path / "rosters"), "--output", output])
    assert sorted(
        row.line_no for row in read_output(spark, f"{output}/requests").collect()
    ) == [1, 4]
    quarantine_df = read_output(spark, f"{output}/quarantine").select(
        "line_no", "reason"
    )
    assert_same_rows(quarantine_df.collect(), [(2, "blank"), (3, "bad_json")])


def test_decode_topic_reads_directory_and_resumes_after_crash(
    spark, output, tmp_path, crash_after
):
    # A synthetic request and a deliberately truncated message.
    request = (
        b"\0\0\0\0\x05"
        + json.dumps({"riotId": "a#b", "server": "KR", "userId": "u"}).encode()
    )
    command = [
        "decode-topic",
        "--topic",
        str(tmp_path),
        "mixed",
        "--output",
        output,
        "--checkpoint",
        f"{output}-state",
    ]
    for partition in range(2):
        messages = [
            (None, request, partition, 0, None),
            (None, request[:3], partition, 1, None),
        ]
        spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(
            str(tmp_path / "mixed"), mode="append"
        )
        with crash_after(2):
            main(command)
        main(command)
    assert sorted(
        row.record_id for row in read_output(spark, f"{output}/requests").collect()
    ) == [0, 1]
    assert [
        row.reason for row in read_output(spark, f"{output}/quarantine").collect()
    ] == ["too_short"] * 2


def test_result_and_timeline_fetched_in_separate_runs_are_paired(spark, tmp_path):
    data_dir, fetched_dir, paired_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("data", "fetched", "paired", "state")
    )
    task = {"queue_name": "match", "user_id": USER, "puuid": "p1", "match_id": MATCH}
    attempt = {"attempt_no": 1, "sent_at": datetime(2024, 10, 2), "http_status": 200}
    missing_types = []
    for task_id, data_type, document in (
        (9, "POSTMATCH", result()),
        (1, "BYTIME", timeline()),
    ):
        add_file(
            data_dir,
            "queue_tasks",
            [{**task, "task_id": task_id, "data_type": data_type}],
        )
        add_file(
            data_dir,
            "fetch_attempts",
            [{**attempt, "task_id": task_id, "body": json.dumps(document)}],
        )
        main(["publish-fetched", "--data", data_dir, "--output", fetched_dir])
        main(
            [
                "pair-matches",
                "--envelopes",
                f"{fetched_dir}/envelopes",
                "--output",
                paired_dir,
                "--checkpoint",
                checkpoint_dir,
            ]
        )
        main(["list-refetch", "--output", paired_dir, "--checkpoint", checkpoint_dir])
        missing_types.append(
            [
                row.missing_type
                for row in read_output(spark, f"{paired_dir}/refetch").collect()
            ]
        )
    assert missing_types == [["BYTIME"], []]
    assert read_output(spark, f"{paired_dir}/pairs").select(
        "result_offset", "timeline_offset"
    ).collect() == [(1, 2)]


def test_answer_reads_uses_stored_catalog(spark, odd_dir, output, tmp_path):
    main(
        [
            "index-catalog",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "catalog"),
            "--buckets",
            "2",
        ]
    )
    add_file(
        tmp_path,
        "catalog_calls",
        [{"call_id": 1, "call_type": "lookup", "match_id": "KR_0000000099"}],
    )
    main(
        [
            "answer-reads",
            "--data",
            str(tmp_path),
            "--catalog",
            str(tmp_path / "catalog"),
            "--output",
            output,
        ]
    )
    assert [
        row.outcome for row in read_output(spark, f"{output}/answers").collect()
    ] == ["not_found"]
