"""Test topic frame validation against the schema registry and payload schema drift. All data is synthetic."""

import json

from matchloom.cli import main
from matchloom.operators import schema_check
from matchloom.operators.drift import detect_schema_drift, profile_payload_fields
from matchloom.operators.schema_check import classify_frames
from matchloom.sources.inputs import read_table, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.topics import check_frames
from tests.builders import add_file, envelope, to_epoch_seconds, table
from tests.compare import get_final_plan

SCHEMAS = [(1, "a", "old"), (2, "a", "new"), (3, "b", "new"), (2**32 - 1, "a", "new")]
REGISTRY = [
    {"schema_id": schema_id, "topic": topic, "schema_json": schema_json}
    for schema_id, topic, schema_json in SCHEMAS
]


def message(message_id, record_bytes, topic="a"):
    return {"message_id": message_id, "topic": topic, "record_bytes": record_bytes}


def frame_message(schema_id, body=b""):
    return b"\0" + schema_id.to_bytes(4, "big") + body


def collect_schema_drift(spark, payloads_by_month):
    envelopes = [
        envelope(0, payload, None, obtained_at=to_epoch_seconds(f"{month}-01"))
        for month, payloads in payloads_by_month.items()
        for payload in payloads
    ]
    return {
        row[1:3]: row[3:]
        for row in detect_schema_drift(
            profile_payload_fields(table(spark, "match_envelopes", envelopes))
        ).collect()
    }


def test_classifies_frames_with_and_without_broadcast(spark, settings, monkeypatch):
    latest_id = 2**32 - 1
    cases = [
        (None, "a", ("broken", None, None, latest_id)),
        (b"\0\0\0\0", "a", ("broken", None, None, latest_id)),
        (b"\1\0\0\0\2", "a", ("broken", None, None, latest_id)),
        (frame_message(9), "a", ("unknown", 9, None, latest_id)),
        (frame_message(3), "a", ("foreign", 3, "b", latest_id)),
        (frame_message(3), "unregistered", ("foreign", 3, "b", None)),
        (frame_message(1, b"\xff"), "a", ("older", 1, "a", latest_id)),
        (frame_message(2), "a", ("current", 2, "a", latest_id)),
        (frame_message(latest_id), "a", ("current", latest_id, "a", latest_id)),
    ]
    messages_df = table(
        spark,
        "wire_messages",
        [message(message_id, *case[:2]) for message_id, case in enumerate(cases)],
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for can_broadcast in (True, False):
        monkeypatch.setattr(schema_check, "fits_broadcast", lambda df: can_broadcast)
        classified_df = classify_frames(
            messages_df, table(spark, "wire_schemas", REGISTRY)
        )
        assert [row[-4:] for row in sorted(classified_df.collect())] == [
            case[2] for case in cases
        ]
        assert (
            "Exchange hashpartitioning(schema_id" in get_final_plan(classified_df)
        ) != can_broadcast


def test_newly_registered_schema_takes_effect_in_next_batch(spark, run, inbox):
    def read_registry_then_register_schema():
        registry_df = read_table(spark, inbox, "wire_schemas")
        add_file(
            inbox, "wire_schemas", REGISTRY[1:2] if registry_df.count() == 1 else []
        )
        return registry_df

    add_file(inbox, "wire_schemas", REGISTRY[:1])
    for message_id in range(2):
        add_file(
            inbox, "wire_messages", [message(message_id, frame_message(2, b"body"))]
        )
    check_frames(
        stream_table(spark, inbox, "wire_messages", files_per_batch=1),
        read_registry_then_register_schema,
        run,
    )
    add_file(inbox, "wire_messages", [message(2, frame_message(1))])
    main(
        [
            "check-frames",
            "--data",
            inbox,
            "--output",
            run.output,
            "--checkpoint",
            run.checkpoint,
        ]
    )
    quarantined_df, accepted_df = (
        read_output(spark, f"{run.output}/{name}")
        for name in ("quarantine", "accepted")
    )
    assert quarantined_df.select("reason", "record_bytes").collect() == [
        ("unknown", frame_message(2, b"body"))
    ]
    assert sorted(accepted_df.select("outcome", "body").collect()) == [
        ("current", b"body"),
        ("older", b""),
    ]


def test_detects_added_removed_and_retyped_fields_across_empty_month(spark):
    payloads_by_month = {
        "2024-01": [
            '{"a": 1, "b": [{"c": null}, {"c": 1.5}, []]}',
            '{"a": 1e999, "gone": true}',
            '{"a": 1} {}',
        ],
        "2024-02": ["[1]", '{"a": ', None],
        "2024-04": ['{"a": {"hidden": 1}, "a": 2, "b": [{"c": "x"}], "n\\u00e9w": {}}']
        * 2,
        "2024-05": ["{}"],
    }
    drift = collect_schema_drift(spark, payloads_by_month)
    assert {
        path: row for (month, path), row in drift.items() if month == "2024-01"
    } == {
        "$.a": (2, ["number"], [], "baseline"),
        "$.b": (1, ["array"], [], "baseline"),
        "$.b[]": (1, ["array", "object"], [], "baseline"),
        "$.b[].c": (1, ["null", "number"], [], "baseline"),
        "$.gone": (1, ["boolean"], [], "baseline"),
    }
    assert {
        path: row for (month, path), row in drift.items() if month == "2024-04"
    } == {
        "$.a": (2, ["number"], ["number"], "same"),
        "$.b": (2, ["array"], ["array"], "same"),
        "$.b[]": (2, ["object"], ["array", "object"], "retyped"),
        "$.b[].c": (2, ["string"], ["null", "number"], "retyped"),
        "$.gone": (0, [], ["boolean"], "vanished"),
        "$.néw": (2, ["object"], [], "new"),
    }
    assert [
        row[-1]
        for (month, _), row in drift.items()
        if month not in ("2024-01", "2024-04")
    ] == ["vanished"] * 5


def test_handles_deep_nesting_and_path_like_keys(spark):
    nested_json = '{"d": ' + "[" * 150 + '"x"' + "]" * 150 + "}"
    drift = collect_schema_drift(
        spark,
        {
            "2024-01": [
                nested_json,
                json.dumps({"a.b": 1, "a": {"b": "x"}, "": {"two words": 10**40}}),
            ]
        },
    )
    assert drift["2024-01", "$.d" + "[]" * 150][:2] == (1, ["string"])
    assert drift["2024-01", "$.a.b"][:2] == (1, ["number", "string"])
    assert drift["2024-01", "$..two words"][:2] == (1, ["number"])
