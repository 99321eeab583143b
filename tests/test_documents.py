"""Tests for strict parsing, pruning and archiving of match documents."""

import json
import random

import pytest

from matchloom.domain import OBJECTIVE_EVENTS, RESULT
from matchloom.functions.json_text import is_object, parse_object
from matchloom.operators import documents
from matchloom.operators.documents import (
    FULL_LAYOUT,
    MINIMAL_LAYOUT,
    Layout,
    parse_usable_halves,
)
from matchloom.plans.pairing.queries import (
    archive_encode,
    envelope_quarantine,
    pair_latest,
    reduce_documents,
)
from tests.builders import envelope, result, read_rows, table, timeline

# Synthetic JSON strings, most of them deliberately malformed.
VALID_JSON_OBJECTS = [
    '{"a": [1]}',
    ' \n{"a": [1], "b": {"c": [[]]}}\r\t',
    '{"a": [0], "a": [1]}',
    '{"a": [1], "A": "x"}',
]
INVALID_JSON_OBJECTS = [
    *[None, "", " ", "null", "1", '"a"', '[{"a": [1]}]'],
    *[
        '{"a": [1]',
        '{"a": [1],}',
        '{"a": [1,]}',
        "{'a': [1]}",
        "{a: [1]}",
        '﻿{"a": [1]}',
    ],
    *[
        '{"a": [1], "b": NaN}',
        '{"a": [1], "b": 01}',
        '{"a": [1], "b": "\t"}',
        '{"a": [1], "b": "\\x"}',
    ],
    *[
        '{"a": [1]}' + suffix
        for suffix in (
            "x",
            " 1",
            ",",
            "}",
            "]",
            "]}",
            "{}",
            ",{}",
            ",null",
            ",null]}",
            "\0",
            "\f",
        )
    ],
    *['{"a": [1]}' + suffix for suffix in (',"b":1', '],"b":[1', ',null],"b":[1')],
]


def test_parser_accepts_only_a_single_valid_json_object(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS], "text string"
    )
    rows = texts_df.select(
        "text", is_object("text"), parse_object("text", {"a": "array<int>"})
    ).collect()
    parsed = {row[0]: row[1:] for row in rows}
    assert parsed == {
        **dict.fromkeys(VALID_JSON_OBJECTS, (True, ([1],))),
        **dict.fromkeys(INVALID_JSON_OBJECTS, (False, None)),
    }


def test_validation_matches_python_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(13)
    events = [{"t": 1, "kind": "DRAGON", "slot": 1, "assists": [2, 3]}]
    originals = [
        envelope(0, result()),
        envelope(0, timeline({0: [1] * 10, 60: [2] * 10}, events)),
    ]
    rows = []
    for offset in range(5_000):
        row = rng.choice(originals)
        start = rng.randrange(len(row["payload"]) + 1)
        # Mutate the payload by replacing a random slice with up to two JSON characters.
        replacement = "".join(rng.choices('{}[]",:\\ -.e0x', k=rng.randint(0, 2)))
        payload = (
            row["payload"][:start]
            + replacement
            + row["payload"][start + rng.choice([0, 1, 2, 9, 10**6]) :]
        )
        rows.append({**row, "log_offset": offset, "payload": payload})

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    validated_df = documents.validate_envelopes(
        table(spark, "match_envelopes", rows), FULL_LAYOUT
    )
    rejected_offsets = {
        row.log_offset
        for row in validated_df.filter("reason = 'bad_json'")
        .select("log_offset")
        .collect()
    }
    assert rejected_offsets == {
        row["log_offset"] for row in rows if not is_json_object(row["payload"])
    }
    validated_df.write.format("noop").mode("append").save()


def test_layout_supports_custom_fields(spark):
    envelopes_df = table(
        spark,
        "match_envelopes",
        [envelope(1, result(lambda slot: {"pings": slot}, build="7.7"))],
    )
    layout = MINIMAL_LAYOUT | Layout({"build": "string"}, {"pings": "int"}, {}, {})
    row = (
        parse_usable_halves(envelopes_df, layout)
        .select("result.build", "result.participants.pings")
        .first()
    )
    assert tuple(row) == ("7.7", list(range(1, 11)))


def prune_to_schema(document, is_result):
    """Return the document with only its non-null schema fields and its objective events."""

    def select_fields(item, fields):
        return {
            name: value
            for name, value in item.items()
            if name in fields and value is not None
        }

    if is_result:
        participants = [
            select_fields(item, documents.PARTICIPANT_FIELDS)
            for item in document["participants"]
        ]
        return {
            **select_fields(document, documents.RESULT_FIELDS),
            "participants": participants,
        }
    events = [
        select_fields(item, documents.EVENT_FIELDS)
        for item in document["events"]
        if item["kind"] in OBJECTIVE_EVENTS
    ]
    return {
        "frames": [
            select_fields(item, documents.FRAME_FIELDS) for item in document["frames"]
        ],
        "events": events,
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_reduce_documents_prunes_to_schema_and_is_idempotent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = {
        row["log_offset"]: row["payload"]
        for row in read_rows(data_dir, "match_envelopes")
    }
    rows = reduce_documents(spark, data_dir).collect()
    assert len(rows) + envelope_quarantine(spark, data_dir).count() == len(payloads)
    for row in rows:
        original = json.loads(payloads[row.log_offset])
        reduced = json.loads(row.reduced)
        assert reduced == prune_to_schema(original, row.data_type == RESULT)
        if row.data_type == RESULT:
            assert (row.entries, row.events_kept, row.events_dropped) == (
                10,
                None,
                None,
            )
        else:
            assert (row.entries, row.events_kept) == (
                len(reduced["frames"]),
                len(reduced["events"]),
            )
            assert row.events_kept + row.events_dropped == len(original["events"])

    reduced_envelopes = [
        envelope(row.log_offset, row.reduced, data_type=row.data_type) for row in rows
    ]
    reduced_df = table(spark, "match_envelopes", reduced_envelopes)
    second_pass_rows = documents.reduce_documents(
        parse_usable_halves(reduced_df, FULL_LAYOUT)
    ).collect()
    assert {row.log_offset: row.reduced for row in second_pass_rows} == {
        row.log_offset: row.reduced for row in rows
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_archive_decodes_to_latest_documents_with_metrics(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = {
        row["log_offset"]: row["payload"]
        for row in read_rows(data_dir, "match_envelopes")
    }
    latest_pairs = {row.match_id: row for row in pair_latest(spark, data_dir).collect()}
    records = archive_encode(spark, data_dir).collect()
    assert sorted(record.match_id for record in records) == sorted(latest_pairs)
    for record in records:
        pair = latest_pairs[record.match_id]
        result_doc, timeline_doc = json.loads(payloads[pair.result_offset]), json.loads(
            payloads[pair.timeline_offset]
        )
        archived_result = json.loads(record.result_bytes.decode("utf-16"))
        assert prune_to_schema(archived_result, True) == prune_to_schema(
            result_doc, True
        )
        assert json.loads(record.timeline_bytes.decode("utf-16")) == prune_to_schema(
            timeline_doc, False
        )
        assert all(
            {"won", "kda", "buildingsKilled"} <= item.keys()
            for item in archived_result["participants"]
        )
        assert (record.result_head, record.timeline_head) == ("FFFE7B00", "FFFE7B00")
        assert (record.team100_id, record.team200_id) == (
            result_doc.get("team100Id"),
            result_doc.get("team200Id"),
        )
        assert record.kills == sum(item["kills"] for item in result_doc["participants"])
        assert record.frame_count == len(timeline_doc["frames"])
