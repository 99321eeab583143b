"""Test topic message, roster line and dump line decoding against plain Python reference decoders."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from matchloom.domain import DOWNLOAD_STATUSES, FAILURE_REASONS, SERVERS
from matchloom.jobs.files import split_dump
from matchloom.plans.messages import queries
from matchloom.sources.inputs import read_lines_as_raw_records
from tests.builders import add_file, read_rows
from tests.compare import assert_same_rows

# Synthetic records, most of them intentionally malformed.
REQUEST = {"riotId": " a#é😀", "server": "KR", "userId": "", "puuid": {"string": ""}}
STATUS = {
    "riotId": "a#b",
    "server": "RU",
    "status": "FAILED",
    "timestamp": -1,
    "failureReason": {"FailureReason": "TIMEOUT"},
}
EDGE_CASE_VALUES = [
    None,
    1,
    1.0,
    True,
    "kr",
    "5",
    [],
    {},
    {"string": None},
    {"string": 1},
    {"FailureReason": "x"},
]
EDGE_CASE_VALUES += [{"string": "x", "other": 1}, '{"string": "x"}']
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r",
    b"\x0c",
    b"\xff",
    b"null",
    b"[]",
    b"{}",
    b'{"riotId": "\xed\xa0\x80"}',
    b"BYTIME \xc3",
]
DOCUMENTS = [
    *("{é😀﻿}".encode(encoding) for encoding in ("utf-16", "utf-16-le")),
    *("﻿﻿{😀}".encode(encoding) for encoding in ("utf-16-le", "utf-16-be")),
    ("x😀" * 100_000).encode("utf-16"),
    *[b"", b"\xff\xfe", b"\xff\xfe\xfe\xff"],
    *[b"\xff\xfe{", b"\xff\xfe\x00\xd8", b"\x00\xdcx\x00", b"\xfe\xff\xd8\x00\x00x"],
]


def make_json_variants(record):
    """Return JSON variants of a record: intact, padded, truncated, and with each field missing or set to edge cases."""
    mutated_records = [
        {**record, name: value}
        for name in (*record, "extra")
        for value in EDGE_CASE_VALUES
    ]
    incomplete_records = [
        {name: value for name, value in record.items() if name != missing_field}
        for missing_field in record
    ]
    valid_json = json.dumps(record, ensure_ascii=False).encode()
    field_variants = [
        json.dumps(item).encode() for item in mutated_records + incomplete_records
    ]
    return [
        valid_json,
        b" " + valid_json + b"\r",
        valid_json + b"x",
        valid_json[:-1],
        *field_variants,
    ]


def make_edge_case_records():
    bodies = (
        make_json_variants(REQUEST)
        + make_json_variants(STATUS)
        + MALFORMED_PAYLOADS[1:]
    )
    headers = [b"\0\0\0\0\x04", b"\0\0\0\0\x05", b"\0\0\0\x01\x0a"]
    frames = [header + body for header in headers for body in bodies]
    frames += [None, b"\0\0\0\0", b"\x01\0\0\0\x05{}", b"\0\xff\xff\xff\xff{}"]
    archive = {"matchId": "m😀", "POSTMATCH": "ÿþ{\0", "BYTIME": ""}
    texts = [document.decode("latin-1") for document in DOCUMENTS] + [
        "Ā\0",
        "\ud800\0",
        "\\\udc00",
        "😀",
        "\\ud800",
    ]
    dump_lines = [json.dumps({**archive, "BYTIME": text}).encode() for text in texts]
    lines_by_kind = {
        "topic": frames,
        "roster": make_json_variants(REQUEST) + MALFORMED_PAYLOADS,
        "dump": dump_lines
        + make_json_variants(archive)
        + make_json_variants({"matchId": "m", "data": "BYTIME"})
        + MALFORMED_PAYLOADS,
    }
    return [
        {
            "record_id": index * 1_000,
            "source_kind": kind,
            "source_name": f"{kind}-{index % 2}",
            "record_key": [b"user", None, b"\xff", b""][index % 4],
            "record_bytes": line,
        }
        for index, (kind, line) in enumerate(
            (kind, line) for kind in lines_by_kind for line in lines_by_kind[kind]
        )
    ]


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, tmp_path_factory, large_sample_dir):
    if request.param == "sample":
        return large_sample_dir
    records_dir = tmp_path_factory.mktemp("records")
    add_file(records_dir, "raw_records", make_edge_case_records())
    return str(records_dir)


def read_raw_records(data_dir, source_kind):
    rows = [
        row
        for row in read_rows(data_dir, "raw_records")
        if row["source_kind"] == source_kind
    ]
    return sorted(rows, key=lambda row: row["record_id"])


def try_decode_utf8(data):
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


def try_parse_json_object(data):
    try:
        value = json.loads(try_decode_utf8(data) or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_valid_optional(value, branch, allowed=None):
    if value is None:
        return True
    is_wrapped = (
        isinstance(value, dict)
        and list(value) == [branch]
        and isinstance(value[branch], str)
    )
    return is_wrapped and (allowed is None or value[branch] in allowed)


def request_fault(body, required_fields=("riotId", "server", "userId")):
    if body is None:
        return "bad_json"
    if not all(isinstance(body.get(name), str) for name in required_fields):
        return "missing_field"
    if body["server"] not in SERVERS:
        return "bad_server"
    return None if is_valid_optional(body.get("puuid"), "string") else "bad_puuid"


def unwrap_union(value):
    return next(iter(value.values())) if value else None


def decode_message(message, key):
    null_fields = [None] * 6
    if len(message or b"") < 5:
        return "too_short", None, *null_fields
    schema_id = int.from_bytes(message[1:5], "big")
    body = try_parse_json_object(message[5:])
    if message[0] or schema_id not in (4, 5, 266):
        return "bad_magic" if message[0] else "unknown_schema", schema_id, *null_fields
    if schema_id != 4 and not request_fault(body):
        return (
            "ok",
            schema_id,
            body["userId"],
            body["riotId"],
            body["server"],
            unwrap_union(body.get("puuid")),
            None,
            None,
        )
    if (
        schema_id == 4
        and not request_fault(body, ("riotId", "server"))
        and body.get("status") in DOWNLOAD_STATUSES
        and type(body.get("timestamp")) is int
        and is_valid_optional(
            body.get("failureReason"), "FailureReason", FAILURE_REASONS
        )
    ):
        account_fields = (
            try_decode_utf8(key),
            body["riotId"],
            body["server"],
            unwrap_union(body.get("puuid")),
        )
        return (
            "ok",
            schema_id,
            *account_fields,
            body["status"],
            unwrap_union(body.get("failureReason")),
        )
    return "bad_body", schema_id, *null_fields


def test_topic_decoding_matches_reference(spark, data_dir):
    records = read_raw_records(data_dir, "topic")
    expected = [
        (row["record_id"], *decode_message(row["record_bytes"], row["record_key"]))
        for row in records
    ]
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(queries.topic_decode_job(spark, data_dir).collect(), expected)


def test_roster_parsing_matches_reference(spark, data_dir):
    expected, line_numbers = [], Counter()
    for row in read_raw_records(data_dir, "roster"):
        source_name = row["source_name"]
        body = try_parse_json_object(row["record_bytes"])
        line_numbers[source_name] += 1
        error = (
            request_fault(body)
            if (row["record_bytes"] or b"").strip(b" \t\r")
            else "blank"
        )
        values = (
            [None] * 4
            if error
            else [
                body["riotId"],
                body["server"],
                body["userId"],
                unwrap_union(body.get("puuid")),
            ]
        )
        expected.append(
            (source_name, line_numbers[source_name], error or "ok", *values)
        )
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(queries.roster_load_job(spark, data_dir).collect(), expected)


def recover_utf16_text(text):
    try:
        data = text.encode("latin-1")
        return data.decode(
            "utf-16" if data[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-16-le"
        )
    except (AttributeError, UnicodeError):
        return None


def test_dump_recovery_matches_reference(spark, data_dir):
    expected = []
    for row in read_raw_records(data_dir, "dump"):
        body = try_parse_json_object(row["record_bytes"])
        if body is None:
            expected.append((row["record_id"], "skipped", None, None, None))
            continue
        texts = [
            recover_utf16_text(body.get(data_type))
            for data_type in ("POSTMATCH", "BYTIME")
        ]
        outcome = (
            "game"
            if "data" in body
            else "undecodable" if None in texts else "recovered"
        )
        match_id = body["matchId"] if isinstance(body.get("matchId"), str) else None
        expected.append(
            (
                row["record_id"],
                outcome,
                match_id,
                *(texts if outcome == "recovered" else [None, None]),
            )
        )
    assert len({row[1] for row in expected}) == 4
    assert_same_rows(queries.dump_recovery_job(spark, data_dir).collect(), expected)


def test_dump_split_counts_match_reference(spark, data_dir):
    groups = defaultdict(list)
    for row in read_raw_records(data_dir, "dump"):
        line = row["record_bytes"] or b""
        groups[
            row["source_name"],
            "archive" if b"POSTMATCH" in line or b"BYTIME" in line else "regular",
        ].append(line)
    expected = [
        (
            *key,
            len(lines),
            sum(map(len, lines)),
            sum(try_decode_utf8(line) is None for line in lines),
        )
        for key, lines in groups.items()
    ]
    assert_same_rows(queries.dump_line_split(spark, data_dir).collect(), expected)


def test_split_dump_writes_valid_utf8(spark, tmp_path, output):
    (tmp_path / "dump.txt").write_bytes(b"BYTIME \xff\nother\n")
    split_dump(read_lines_as_raw_records(spark, str(tmp_path / "dump.txt")), output)
    for kind, text in (("archive", "BYTIME �\n"), ("regular", "other\n")):
        assert (
            "".join(
                path.read_text("utf-8")
                for path in Path(output).glob(f"lines/*/kind={kind}/part-*")
            )
            == text
        )


def test_read_lines_preserves_bytes_and_order_across_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "61",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [
        [b"", b"", b"\xff\r", b"line %d" % index][index % 4] for index in range(150)
    ] + [b""] * 130
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_bytes(b"\n".join(lines) + b"\n")
    rows = read_lines_as_raw_records(spark, str(tmp_path)).collect()
    assert len({(row.source_name, row.record_id) for row in rows}) == len(rows)
    assert [
        row.record_bytes
        for row in sorted(rows, key=lambda row: (row.source_name, row.record_id))
    ] == lines * 2
