"""Tests for the streaming gate that blocks concurrent downloads per user. All users and accounts are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchloom.operators import skew
from matchloom.plans.backfill import queries
from matchloom.plans.index import load_sql_statements
from matchloom.sources.outputs import read_output
from matchloom.streaming import state
from matchloom.streaming.gate import QUERY_NAME, OpenDownload, read_open_downloads
from tests.builders import add_file, to_epoch_seconds
from tests.compare import assert_matches_sql
from tests.odd_tables import make_edge_case_tables

LOGS = {"download_requests": "requested_at", "download_statuses": "logged_at"}
START = datetime(2024, 8, 5)


def request(offset, second, user="u", puuid="p1"):
    fields = {
        "requested_at": START + timedelta(seconds=second),
        "riot_id": "a#b",
        "server": "KR",
        "puuid": puuid,
    }
    return "download_requests", {"log_offset": offset, "user_id": user, **fields}


def status(offset, second, status_value, user="u"):
    fields = {
        "logged_at": START + timedelta(seconds=second),
        "riot_id": "other#name",
        "status": status_value,
    }
    return "download_statuses", {"log_offset": offset, "user_id": user, **fields}


SCENARIO_EVENTS = [
    request(1, 0, puuid=None),
    status(1, 1, "COMPLETED"),
    request(2, 2),
    request(3, 2),
    request(4, 3, user="other"),
    status(2, 4, "PROCESSING"),
    request(5, 900, puuid=None),
    status(3, 900, "FAILED"),
    request(6, 901),
]
EXPECTED_DECISIONS = [
    (1, "u", "not_found", None, None, 0),
    (2, "u", "planned", None, 3, 2),
    (3, "u", "blocked", 2, None, 0),
    (4, "other", "planned", None, None, 2),
    (5, "u", "blocked", 2, None, 0),
    (6, "u", "planned", None, None, 2),
]


@pytest.fixture
def deliver(spark, run, inbox, monkeypatch):
    """Return a function that appends events to their logs, resumes the stream and returns all decisions so far."""
    monkeypatch.setattr(queries, "fresh_run", lambda *_: run)

    def process_events(events):
        for log_name in LOGS:
            add_file(
                inbox,
                log_name,
                [row for name, row in reversed(events) if name == log_name],
            )
        return queries.live_download_gate_job(spark, inbox)

    return process_events


@pytest.fixture
def one_new_match(inbox):
    listing = {
        "puuid": "p1",
        "game_start": to_epoch_seconds("2024-08-02"),
        "queue_id": 420,
        "match_type": "ranked",
    }
    add_file(inbox, "players", [])
    add_file(
        inbox,
        "match_listings",
        [{**listing, "match_id": "new"}, {**listing, "match_id": "known"}],
    )
    add_file(inbox, "match_status", [{"match_id": "known"}])


@pytest.mark.usefixtures("one_new_match")
@pytest.mark.parametrize("cuts", [(), (3, 7)])
def test_repeat_request_is_blocked_until_open_download_closes(
    spark, run, deliver, cuts
):
    for start, end in zip((0, *cuts), (*cuts, None)):
        decisions_df = deliver(SCENARIO_EVENTS[start:end])
    assert sorted(decisions_df.collect()) == EXPECTED_DECISIONS
    assert sorted(read_open_downloads(spark, run).collect()) == [("other", 4), ("u", 6)]
    statuses_df = read_output(spark, f"{run.output}/statuses").select(
        "request_offset", "status"
    )
    assert sorted(statuses_df.collect()) == [
        (1, "FAILED"),
        (2, "PROCESSING"),
        (4, "PROCESSING"),
        (6, "PROCESSING"),
    ]
    assert sorted(
        row.request_offset
        for row in read_output(spark, f"{run.output}/windows").collect()
    ) == [2, 4, 6]


@pytest.mark.usefixtures("one_new_match")
def test_late_records_are_processed_on_arrival(deliver):
    deliver([request(1, 50)])
    decisions_df = deliver([request(2, 10), status(1, 20, "COMPLETED"), request(3, 30)])
    outcomes = [row[2:5] for row in sorted(decisions_df.collect())]
    assert outcomes == [
        ("planned", None, 1),
        ("blocked", 1, None),
        ("planned", None, None),
    ]


@pytest.mark.usefixtures("one_new_match")
def test_state_store_retains_only_users_with_open_downloads(spark, run, deliver):
    def read_state_user_ids():
        return sorted(
            row.user_id
            for row in state.read_states(
                spark, run, QUERY_NAME, OpenDownload()
            ).collect()
        )

    deliver(
        [
            request(1, 0),
            request(2, 0, user="other"),
            status(1, 1, "FAILED", user="never asked"),
        ]
    )
    assert read_state_user_ids() == ["other", "u"]
    deliver(
        [
            status(2, 2, "COMPLETED"),
            request(3, 3, user="quick"),
            status(3, 4, "COMPLETED", user="quick"),
        ]
    )
    assert read_state_user_ids() == ["other"]
    assert (
        deliver([request(4, 5)]).filter("log_offset = 4").first().outcome == "planned"
    )


def test_incremental_run_with_crash_matches_single_pass_on_edge_cases(
    inbox, deliver, crash_after, monkeypatch
):
    monkeypatch.setattr(state, "STRETCH_RECORDS", 1)
    monkeypatch.setattr(skew, "_crowded", lambda df, keys: F.lit(True))
    tables = make_edge_case_tables(seed=7)
    for name in ("players", "match_listings", "match_status"):
        add_file(inbox, name, tables[name])
    events = [(log_name, row) for log_name in LOGS for row in tables[log_name]]
    events.sort(
        key=lambda event: (event[1][LOGS[event[0]]], event[0], event[1]["log_offset"])
    )
    deliver(events[:170])
    with crash_after(4):
        deliver(events[170:])
    assert_matches_sql(
        deliver([]), load_sql_statements()["live_download_gate_job"], inbox
    )
