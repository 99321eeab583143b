"""Tests for report and lookup queries on small synthetic inputs, with hand-computed expected results."""

from datetime import datetime

import pytest

from matchloom.plans.index import discover_queries
from tests.builders import (
    MATCH,
    USER,
    add_file,
    envelope,
    make_envelopes,
    to_epoch_seconds,
    result,
    timeline,
)
from tests.compare import assert_same_rows

OTHER_MATCH = "KR_0000000002"
UNKNOWN_MATCH = "KR_0000000003"


@pytest.fixture
def query(spark, inbox):
    def run_query(name, **tables):
        for table, rows in tables.items():
            add_file(inbox, table, rows)
        return discover_queries()[name](spark, inbox)

    return run_query


def make_rows(columns, *values, **defaults):
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def matches(*pairs):
    return [
        envelope(2 * match_index + document_index, document, f"KR_{match_index:010}")
        for match_index, pair in enumerate(pairs)
        for document_index, document in enumerate(pair)
    ]


def gold(first_slot_gold):
    return [first_slot_gold] + [500] * 9


def test_request_routing(query):
    requests = make_rows(
        "log_offset riot_id server",
        (1, " a#", "RU"),
        (2, "a#b#c", "VN2"),
        (3, "a#b", "ru"),
    )
    expected = [
        (1, "europe", "europe-riotId", True, " a", ""),
        (2, "sea", "sea-riotId", False, None, None),
        (3, None, None, True, "a", "b"),
    ]
    assert_same_rows(
        query("request_routing", download_requests=requests).collect(), expected
    )


def test_task_validation_reports_first_failed_check(query):
    valid_task = {
        "region": "asia",
        "queue_name": "matchIds",
        "user_id": USER,
        "puuid": "p",
        "start_ts": 9,
        "end_ts": 0,
    }
    cases = {
        None: {},
        "bad_region": {"region": "Asia", "queue_name": None},
        "bad_queue": {"queue_name": "matches", "user_id": "x"},
        "bad_user": {"user_id": f"{USER}\n", "puuid": ""},
        "no_account": {"puuid": "", "end_ts": -1},
        "bad_window": {"start_ts": None},
        "bad_match_id": {"queue_name": "match", "match_id": "KR_1"},
    }
    tasks = [
        {**valid_task, "task_id": task_id, **overrides}
        for task_id, overrides in enumerate(cases.values())
    ]
    actual_df = query("task_validation", queue_tasks=tasks).select("task_id", "reason")
    assert_same_rows(actual_df.collect(), list(enumerate(cases))[1:])


@pytest.mark.parametrize(
    ("name", "call_type", "answers"),
    [
        ("match_status_lookup", "lookup", ("QUEUED", None)),
        ("match_rosters", "players", (["B", "a"], [])),
    ],
)
def test_catalog_lookups(query, name, call_type, answers):
    match_ids = [MATCH, OTHER_MATCH, UNKNOWN_MATCH, "kr_1"]
    actual_df = query(
        name,
        catalog_calls=make_rows(
            "call_id match_id", *enumerate(match_ids), call_type=call_type
        ),
        match_status=make_rows(
            "match_id status",
            (MATCH, "QUEUED"),
            (OTHER_MATCH, None),
            ("kr_1", "QUEUED"),
        ),
        player_match=make_rows(
            "match_id puuid", (MATCH, "a"), (MATCH, "B"), ("kr_1", "a")
        ),
    )
    outcomes = ["ok", "ok", "not_found", "invalid_id"]
    assert_same_rows(
        actual_df.collect(), zip(range(4), match_ids, outcomes, [*answers, None, None])
    )


def test_topic_head(query):
    envelopes = [
        envelope(offset, "made-up, broken payload") for offset in range(40, -9, -4)
    ]
    assert [
        row.log_offset
        for row in query("topic_head", match_envelopes=envelopes).collect()
    ] == list(range(-8, 29, 4))


def test_download_progress(query):
    planned_downloads = [
        (USER, "POSTMATCH"),
        (USER, "POSTMATCH"),
        ("other", "POSTMATCH"),
        ("other", "BYTIME"),
    ]
    tasks = make_rows(
        "user_id data_type", *planned_downloads, queue_name="match", match_id=MATCH
    )
    envelopes = [
        envelope(1, result()),
        envelope(2, result()),
        envelope(3, timeline(), user_id="other"),
    ]
    actual_df = query("download_progress", queue_tasks=tasks, match_envelopes=envelopes)
    assert_same_rows(
        actual_df.collect(), [(USER, 1, 1, "COMPLETED"), ("other", 2, 1, "PROCESSING")]
    )


def test_backfill_coverage(query):
    player_matches = [
        ("p1", MATCH),
        ("p2", MATCH),
        ("p1", OTHER_MATCH),
        ("p2", UNKNOWN_MATCH),
        ("stranger", "KR_0000000009"),
    ]
    listings = make_rows(
        "puuid match_id",
        *player_matches,
        game_start=to_epoch_seconds("2024-10-02"),
        queue_id=420,
        match_type="ranked",
    )
    players = make_rows("puuid", ["p1"], ["p2"], user_id=USER, registered=True)
    envelopes = [
        envelope(1, result()),
        envelope(2, timeline()),
        envelope(3, timeline(), OTHER_MATCH),
    ]
    actual_df = query(
        "backfill_coverage",
        match_listings=listings,
        players=players,
        match_envelopes=envelopes,
    )
    assert_same_rows(actual_df.collect(), [(USER, "2024-10", 3, 1, 1, 1, 1 / 3)])


def test_queue_backlog(query):
    dequeue_times = [
        [datetime(2024, 10, 1, 23, 0, 30)],
        [datetime(2024, 10, 2, 1)],
        [None],
    ]
    tasks = make_rows(
        "taken_at",
        *dequeue_times,
        pushed_at=datetime(2024, 10, 1, 23),
        region="sea",
        queue_name="match",
    )
    expected = [
        ("sea-match", "2024-10-01", 3, 1, 30.0, 2),
        ("sea-match", "2024-10-02", 0, 1, 7_200.0, 1),
    ]
    assert_same_rows(query("queue_backlog", queue_tasks=tasks).collect(), expected)


def test_champion_meta(query):
    mirror_match = result(lambda slot: {"championId": 1}, winningTeam=200)
    envelopes = make_envelopes(
        [
            result(gameStart=to_epoch_seconds("2024-09-30")),
            result(),
            mirror_match,
            result(winningTeam=None),
        ]
    )
    expected = [
        ("2024-09", "TOP", 1, 1, 1, 1.0, 0.5, None, 1),
        ("2024-09", "TOP", 6, 1, 0, 0.0, 0.5, None, 1),
        ("2024-10", "TOP", 1, 3, 2, 2 / 3, 0.75, 0.5, 1),
        ("2024-10", "TOP", 6, 1, 0, 0.0, 0.25, 0.5, 2),
    ]
    assert_same_rows(
        query("champion_meta", match_envelopes=envelopes)
        .filter("team_position = 'TOP'")
        .collect(),
        expected,
    )


def test_lane_matchups(query):
    envelopes = matches(
        (result(), timeline({0: gold(500), 600: gold(800), 601: gold(9_000)})),
        (result(winningTeam=200), timeline({0: gold(400)})),
        (result(durationS=599), timeline()),
        (result(lambda slot: {"position": "TOP"} if slot == 2 else {}), timeline()),
    )
    actual_df = query("lane_matchups", match_envelopes=envelopes).filter(
        "team_position = 'TOP'"
    )
    assert_same_rows(
        actual_df.collect(), [("TOP", 1, 6, 2, 1, 100.0), ("TOP", 6, 1, 2, 1, -100.0)]
    )


def test_gold_lead_swings(query):
    frames = {
        960: gold(900),
        0: gold(500),
        60: gold(300),
        120: gold(500),
        180: gold(300),
        900: gold(550),
    }
    envelopes = matches(
        (result(), timeline(frames)),
        (result(winningTeam=200), timeline({0: gold(400)})),
    )
    expected = [
        ("KR_0000000000", 400, 200, 60, 1, 50),
        ("KR_0000000001", 100, 0, None, 0, 100),
    ]
    assert_same_rows(
        query("gold_lead_swings", match_envelopes=envelopes).collect(), expected
    )


def test_first_objective_value(query):
    dragon_events = make_rows(
        "t slot", (300, 1), (100, 0), (200, 7), (200, 2), kind="DRAGON"
    )
    envelopes = matches(
        *(
            (result(), timeline(events=events))
            for events in (dragon_events, dragon_events[:1], [])
        )
    )
    actual_df = query("first_objective_value", match_envelopes=envelopes)
    assert_same_rows(actual_df.collect(), [("2024-S3", "DRAGON", 2, 1, 0.5, 250.0)])


def test_season_leaderboard(query):
    def get_slot_overrides(slot):
        return {2: {"puuid": "stand-in"}, 6: {"kills": 8}}.get(slot, {})

    players = make_rows(
        "puuid user_id",
        ("p1", "a"),
        ("p6", "b"),
        ("p2", "too few"),
        registered=True,
        server="KR",
    )
    envelopes = make_envelopes(
        [result(), result(), result(get_slot_overrides, winningTeam=200)]
    )
    expected = [
        ("2024-S3", "asia", "TOP", 1, "b", 3, 1, 7.0),
        ("2024-S3", "asia", "TOP", 2, "a", 3, 2, 5.0),
    ]
    assert_same_rows(
        query(
            "season_leaderboard", match_envelopes=envelopes, players=players
        ).collect(),
        expected,
    )


def test_duo_synergy(query):
    def make_result(index, puuids_by_slot, winner):
        return result(
            lambda slot: {"puuid": puuids_by_slot.get(slot, f"once {index} {slot}")},
            winningTeam=winner,
        )

    teammates = {1: "a", 2: "b"}
    opponents = {1: "a", 6: "b"}
    games = [
        (teammates, 100),
        (teammates, 100),
        (teammates, 200),
        (opponents, 100),
        ({1: "a"}, 200),
    ]
    envelopes = make_envelopes(
        [make_result(index, *game) for index, game in enumerate(games)]
    )
    assert_same_rows(
        query("duo_synergy", match_envelopes=envelopes).collect(),
        [("a", "b", 3, 2 / 3, 0.5, 0.0)],
    )
