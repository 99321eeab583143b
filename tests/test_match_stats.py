"""Tests for per-match metrics and feed records, using small matches with hand-computed expected values."""

import json

import pytest

from matchloom.operators.feeds import (
    build_match_feeds,
    build_match_records,
    build_player_records,
)
from matchloom.operators.gold import build_gold_series
from matchloom.operators.match_stats import (
    PLAYER_METRICS,
    enrich_participants,
    match_contribution,
    player_match_stats,
    player_rows,
)
from matchloom.operators.pairing import pair_matches
from matchloom.operators.profiles import build_profile_rows
from tests.builders import USER, envelope, result, table, timeline

EVENTS = [
    {"t": 300, "kind": "BUILDING", "lane": "TOP", "slot": 1, "assists": [5, 5]},
    {"t": 400, "kind": "DRAGON", "slot": 1, "assists": [1, 5]},
    {"t": 500, "kind": "VOID", "slot": 0},
    {"t": 600, "kind": "OTHER", "slot": 1},
]


def make_paired_match(spark, game=None, frames=None):
    envelopes = [envelope(1, game or result()), envelope(2, timeline(frames, EVENTS))]
    return pair_matches(table(spark, "match_envelopes", envelopes))


def test_player_metrics(spark):
    rows = {
        row.slot: row
        for row in player_match_stats(
            player_rows(enrich_participants(make_paired_match(spark)))
        ).collect()
    }
    assert (
        rows[1].won,
        rows[1].kda,
        rows[1].time_spent_living,
        rows[1].gold_usage,
    ) == (True, 5.0, 0.9, 0.75)
    objectives = {
        slot: (row.buildings_killed, row.buildings_assisted, row.elite_assisted)
        for slot, row in rows.items()
    }
    assert (objectives[1], objectives[5], objectives[6]) == (
        (1, 0, 1),
        (0, 1, 1),
        (0, 0, 0),
    )


def test_supports_custom_metrics_and_score_expression(spark):
    metrics = {
        **PLAYER_METRICS,
        "minionsPerMinute": "60 * p.minionsKilled / result.durationS",
    }
    assert (
        player_rows(enrich_participants(make_paired_match(spark), metrics))
        .first()
        .minions_per_minute
        == 5.0
    )
    last_player = (
        match_contribution(make_paired_match(spark), score="p.slot")
        .filter("slot = 10")
        .first()
    )
    assert last_player[3:] == (10 / 40, 10 / 55, 40 / 55, 100, 200)


@pytest.mark.parametrize(
    ("amount", "shares"), [(7, (0.2, 0.1, 0.5)), (0, (None, None, None))]
)
def test_tied_scores_give_equal_shares_and_predict_team_100(spark, amount, shares):
    game = result(lambda slot: {"damageDealt": amount, "goldEarned": amount})
    assert {
        row[3:] for row in match_contribution(make_paired_match(spark, game)).collect()
    } == {(*shares, 100, 100)}


def test_gold_series_forward_fills_between_frames(spark):
    frames = {4: [9] * 10, 0: list(range(1, 11)), 6: [99] * 10, 2: [5] * 10}
    series = build_gold_series(
        make_paired_match(spark, result(durationS=5), frames)
    ).first()
    assert series.playerGold == {
        str(slot): [slot, slot, 5, 5, 9, 9] for slot in range(1, 11)
    }
    assert series.teamGold == {
        "100": [15, 15, 25, 25, 45, 45],
        "200": [40, 40, 25, 25, 45, 45],
    }
    assert build_gold_series(
        make_paired_match(spark, result(durationS=5), frames), step_s=3
    ).first().teamGold["100"] == [15, 25]


@pytest.mark.parametrize(
    ("options", "game_key"), [({}, "team"), ({"game_key": "game"}, "game")]
)
def test_player_team_and_game_feeds_share_metadata(spark, options, game_key):
    feeds = {
        name: json.loads(df.first().data)
        for name, df in build_match_feeds(
            enrich_participants(make_paired_match(spark)), **options
        ).items()
    }
    assert (
        feeds["player"]["metadata"]
        == feeds["team"]["metadata"]
        == feeds["game"]["metadata"]
    )
    assert [player["kda"] for player in feeds["player"]["player"]] == [5.0] * 10
    assert [(team["teamId"], team["dragons"]) for team in feeds["team"]["team"]] == [
        (100, 1),
        (200, 0),
    ]
    assert list(feeds["game"]) == ["metadata", game_key]
    assert feeds["game"][game_key]["eliteMonsters"] == 2


def test_match_records_populate_only_the_struct_for_their_kind(spark):
    stats = {
        row.kind: row.stats
        for row in build_match_records(make_paired_match(spark)).collect()
    }
    assert (
        stats["Summary"].Contribution is None and stats["Contribution"].Summary is None
    )
    assert stats["Summary"].Summary.team100Metrics["eliteMonsters"] == 1
    contribution = stats["Contribution"].Contribution
    assert (contribution.winningTeam, contribution.predictedWinningTeam) == (100, 100)
    assert contribution.teamContribution == {str(slot): 0.2 for slot in range(1, 11)}
    assert contribution.matchContribution == {str(slot): 0.1 for slot in range(1, 11)}


def test_spider_graphs_have_five_shared_and_two_role_specific_axes(spark):
    players_df = table(
        spark,
        "players",
        [
            {"puuid": puuid, "user_id": USER, "registered": True}
            for puuid in ("p1", "p5")
        ],
    )
    game = result(lambda slot: {"itemIds": [3, 8, 8, 0] if slot == 1 else None})
    stats = {
        row.team_position: row.stats
        for row in build_player_records(
            build_profile_rows(make_paired_match(spark, game)), players_df
        ).collect()
    }
    shared_axes = {
        "kda": 5,
        "timeSpentLiving": 0.9,
        "visionScore": 20,
        "eliteMonsterKillsAssisted": 1,
        "goldUsage": 0.75,
    }
    top = stats["TOP"].SpiderGraph
    support = stats["UTILITY"].SpiderGraph
    assert top.spiderGraph == {
        **shared_axes,
        "buildingsKilled": 1,
        "minionsKilled": 100,
    }
    assert support.spiderGraph == {
        **shared_axes,
        "buildingsKillsAssisted": 1,
        "minionsConceded": 5,
    }
    assert (top.mostUsedItemIds, support.mostUsedItemIds) == ([8, 3], [])
    assert stats["ALL"] == (None, (5.0, 1.0, 0.2))
    assert stats["TOP"].Global is None
