"""Test ratings and clustering against reference implementations, and evaluate predictions on held-out matches."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchloom.analytics.champions import frequent_item_builds
from matchloom.analytics.players import player_form
from matchloom.domain import POSITIONS
from matchloom.models import recommendations
from matchloom.models.impact import compute_player_impact
from matchloom.models.logistic import fit_logistic
from matchloom.models.ratings import compute_club_strength
from matchloom.models.styles import infer_positions, cluster_play_styles
from matchloom.models.winning import MEASURES, predict_winners
from matchloom.operators.graph import connected_components
from matchloom.operators import skew
from matchloom.operators.documents import FULL_LAYOUT
from matchloom.operators.pairing import pair_matches
from matchloom.plans.common import HISTORY_END, read_pairs
from matchloom.plans.index import load_sql_statements
from matchloom.plans.learning import queries
from tests.builders import (
    envelope,
    make_envelopes,
    to_epoch_seconds,
    result,
    read_rows,
    table,
    timeline,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

LATER = to_epoch_seconds("2025-01-01T00:00")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_latest_results(data_dir):
    """Return the latest result for each paired match, keyed by match ID."""
    from_clause = f"({load_sql_statements()['pair_latest']}) pairs JOIN match_envelopes ON log_offset = result_offset"
    rows = run_sql(f"SELECT pairs.match_id, payload FROM {from_clause}", data_dir)[1]
    return {match_id: json.loads(payload) for match_id, payload in rows}


def read_decided_results(data_dir):
    return [
        game
        for game in read_latest_results(data_dir).values()
        if game.get("winningTeam") in (100, 200)
    ]


def make_paired_matches(spark, results):
    return pair_matches(table(spark, "match_envelopes", make_envelopes(results)))


def test_player_ratings_match_reference_elo(spark, data_dir):
    games_by_month = defaultdict(list)
    for game in read_decided_results(data_dir):
        games_by_month[f"{pd.Timestamp(game['gameStart'], unit='s'):%Y-%m}"].append(
            game
        )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, games in sorted(games_by_month.items()):
        residuals = defaultdict(list)
        for game in games:
            team_ratings = Counter()
            for p in game["participants"]:
                team_ratings[p["teamId"]] += ratings[p["puuid"]] / 5
            for p in game["participants"]:
                win_prob = 1 / (
                    1
                    + 10
                    ** (
                        (team_ratings[300 - p["teamId"]] - team_ratings[p["teamId"]])
                        / 400
                    )
                )
                residuals[p["puuid"]].append(
                    (p["teamId"] == game["winningTeam"]) - win_prob
                )
        for puuid, values in residuals.items():
            ratings[puuid] += 32 * min(len(values), 10) * float(np.mean(values))
            expected.append((puuid, month, len(values), ratings[puuid]))
    assert_same_rows(queries.player_ratings(spark, data_dir).collect(), expected)


def test_club_strength_is_unchanged_without_broadcast_joins(
    spark, odd_dir, monkeypatch
):
    pairs_df = read_pairs(spark, odd_dir, FULL_LAYOUT)
    expected = compute_club_strength(pairs_df, 3).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_same_rows(compute_club_strength(pairs_df, 3).collect(), expected)


def test_player_form_matches_sql_with_small_blocks(spark, sample_dir):
    form_df = player_form(read_pairs(spark, sample_dir, FULL_LAYOUT), block_rows=10)
    assert_matches_sql(form_df, load_sql_statements()["player_form"], sample_dir)


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(200), range(1_000, 1_050), range(2_000, 2_002)]
    edges = (
        [(n, n + 1) for n in groups[0][:-1]]
        + [(1_049, n) for n in groups[1][:-1]]
        + [(2_000, 2_001)]
    )
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], "node int, neighbour int"
    )
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == [list(group) for group in groups]


def test_frequent_itemset_counts_are_exact_for_long_item_lists(spark):
    rng = random.Random(5)
    rare_items = [
        list(range(100 * n, 100 * n + rng.choice([0, 40]))) for n in range(1, 21)
    ]
    builds = [rng.sample(range(1, 6), 3) + items for items in rare_items]
    games = [
        result(
            lambda slot, n=n: {"championId": 1, "itemIds": builds[10 * n + slot - 1]}
        )
        for n in range(2)
    ]
    counts = Counter(
        items
        for build in builds
        for size in (2, 3)
        for items in combinations(sorted(build[:3]), size)
    )
    expected = [
        (",".join(map(str, items)), count)
        for items, count in counts.items()
        if count >= 3
    ]
    assert_same_rows(
        frequent_item_builds(make_paired_matches(spark, games))
        .select("item_set", "builds")
        .collect(),
        expected,
    )


def test_contribution_weights_minimise_regularised_log_loss(spark, data_dir):
    games = read_decided_results(data_dir)

    def sum_measure(game, team, name):
        return sum(p[name] for p in game["participants"] if p["teamId"] == team)

    totals = [
        np.array(
            [[sum_measure(game, team, name) for name in MEASURES] for game in games]
        )
        for team in (100, 200)
    ]
    labels = np.array([[1 if game["winningTeam"] == 100 else -1] for game in games])
    signed_features = (
        labels * (totals[0] - totals[1]) / np.maximum(totals[0] + totals[1], 1)
    )
    rows = {
        row.measure: row
        for row in queries.contribution_weights(spark, data_dir).collect()
    }
    weights = np.array([rows[name].weight for name in MEASURES])
    gradient = 0.01 * weights - (
        signed_features.T / (1 + np.exp(signed_features @ weights))
    ).mean(axis=1)
    assert np.abs(gradient).max() < 1e-11
    assert {row.matches for row in rows.values()} == {len(games)}


def test_fit_logistic_handles_single_example_with_large_constant_feature(spark):
    model = fit_logistic(
        spark.sql("SELECT true AS won, 1e6 AS x, 0D AS zero"),
        ["x", "zero"],
        "won",
        penalty=0.5,
    )
    assert model.weights["x"] == pytest.approx(
        1e6 / (1 + np.exp(1e6 * model.weights["x"])), rel=0.1
    )
    assert model.weights["zero"] == 0


def test_win_prediction_beats_gold_leader_baseline_on_holdout(spark, large_sample_dir):
    predictions = queries.win_prediction(spark, large_sample_dir).toPandas()
    baseline_accuracy = (predictions.gold_leader == predictions.winning_team).mean()
    assert len(predictions) > 500
    assert (
        predictions.predicted_winning_team == predictions.winning_team
    ).mean() >= baseline_accuracy - 0.03
    assert (
        (predictions.p100 - (predictions.winning_team == 100)) ** 2
    ).mean() < 1 - baseline_accuracy


def test_win_prediction_scores_exactly_the_eligible_holdout_matches(spark, odd_dir):
    expected = [
        (match_id, game["winningTeam"])
        for match_id, game in read_latest_results(odd_dir).items()
        if game["winningTeam"] in (100, 200)
        and game["durationS"] > 900
        and game["gameStart"] >= LATER
    ]
    rows = queries.win_prediction(spark, odd_dir).collect()
    assert_same_rows([(row.match_id, row.winning_team) for row in rows], expected)
    assert all(0 <= row.p100 <= 1 for row in rows)


def test_win_prediction_has_no_leakage_from_late_game_or_holdout_labels(spark):
    def predict(winners, late_gold):
        rows = []
        for i, winner in enumerate(winners):
            early_gold = [600 - 200 * (i % 2)] * 5 + [500] * 5
            game = result(winningTeam=winner, gameStart=LATER - (i < 2))
            late_dragon = {"t": 901, "kind": "DRAGON", "slot": winner // 20}
            game_timeline = timeline(
                {0: [0] * 10, 900: early_gold, 901: late_gold}, [late_dragon]
            )
            rows += [
                envelope(2 * i, game, str(i)),
                envelope(2 * i + 1, game_timeline, str(i)),
            ]
        (prediction,) = predict_winners(
            pair_matches(table(spark, "match_envelopes", rows)), HISTORY_END
        ).collect()
        return prediction.p100, prediction.gold_leader

    p100, gold_leader = predict([100, 200, 100], [0] * 10)
    assert p100 > 0.5 and gold_leader == 100
    assert predict([100, 200, 200], list(range(10))) == (pytest.approx(p100), 100)
    assert predict([100, 100, 200], [0] * 10) == (0.5, 100)


def test_signed_impacts_sum_to_win_probability_swing_per_match(spark, data_dir):
    impacts = queries.player_impact_scores(spark, data_dir).toPandas()
    assert len(impacts) == 10 * len(read_latest_results(data_dir))
    assert np.isfinite(impacts.impact).all()
    net_impact = (
        (impacts.impact * np.where(impacts.team_id == 100, 1, -1))
        .groupby(impacts.match_id)
        .sum()
    )
    np.testing.assert_allclose(
        net_impact, impacts.groupby("match_id").swing_100.first(), atol=1e-6
    )


def test_win_probability_swings_beat_constant_baseline_on_holdout(spark, sample_dir):
    pairs_df = pair_matches(spark.read.parquet(f"{sample_dir}/match_envelopes.parquet"))
    train_filter = "result.gameStart < unix_date(DATE '2025-01-01') * 86400L"
    holdout_df = pairs_df.where(
        f"NOT {train_filter} AND result.winningTeam IN (100, 200)"
    ).select("match_id")
    impacts = (
        compute_player_impact(pairs_df, learn_from=train_filter)
        .where("slot = 1")
        .join(holdout_df, "match_id")
        .toPandas()
    )
    assert len(impacts) > 50
    assert (
        (0.5 + impacts.swing_100 - impacts.won) ** 2
    ).mean() < 0.6 * impacts.won.var(ddof=0)


def test_impact_is_attributed_to_gold_earners_and_objective_participants(spark):
    rows = []
    for i, (winner, earner, killer) in enumerate([(100, 1, 2), (200, 6, 7)] * 3):
        gold = [4_000 if slot == earner else 2_000 for slot in range(1, 11)]
        events = [{"t": 500, "kind": "DRAGON", "slot": killer, "assists": [killer + 1]}]
        documents = result(winningTeam=winner), timeline(
            {0: [500] * 10, 600: gold}, events
        )
        rows += [
            envelope(2 * i + j, document, str(i))
            for j, document in enumerate(documents)
        ]
    impacts_df = compute_player_impact(
        pair_matches(table(spark, "match_envelopes", rows))
    ).where("match_id = '0'")
    rows_by_slot = {row.slot: row for row in impacts_df.collect()}
    assert [slot for slot, row in rows_by_slot.items() if row.gold_impact > 0] == [1]
    assert [slot for slot, row in rows_by_slot.items() if row.objective_impact > 0] == [
        2,
        3,
    ]
    assert rows_by_slot[2].objective_impact == rows_by_slot[3].objective_impact
    assert rows_by_slot[1].swing_100 > 0.4


def test_position_inference_meets_accuracy_threshold_on_holdout(spark, sample_dir):
    predictions = (
        queries.position_inference(spark, sample_dir)
        .toPandas()
        .dropna(subset="known_position")
    )
    assert len(predictions) > 500
    assert (predictions.known_position == predictions.predicted_position).mean() >= 0.7


def test_position_inference_covers_holdout_and_unlabelled_participants(spark, odd_dir):
    expected = [
        (match_id, p["slot"], p["position"] if p["position"] in POSITIONS else None)
        for match_id, game in read_latest_results(odd_dir).items()
        for p in game["participants"]
        if game["durationS"] > 0
        and (game["gameStart"] >= LATER or p["position"] not in POSITIONS)
    ]
    rows = queries.position_inference(spark, odd_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_position for row in rows} <= set(POSITIONS)


@pytest.mark.parametrize(
    ("train_before", "position"),
    [(date(2020, 1, 1), None), (HISTORY_END, "TOP"), (HISTORY_END, "BOT")],
)
def test_position_inference_with_empty_or_single_class_training_set(
    spark, train_before, position
):
    pairs_df = make_paired_matches(
        spark, [result(lambda slot: {"position": position}), result(gameStart=LATER)]
    )
    assert {
        row.predicted_position
        for row in infer_positions(pairs_df, train_before).collect()
    } == {position}


def test_play_style_clusters_are_compact_with_exact_centroid_distances(spark, data_dir):
    feature_cols = [
        "kills",
        "deaths",
        "assists",
        "damageDealt",
        "damageDealtToBuildings",
        "minionsKilled",
    ]
    games = [
        game for game in read_latest_results(data_dir).values() if game["durationS"] > 0
    ]
    participants = pd.DataFrame(
        {**p, "minutes": game["durationS"] / 60, "matches": 1}
        for game in games
        for p in game["participants"]
    )
    totals = (
        participants.groupby("puuid")[[*feature_cols, "minutes", "matches"]]
        .sum()
        .query("matches >= 3")
    )
    rates = totals[feature_cols].div(totals.minutes, axis=0)
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)

    styles = (
        queries.play_style_clusters(spark, data_dir)
        .toPandas()
        .set_index("puuid")
        .sort_index()
    )
    assert styles.matches.to_dict() == totals.matches.to_dict()
    assert set(styles.style_id) <= set(range(8))
    assigned_distances = np.linalg.norm(
        z_scores - z_scores.groupby(styles.style_id).transform("mean"), axis=1
    )
    np.testing.assert_allclose(styles.distance, assigned_distances, atol=1e-9)
    centroids = z_scores.groupby(styles.style_id).mean().to_numpy()
    nearest_distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (z_scores.to_numpy() ** 2).sum() / 2


def test_identical_players_share_one_cluster(spark):
    assert {
        row[1:]
        for row in cluster_play_styles(
            make_paired_matches(spark, [result()] * 3)
        ).collect()
    } == {(3, 0, 0.0)}


def test_recommendations_are_unplayed_ranked_and_beat_popularity_baseline(
    spark, sample_dir
):
    played = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(sample_dir, "player_events"):
        if None not in (row["event_time"], row["player"], row["champion"]):
            (played if row["event_time"] < datetime(2025, 1, 1) else holdout)[
                row["player"]
            ].add(row["champion"])
    player_counts = Counter(
        champion for champions in played.values() for champion in champions
    )
    popular = sorted(
        player_counts, key=lambda champion: (-player_counts[champion], champion)
    )

    recs = queries.champion_recommendations(spark, sample_dir).toPandas()
    recs_by_player = dict(list(recs.sort_values("place").groupby("player")))
    assert recs_by_player.keys() == played.keys()
    hits = baseline_hits = 0
    for player, rows in recs_by_player.items():
        assert (
            list(rows.place) == [1, 2, 3, 4, 5] and rows.score.is_monotonic_decreasing
        )
        assert len(set(rows.champion) & (player_counts.keys() - played[player])) == 5
        hits += bool(holdout[player] & set(rows.champion))
        baseline_hits += bool(
            holdout[player].intersection(
                [name for name in popular if name not in played[player]][:5]
            )
        )
    assert hits > 2 * baseline_hits


def test_recommendations_are_unchanged_with_small_blocks_and_no_broadcast(
    spark, sample_dir, monkeypatch
):
    expected = (
        queries.champion_recommendations(spark, sample_dir).drop("score").collect()
    )
    monkeypatch.setattr(recommendations, "_SHELF_SIZE", 7)
    monkeypatch.setattr(recommendations, "_BROADCAST_CHAMPIONS", 0)
    assert_same_rows(
        queries.champion_recommendations(spark, sample_dir).drop("score").collect(),
        expected,
    )


def test_recommends_all_unplayed_champions_when_few_remain(spark):
    plays = [
        ("all", "a"),
        ("all", "b"),
        ("all", ""),
        ("one", "a"),
        ("one", "a"),
        (None, "c"),
        ("none", None),
    ]
    events = [
        {"event_time": datetime(2024, 1, 1), "player": player, "champion": champion}
        for player, champion in plays
    ]
    events.append(
        {"event_time": datetime(2025, 1, 1), "player": "one", "champion": "late"}
    )
    recs = recommendations.recommend_champions(
        table(spark, "player_events", events), HISTORY_END
    ).collect()
    assert_same_rows(
        [(row.player, row.champion) for row in recs], [("one", "b"), ("one", "")]
    )
    assert sorted(row.place for row in recs) == [1, 2]
