"""Per-match statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.analytics import matches
from matchloom.jobs.matches import store_gold_series, store_player_stats
from matchloom.jobs.publish import publish_match_stats
from matchloom.operators import match_stats
from matchloom.operators.gold import GOLD_LAYOUT, summarize_gold
from matchloom.plans.common import read_pairs
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table
from matchloom.sources.outputs import read_output


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write metrics per player and match, then return the stored rows."""
    output = new_scratch_path(spark, "player-stats")
    store_player_stats(read_table(spark, data_dir, "match_envelopes"), output)
    return match_stats.player_match_stats(
        read_output(spark, f"{output}/player_match_stats")
    ).drop("month")


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and objectives per team and match."""
    teams = match_stats.build_team_rows(
        read_pairs(spark, data_dir, match_stats.TEAM_LAYOUT)
    )
    detail_columns = (
        "damage_dealt_to_buildings",
        "damage_dealt_to_elite_monsters",
        "legendary_items",
    )
    return teams.drop("month", "game_start", *detail_columns)


def game_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata and totals for each match."""
    return match_stats.build_game_rows(
        read_pairs(spark, data_dir, match_stats.GAME_LAYOUT)
    )


def match_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's team and match contribution shares, each team's dominance, and the predicted winner."""
    return match_stats.match_contribution(
        read_pairs(spark, data_dir, match_stats.CONTRIBUTION_LAYOUT)
    )


def gold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-second gold time series for every player and team, then return a summary of each series."""
    output = new_scratch_path(spark, "gold")
    store_gold_series(read_table(spark, data_dir, "match_envelopes"), output)
    return summarize_gold(read_output(spark, f"{output}/gold"))


def gold_lead_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the winning team's gold lead over each match, including lead changes and comebacks."""
    return matches.gold_lead_swings(read_pairs(spark, data_dir, GOLD_LAYOUT))


def first_objective_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per season of teams that take the first building, dragon or void monster."""
    return matches.first_objective_value(
        read_pairs(spark, data_dir, matches.FIRST_OBJECTIVE_LAYOUT)
    )


def match_stats_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Summary and a Contribution record per match and return their values unpivoted by team and metric."""
    output = new_scratch_path(spark, "match-feed")
    publish_match_stats(read_table(spark, data_dir, "match_envelopes"), output)

    def build_stack_args(team_id: int) -> str:
        dominance = f"map('dominance', stats.Contribution.dominance['{team_id}'])"
        return f"{team_id}, team{team_id}Id, coalesce(stats.Summary.team{team_id}Metrics, {dominance})"

    return (
        read_output(spark, f"{output}/feed")
        .selectExpr(
            "matchId AS match_id",
            "kind",
            f"stack(2, {build_stack_args(100)}, {build_stack_args(200)}) AS (team_id, club_id, metrics)",
        )
        .selectExpr("*", "explode(metrics) AS (metric, amount)")
        .select("match_id", "team_id", "metric", "kind", "club_id", "amount")
    )
