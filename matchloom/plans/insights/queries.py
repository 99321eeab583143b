"""Comparative statistics for champions and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.analytics import champions, players
from matchloom.operators.catalog import ROSTER_LAYOUT
from matchloom.operators.profiles import RECORD_LAYOUT
from matchloom.plans.common import read_pairs
from matchloom.sources.inputs import read_table


def champion_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's pick rate, win rate and pick rate trend per month and position."""
    return champions.champion_meta(read_pairs(spark, data_dir, champions.PICKS_LAYOUT))


def lane_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion with each lane opponent by wins and early-game gold."""
    return champions.lane_matchups(read_pairs(spark, data_dir, champions.DUELS_LAYOUT))


def frequent_item_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each champion's frequent item combinations and their win rates."""
    return champions.frequent_item_builds(
        read_pairs(spark, data_dir, champions.BUILDS_LAYOUT)
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling ten-match win rate and KDA, plus its current streak, after every match."""
    return players.player_form(read_pairs(spark, data_dir, RECORD_LAYOUT))


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten registered users by KDA per season, region and position."""
    pairs = read_pairs(spark, data_dir, players.LEADERBOARD_LAYOUT)
    return players.season_leaderboard(pairs, read_table(spark, data_dir, "players"))


def spider_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account's profile metrics to percentiles within its position and season to scale its radar chart."""
    return players.radar_chart_percentiles(
        read_pairs(spark, data_dir, players.PERCENTILES_LAYOUT)
    )


def duo_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of frequent teammates when playing together and separately."""
    return players.duo_synergy(read_pairs(spark, data_dir, ROSTER_LAYOUT))
