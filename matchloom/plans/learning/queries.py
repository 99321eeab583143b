"""Rating, clustering and prediction models trained on match history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.models import groups, impact, ratings, standing, styles, winning
from matchloom.models.recommendations import recommend_champions
from matchloom.operators.catalog import ROSTER_LAYOUT
from matchloom.plans.common import HISTORY_END, read_pairs
from matchloom.sources.inputs import read_table


def premade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that regularly queue together, whether or not they are registered as a club."""
    return groups.find_premade_groups(read_pairs(spark, data_dir, ROSTER_LAYOUT))


def club_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each club from its matches against other clubs, adjusting for opponent strength."""
    return ratings.compute_club_strength(
        read_pairs(spark, data_dir, ratings.CLUBS_LAYOUT)
    )


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ratings per account, adjusting for teammate and opponent strength."""
    return ratings.compute_player_ratings(read_pairs(spark, data_dir, ROSTER_LAYOUT))


def win_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent match's winner from its state at 15 minutes, using a model trained on older matches."""
    return winning.predict_winners(
        read_pairs(spark, data_dir, standing.GAME_STATE_LAYOUT), HISTORY_END
    )


def contribution_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit contribution score weights based on how strongly each team metric predicts a win."""
    return winning.fit_contribution_weights(
        read_pairs(spark, data_dir, winning.MEASURES_LAYOUT)
    )


def player_impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in team win probability attributed to each player in each match."""
    return impact.compute_player_impact(
        read_pairs(spark, data_dir, impact.IMPACT_LAYOUT)
    )


def position_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer positions from participant statistics, for recent matches and wherever the position is missing."""
    return styles.infer_positions(
        read_pairs(spark, data_dir, styles.POSITION_LAYOUT), HISTORY_END
    )


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight play styles using their per-minute metrics."""
    return styles.cluster_play_styles(read_pairs(spark, data_dir, styles.STYLE_LAYOUT))


def champion_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed champions to each player using collaborative filtering."""
    return recommend_champions(
        read_table(spark, data_dir, "player_events"), HISTORY_END
    )
