"""Queries for monthly and seasonal user and club statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.periods import day_start_epoch
from matchloom.jobs.matches import store_player_stats
from matchloom.jobs.publish import publish_club_stats, publish_player_stats
from matchloom.jobs.refresh import USER_MONTH, refresh_monthly_stats
from matchloom.jobs.rollups import roll_up_stored
from matchloom.operators import averages, profiles
from matchloom.operators.feeds import CLUB_SPIDER_GRAPH
from matchloom.operators.match_stats import player_rows, with_contribution
from matchloom.plans.common import HISTORY_END, fresh_run, read_pairs, stream_envelopes
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_seasons, read_table, read_tables
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.streaming.pairing import keep_monthly_user_stats


def monthly_kills_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average kills per account, position, champion and month from the raw envelopes."""
    return averages.monthly_kills_average(
        player_rows(read_pairs(spark, data_dir, averages.KILLS_LAYOUT))
    )


def player_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's KDA, win rate and contribution per month and per season."""
    player_stats = player_rows(
        with_contribution(read_pairs(spark, data_dir, profiles.GLOBAL_LAYOUT))
    )
    return profiles.compute_player_global_stats(
        player_stats, read_table(spark, data_dir, "players")
    )


def player_spider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's seven spider chart metrics per period, champion and position."""
    profile_rows = profiles.build_profile_rows(
        read_pairs(spark, data_dir, profiles.SPIDER_LAYOUT)
    )
    return profiles.player_spider(profile_rows, read_table(spark, data_dir, "players"))


def most_used_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's six most-used items per period, champion and position."""
    player_stats = player_rows(read_pairs(spark, data_dir, profiles.ITEMS_LAYOUT))
    return profiles.most_used_items(
        player_stats, read_table(spark, data_dir, "players")
    )


def player_stats_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish users' Global and SpiderGraph records to two stores and return the stored records' key metrics."""
    output = new_scratch_path(spark, "player-feed")
    publish_player_stats(
        *read_tables(spark, data_dir, "match_envelopes", "players"), output
    )
    return read_output(spark, f"{output}/primary").selectExpr(
        "* EXCEPT (matches, stats)",
        "coalesce(stats.Global.kda, stats.SpiderGraph.spiderGraph['kda']) AS kda",
        "coalesce(stats.Global.winrate, stats.SpiderGraph.winrate) AS winrate",
        "coalesce(stats.Global.contribution, stats.SpiderGraph.contribution) AS contribution",
    )


def stored_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-match player stats, roll them up by month and ranked season, and return the key metrics."""
    output = new_scratch_path(spark, "stored-rollup")
    envelopes, players = read_tables(spark, data_dir, "match_envelopes", "players")
    store_player_stats(envelopes, output)
    roll_up_stored(
        read_output(spark, f"{output}/player_match_stats"),
        players,
        read_seasons(spark),
        output,
    )
    spider_graph = "stats.SpiderGraph.spiderGraph"
    return read_output(spark, f"{output}/records").selectExpr(
        "* EXCEPT (record_key, stats)",
        "coalesce(stats.Global.winrate, stats.SpiderGraph.winrate) AS winrate",
        f"coalesce(stats.Global.kda, {spider_graph}['kda']) AS kda",
        "coalesce(stats.Global.contribution, stats.SpiderGraph.contribution) AS contribution",
        f"{spider_graph}['visionScore'] AS vision_score",
        f"coalesce({spider_graph}['minionsKilled'], {spider_graph}['minionsConceded']) AS minions",
        "stats.SpiderGraph.mostUsedItemIds AS item_ids",
    )


def team_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each club's eight spider chart metrics per month and season and return the stored profiles."""
    output = new_scratch_path(spark, "club-feed")
    publish_club_stats(read_table(spark, data_dir, "match_envelopes"), output)
    metric_exprs = [
        f"spiderGraph['{key}'] AS {column}" for key, column in CLUB_SPIDER_GRAPH.items()
    ]
    return read_output(spark, f"{output}/profiles").selectExpr(
        "teamId AS club_id", "period", "matches", *metric_exprs
    )


def period_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly user totals from historical envelopes, merge in the rest, and return each row's change type."""
    output = new_scratch_path(spark, "refresh")
    envelopes, players = read_tables(spark, data_dir, "match_envelopes", "players")
    stats = OutputTable(spark, f"{output}/stats")
    is_historical = F.col("obtained_at") < day_start_epoch(f"DATE '{HISTORY_END}'")
    totals = F.struct(*profiles.RECORD_SUMS)

    refresh_monthly_stats(envelopes.filter(is_historical), players, output)
    baseline = stats.read().select(*USER_MONTH, totals.alias("before"))
    refresh_monthly_stats(envelopes.filter(~is_historical), players, output)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == totals, "unchanged")
        .otherwise("updated")
    )
    return (
        stats.read()
        .join(baseline, USER_MONTH, "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def stream_player_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream envelopes into monthly user statistics, counting each match once, and return the resulting table."""
    run = fresh_run(spark, "user-months")
    keep_monthly_user_stats(
        stream_envelopes(spark, data_dir), read_table(spark, data_dir, "players"), run
    )
    return read_output(spark, f"{run.output}/stats").select(
        *USER_MONTH, "matches", "winrate", "kda", "contribution"
    )
