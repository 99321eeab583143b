"""Average player performance per position, champion and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import first_failed_rule, aliased
from matchloom.functions.metrics import is_finite
from matchloom.functions.periods import month_of, parse_month
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import HAS_POSITION
from matchloom.operators.skew import offset_block, with_running_aggregates

AVERAGE_KEYS = ["player", "team_position", "champion", "month"]
KILLS_LAYOUT = Layout.of(participant="puuid position championId kills")


def validate_events(events: DataFrame) -> DataFrame:
    """Add a `reason` column with the first validation rule each player event fails, or null if it is valid."""
    reason = first_failed_rule(
        no_time="event_time IS NOT NULL",
        no_player="player IS NOT NULL",
        no_position="team_position IS NOT NULL",
        no_champion="champion IS NOT NULL",
        bad_metric=is_finite("metric"),
    )
    return events.withColumn("reason", reason)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events with a `month` column added."""
    return (
        validate_events(events)
        .filter("reason IS NULL")
        .withColumn("month", month_of("event_time"))
    )


def compute_monthly_average(events: DataFrame) -> DataFrame:
    """Compute the mean metric per player, position, champion and month for a batch or streaming DataFrame."""
    return (
        filter_valid_events(events)
        .groupBy(*AVERAGE_KEYS)
        .agg(
            *aliased(
                record_key=F.concat_ws(":", *AVERAGE_KEYS),
                event_count="count(*)",
                average_metric="avg(metric)",
            )
        )
    )


def route_by_month(current_month: str) -> Column:
    """Return each average's destination: `live` for the current month, `history` for any other, past or future."""
    return F.when(
        F.col("month") == f"{parse_month(current_month):%Y-%m}", "live"
    ).otherwise("history")


def compute_running_average(events: DataFrame) -> DataFrame:
    """Compute the running monthly average after each event, in log order. Late events update their event-time month."""
    running_totals = with_running_aggregates(
        filter_valid_events(events).select("log_offset", *AVERAGE_KEYS, "metric"),
        AVERAGE_KEYS,
        ["log_offset"],
        offset_block("log_offset"),
        event_count=(F.sum, "1L"),
        total=(F.sum, "metric"),
    )
    return running_totals.selectExpr(
        "log_offset",
        *AVERAGE_KEYS,
        "event_count",
        "total / event_count AS average_metric",
    )


def monthly_kills_average(player_stats: DataFrame) -> DataFrame:
    """Compute mean kills per account, position, champion and month. Invalid positions are grouped as UNKNOWN."""
    return (
        player_stats.withColumn(
            "team_position", F.expr(f"IF({HAS_POSITION}, team_position, 'UNKNOWN')")
        )
        .groupBy("puuid", "team_position", "champion_id", "month")
        .agg(*aliased(matches="count(*)", average_kills="avg(kills)"))
    )
