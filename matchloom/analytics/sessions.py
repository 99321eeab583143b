"""Sessionization: group each player's games into sessions with at most one hour between consecutive games.

Games in the same clock hour always belong to the same session. Events are therefore pre-aggregated into hourly buckets,
a standard aggregation that a streaming query can maintain incrementally, and the buckets are then merged into sessions.
Each player has at most 24 buckets per day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.functions.metrics import is_finite
from matchloom.functions.periods import HOUR_S, epoch_units

HOURLY_KEYS = ["player", "hour"]


def aggregate_hourly(events: DataFrame) -> DataFrame:
    """Aggregate events per player and clock hour. Supports both batch and streaming DataFrames."""
    finite_metric = f"IF({is_finite('metric')}, metric, NULL)"
    return (
        events.filter("player IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("player", F.floor(epoch_units("event_time") / HOUR_S).alias("hour"))
        .agg(
            *aliased(
                first_time="min(event_time)",
                last_time="max(event_time)",
                event_count="count(*)",
                metric_sum=f"sum({finite_metric})",
                metric_count=f"count({finite_metric})",
            )
        )
    )


def sessionize(hourly_buckets: DataFrame) -> DataFrame:
    """Return one row per player and session, with its start and end times, event count and mean finite metric."""
    player_window = "OVER (PARTITION BY player ORDER BY hour)"
    return (
        hourly_buckets.selectExpr(
            "*",
            f"first_time - lag(last_time) {player_window} > INTERVAL 1 HOUR AS after_break",
        )
        .selectExpr("*", f"count_if(after_break) {player_window} AS session")
        .groupBy("player", "session")
        .agg(
            *aliased(
                first_time="min(first_time)",
                last_time="max(last_time)",
                event_count="sum(event_count)",
                average_metric="try_divide(sum(metric_sum), sum(metric_count))",
            )
        )
        .drop("session")
    )
