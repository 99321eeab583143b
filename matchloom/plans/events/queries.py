"""Averages, sessionization and approximate aggregations over the player event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.analytics import estimates
from matchloom.analytics.sessions import sessionize
from matchloom.functions.columns import union_all
from matchloom.jobs.publish import publish_player_sketches
from matchloom.operators import averages
from matchloom.plans.common import AS_OF, fresh_run
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.aggregates import (
    ROUTES,
    keep_monthly_averages,
    keep_play_slices,
)


def running_player_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running monthly average after each player event."""
    return averages.compute_running_average(
        read_table(spark, data_dir, "player_events")
    )


def monthly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into monthly averages and return the union of the live and history stores."""
    run = fresh_run(spark, "averages")
    keep_monthly_averages(
        stream_table(spark, data_dir, "player_events"), run, f"{AS_OF:%Y-%m}"
    )
    stores = [
        read_output(spark, f"{run.output}/{route}").withColumn("route", F.lit(route))
        for route in ROUTES
    ]
    return union_all(*stores)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream and return each play session with its average performance."""
    run = fresh_run(spark, "sessions")
    keep_play_slices(stream_table(spark, data_dir, "player_events"), run)
    return sessionize(read_output(spark, f"{run.output}/slices"))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player sketches per champion and month, then estimate distinct players per month and season."""
    output = new_scratch_path(spark, "sketches")
    publish_player_sketches(read_table(spark, data_dir, "player_events"), output)
    return estimates.active_players(read_output(spark, f"{output}/sketches"))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the performance metric per position and month, as player benchmarks."""
    return estimates.metric_quantiles(read_table(spark, data_dir, "player_events"))
