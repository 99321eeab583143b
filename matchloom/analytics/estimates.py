"""Approximate counts and quantiles from fixed-size sketches, for groups too large to deduplicate or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.columns import aliased
from matchloom.functions.metrics import is_finite
from matchloom.functions.periods import month_of, periods_of, utc_date
from matchloom.operators.match_stats import HAS_POSITION

# 2^13 registers give a standard error of about 1.1%.
SKETCH_LOG_SIZE = 13
# A quantile's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 2_000


def player_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of players per champion and month.

    Player names are hashed first because the sketch ignores empty strings.
    """
    return (
        events.dropna(subset=["event_time", "player", "champion"])
        .groupBy("champion", month_of("event_time").alias("month"))
        .agg(
            *aliased(
                event_count="count(*)",
                players=f"hll_sketch_agg(xxhash64(player), {SKETCH_LOG_SIZE})",
            )
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct player count per champion and period by merging monthly sketches."""
    return (
        sketches.withColumn("period", F.explode(periods_of("month")))
        .groupBy("champion", "period")
        .agg(
            *aliased(
                event_count="sum(event_count)",
                active_players="hll_sketch_estimate(hll_union_agg(players))",
            )
        )
    )


def metric_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the performance metric per position and month."""
    quantiles = (
        f"percentile_approx(metric, array(0.1, 0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        events.filter(
            f"event_time IS NOT NULL AND {HAS_POSITION} AND {is_finite('metric')}"
        )
        .groupBy("team_position", month_of("event_time").alias("month"))
        .agg(*aliased(event_count="count(*)", q=quantiles))
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90", "q[3] AS p99"
        )
    )


def pairing_delay(halves: DataFrame) -> DataFrame:
    """Compute monthly quantiles of the arrival delay between a match's two halves, to help tune the pairing timeout."""
    quantiles = f"percentile_approx(delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        halves.groupBy("match_id")
        .agg(
            *aliased(
                result_at=f"min(IF(data_type = '{RESULT}', bigint(obtained_at), NULL))",
                timeline_at=f"min(IF(data_type = '{TIMELINE}', bigint(obtained_at), NULL))",
            )
        )
        .select(
            *aliased(
                month=month_of(utc_date("least(result_at, timeline_at)")),
                delay="abs(result_at - timeline_at)",
            )
        )
        .filter("delay IS NOT NULL")
        .groupBy("month")
        .agg(*aliased(matches="count(*)", q=quantiles, max_s="max(delay)"))
        .selectExpr(
            "month",
            "matches",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
            "max_s",
        )
    )
