"""Match analytics: gold leads and first objectives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import OBJECTIVE_EVENTS
from matchloom.functions.columns import aliased, sql_list
from matchloom.functions.metrics import gold_lead, team_of_slot
from matchloom.functions.periods import season_of
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import game_month
from matchloom.operators.pairing import filter_decided_matches

FIRST_OBJECTIVE_LAYOUT = Layout.of(event="t slot")


def gold_lead_swings(pairs: DataFrame) -> DataFrame:
    """Compute the winner's maximum gold lead and deficit, lead change count and lead at 15:00 per decided match."""
    winner_lead = f"IF(result.winningTeam = 100, 1, -1) * {gold_lead('f.gold')}"
    return (
        filter_decided_matches(pairs)
        .withColumn(
            "trace",
            F.expr(
                f"sort_array(transform(timeline.frames, f -> struct(f.t AS t, {winner_lead} AS lead)))"
            ),
        )
        .selectExpr(
            "*",
            "array_min(trace.lead) AS lowest",
            "transform(array_remove(trace.lead, 0L), lead -> lead > 0) AS ahead",
        )
        .selectExpr(
            "match_id",
            "greatest(array_max(trace.lead), 0) AS max_lead",
            "greatest(-lowest, 0) AS max_deficit",
            "array_min(filter(trace, f -> f.lead = lowest AND lowest < 0).t) AS deficit_at_s",
            "size(filter(ahead, (now, i) -> now != get(ahead, i + 1))) AS lead_changes",
            "array_max(filter(trace, f -> f.t <= 900)).lead AS lead_at_15",
        )
    )


def first_objective_value(pairs: DataFrame) -> DataFrame:
    """Compute the win rate and mean capture time of the first team to take each objective type, per season."""
    # Select the earliest player-triggered event of the given type, breaking ties by array position.
    first_event = """array_min(transform(
        filter(timeline.events, e -> e.kind = wanted AND e.slot >= 1 AND e.slot <= 10),
        (e, place) -> struct(e.t AS t, place AS place, e.kind AS kind, e.slot AS slot)))"""
    return (
        filter_decided_matches(pairs)
        .select("*", season_of(game_month()).alias("season"))
        .selectExpr(
            "season",
            "result.winningTeam AS winning_team",
            f"inline(array_compact(transform(array{sql_list(OBJECTIVE_EVENTS)}, wanted -> {first_event})))",
        )
        .groupBy("season", "kind")
        .agg(
            *aliased(
                matches="count(*)",
                wins=f"count_if({team_of_slot('slot')} = winning_team)",
                mean_time_s="avg(t)",
            )
        )
        .selectExpr(
            "season",
            "kind",
            "matches",
            "wins",
            "wins / matches AS winrate",
            "mean_time_s",
        )
    )
