"""Per-match statistics at player, team and game level.

Each pair row contains a whole match, so all metrics use array operations within the row and need no shuffle. Formulas
are SQL expressions over the participant `p` and the pair's `result` and `timeline`; callers can supply their own.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.domain import ELITE_EVENTS, OBJECTIVE_EVENTS, POSITIONS
from matchloom.functions.columns import aliased, sql_list, with_columns_once
from matchloom.functions.identifiers import server_of
from matchloom.functions.metrics import array_sum, count_events, kda, team_of_slot
from matchloom.functions.periods import month_of, utc_date
from matchloom.operators.documents import Layout

HAS_POSITION = f"team_position IN {sql_list(POSITIONS)}"
IS_OBJECTIVE = f"e.kind IN {sql_list(OBJECTIVE_EVENTS)}"
_IS_ELITE = f"e.kind IN {sql_list(ELITE_EVENTS)}"

# Per-match arrays of the slots credited with each objective type. A slot appears once per event it took part in.
_OBJECTIVE_SLOTS = {
    "building_killers": "filter(timeline.events, e -> e.kind = 'BUILDING').slot",
    "building_helpers": """flatten(transform(
        filter(timeline.events, e -> e.kind = 'BUILDING'), e -> array_distinct(coalesce(e.assists, array()))))""",
    "elite_takers": f"""flatten(transform(
        filter(timeline.events, e -> {_IS_ELITE}), e -> array_union(array(e.slot), coalesce(e.assists, array()))))""",
}


def _count_slot_sql(slots_col: str) -> str:
    return f"coalesce(array_size({slots_col}) - array_size(array_remove({slots_col}, p.slot)), 0L)"


PLAYER_METRICS = {
    "won": "p.teamId <=> result.winningTeam",
    "kda": kda("p.kills", "p.deaths", "p.assists"),
    "timeSpentLiving": "1 - try_divide(p.secondsDead, result.durationS)",
    "goldUsage": "try_divide(p.goldSpent, p.goldEarned)",
    "buildingsKilled": _count_slot_sql("building_killers"),
    "buildingsKillsAssisted": _count_slot_sql("building_helpers"),
    "eliteMonsterKillsAssisted": _count_slot_sql("elite_takers"),
}
PLAYER_LAYOUT = Layout.of(
    participant="puuid position championId kills deaths assists secondsDead goldSpent goldEarned",
    event="slot assists",
)

# Default per-participant score used to compute contribution shares.
DEFAULT_SCORE = "bigint(p.damageDealt) + p.goldEarned"
CONTRIBUTION_LAYOUT = Layout.of(participant="damageDealt goldEarned")

# SQL expressions over a `side` struct: its `teamId`, its five `members` and the `events` attributed to them.
_TEAM_METRICS = {
    "teamId": "side.teamId",
    "clubId": "IF(side.teamId = 100, result.team100Id, result.team200Id)",
    "won": "side.teamId <=> result.winningTeam",
    "kills": array_sum("side.members.kills"),
    "deaths": array_sum("side.members.deaths"),
    "assists": array_sum("side.members.assists"),
    "damageDealt": array_sum("side.members.damageDealt"),
    "damageDealtToBuildings": array_sum("side.members.damageDealtToBuildings"),
    "damageDealtToEliteMonsters": array_sum("side.members.damageDealtToEliteMonsters"),
    "gold": array_sum("side.members.goldEarned"),
    "legendaryItems": array_sum("side.members.legendaryItems"),
    "visionScore": array_sum("side.members.visionScore"),
    "meanLevel": f"try_divide({array_sum('side.members.level')}, size(side.members))",
    "buildings": count_events("e.kind = 'BUILDING'", "side.events"),
    "dragons": count_events("e.kind = 'DRAGON'", "side.events"),
    "voidMonsters": count_events("e.kind = 'VOID'", "side.events"),
    "openedLanes": """coalesce(
        array_size(array_distinct(filter(side.events, e -> e.kind = 'BUILDING' AND e.lane IS NOT NULL).lane)), 0L)""",
}
TEAM_LAYOUT = Layout.of(
    result="team100Id team200Id",
    participant="""kills deaths assists damageDealt damageDealtToBuildings damageDealtToEliteMonsters goldEarned
        legendaryItems visionScore level""",
    event="slot lane",
)

_GAME_METRICS = {
    "kills": array_sum("result.participants.kills"),
    "gold": array_sum("result.participants.goldEarned"),
    "damageDealt": array_sum("result.participants.damageDealt"),
    "buildings": count_events("e.kind = 'BUILDING'"),
    "eliteMonsters": count_events(_IS_ELITE),
    "firstObjectiveS": f"array_min(filter(timeline.events, e -> {IS_OBJECTIVE}).t)",
}
GAME_LAYOUT = Layout.of(
    result="queueId", participant="kills goldEarned damageDealt", event="t"
)

# Column name overrides for document fields that do not use the default snake_case conversion.
_COLUMN_NAMES = {
    "position": "team_position",
    "buildingsKillsAssisted": "buildings_assisted",
    "eliteMonsterKillsAssisted": "elite_assisted",
}


def game_month() -> Column:
    """Return the month in which the match started."""
    return month_of(utc_date("result.gameStart")).alias("month")


def enrich_participants(
    pairs: DataFrame, metrics: Mapping[str, str] = PLAYER_METRICS
) -> DataFrame:
    """Add metrics derived from the paired result and timeline to every participant."""
    return with_participant_fields(
        with_columns_once(pairs, **_OBJECTIVE_SLOTS), metrics
    ).drop(*_OBJECTIVE_SLOTS)


def with_participant_fields(
    pairs: DataFrame, field_exprs: Mapping[str, str]
) -> DataFrame:
    """Add fields to `result.participants`, each defined by a SQL expression over the participant `p`."""
    participant_sql = _named_struct_sql(
        {**{name: f"p.{name}" for name in _participant_fields(pairs)}, **field_exprs}
    )
    participants = F.expr(f"transform(result.participants, p -> {participant_sql})")
    return pairs.withColumn(
        "result", F.col("result").withField("participants", participants)
    )


def with_contribution(pairs: DataFrame, score: str = DEFAULT_SCORE) -> DataFrame:
    """Add each participant's share of the team and match scores, each team's dominance and the predicted winner.

    Shares are null when the total is zero. The higher-scoring team is the predicted winner; ties go to team 100.
    """

    def sum_team_score(team_id: int) -> Column:
        return F.expr(
            f"aggregate(result.participants, 0D, (total, p) -> total + IF(p.teamId = {team_id}, {score}, 0))"
        )

    shares = {
        "teamContribution": f"try_divide(double({score}), IF(p.teamId = 100, score_100, score_200))",
        "matchContribution": f"try_divide(double({score}), score_100 + score_200)",
    }
    scored = pairs.withColumns(
        {"score_100": sum_team_score(100), "score_200": sum_team_score(200)}
    )
    return with_participant_fields(scored, shares).selectExpr(
        "* EXCEPT (score_100, score_200)",
        "try_divide(score_100, score_100 + score_200) AS dominance_100",
        "try_divide(score_200, score_100 + score_200) AS dominance_200",
        "IF(score_200 > score_100, 200, 100) AS predicted_winning_team",
    )


def team_stats() -> Column:
    """Return the totals for both teams in a match as an array of structs."""
    side_sql = _named_struct_sql(
        {
            "teamId": "id",
            "members": "filter(result.participants, p -> p.teamId = id)",
            "events": f"filter(timeline.events, e -> {team_of_slot('e.slot')} = id)",
        }
    )
    return F.expr(
        f"transform(transform(array(100, 200), id -> {side_sql}), side -> {_named_struct_sql(_TEAM_METRICS)})"
    )


def game_stats() -> Column:
    """Return game-level totals as a struct, including objectives not attributed to any player."""
    return F.expr(_named_struct_sql(_GAME_METRICS))


def player_rows(pairs: DataFrame, *match_columns: str) -> DataFrame:
    """Explode pairs into one row per match and participant, with participant fields as snake_case columns."""
    column_aliases = ", ".join(map(_column_name, _participant_fields(pairs)))
    player_matches = pairs.withColumn("month", game_month()).selectExpr(
        "match_id",
        "month",
        "result.gameStart AS game_start",
        "result.durationS AS duration_s",
        "result.winningTeam AS winning_team",
        *match_columns,
        f"inline(result.participants) AS ({column_aliases})",
    )
    return player_matches.withColumn("won", F.expr("team_id <=> winning_team"))


def build_team_rows(pairs: DataFrame) -> DataFrame:
    """Return one row per match and team, with the team's totals and objectives."""
    totals = F.inline(team_stats()).alias(*map(_column_name, _TEAM_METRICS))
    return pairs.select(
        "match_id", game_month(), *aliased(game_start="result.gameStart"), totals
    )


def build_game_rows(pairs: DataFrame) -> DataFrame:
    """Return one row per match, with its metadata and totals."""
    metadata = aliased(
        server=server_of("match_id"),
        game_start="result.gameStart",
        month=game_month(),
        duration_s="result.durationS",
        queue_id="result.queueId",
        winning_team="result.winningTeam",
    )
    totals = aliased(
        **{_column_name(name): expr for name, expr in _GAME_METRICS.items()}
    )
    return pairs.select("match_id", *metadata, *totals)


def player_match_stats(player_matches: DataFrame) -> DataFrame:
    """Select the player identifiers and the metrics derived from both documents from enriched player rows."""
    id_columns = [
        "match_id",
        "slot",
        "puuid",
        "team_id",
        "team_position",
        "champion_id",
    ]
    result_columns = [
        "kills",
        "deaths",
        "assists",
        "won",
        "kda",
        "time_spent_living",
        "gold_usage",
    ]
    objective_columns = ["buildings_killed", "buildings_assisted", "elite_assisted"]
    return player_matches.select(
        *id_columns, *result_columns, *objective_columns, "month"
    )


def match_contribution(pairs: DataFrame, score: str = DEFAULT_SCORE) -> DataFrame:
    """Return one row per match and player, with the shares computed by `with_contribution`."""
    player_matches = player_rows(
        with_contribution(pairs, score),
        "dominance_100",
        "dominance_200",
        "predicted_winning_team",
    )
    return player_matches.selectExpr(
        "match_id",
        "slot",
        "team_id",
        "team_contribution",
        "match_contribution",
        "IF(team_id = 100, dominance_100, dominance_200) AS dominance",
        "winning_team",
        "predicted_winning_team",
    )


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def _participant_fields(pairs: DataFrame) -> list[str]:
    return pairs.schema["result"].dataType["participants"].dataType.elementType.names


def _column_name(field: str) -> str:
    return _COLUMN_NAMES.get(field) or re.sub("(?=[A-Z])", "_", field).lower()
