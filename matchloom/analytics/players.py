"""Player analytics: recent form, leaderboards, percentiles and frequent teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.functions.identifiers import region_of
from matchloom.functions.metrics import kda
from matchloom.functions.periods import HOUR_S, season_of
from matchloom.operators.accounts import get_registered_accounts
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import HAS_POSITION, player_rows
from matchloom.operators.pairing import filter_decided_matches
from matchloom.operators.profiles import RECORD_LAYOUT, RECORD_SUMS, roll_up_users
from matchloom.operators.skew import (
    lookup,
    with_row_number,
    with_running_aggregates,
    with_rolling_sums,
)
from matchloom.session import materialize

LEADERBOARD_LAYOUT = RECORD_LAYOUT | Layout.of(participant="position")
PERCENTILES_LAYOUT = LEADERBOARD_LAYOUT | Layout.of(
    participant="visionScore minionsKilled"
)


def player_form(
    pairs: DataFrame, window_size: int = 10, block_rows: int = 65_536
) -> DataFrame:
    """Compute each account's streak and rolling win rate and KDA over `window_size` matches, after each decided match.

    A streak is the number of consecutive matches with the same outcome, positive for wins and negative for losses.
    Each account's history is processed in blocks of `block_rows` matches.
    """
    rows = player_rows(filter_decided_matches(pairs)).select(
        "puuid", "game_start", "match_id", "won", "kills", "deaths", "assists"
    )
    history = with_row_number(
        materialize(rows),
        ["puuid"],
        ["game_start", "match_id"],
        f"game_start div {HOUR_S}",
        "match_no",
    )
    streaks = with_running_aggregates(
        materialize(history),
        ["puuid"],
        ["match_no"],
        f"match_no div {block_rows}",
        last_win=(F.max, "IF(won, match_no, 0)"),
        last_loss=(F.max, "IF(won, 0, match_no)"),
    )
    return with_rolling_sums(
        streaks, ["puuid"], "match_no", window_size, block_rows, **RECORD_SUMS
    ).selectExpr(
        "puuid",
        "match_id",
        "match_no",
        "wins / matches AS recent_winrate",
        f"{kda()} AS recent_kda",
        "last_win - last_loss AS streak",
    )


def season_leaderboard(
    pairs: DataFrame, players: DataFrame, top_n: int = 10, min_matches: int = 3
) -> DataFrame:
    """Return the top N site users by KDA per season, region and position. Each task keeps only its local top N."""
    users = get_registered_accounts(
        players, region_of("server").alias("region")
    ).filter("region IS NOT NULL")
    rows = player_rows(filter_decided_matches(pairs)).filter(HAS_POSITION)
    user_stats = roll_up_users(
        rows,
        users,
        ["team_position"],
        RECORD_SUMS,
        periods=lambda month: F.array(season_of(month)),
    )
    partition_cols = ["season", "region", "team_position"]
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.desc("kda"), F.desc("matches"), "user_id"
        )
    )
    return (
        user_stats.filter(F.col("matches") >= min_matches)
        .selectExpr("*", "period AS season", f"{kda()} AS kda")
        .select(
            *partition_cols, rank.alias("place"), "user_id", "matches", "wins", "kda"
        )
        .filter(F.col("place") <= top_n)
    )


def radar_chart_percentiles(pairs: DataFrame) -> DataFrame:
    """Compute each account's percentile rank for KDA, vision score and minions killed within its position and season.

    There are only a few groups and each is very large, so accounts are first counted per distinct value. Cumulative
    counts are then computed in log-scale buckets that each span about 0.1% of the value.
    """
    group_cols = ["season", "team_position", "axis"]
    metrics = materialize(
        player_rows(pairs)
        .filter(HAS_POSITION)
        .groupBy("puuid", season_of("month").alias("season"), "team_position")
        .agg(
            *aliased(
                kda=kda("sum(kills)", "sum(deaths)", "sum(assists)"),
                visionScore="avg(vision_score)",
                minionsKilled="avg(minions_killed)",
            )
        )
        .unpivot(["puuid", "season", "team_position"], None, "axis", "axis_value")
        .filter("axis_value IS NOT NULL")
    )
    # Each group's total row has a null `axis_value`, so it sorts first and the running max propagates it to every row.
    value_counts = metrics.groupingSets(
        [[*group_cols, "axis_value"], group_cols], *group_cols, "axis_value"
    ).agg(*aliased(equal="count(*)"))
    cumulative_counts = with_running_aggregates(
        value_counts,
        group_cols,
        ["axis_value"],
        "floor(1000 * log1p(axis_value))",
        peers=(F.max, "equal"),
        up_to=(F.sum, "IF(axis_value IS NULL, 0, equal)"),
    )
    return lookup(
        metrics, cumulative_counts, [*group_cols, "axis_value"], "inner"
    ).selectExpr(
        "puuid",
        *group_cols,
        "axis_value",
        "peers",
        "(up_to - equal / 2) / peers AS percentile",
    )


def team_lineups(pairs: DataFrame) -> DataFrame:
    """Return one row per match and team, with its five `accounts` in ascending order and a `won` flag."""
    accounts = "sort_array(filter(result.participants, p -> p.teamId = team_id).puuid)"
    return pairs.selectExpr("result", "explode(array(100, 200)) AS team_id").selectExpr(
        f"{accounts} AS accounts", "team_id <=> result.winningTeam AS won"
    )


def frequent_teammates(lineups: DataFrame, min_shared_matches: int) -> DataFrame:
    """Find duos that were teammates at least `min_shared_matches` times, with joint and individual match and win counts.

    A team of five yields exactly ten duos, so the row count grows linearly with the number of matches.
    """
    player_stats = (
        lineups.selectExpr("explode(accounts) AS puuid", "won")
        .groupBy("puuid")
        .agg(*aliased(matches="count(*)", wins="count_if(won)"))
    )
    duos = (
        lineups.selectExpr("*", "posexplode(accounts) AS (place, puuid_a)")
        .selectExpr(
            "puuid_a",
            "explode(slice(accounts, place + 2, size(accounts))) AS puuid_b",
            "won",
        )
        .groupBy("puuid_a", "puuid_b")
        .agg(*aliased(together="count(*)", wins_together="count_if(won)"))
        .filter(F.col("together") >= min_shared_matches)
    )
    for suffix in "ab":
        duos = lookup(
            duos,
            player_stats.toDF(*(f"{name}_{suffix}" for name in player_stats.columns)),
            f"puuid_{suffix}",
            "inner",
        )
    return duos


def duo_synergy(pairs: DataFrame, min_shared_matches: int = 3) -> DataFrame:
    """Compare the joint win rate of frequent teammates with each player's win rate in their other decided matches."""
    return frequent_teammates(
        materialize(team_lineups(filter_decided_matches(pairs))), min_shared_matches
    ).selectExpr(
        "puuid_a",
        "puuid_b",
        "together",
        "wins_together / together AS winrate_together",
        "try_divide(wins_a - wins_together, matches_a - together) AS winrate_a_apart",
        "try_divide(wins_b - wins_together, matches_b - together) AS winrate_b_apart",
    )
