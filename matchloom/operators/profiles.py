"""User and club statistics per month and season.

One aggregation covers both periods: each row is exploded into its month and season, then aggregated map-side.
A season is a third of the year, unless `with_seasons` has applied a custom calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.functions.metrics import kda
from matchloom.functions.periods import periods_of, utc_date
from matchloom.operators.accounts import get_registered_accounts
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import (
    CONTRIBUTION_LAYOUT,
    HAS_POSITION,
    PLAYER_LAYOUT,
    enrich_participants,
    player_rows,
    with_contribution,
)
from matchloom.operators.pairing import IS_PAIRED, get_latest_halves
from matchloom.operators.skew import lookup

RECORD_LAYOUT = Layout.of(participant="puuid kills deaths assists")
GLOBAL_LAYOUT = RECORD_LAYOUT | CONTRIBUTION_LAYOUT
SPIDER_LAYOUT = (
    PLAYER_LAYOUT
    | CONTRIBUTION_LAYOUT
    | Layout.of(participant="visionScore minionsKilled minionsConceded")
)
ITEMS_LAYOUT = Layout.of(participant="puuid position championId itemIds")

# Per-participant expressions summed into a player's match, win and KDA totals.
RECORD_SUMS = {
    "matches": "1",
    "wins": "int(won)",
    "kills": "kills",
    "deaths": "deaths",
    "assists": "assists",
}
SPIDER_KEYS = ["user_id", "period", "champion_id", "team_position"]

# Supports are scored on building assists and minions conceded instead of building and minion kills.
_IS_SUPPORT = "team_position = 'UTILITY'"
_SPIDER_AXES = {
    "time_spent_living": "time_spent_living",
    "vision_score": "vision_score",
    "gold_usage": "gold_usage",
    "elite_assisted": "elite_assisted",
    "buildings_killed": f"IF({_IS_SUPPORT}, NULL, buildings_killed)",
    "buildings_assisted": f"IF({_IS_SUPPORT}, buildings_assisted, NULL)",
    "minions_killed": f"IF({_IS_SUPPORT}, NULL, minions_killed)",
    "minions_conceded": f"IF({_IS_SUPPORT}, minions_conceded, NULL)",
}
_CLUB_AXES = {
    "total_kills": "kills",
    "team_vision_score": "vision_score",
    "opened_lanes": "opened_lanes",
    "building_kills": "buildings",
    "dragon_kills": "dragons",
    "void_monster_kills": "void_monsters",
    "team_level": "mean_level",
    "team_gold": "gold",
}


def build_profile_rows(pairs: DataFrame) -> DataFrame:
    """Build player rows with all derived metrics and contribution shares, the input to every user profile."""
    return player_rows(with_contribution(enrich_participants(pairs)))


def explode_season_days(seasons: DataFrame) -> DataFrame:
    """Explode a calendar of `season`, `first_day` and `last_day` into one row per season and `day`."""
    return seasons.filter("first_day <= last_day").selectExpr(
        "season", "explode(sequence(first_day, last_day)) AS day"
    )


def with_seasons(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add a `periods` array holding the row's `month` and every season whose date range contains `game_start`."""
    calendar = (
        explode_season_days(seasons)
        .groupBy("day")
        .agg(*aliased(seasons="collect_set(season)"))
    )
    joined = lookup(df.withColumn("day", utc_date("game_start")), calendar, "day")
    return joined.select(
        *df.columns,
        *aliased(periods="array_prepend(coalesce(seasons, array()), month)"),
    )


def roll_up_users(
    df: DataFrame,
    users: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    means: Mapping[str, str] | None = None,
    periods: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Aggregate player rows into sums and means per user, `period` and `keys`.

    `users` maps each `puuid` to the columns that identify a user. If given, `periods` maps the month column to an
    array of periods, overriding those of the input rows.
    """
    sum_exprs = {name: f"sum({value})" for name, value in sums.items()}
    avg_exprs = {name: f"avg({value})" for name, value in (means or {}).items()}
    user_cols = [name for name in users.columns if name != "puuid"]
    return (
        _join_users_and_explode_periods(df, users, periods)
        .groupBy(*user_cols, "period", *keys)
        .agg(*aliased(**sum_exprs, **avg_exprs))
    )


def _join_users_and_explode_periods(
    df: DataFrame, users: DataFrame, periods: Callable[[str], Column] | None = None
) -> DataFrame:
    return _explode_periods(lookup(df, users, "puuid", "inner"), periods)


def _explode_periods(
    df: DataFrame, periods: Callable[[str], Column] | None = None
) -> DataFrame:
    default_periods = (
        F.col("periods") if "periods" in df.columns else periods_of("month")
    )
    return df.withColumn(
        "period", F.explode(periods("month") if periods else default_periods)
    )


def compute_player_global_stats(df: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each user's win rate, KDA and mean team contribution per period."""
    totals = roll_up_users(
        df,
        get_registered_accounts(players),
        [],
        RECORD_SUMS,
        {"contribution": "team_contribution"},
    )
    return totals.selectExpr(
        "user_id",
        "period",
        "matches",
        "wins",
        "wins / matches AS winrate",
        f"{kda()} AS kda",
        "contribution",
    )


def player_spider(df: DataFrame, players: DataFrame) -> DataFrame:
    """Build each user's seven-axis profile per period, champion and position. The two inapplicable axes are null."""
    means = {"contribution": "team_contribution", **_SPIDER_AXES}
    totals = roll_up_users(
        df.filter(HAS_POSITION),
        get_registered_accounts(players),
        SPIDER_KEYS[2:],
        RECORD_SUMS,
        means,
    )
    return totals.selectExpr(
        *SPIDER_KEYS,
        "matches AS matches_played",
        "wins / matches AS winrate",
        "contribution",
        f"{kda()} AS kda",
        *_SPIDER_AXES,
    )


def most_used_items(df: DataFrame, players: DataFrame, top_n: int = 6) -> DataFrame:
    """Return each user's `top_n` most used items per period, champion and position, ignoring empty slots (item 0)."""
    item_counts = (
        _join_users_and_explode_periods(
            df.filter(HAS_POSITION), get_registered_accounts(players)
        )
        .withColumn("item_id", F.explode("item_ids"))
        .filter("item_id != 0")
        .groupBy(*SPIDER_KEYS, "item_id")
        .agg(*aliased(uses="count(*)"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*SPIDER_KEYS).orderBy(F.desc("uses"), "item_id")
    )
    return item_counts.select(
        *SPIDER_KEYS, rank.alias("item_rank"), "item_id", "uses"
    ).filter(F.col("item_rank") <= top_n)


def with_account_results(planned_matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Flag each planned match's missing documents and, if paired, add the account's participant struct as `own`."""
    return lookup(planned_matches, get_latest_halves(documents), "match_id").selectExpr(
        *planned_matches.columns,
        "result_offset IS NULL AS lacks_result",
        "timeline_offset IS NULL AS lacks_timeline",
        f"IF({IS_PAIRED}, get(filter(result.participants, p -> p.puuid = puuid), 0), NULL) AS own",
        "result.winningTeam AS winning_team",
    )


def aggregate_account_records(
    resolved_requests: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate the output of `with_account_results` per requested account, including accounts with no matches."""
    return (
        union_all(
            matches,
            resolved_requests.filter("puuid IS NOT NULL").select("user_id", "puuid"),
        )
        .groupBy("user_id", "puuid")
        .agg(
            *aliased(
                planned="count(match_id)",
                played="count(own)",
                wins="count_if(own.teamId = winning_team)",
                kda=kda("sum(own.kills)", "sum(own.deaths)", "sum(own.assists)"),
            )
        )
    )


def build_club_profiles(teams: DataFrame) -> DataFrame:
    """Build each club's eight-axis profile per period from team rows. Teams without a club are skipped."""
    return (
        _explode_periods(teams.filter("club_id IS NOT NULL"))
        .groupBy("club_id", "period")
        .agg(
            *aliased(
                matches="count(*)",
                **{axis: f"avg({value})" for axis, value in _CLUB_AXES.items()},
            )
        )
    )
