"""Output records for downstream consumers: the archive, the three per-match feeds and the statistics feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import ddl, map_of, aliased
from matchloom.functions.encodings import decode_utf16, encode_utf16
from matchloom.functions.identifiers import server_of
from matchloom.functions.json_text import to_json_with_nulls
from matchloom.functions.periods import hour_label
from matchloom.operators.documents import FULL_LAYOUT, Layout
from matchloom.operators.match_stats import game_stats, team_stats, with_contribution
from matchloom.operators.profiles import (
    SPIDER_KEYS,
    most_used_items,
    compute_player_global_stats,
    player_spider,
)

PAIR_KEY = ["result_offset", "timeline_offset"]

# Consumer-facing metric names mapped to their source columns or expressions.
SPIDER_GRAPH = {
    "kda": "kda",
    "timeSpentLiving": "time_spent_living",
    "visionScore": "vision_score",
    "buildingsKilled": "buildings_killed",
    "eliteMonsterKillsAssisted": "elite_assisted",
    "minionsKilled": "minions_killed",
    "goldUsage": "gold_usage",
}
SUPPORT_SPIDER_GRAPH = {
    "kda": "kda",
    "timeSpentLiving": "time_spent_living",
    "visionScore": "vision_score",
    "buildingsKillsAssisted": "buildings_assisted",
    "eliteMonsterKillsAssisted": "elite_assisted",
    "minionsConceded": "minions_conceded",
    "goldUsage": "gold_usage",
}
CLUB_SPIDER_GRAPH = {
    "totalKills": "total_kills",
    "teamVisionScore": "team_vision_score",
    "openedLanes": "opened_lanes",
    "buildingKills": "building_kills",
    "dragonKills": "dragon_kills",
    "voidMonsterKills": "void_monster_kills",
    "teamLevel": "team_level",
    "teamGold": "team_gold",
}
_MATCH_SUMMARY = {
    "damageDealt": "{team}.damageDealt",
    "kills": "{team}.kills",
    "damageDealtToBuildings": "{team}.damageDealtToBuildings",
    "buildings": "{team}.buildings",
    "damageDealtToEliteMonsters": "{team}.damageDealtToEliteMonsters",
    "eliteMonsters": "{team}.dragons + {team}.voidMonsters",
    "gold": "{team}.gold",
    "legendaryItems": "{team}.legendaryItems",
}


def build_archive_records(enriched: DataFrame, *keep: str) -> DataFrame:
    """Serialize each pair's result and timeline as UTF-16 JSON bytes."""
    return enriched.select(
        *keep,
        *aliased(
            matchId="match_id",
            POSTMATCH=encode_utf16("to_json(result)"),
            BYTIME=encode_utf16("to_json(timeline)"),
        ),
    )


def decode_archive_records(
    archive: DataFrame, layout: Layout = FULL_LAYOUT
) -> DataFrame:
    """Decode archive records, adding `match_id`, `result` and `timeline` so that any statistic can be recomputed."""
    return archive.select(
        "*",
        *aliased(
            match_id="matchId",
            result=F.from_json(decode_utf16("POSTMATCH"), ddl(layout.result_fields)),
            timeline=F.from_json(decode_utf16("BYTIME"), ddl(layout.timeline_fields)),
        ),
    )


def hourly_lines(enriched: DataFrame) -> DataFrame:
    """Serialize each pair as a JSON `line`, with the `hour` in which its second document was fetched."""
    line = F.to_json(
        F.struct(*aliased(matchId="match_id", POSTMATCH="result", BYTIME="timeline"))
    )
    return enriched.select(*aliased(line=line, hour=hour_label("obtained_at")))


def build_match_feeds(
    enriched: DataFrame, *keep: str, game_key: str = "team"
) -> dict[str, DataFrame]:
    """Build the `player`, `team` and `game` feeds: one JSON record per pair with shared metadata and feed statistics.

    Existing consumers of the game feed expect its statistics under `team`; set `game_key` to use a different key.
    """
    metadata = F.struct(
        *aliased(matchId="match_id", server=server_of("match_id")),
        *(
            f"result.{name}"
            for name in enriched.schema["result"].dataType.names
            if name != "participants"
        ),
    )

    def build_feed(stats_key: str, stats: Column) -> DataFrame:
        payload = to_json_with_nulls(
            F.struct(metadata.alias("metadata"), stats.alias(stats_key))
        )
        return enriched.select(*keep, *aliased(matchId="match_id", data=payload))

    return {
        "player": build_feed("player", F.col("result.participants")),
        "team": build_feed("team", team_stats()),
        "game": build_feed(game_key, game_stats()),
    }


def build_pair_records(
    enriched: DataFrame, game_key: str = "team"
) -> dict[str, DataFrame]:
    """Build the `archive` and the three match feeds for emitted pairs, keeping the offsets that identify each pair."""
    offset_columns = ["pair_offset", *PAIR_KEY]
    return {
        "archive": build_archive_records(enriched, *offset_columns),
        **build_match_feeds(enriched, *offset_columns, game_key=game_key),
    }


def build_player_records(player_matches: DataFrame, players: DataFrame) -> DataFrame:
    """Build the player statistics feed. In each record's `stats`, exactly one of `SpiderGraph` and `Global` is set."""
    top_items = (
        most_used_items(player_matches, players)
        .groupBy(*SPIDER_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_rank, item_id))).item_id AS item_ids"
            )
        )
    )
    is_support = F.col("team_position") == "UTILITY"
    spider_graph = aliased(
        championId="champion_id",
        position="team_position",
        spiderGraph=F.when(is_support, map_of(SUPPORT_SPIDER_GRAPH)).otherwise(
            map_of(SPIDER_GRAPH)
        ),
        mostUsedItemIds="coalesce(item_ids, array())",
        matchesPlayed="matches_played",
        winrate="winrate",
        contribution="contribution",
    )
    spider_records = (
        player_spider(player_matches, players)
        .join(top_items, SPIDER_KEYS, "left")
        .select(
            *SPIDER_KEYS,
            *aliased(
                kind="'SpiderGraph'",
                record_key="concat(period, '-', user_id)",
                matches="matches_played",
            ),
            F.struct(*spider_graph).alias("SpiderGraph"),
        )
    )
    global_records = compute_player_global_stats(player_matches, players).select(
        "user_id",
        "period",
        "matches",
        *aliased(champion_id="0", team_position="'ALL'"),
        *aliased(
            kind="'Global'",
            record_key="user_id",
            Global="struct(kda, winrate, contribution)",
        ),
    )
    records = spider_records.unionByName(global_records, allowMissingColumns=True)
    return records.select(
        "kind",
        *SPIDER_KEYS,
        "record_key",
        "matches",
        *aliased(stats="struct(SpiderGraph, Global)"),
    )


def build_match_records(pairs: DataFrame) -> DataFrame:
    """Build the match statistics feed. In each record's `stats`, exactly one of `Summary` and `Contribution` is set."""

    def build_metrics_map(team: str) -> Column:
        return map_of(
            {
                name: template.format(team=team)
                for name, template in _MATCH_SUMMARY.items()
            }
        )

    def build_slot_map_sql(field: str) -> str:
        return f"map_from_arrays(cast(result.participants.slot AS array<string>), result.participants.{field})"

    summary = aliased(
        team100Metrics=build_metrics_map("teams[0]"),
        team200Metrics=build_metrics_map("teams[1]"),
    )
    contribution = aliased(
        winningTeam="result.winningTeam",
        predictedWinningTeam="predicted_winning_team",
        teamContribution=build_slot_map_sql("teamContribution"),
        matchContribution=build_slot_map_sql("matchContribution"),
        dominance=map_of({"100": "dominance_100", "200": "dominance_200"}),
    )
    fields_by_kind = {"Summary": summary, "Contribution": contribution}
    stats = F.struct(
        *(
            F.when(F.col("kind") == kind, F.struct(*fields)).alias(kind)
            for kind, fields in fields_by_kind.items()
        )
    )
    return (
        with_contribution(pairs)
        .withColumn("teams", team_stats())
        .withColumn("kind", F.explode(F.lit(list(fields_by_kind))))
        .select(
            "kind",
            *aliased(matchId="match_id"),
            "result.team100Id",
            "result.team200Id",
            stats.alias("stats"),
        )
    )


def build_club_records(profiles: DataFrame) -> DataFrame:
    """Build the club statistics feed: one record per club and period, with its spider graph metrics as a map."""
    return profiles.select(
        *aliased(teamId="club_id"),
        "period",
        "matches",
        *aliased(spiderGraph=map_of(CLUB_SPIDER_GRAPH)),
    )
