"""Champion analytics: pick rates, lane matchups and item builds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from matchloom.domain import POSITIONS
from matchloom.functions.columns import aliased, sql_list
from matchloom.functions.metrics import gold_at
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import HAS_POSITION, player_rows
from matchloom.operators.pairing import filter_decided_matches
from matchloom.operators.skew import lookup, repartition_small_input
from matchloom.session import materialize, stage

PICKS_LAYOUT = Layout.of(participant="position championId")
DUELS_LAYOUT = PICKS_LAYOUT | Layout.of(frame="gold")
BUILDS_LAYOUT = Layout.of(participant="championId itemIds")

_ITEMSET_KEYS = ["champion_id", "item_set"]
# An item list within this length limit has at most 128 subsets.
_IS_LONG = "size(rest) > 7"


def champion_meta(pairs: DataFrame) -> DataFrame:
    """Compute picks, wins and pick rate per month, position and champion, along with the previous month's pick rate.

    The window functions run on aggregated counts, with one row per champion for each month and position.
    """
    position_partition = "PARTITION BY month, team_position"
    history_window = "OVER (PARTITION BY team_position, champion_id ORDER BY month)"
    is_consecutive_month = f"add_months(try_cast(lag(month) {history_window} AS date), 1) = try_cast(month AS date)"
    return (
        player_rows(filter_decided_matches(pairs))
        .filter(HAS_POSITION)
        .groupBy("month", "team_position", "champion_id")
        .agg(*aliased(picks="count(*)", wins="count_if(won)"))
        .selectExpr(
            "*",
            "wins / picks AS winrate",
            f"picks / sum(picks) OVER ({position_partition}) AS pick_rate",
            f"rank() OVER ({position_partition} ORDER BY picks DESC) AS pick_rank",
        )
        .selectExpr(
            "* EXCEPT (pick_rank)",
            f"IF({is_consecutive_month}, lag(pick_rate) {history_window}, NULL) AS previous_pick_rate",
            "pick_rank",
        )
    )


def lane_matchups(pairs: DataFrame, at_s: int = 600) -> DataFrame:
    """Compute each champion's wins and mean gold lead at `at_s` against each opponent in the same position.

    A matchup requires exactly one player per team in that position and is counted once from each player's perspective.
    """

    def lane_players_sql(team_id: int) -> str:
        return f"filter(result.participants, p -> p.teamId = {team_id} AND p.position = lane)"

    def matchup_sql(player: str, opponent: str) -> str:
        lead = f"bigint(gold[{player}.slot - 1]) - gold[{opponent}.slot - 1]"
        return f"{player}.championId, {opponent}.championId, {player}.teamId = winning_team, {lead}"

    lane_struct = f"named_struct('team_position', lane, 'blue', {lane_players_sql(100)}, 'red', {lane_players_sql(200)})"
    lanes = f"transform(array{sql_list(POSITIONS)}, lane -> {lane_struct})"
    stacked_matchups = f"stack(2, {matchup_sql('blue[0]', 'red[0]')}, {matchup_sql('red[0]', 'blue[0]')})"
    return (
        filter_decided_matches(pairs)
        .filter(f"result.durationS >= {at_s}")
        .selectExpr(
            "result", "result.winningTeam AS winning_team", f"{gold_at(at_s)} AS gold"
        )
        .selectExpr(
            "winning_team",
            "gold",
            f"inline(filter({lanes}, l -> size(l.blue) = 1 AND size(l.red) = 1))",
        )
        .selectExpr(
            "team_position",
            f"{stacked_matchups} AS (champion_id, opponent_id, won, lead)",
        )
        .groupBy("team_position", "champion_id", "opponent_id")
        .agg(
            *aliased(
                duels="count(*)", wins="count_if(won)", gold_lead="sum(lead) / count(*)"
            )
        )
    )


def frequent_item_builds(
    pairs: DataFrame, min_builds: int = 3, min_support: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find frequent itemsets of two or more items in each champion's builds and compute their win rates.

    Each distinct build starts with an empty `item_set` and all its items in `rest`. For a normal-sized inventory, all
    subsets are enumerated in one pass. For longer lists, only frequent itemsets are extended, one item at a time
    (Apriori; Agrawal and Srikant, 1994), which gives exact counts without an exponential expansion.
    """
    items = "cast(sort_array(array_distinct(filter(coalesce(item_ids, array()), id -> id != 0))) AS array<string>)"
    candidates = materialize(
        player_rows(filter_decided_matches(pairs))
        .groupBy("champion_id", *aliased(item_set="''", rest=items))
        .agg(*aliased(builds="count(*)", wins="count_if(won)"))
    )
    totals = candidates.groupBy("champion_id").agg(*aliased(all_builds="sum(builds)"))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        has_support = f"builds * {min_support.denominator} >= all_builds * {min_support.numerator}"
        return lookup(
            counts.filter(f"builds >= {min_builds}"), totals, "champion_id"
        ).filter(has_support)

    counts = _count_itemsets(_enumerate_itemsets(candidates))
    while not candidates.filter(_IS_LONG).isEmpty():
        counts = stage(counts)
        candidates = stage(
            _extend_itemsets(
                lookup(
                    candidates.filter(_IS_LONG),
                    filter_frequent(counts),
                    _ITEMSET_KEYS,
                    "left_semi",
                )
            )
        )
        counts = _count_itemsets(counts.unionByName(_enumerate_itemsets(candidates)))

    return filter_frequent(counts.filter("contains(item_set, ',')")).selectExpr(
        *_ITEMSET_KEYS,
        "size(split(item_set, ',')) AS item_count",
        "builds",
        "builds / all_builds AS support",
        "wins / builds AS winrate",
    )


def _append_item(item_set: str) -> str:
    return f"IF({item_set} = '', item, concat({item_set}, ',', item))"


def _enumerate_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit each row's itemset and, unless `rest` exceeds the length limit, all its extensions with items from `rest`."""
    subsets = f"""aggregate(IF({_IS_LONG}, array(), rest), array(item_set),
        (sets, item) -> concat(sets, transform(sets, subset -> {_append_item("subset")})))"""
    return repartition_small_input(candidates, "rest").selectExpr(
        "champion_id", f"explode({subsets}) AS item_set", "builds", "wins"
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each item in `rest`, keeping only the subsequent items as the new `rest`."""
    return candidates.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "champion_id",
        f"{_append_item('item_set')} AS item_set",
        "slice(rest, place + 2, size(rest)) AS rest",
        "builds",
        "wins",
    )


def _count_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy(*_ITEMSET_KEYS).agg(
        *aliased(builds="sum(builds)", wins="sum(wins)")
    )
