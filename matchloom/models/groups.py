"""Detection of premade groups: accounts that regularly queue together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from matchloom.analytics.players import frequent_teammates, team_lineups
from matchloom.functions.columns import aliased
from matchloom.operators.graph import connected_components
from matchloom.operators.skew import lookup
from matchloom.session import materialize, stage


def find_premade_groups(
    pairs: DataFrame, min_together: int = 3, min_share: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Return one row per account with a regular partner, labelled with its connected component in the partner graph.

    Two accounts are partners if they were teammates at least `min_together` times, and those matches make up at least
    `min_share` of each account's total. The group ID is the smallest `puuid` in the group.
    """
    edges = stage(
        frequent_teammates(materialize(team_lineups(pairs)), min_together)
        .filter(
            f"together * {min_share.denominator} >= greatest(matches_a, matches_b) * {min_share.numerator}"
        )
        .selectExpr("stack(2, puuid_a, puuid_b, puuid_b, puuid_a) AS (node, neighbour)")
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("component").agg(*aliased(group_size="count(*)"))
    partner_counts = edges.groupBy("node").agg(*aliased(partners="count(*)"))
    return lookup(
        components.join(partner_counts, "node"), group_sizes, "component", "inner"
    ).selectExpr("node AS puuid", "component AS group_id", "group_size", "partners")
