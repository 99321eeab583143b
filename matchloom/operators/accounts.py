"""Lookups for game accounts and the site users who own them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression
from matchloom.functions.identifiers import region_of, split_player_tag


def get_registered_accounts(
    players: DataFrame, *extra_columns: Expression
) -> DataFrame:
    """Return `puuid`, `user_id` and any extra columns for accounts that belong to a registered user."""
    return players.filter("registered AND user_id IS NOT NULL").select(
        "puuid", "user_id", *extra_columns
    )


def build_account_lookup(players: DataFrame) -> DataFrame:
    """Build a lookup table from `name#tag` and region to account. Duplicates resolve to the smallest `puuid`."""
    return (
        players.select("riot_id", region_of("server").alias("region"), "puuid")
        .filter(F.col("region").isNotNull() & split_player_tag("riot_id").isNotNull())
        .groupBy("riot_id", "region")
        .agg(F.min("puuid").alias("listed_puuid"))
    )
