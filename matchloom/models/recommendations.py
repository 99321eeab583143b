"""Collaborative filtering recommendations of champions that a player has not played yet."""

from __future__ import annotations

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.operators.skew import lookup, with_row_number
from matchloom.session import materialize, stage

_ALS_RANK = 12
_ID_BLOCKS = 4_096
# Champions are scored in blocks of at most this size, so that row size stays bounded as the champion count grows.
_SHELF_SIZE = 1_024
# Maximum number of champions to broadcast: about 10 MB at roughly 100 bytes each.
_BROADCAST_CHAMPIONS = 100_000


def recommend_champions(
    events: DataFrame, train_before: date, top_k: int = 5, seed: int = 1
) -> DataFrame:
    """For each player with events before `train_before`, rank the `top_k` champions they had not played by then.

    Preferences are learned by implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008). Confidence grows
    with the logarithm of the games played, so highly active players do not dominate the fit.
    """
    interactions = stage(
        events.filter(
            f"date(event_time) < DATE '{train_before}' AND player IS NOT NULL AND champion IS NOT NULL"
        )
        .groupBy("player", "champion")
        .agg(*aliased(confidence="log1p(count(*))"))
    )
    players = _build_id_mapping(interactions, "player")
    champions = stage(_build_id_mapping(interactions, "champion"))
    n_champions = champions.count()
    if not n_champions:
        return interactions.selectExpr(
            "player", "0 AS place", "champion", "0D AS score"
        )

    ratings = materialize(
        lookup(lookup(interactions, players, "player"), champions, "champion")
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    model = ALS(
        userCol="player_no",
        itemCol="champion_no",
        ratingCol="confidence",
        implicitPrefs=True,
        rank=_ALS_RANK,
        regParam=0.3,
        maxIter=5,
        numUserBlocks=parallelism,
        numItemBlocks=min(parallelism, n_champions),
        seed=seed,
    ).fit(ratings)

    # The user factors are small but expensive to score, so repartition them across all cores.
    user_factors = (
        ratings.groupBy("player_no", "player")
        .agg(*aliased(pool="collect_list(champion_no)"))
        .join(model.userFactors.toDF("player_no", "taste"), "player_no")
        .repartition(parallelism, "player")
    )
    ranked = _top_unplayed_champions(
        user_factors,
        model.itemFactors.toDF("champion_no", "traits"),
        n_champions,
        top_k,
    )
    return lookup(ranked, champions, "champion_no").select(
        "player", "place", "champion", "score"
    )


def _build_id_mapping(interactions: DataFrame, column: str) -> DataFrame:
    """Map the distinct values of a column to the integer IDs that ALS requires, starting from 1."""
    block_expr = f"pmod(xxhash64({column}), {_ID_BLOCKS})"
    ids = with_row_number(
        interactions.select(column).distinct(), [], [column], block_expr, "number"
    )
    return ids.selectExpr(column, f"int(number) AS {column}_no")


def _top_unplayed_champions(
    user_factors: DataFrame, item_factors: DataFrame, n_champions: int, top_k: int
) -> DataFrame:
    """Select each player's `top_k` unplayed champions within each item block, then across all blocks."""
    item_blocks = item_factors.groupBy(
        *aliased(shelf=f"champion_no div {_SHELF_SIZE}")
    ).agg(*aliased(stock="collect_list(struct(champion_no, traits))"))
    if n_champions <= _BROADCAST_CHAMPIONS:
        item_blocks = F.broadcast(item_blocks)
    user_block_pairs = user_factors.withColumn(
        "shelf", F.expr(f"explode(sequence(0L, {n_champions // _SHELF_SIZE}))")
    )
    dot_product = " + ".join(
        f"taste[{factor}] * c.traits[{factor}]" for factor in range(_ALS_RANK)
    )
    unplayed = "filter(stock, c -> NOT array_contains(pool, c.champion_no))"
    scored = f"transform({unplayed}, c -> struct(double({dot_product}) AS score, c.champion_no AS champion_no))"
    return (
        lookup(user_block_pairs, item_blocks, "shelf", "inner")
        .selectExpr("player", f"inline(slice(sort_array({scored}, false), 1, {top_k}))")
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY player ORDER BY score DESC, champion_no DESC)"
            ),
        )
        .filter(f"place <= {top_k}")
    )
