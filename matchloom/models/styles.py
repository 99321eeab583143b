"""Position inference and play style clustering from player statistics."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import POSITIONS
from matchloom.functions.columns import aliased, sql_list
from matchloom.functions.periods import day_start_epoch
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import HAS_POSITION, player_rows
from matchloom.session import materialize

STYLE_LAYOUT = Layout.of(
    participant="puuid kills deaths assists damageDealt damageDealtToBuildings minionsKilled"
)
POSITION_LAYOUT = STYLE_LAYOUT | Layout.of(
    participant="position damageDealtToEliteMonsters goldEarned visionScore minionsConceded"
)

_STYLE_FEATURES = [
    "kills",
    "deaths",
    "assists",
    "damage_dealt",
    "damage_dealt_to_buildings",
    "minions_killed",
]
_OPTIONAL_FEATURES = ["vision_score", "minions_conceded"]
_POSITION_FEATURES = [
    *_STYLE_FEATURES,
    "damage_dealt_to_elite_monsters",
    "gold_earned",
    *_OPTIONAL_FEATURES,
]
_MAX_STYLES = 10_000


def infer_positions(pairs: DataFrame, train_before: date) -> DataFrame:
    """Train on participants with a known position before `train_before` and predict positions for all other rows.

    The model is a multinomial logistic regression on log-transformed hourly rates. Nulls are imputed as 0, and optional
    features get a missing-value indicator, so a null neither drops the row nor is mistaken for a low value.
    """
    log_rates = [
        f"log1p(coalesce({name}, 0) * 3600D / duration_s)"
        for name in _POSITION_FEATURES
    ]
    null_indicators = [f"double({name} IS NULL)" for name in _OPTIONAL_FEATURES]
    positions_sql = f"array{sql_list(POSITIONS)}"
    features_df = materialize(
        player_rows(pairs)
        .filter("duration_s > 0")
        .selectExpr(
            "match_id",
            "slot",
            "game_start",
            f"IF({HAS_POSITION}, team_position, NULL) AS known_position",
            f"array({', '.join(log_rates + null_indicators)}) AS numbers",
        )
    ).withColumn("features", array_to_vector("numbers"))
    is_training = F.col("known_position").isNotNull() & (
        F.col("game_start") < day_start_epoch(f"DATE '{train_before}'")
    )
    train_df = features_df.filter(is_training).withColumn(
        "label", F.expr(f"array_position({positions_sql}, known_position) - 1")
    )

    if train_df.isEmpty():
        predictions = features_df.filter(~is_training).withColumn(
            "prediction", F.lit(None)
        )
    else:
        model = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=15, tol=1e-3
        ).fit(train_df)
        predictions = model.transform(features_df.filter(~is_training))
    predicted_position_sql = f"{positions_sql}[int(prediction)] AS predicted_position"
    return predictions.selectExpr(
        "match_id", "slot", "known_position", predicted_position_sql
    )


def cluster_play_styles(
    pairs: DataFrame, num_styles: int = 8, min_matches: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on six standardised per-minute rates; `distance` is to the cluster centroid."""
    if not 2 <= num_styles <= _MAX_STYLES:
        raise ValueError(f"the number of styles must be from 2 to {_MAX_STYLES}")
    account_rates = materialize(
        player_rows(pairs)
        .filter("duration_s > 0")
        .groupBy("puuid")
        .agg(
            *aliased(
                matches="count(*)",
                **{
                    name: f"60 * sum({name}) / sum(duration_s)"
                    for name in _STYLE_FEATURES
                },
            )
        )
        .filter(F.col("matches") >= min_matches)
    )
    stat_exprs = {
        name: f"struct(avg({name}) AS mean, IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS deviation)"
        for name in _STYLE_FEATURES
    }
    feature_stats = account_rates.agg(
        *aliased(accounts="count(*)", **stat_exprs)
    ).first()
    if not feature_stats.accounts:
        return account_rates.selectExpr(
            "puuid", "matches", "0 AS style_id", "0D AS distance"
        )

    def z_score_sql(name: str) -> str:
        mean, stddev = feature_stats[name]
        return f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"

    scaled_df = account_rates.select(
        "puuid",
        "matches",
        *aliased(**{name: z_score_sql(name) for name in _STYLE_FEATURES}),
    )
    scaled_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*_STYLE_FEATURES))
    )
    model = KMeans(
        k=num_styles, seed=seed, maxIter=100, tol=0.02, predictionCol="style_id"
    ).fit(scaled_df)
    clustered_df = model.transform(scaled_df)

    centroids = clustered_df.groupBy("style_id").agg(
        *aliased(**{f"mean_{name}": f"avg({name})" for name in _STYLE_FEATURES})
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in _STYLE_FEATURES
    )
    # Safe to broadcast: one row per style, capped at _MAX_STYLES by the check above.
    return clustered_df.join(F.broadcast(centroids), "style_id").selectExpr(
        "puuid", "matches", "style_id", f"sqrt({squared_distance_sql}) AS distance"
    )
