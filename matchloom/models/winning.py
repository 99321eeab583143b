"""Match outcome models: early win prediction and the contribution weight of each team measure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.functions.metrics import gold_at
from matchloom.functions.periods import day_start_epoch
from matchloom.models.logistic import fit_logistic, sigmoid
from matchloom.models.standing import (
    FEATURES,
    game_state_features_sql,
    with_objective_events,
)
from matchloom.operators.documents import Layout
from matchloom.operators.pairing import filter_decided_matches
from matchloom.session import materialize

MEASURES = (
    "kills",
    "assists",
    "damageDealt",
    "damageDealtToBuildings",
    "damageDealtToEliteMonsters",
    "goldEarned",
)
MEASURES_LAYOUT = Layout.of(participant=" ".join(MEASURES))


def predict_winners(
    pairs: DataFrame, train_before: date, at_s: int = 900, penalty: float = 0.05
) -> DataFrame:
    """Predict winners from the game state at `at_s`, training on matches before `train_before` and scoring the rest.

    `p100` is the probability that team 100 wins; `gold_leader` is the baseline prediction to compare the model against.
    """
    features_df = materialize(
        with_objective_events(
            filter_decided_matches(pairs).filter(f"result.durationS > {at_s}")
        )
        .withColumn("gold", F.expr(gold_at(at_s)))
        .select(
            "match_id",
            *aliased(
                is_training=F.col("result.gameStart")
                < day_start_epoch(f"DATE '{train_before}'"),
                won_100="result.winningTeam = 100",
                side_bias="1D",
                **game_state_features_sql("gold", str(at_s)),
            ),
        )
    )
    model = fit_logistic(
        features_df.filter("is_training"),
        ["side_bias", *FEATURES],
        "won_100",
        penalty,
        tolerance=1e-5,
    )
    win_probability_sql = (
        sigmoid(model.margin()) if 0 < model.positives < model.examples else "0.5D"
    )
    return features_df.filter("NOT is_training").selectExpr(
        "match_id",
        f"{win_probability_sql} AS p100",
        "IF(p100 >= 0.5, 100, 200) AS predicted_winning_team",
        "IF(won_100, 100, 200) AS winning_team",
        "IF(gold_lead >= 0, 100, 200) AS gold_leader",
    )


def fit_contribution_weights(pairs: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression of winning on a team's relative advantage in each measure and return its weights."""

    def relative_advantage_sql(measure: str) -> str:
        def signed_sum_sql(sign: str) -> str:
            return f"aggregate(result.participants, 0L, (total, p) -> total + {sign} * p.{measure})"

        return f"coalesce(try_divide({signed_sum_sql('IF(p.teamId = 100, 1, -1)')}, {signed_sum_sql('1')}), 0)"

    train_df = filter_decided_matches(pairs).select(
        *aliased(
            won_100="result.winningTeam = 100",
            **{name: relative_advantage_sql(name) for name in MEASURES},
        )
    )
    model = fit_logistic(materialize(train_df), MEASURES, "won_100", penalty)
    weights_sql = ", ".join(
        f"'{name}', {weight!r}D" for name, weight in model.weights.items()
    )
    return pairs.sparkSession.sql(
        f"SELECT stack({len(MEASURES)}, {weights_sql}) AS (measure, weight), {model.examples}L AS matches"
    ).filter("matches > 0")
