"""A learned contribution score: the win probability that each player added for their team.

A logistic model predicts the win probability at every frame. Its log-odds are a sum of one term per player, based on
their gold above the match mean and their share of the objectives that they took or assisted. The change in probability
between two frames is attributed in proportion to the changes in those terms, so the attributions sum to the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchloom.functions.columns import with_columns_once
from matchloom.models.logistic import LogisticModel, fit_logistic, sigmoid
from matchloom.models.standing import (
    FEATURES,
    OBJECTIVE_FEATURES,
    GAME_STATE_LAYOUT,
    gold_scales_sql,
    team_sign_sql,
    game_state_features_sql,
    total_gold_sql,
    with_objective_events,
)
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import (
    IS_OBJECTIVE,
    player_rows,
    with_participant_fields,
)
from matchloom.operators.pairing import filter_decided_matches
from matchloom.session import materialize

IMPACT_LAYOUT = GAME_STATE_LAYOUT | Layout.of(participant="puuid", event="assists")

_IMPACT_EXPRS = {
    "goldImpact": "aggregate(gold_values, 0D, (sum, g) -> sum + g.weight * (g.gold[p.slot - 1] - g.mean))",
    "objectiveImpact": "aggregate(credits, 0D, (sum, c) -> IF(array_contains(c.takers, p.slot), sum + c.share, sum))",
}


def compute_player_impact(
    pairs: DataFrame, penalty: float = 1e-3, learn_from: str = "true"
) -> DataFrame:
    """Return one row per match and player, with their `impact` and its gold and objective components.

    Team 100's total impact minus team 200's equals `swing_100`, the change in its win probability over the match.
    The model is trained on the pairs that satisfy the SQL predicate `learn_from`, then applied to all pairs.
    """
    matches = materialize(_with_frame_features(pairs))
    train_df = filter_decided_matches(matches.filter(learn_from)).selectExpr(
        "result.winningTeam = 100 AS won_100", "inline(moments)"
    )
    model = fit_logistic(
        train_df.filter("t > 0"), FEATURES, "won_100", penalty, tolerance=1e-5
    )
    slopes_df = _with_slopes(matches, model)
    scored_df = with_columns_once(
        slopes_df,
        gold_values=_gold_weights_sql(model),
        credits=_objective_credits_sql(model),
    )
    return player_rows(
        with_participant_fields(scored_df, _IMPACT_EXPRS), "swing_100"
    ).selectExpr(
        "match_id",
        "slot",
        "puuid",
        "team_id",
        "won",
        "gold_impact",
        "objective_impact",
        "gold_impact + objective_impact AS impact",
        "swing_100",
    )


def _with_frame_features(pairs: DataFrame) -> DataFrame:
    """Return each match with `moments`, its sorted frames with their features, and the players' `objectives`."""
    features = ", ".join(
        f"{expr} AS {name}"
        for name, expr in game_state_features_sql("f.gold", "f.t").items()
    )
    frames = "sort_array(filter(timeline.frames, f -> f.t <= result.durationS))"
    objectives = f"filter(coalesce(timeline.events, array()), e -> {IS_OBJECTIVE} AND {team_sign_sql('e.slot')} != 0)"
    involved_slots = "array_union(array(e.slot), coalesce(e.assists, array()))"
    credited_slots = f"filter({involved_slots}, slot -> {team_sign_sql('slot')} = {team_sign_sql('e.slot')})"
    return with_objective_events(pairs).selectExpr(
        "match_id",
        "result",
        f"transform({frames}, f -> struct(f.t AS t, f.gold AS gold, {features})) AS moments",
        f"transform({objectives}, e -> struct(e.t AS t, e.kind AS kind, {credited_slots} AS takers)) AS objectives",
    )


def _with_slopes(matches: DataFrame, model: LogisticModel) -> DataFrame:
    """Add `slopes`: the change in win probability per unit of log-odds since the previous frame, or 0 for the first."""
    prev_margin = "margins[i - 1]"
    slope = f"""CASE WHEN i = 0 THEN 0
                     WHEN abs(margin - {prev_margin}) < 1e-9 THEN {sigmoid("margin")} * {sigmoid("-margin")}
                     ELSE ({sigmoid("margin")} - {sigmoid(prev_margin)}) / (margin - {prev_margin}) END"""
    return with_columns_once(
        with_columns_once(
            matches,
            margins=f"transform(moments, m -> {model.margin('m.')})",
            times="moments.t",
        ),
        slopes=f"transform(margins, (margin, i) -> {slope})",
        swing_100=f"{sigmoid('element_at(margins, -1)')} - {sigmoid('margins[0]')}",
    )


def _gold_weights_sql(model: LogisticModel) -> str:
    """Return SQL for the `weight` of one unit of gold at each frame.

    A frame's gold is added in the interval that ends at that frame and subtracted in the next one.
    """
    coef = " + ".join(
        f"{model.weights[name]!r}D * {scale}"
        for name, scale in gold_scales_sql("m.gold").items()
    )
    weight = f"({coef}) * (slopes[i] - coalesce(get(slopes, i + 1), 0))"
    frame_struct = f"struct({weight} AS weight, m.gold AS gold, {total_gold_sql('m.gold')} / 10 AS mean)"
    return f"transform(moments, (m, i) -> {frame_struct})"


def _objective_credits_sql(model: LogisticModel) -> str:
    """Return SQL for each credited player's `share` of the win probability change caused by each objective.

    Objectives taken after the last frame get no credit.
    """
    coef_cases = " ".join(
        f"WHEN '{kind}' THEN {model.weights[name]!r}D"
        for name, kind in OBJECTIVE_FEATURES.items()
    )
    slope = "coalesce(get(slopes, size(filter(times, t -> t < o.t))), 0)"
    share = f"CASE o.kind {coef_cases} END * {slope} / size(o.takers)"
    return f"transform(objectives, o -> struct(o.takers AS takers, {share} AS share))"
