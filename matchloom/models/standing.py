"""Game state features for the win probability models, measuring team 100's lead at a point in the match.

Swapping the two teams negates every feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchloom.functions.columns import with_columns_once
from matchloom.functions.metrics import gold_lead, team_gold, team_of_slot
from matchloom.operators.documents import Layout

GAME_STATE_LAYOUT = Layout.of(frame="gold", event="t slot")

# Maps each objective feature to the event kind that it counts.
OBJECTIVE_FEATURES = {
    "buildings": "BUILDING",
    "dragons": "DRAGON",
    "void_monsters": "VOID",
}
FEATURES = ["gold_lead", "relative_lead", *OBJECTIVE_FEATURES]


def team_sign_sql(slot: str) -> str:
    """Return SQL that is 1 for a slot in team 100, -1 for a slot in team 200, and 0 for a non-player slot."""
    return f"CASE {team_of_slot(slot)} WHEN 100 THEN 1 WHEN 200 THEN -1 ELSE 0 END"


def total_gold_sql(gold: str) -> str:
    """Return SQL that sums an array of the ten players' gold."""
    return f"({team_gold(gold, 100)} + {team_gold(gold, 200)})"


def gold_scales_sql(gold: str) -> dict[str, str]:
    """Return SQL for each gold feature's scale factor, in units of thousands of gold and tenths of the total gold."""
    return {
        "gold_lead": "1e-3",
        "relative_lead": f"(10 / greatest({total_gold_sql(gold)}, 1))",
    }


def with_objective_events(pairs: DataFrame) -> DataFrame:
    """Add one array of (`t`, `side`) events per objective kind, as required by `game_state_features_sql`."""
    event = f"struct(e.t AS t, {team_sign_sql('e.slot')} AS side)"
    event_cols = {
        f"{name}_taken": f"transform(filter(coalesce(timeline.events, array()), e -> e.kind = '{kind}'), e -> {event})"
        for name, kind in OBJECTIVE_FEATURES.items()
    }
    return with_columns_once(pairs, **event_cols)


def game_state_features_sql(gold: str, time_s: str) -> dict[str, str]:
    """Return SQL for each of the `FEATURES`, given the players' gold at `time_s` seconds into the match."""
    exprs = {
        name: f"{gold_lead(gold)} * {scale}"
        for name, scale in gold_scales_sql(gold).items()
    }
    for name in OBJECTIVE_FEATURES:
        exprs[name] = (
            f"aggregate({name}_taken, 0D, (lead, take) -> IF(take.t <= {time_s}, lead + take.side, lead))"
        )
    return exprs
