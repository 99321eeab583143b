"""Per-second gold time series for every player and team in a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.metrics import team_gold
from matchloom.operators.documents import Layout

GOLD_LAYOUT = Layout.of(frame="gold")


def build_gold_series(pairs: DataFrame, step_s: int = 1) -> DataFrame:
    """Return one row per match with `playerGold` by slot and `teamGold` by team, sampled every `step_s` seconds.

    Each frame's gold is forward-filled until the next frame. Series are built with `array_repeat`, so the work per
    match scales with the number of frames rather than the number of seconds.
    """
    frame_end = "coalesce(get(frames, i + 1).t, duration_s + 1)"
    num_points = f"int(ceil({frame_end} / {step_s}) - ceil(f.t / {step_s}))"
    spans = (
        f"transform(frames, (f, i) -> struct(f.gold AS gold, {num_points} AS points))"
    )

    def build_series_map(gold_exprs: dict[int, str]) -> Column:
        entries = [
            f"'{owner_id}', flatten(transform(spans, s -> array_repeat({gold_expr}, s.points)))"
            for owner_id, gold_expr in gold_exprs.items()
        ]
        return F.expr(f"map({', '.join(entries)})")

    return (
        pairs.selectExpr(
            "match_id",
            "result.durationS AS duration_s",
            "sort_array(filter(timeline.frames, f -> f.t <= result.durationS)) AS frames",
        )
        .withColumn("spans", F.expr(spans))
        .select(
            "match_id",
            build_series_map(
                {slot: f"s.gold[{slot - 1}]" for slot in range(1, 11)}
            ).alias("playerGold"),
            build_series_map(
                {team_id: team_gold("s.gold", team_id) for team_id in (100, 200)}
            ).alias("teamGold"),
        )
    )


def summarize_gold(series: DataFrame) -> DataFrame:
    """Summarize each per-second series by match and slot or team: length, sum, last value and per-minute samples."""
    summary_lambda = """(owner, gold) -> named_struct(
        'owner_id', int(owner),
        'points', size(gold),
        'gold_sum', aggregate(gold, 0L, (total, value) -> total + value),
        'last_gold', bigint(element_at(gold, -1)),
        'by_minute', transform(sequence(0, size(gold) - 1, 60), second -> bigint(gold[second])))"""
    summaries = [
        F.expr(f"map_values(transform_values({name}, {summary_lambda}))")
        for name in ("playerGold", "teamGold")
    ]
    return series.select("match_id", F.inline(F.concat(*summaries)))
