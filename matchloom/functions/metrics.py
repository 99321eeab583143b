"""Shared metric formulas, returned as SQL strings so they can also be used inside higher-order array functions."""

from __future__ import annotations


def kda(kills: str = "kills", deaths: str = "deaths", assists: str = "assists") -> str:
    """Compute (kills + assists) / deaths, treating zero deaths as one."""
    return f"(bigint({kills}) + {assists}) / greatest({deaths}, 1)"


def is_finite(value: str) -> str:
    """Check that a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"abs({value}) < double('Infinity')"


def array_sum(values: str) -> str:
    """Sum an integer array as a bigint, ignoring nulls. The result is null if there are no non-null elements."""
    return f"aggregate({values}, bigint(NULL), (total, n) -> coalesce(total + n, total, n))"


def count_events(condition: str, events: str = "timeline.events") -> str:
    """Count the events matching `condition`, which refers to each event as `e`. A null array yields 0."""
    return f"coalesce(array_size(filter({events}, e -> {condition})), 0L)"


def gold_at(second: int | str) -> str:
    """Get the ten players' gold from the latest timeline frame at or before `second`, regardless of frame order."""
    return f"array_max(filter(timeline.frames, f -> f.t <= {second})).gold"


def team_gold(gold: str, team_id: int) -> str:
    """Sum one team's gold from an array of the ten players' gold."""
    start_index = 0 if team_id == 100 else 5
    return (
        "("
        + " + ".join(
            f"bigint({gold}[{index}])" for index in range(start_index, start_index + 5)
        )
        + ")"
    )


def gold_lead(gold: str) -> str:
    """Compute team 100's gold minus team 200's from an array of the ten players' gold."""
    return f"({team_gold(gold, 100)} - {team_gold(gold, 200)})"


def team_of_slot(slot: str) -> str:
    """Map a player slot to its team id. Slot 0 means no player and maps to null."""
    return f"CASE WHEN {slot} >= 1 AND {slot} <= 5 THEN 100 WHEN {slot} >= 6 AND {slot} <= 10 THEN 200 END"
