"""Turning envelopes into parsed, reduced match documents.

Payloads are by far the largest data in the flow. Each is parsed once, where it is read, into only the fields that the
job's `Layout` names, so no shuffle or stored state carries more than that.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import DATA_TYPES, OBJECTIVE_EVENTS, RESULT, TIMELINE
from matchloom.functions.columns import (
    ddl,
    first_failed_rule,
    aliased,
    sql_list,
    with_columns_once,
)
from matchloom.functions.json_text import is_object, parse_object
from matchloom.operators.skew import repartition_small_input

# The declared fields of the two documents, with their types.
RESULT_FIELDS = {
    "gameStart": "bigint",
    "durationS": "int",
    "queueId": "int",
    "winningTeam": "int",
    "team100Id": "string",
    "team200Id": "string",
}
PARTICIPANT_FIELDS = {
    "slot": "int",
    "puuid": "string",
    "teamId": "int",
    "position": "string",
    "championId": "int",
    "kills": "int",
    "deaths": "int",
    "assists": "int",
    "damageDealt": "int",
    "damageDealtToBuildings": "int",
    "damageDealtToEliteMonsters": "int",
    "goldEarned": "int",
    "goldSpent": "int",
    "minionsKilled": "int",
    "level": "int",
    "legendaryItems": "int",
    "visionScore": "int",
    "minionsConceded": "int",
    "secondsDead": "int",
    "itemIds": "array<int>",
}
FRAME_FIELDS = {"t": "int", "gold": "array<int>"}
EVENT_FIELDS = {
    "t": "int",
    "kind": "string",
    "lane": "string",
    "slot": "int",
    "assists": "array<int>",
}

_IS_USABLE = "match_id IS NOT NULL AND coalesce(array_size(result.participants), array_size(timeline.frames), 0) > 0"


@dataclass(frozen=True)
class Layout:
    """The document fields that a job reads, as names with their types. Layouts combine with `|`."""

    result: Mapping[str, str]
    participant: Mapping[str, str]
    frame: Mapping[str, str]
    event: Mapping[str, str]

    @classmethod
    def of(
        cls, result: str = "", participant: str = "", frame: str = "", event: str = ""
    ) -> Layout:
        """The declared fields with the given space-separated names, and the few that every job needs."""
        return cls(
            _select_fields(RESULT_FIELDS, f"gameStart durationS winningTeam {result}"),
            _select_fields(PARTICIPANT_FIELDS, f"slot teamId {participant}"),
            _select_fields(FRAME_FIELDS, f"t {frame}"),
            _select_fields(EVENT_FIELDS, f"kind {event}" if event else ""),
        )

    def __or__(self, other: Layout) -> Layout:
        return Layout(
            {**self.result, **other.result},
            {**self.participant, **other.participant},
            {**self.frame, **other.frame},
            {**self.event, **other.event},
        )

    @property
    def result_fields(self) -> dict[str, str]:
        """The top-level fields of a result."""
        return {
            **self.result,
            "participants": f"array<struct<{ddl(self.participant)}>>",
        }

    @property
    def timeline_fields(self) -> dict[str, str]:
        """The top-level fields of a timeline."""
        lists = {"frames": self.frame, "events": self.event}
        return {
            name: f"array<struct<{ddl(fields)}>>"
            for name, fields in lists.items()
            if fields
        }


def _select_fields(fields: Mapping[str, str], names: str) -> dict[str, str]:
    return {name: fields[name] for name in names.split()}


MINIMAL_LAYOUT = Layout.of()
FULL_LAYOUT = Layout(RESULT_FIELDS, PARTICIPANT_FIELDS, FRAME_FIELDS, EVENT_FIELDS)


def parse_envelopes(envelopes: DataFrame, layout: Layout = FULL_LAYOUT) -> DataFrame:
    """Add the payload as a `result` or a `timeline` struct. The other is null, as are both if it does not parse."""
    return with_columns_once(
        repartition_small_input(envelopes, "log_offset"),
        result=parse_object(
            f"IF(data_type = '{RESULT}', payload, NULL)", layout.result_fields
        ),
        timeline=parse_object(
            f"IF(data_type = '{TIMELINE}', payload, NULL)", layout.timeline_fields
        ),
    )


def parse_usable_halves(
    envelopes: DataFrame, layout: Layout = MINIMAL_LAYOUT
) -> DataFrame:
    """The parsed envelopes that can be paired: those with a match id and some participants or frames."""
    return parse_envelopes(envelopes, layout).filter(_IS_USABLE)


def validate_envelopes(
    envelopes: DataFrame, layout: Layout = MINIMAL_LAYOUT
) -> DataFrame:
    """Parse all envelopes and add the `reason` why one cannot be paired, which is null for a usable one."""
    fault = first_failed_rule(
        no_match_id="match_id IS NOT NULL",
        unknown_type=f"data_type IN {sql_list(DATA_TYPES)}",
        bad_json=is_object("payload"),
    )
    reason = F.when(~F.expr(_IS_USABLE), F.coalesce(fault, F.lit("no_content")))
    return parse_envelopes(envelopes, layout).withColumn("reason", reason)


def get_rejected_envelopes(screened: DataFrame) -> DataFrame:
    """The unusable ones among screened envelopes, as they arrived and with their reason."""
    return screened.filter("reason IS NOT NULL").drop("result", "timeline")


def filter_timeline_events(
    documents: DataFrame, kinds: tuple[str, ...] = OBJECTIVE_EVENTS
) -> DataFrame:
    """Drop the timeline events of all other kinds, if the layout has events."""
    if "events" not in documents.schema["timeline"].dataType.names:
        return documents
    kept = F.expr(f"filter(timeline.events, e -> e.kind IN {sql_list(kinds)})")
    return documents.withColumn("timeline", F.col("timeline").withField("events", kept))


def reduce_documents(halves: DataFrame) -> DataFrame:
    """Each half as JSON of its parsed fields and objective events, with counts of what stayed and went."""
    event_count = "CASE WHEN timeline IS NOT NULL THEN coalesce(array_size(timeline.events), 0) END"
    return filter_timeline_events(
        halves.withColumn("events_before", F.expr(event_count))
    ).selectExpr(
        "log_offset",
        "match_id",
        "data_type",
        "coalesce(array_size(result.participants), array_size(timeline.frames)) AS entries",
        f"{event_count} AS events_kept",
        f"events_before - {event_count} AS events_dropped",
        "coalesce(to_json(result), to_json(timeline)) AS reduced",
    )


def count_halves_per_match(halves: DataFrame) -> DataFrame:
    """For each match, how many of its two data types have arrived."""
    return halves.groupBy("match_id").agg(
        *aliased(halves="max(int(result IS NULL)) + max(int(timeline IS NULL))")
    )
