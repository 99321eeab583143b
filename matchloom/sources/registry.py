"""Avro schemas and schema registry IDs for the ten feeds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from matchloom.domain import DOWNLOAD_STATUSES, FAILURE_REASONS, POSITIONS, SERVERS
from matchloom.functions.avro import Schema

REQUEST_TOPIC = "download-start"
STATUS_TOPIC = "download-status"
ENVELOPE_TOPIC = "match-data"


def _record_schema(full_name: str, **fields: Schema) -> dict:
    """Build an Avro record schema. Optional fields default to null."""

    def build_field(field_name: str, schema: Schema) -> dict:
        is_optional = isinstance(schema, list) and "null" in schema
        return {
            "name": field_name,
            "type": schema,
            **({"default": None} if is_optional else {}),
        }

    namespace, _, name = full_name.rpartition(".")
    record = {
        "type": "record",
        "name": name,
        "fields": [build_field(*item) for item in fields.items()],
    }
    return {**record, "namespace": namespace} if namespace else record


def _enum_schema(name: str, symbols: Sequence[str]) -> dict:
    return {"type": "enum", "name": name, "symbols": list(symbols)}


_OPTIONAL_STRING = ["null", "string"]
_METRICS = {"type": "map", "values": "float"}
_SERVER = _enum_schema("Server", SERVERS)

# The wire format of each feed, by topic. The order of fields, enum symbols and union branches is part of that format.
FEED_SCHEMAS = {
    REQUEST_TOPIC: _record_schema(
        "StartDownload",
        riotId="string",
        server=_SERVER,
        userId="string",
        puuid=_OPTIONAL_STRING,
    ),
    STATUS_TOPIC: _record_schema(
        "DownloadStatus",
        riotId="string",
        server=_SERVER,
        puuid=_OPTIONAL_STRING,
        status=_enum_schema("DownloadStatusEnum", DOWNLOAD_STATUSES),
        timestamp={"type": "long", "logicalType": "timestamp-millis"},
        failureReason=["null", _enum_schema("FailureReason", FAILURE_REASONS)],
    ),
    ENVELOPE_TOPIC: _record_schema(
        "Match",
        matchId="string",
        obtainedAt="int",
        userId="string",
        puuid="string",
        dataType="string",
        data="string",
    ),
    "match-to-store": _record_schema(
        "MatchToStore", matchId="string", POSTMATCH="bytes", BYTIME="bytes"
    ),
    "match-player-data": _record_schema(
        "MatchPlayerData", matchId="string", data="string"
    ),
    "match-team-data": _record_schema("MatchTeamData", matchId="string", data="string"),
    "match-game-data": _record_schema("MatchGameData", matchId="string", data="string"),
    "stats-player": _record_schema(
        "PlayerStats",
        userId="string",
        period="string",
        stats=[
            _record_schema(
                "statistics.player.SpiderGraph",
                championId="int",
                position=_enum_schema("Position", POSITIONS),
                spiderGraph=_METRICS,
                mostUsedItemIds={"type": "array", "items": "int"},
                matchesPlayed="int",
                winrate="float",
                contribution="float",
            ),
            _record_schema(
                "statistics.player.Global",
                kda="float",
                winrate="float",
                contribution="float",
            ),
        ],
    ),
    "stats-match": _record_schema(
        "MatchStats",
        matchId="string",
        team100Id=_OPTIONAL_STRING,
        team200Id=_OPTIONAL_STRING,
        stats=[
            _record_schema(
                "statistics.match.Summary",
                team100Metrics=_METRICS,
                team200Metrics=_METRICS,
            ),
            _record_schema(
                "statistics.match.Contribution",
                winningTeam="int",
                predictedWinningTeam="int",
                teamContribution=_METRICS,
                matchContribution=_METRICS,
                dominance=_METRICS,
            ),
        ],
    ),
    "stats-team-period": _record_schema(
        "StatsTeamPeriod", teamId="string", period="string", spiderGraph=_METRICS
    ),
}

# Maps Avro field names to column names for each of the three input logs.
LOG_FIELDS = {
    REQUEST_TOPIC: {
        "riotId": "riot_id",
        "server": "server",
        "userId": "user_id",
        "puuid": "puuid",
    },
    STATUS_TOPIC: {
        "riotId": "riot_id",
        "server": "server",
        "puuid": "puuid",
        "status": "status",
        "timestamp": "epoch_time",
        "failureReason": "failure_reason",
    },
    ENVELOPE_TOPIC: {
        "matchId": "match_id",
        "obtainedAt": "obtained_at",
        "userId": "user_id",
        "puuid": "puuid",
        "dataType": "data_type",
        "data": "payload",
    },
}

# The schema IDs of a standard deployment, oldest first.
STANDARD_IDS = {
    REQUEST_TOPIC: (5, 266),
    STATUS_TOPIC: (4,),
    ENVELOPE_TOPIC: (6,),
    "match-to-store": (11,),
    "match-player-data": (12,),
    "match-team-data": (13,),
    "match-game-data": (14,),
    "stats-player": (3,),
    "stats-match": (9,),
    "stats-team-period": (10,),
}


@dataclass(frozen=True)
class Registry:
    """The writer schemas for each topic, keyed by schema ID.

    `renames` maps any deployment-specific field names in those schemas to the names in `FEED_SCHEMAS`.
    Payloads use Avro's JSON encoding, or its binary encoding if `binary` is set, which requires the spark-avro package.
    """

    writers: Mapping[str, Mapping[int, Schema]]
    renames: Mapping[str, str] = field(default_factory=dict)
    binary: bool = False

    def newest(self, topic: str) -> tuple[int, Schema]:
        """Return the topic's latest schema ID and schema, used to write new messages."""
        return max(self.writers[topic].items())

    @classmethod
    def load(cls, folder: str, renames: Mapping[str, str] | None = None) -> Registry:
        """Load a schema registry export laid out as `<subject>/<id>.avsc`.

        A schema may reference any named record or enum defined by a schema with a lower ID.
        """
        writers: dict[str, dict[int, Schema]] = {}
        named_types: dict[str, Schema] = {}
        for path in sorted(
            Path(folder).glob("*/*.avsc"), key=lambda path: int(path.stem)
        ):
            schema = _inline_named_types(
                json.loads(path.read_text(encoding="utf-8")), named_types
            )
            writers.setdefault(path.parent.name.removesuffix("-value"), {})[
                int(path.stem)
            ] = schema
        return cls(writers, renames or {})


def _inline_named_types(schema: Schema, named_types: dict[str, Schema]) -> Schema:
    """Replace named type references with their definitions, and register new definitions in `named_types`."""
    if isinstance(schema, str):
        return named_types.get(schema.rpartition(".")[2], schema)
    if isinstance(schema, list):
        return [_inline_named_types(item, named_types) for item in schema]
    nested_keys = schema.keys() & {"type", "fields", "items", "values"}
    inlined = {
        key: _inline_named_types(schema[key], named_types) for key in nested_keys
    }
    schema = {**schema, **inlined}
    if schema["type"] in ("record", "enum"):
        schema["name"] = schema["name"].rpartition(".")[2]
        named_types[schema["name"]] = schema
    return schema


STANDARD_REGISTRY = Registry(
    {
        topic: dict.fromkeys(ids, FEED_SCHEMAS[topic])
        for topic, ids in STANDARD_IDS.items()
    }
)
