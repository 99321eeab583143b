"""Builders for small test tables and match documents. All names and IDs are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchloom.domain import POSITIONS, RESULT, TIMELINE
from matchloom.sources.schemas import TABLE_SCHEMAS

USER = "00000000-0000-4000-8000-000000000001"
MATCH = "KR_0000000001"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_seconds(iso_timestamp):
    """Convert an ISO timestamp in UTC to epoch seconds."""
    return int(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc).timestamp()
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns),
    )


def table(spark, table_name, rows):
    """Build a DataFrame from dicts using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def add_file(data_dir, table_name, rows):
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir, table_name):
    """Read a table in `data_dir` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def participant(slot, **fields):
    """Build a participant for a slot, with default values that `fields` can override."""
    return {
        "slot": slot,
        "puuid": f"p{slot}",
        "teamId": 100 if slot <= 5 else 200,
        "position": POSITIONS[(slot - 1) % 5],
        "championId": slot,
        "kills": 2,
        "deaths": 1,
        "assists": 3,
        "damageDealt": 600,
        "damageDealtToBuildings": 50,
        "damageDealtToEliteMonsters": 40,
        "goldEarned": 400,
        "goldSpent": 300,
        "minionsKilled": 100,
        "level": 12,
        "legendaryItems": 1,
        "visionScore": 20,
        "minionsConceded": 5,
        "secondsDead": 120,
        "itemIds": [1, 2, 0],
        **fields,
    }


def result(overrides_for_slot=lambda slot: {}, **fields):
    """Build a match result won by team 100. `overrides_for_slot` returns the participant fields to override."""
    return {
        "gameStart": to_epoch_seconds("2024-10-02T09:00"),
        "durationS": 1200,
        "queueId": 420,
        "winningTeam": 100,
        "participants": [
            participant(slot, **overrides_for_slot(slot)) for slot in range(1, 11)
        ],
        **fields,
    }


def timeline(frames=None, events=()):
    """Build a timeline from `events` and `frames`, a dict that maps a time in seconds to ten gold values."""
    frames = frames or {0: [500] * 10}
    return {
        "frames": [{"t": t, "gold": gold} for t, gold in frames.items()],
        "events": list(events),
    }


def envelope(offset, document, match_id=MATCH, **overrides):
    """Build an envelope for a result, a timeline or a raw payload."""
    is_raw = not isinstance(document, dict)
    return {
        "log_offset": offset,
        "match_id": match_id,
        "obtained_at": to_epoch_seconds("2024-10-02T09:30"),
        "user_id": USER,
        "puuid": "p1",
        "data_type": RESULT if is_raw or "participants" in document else TIMELINE,
        "payload": document if is_raw else json.dumps(document),
        **overrides,
    }


def make_envelopes(results):
    """Build a result envelope and a timeline envelope for each match result."""
    return [
        envelope(2 * match_index + half_index, document, f"KR_{match_index:010}")
        for match_index, match_result in enumerate(results)
        for half_index, document in enumerate((match_result, timeline()))
    ]
