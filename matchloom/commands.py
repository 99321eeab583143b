"""CLI job definitions, including each job's inputs and options."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from matchloom.functions.periods import parse_month
from matchloom.jobs import (
    catalog,
    downloads,
    files,
    matches,
    publish,
    recovery,
    refresh,
    repair,
    rollups,
)
from matchloom.sources.catalog_store import Catalog
from matchloom.sources.registry import FEED_SCHEMAS
from matchloom.streaming import aggregates, gate, pairing, topics
from matchloom.streaming import downloads as download_streams


def _month(text: str) -> str:
    try:
        parse_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


OPTIONS = {
    "lower_month": {
        "type": _month,
        "help": "downloads reach back to the end of this month, YYYYMM",
    },
    "include_lower_month": {
        "action": "store_true",
        "help": "download the lower month too",
    },
    "current_month": {
        "type": _month,
        "required": True,
        "help": "the month that is live, YYYY-MM",
    },
    "host": {"help": "the game service's domain, below the region"},
    "game_key": {"help": "the JSON key of the statistics in the game feed"},
    "max_wait_s": {
        "type": int,
        "help": "give a half up when the next one comes this many seconds later",
    },
    "within_s": {"type": int, "help": "the seconds in which a task must be delivered"},
    "evict_after_s": {
        "type": int,
        "help": "evict a waiting half once the log has moved on by this many seconds",
    },
    "now": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the current time in UTC, as 2025-03-15T08:00",
    },
    "grace_s": {
        "type": int,
        "help": "the seconds after which a taken task without an attempt counts as lost",
    },
    "buckets": {
        "type": int,
        "help": "the number of buckets of each table; by default one per shuffle partition",
    },
    "partitions": {"type": int, "help": "the number of partitions of each topic"},
    "compacted": {
        "nargs": "*",
        "help": "the topics that keep only each key's last message",
    },
    "periods": {"nargs": "+", "help": "rebuild only these months and seasons"},
    "target": {
        "help": "the JDBC address of the database to compare with and send the changes to"
    },
    "names": {
        "type": json.loads,
        "help": "a JSON object of the database's own names for tables and columns",
    },
    "feed": {
        "required": True,
        "choices": list(FEED_SCHEMAS),
        "help": "the feed whose schema the records have",
    },
    "strict": {
        "action": "store_true",
        "help": "fail instead of writing a catalogue that has faults",
    },
    "stores": {"nargs": "+", "help": "the folders of the result stores"},
}


@dataclass(frozen=True)
class Job:
    """A job's entry point, inputs (in argument order) and options. The first `streams` inputs are read as streams."""

    run: Callable[..., object]
    inputs: Sequence[str]
    streams: int = 0
    options: Sequence[str] = ()
    uses_registry: bool = False
    in_order: bool = False
    """Whether the result depends on log order, which file sources do not guarantee."""
    follows_stream: bool = False
    """Whether this is a batch job that uses a streaming job's output and checkpoint."""


JOBS = {
    "plan-backfill": Job(
        download_streams.plan_backfill,
        ["download_requests", "players", "match_listings"],
        streams=1,
        options=["lower_month", "include_lower_month"],
    ),
    "decode-topic": Job(download_streams.decode_topic, ["topic"], streams=1),
    "track-deliveries": Job(
        download_streams.track_deliveries,
        ["queue_tasks", "match_envelopes"],
        streams=2,
        options=["within_s"],
    ),
    "plan-gated-backfill": Job(
        download_streams.plan_gated_backfill,
        [
            "download_requests",
            "players",
            "match_listings",
            "download_statuses",
            "match_status",
        ],
        streams=1,
        options=["lower_month", "include_lower_month"],
    ),
    "gate-downloads": Job(
        gate.gate_downloads,
        [
            "download_requests",
            "download_statuses",
            "players",
            "match_listings",
            "match_status",
        ],
        streams=2,
        options=["lower_month", "include_lower_month"],
        in_order=True,
    ),
    "pair-matches": Job(
        pairing.log_pairs,
        ["match_envelopes"],
        streams=1,
        options=["max_wait_s", "evict_after_s"],
        in_order=True,
    ),
    "fan-out": Job(
        pairing.fan_out,
        ["match_envelopes"],
        streams=1,
        options=["game_key"],
        in_order=True,
    ),
    "repair-feeds": Job(
        repair.repair_late_halves,
        ["match_envelopes"],
        options=["game_key"],
        follows_stream=True,
    ),
    "hourly-files": Job(
        pairing.write_hourly_files, ["match_envelopes"], streams=1, in_order=True
    ),
    "live-user-stats": Job(
        pairing.keep_monthly_user_stats,
        ["match_envelopes", "players"],
        streams=1,
        in_order=True,
    ),
    "publish-topics": Job(
        topics.publish_topics,
        ["download_statuses", "match_envelopes"],
        streams=2,
        options=["partitions"],
        uses_registry=True,
        in_order=True,
    ),
    "check-frames": Job(
        topics.check_frames, ["wire_messages", "wire_schemas"], streams=1
    ),
    "replicate-topics": Job(
        topics.replicate_topics, ["wire_messages"], streams=1, options=["compacted"]
    ),
    "monthly-averages": Job(
        aggregates.keep_monthly_averages,
        ["player_events"],
        streams=1,
        options=["current_month"],
    ),
    "play-slices": Job(aggregates.keep_play_slices, ["player_events"], streams=1),
    "latest-status": Job(
        aggregates.keep_latest_status, ["download_statuses"], streams=1
    ),
    "fetch-health": Job(aggregates.watch_fetch_health, ["fetch_attempts"], streams=1),
    "queue-windows": Job(
        downloads.queue_windows,
        ["queue_tasks", "download_requests", "players"],
        options=["lower_month"],
    ),
    "plan-catch-up": Job(
        recovery.plan_catch_up,
        ["players", "queue_tasks", "fetch_attempts"],
        options=["now", "lower_month"],
    ),
    "recover-tasks": Job(
        recovery.recover_lost_tasks,
        ["queue_tasks", "fetch_attempts", "match_envelopes"],
        options=["now", "grace_s"],
    ),
    "write-manifest": Job(downloads.write_manifest, ["queue_tasks"], options=["host"]),
    "write-worklist": Job(
        downloads.write_worklist, ["queue_tasks", "fetch_attempts"], options=["host"]
    ),
    "close-downloads": Job(
        downloads.close_downloads,
        ["download_statuses", "queue_tasks", "fetch_attempts", "match_envelopes"],
    ),
    "publish-fetched": Job(
        downloads.publish_fetched, ["queue_tasks", "fetch_attempts"]
    ),
    "requests-to-statistics": Job(
        downloads.requests_to_statistics,
        ["download_requests", "players", "match_listings", "match_envelopes"],
        options=["lower_month"],
    ),
    "merge-calls": Job(
        catalog.merge_calls, ["catalog_calls", "match_status", "player_match"]
    ),
    "sync-catalog": Job(
        catalog.sync_catalog,
        ["match_envelopes", *Catalog._fields],
        options=["strict", "buckets"],
    ),
    "index-catalog": Job(catalog.index_catalog, Catalog._fields, options=["buckets"]),
    "answer-reads": Job(
        catalog.answer_reads, ["catalog_calls", "match_status", "player_match"]
    ),
    "export-catalog": Job(
        catalog.export_catalog,
        ["catalog_calls", "match_envelopes", *Catalog._fields],
        options=["names", "target"],
    ),
    "quarantine": Job(matches.quarantine_envelopes, ["match_envelopes"]),
    "rebuild-archive": Job(matches.rebuild_archive, ["match_envelopes"]),
    "store-player-stats": Job(matches.store_player_stats, ["match_envelopes"]),
    "roll-up-stored": Job(
        rollups.roll_up_stored,
        ["player_rows", "players", "seasons"],
        options=["periods"],
    ),
    "store-gold-series": Job(matches.store_gold_series, ["match_envelopes"]),
    "refresh-user-stats": Job(
        refresh.refresh_monthly_stats, ["match_envelopes", "players"]
    ),
    "publish-player-stats": Job(
        publish.publish_player_stats, ["match_envelopes", "players"], options=["stores"]
    ),
    "publish-match-stats": Job(publish.publish_match_stats, ["match_envelopes"]),
    "publish-club-stats": Job(publish.publish_club_stats, ["match_envelopes"]),
    "publish-sketches": Job(publish.publish_player_sketches, ["player_events"]),
    "publish-statuses": Job(publish.publish_statuses, ["download_statuses"]),
    "publish-feeds": Job(
        publish.publish_feeds,
        ["download_requests", "download_statuses", "match_envelopes", "players"],
        uses_registry=True,
    ),
    "load-rosters": Job(files.load_rosters, ["roster"]),
    "export-envelopes": Job(files.export_log, ["match_envelopes"]),
    "load-feed": Job(files.load_feed, ["roster"], options=["feed"], uses_registry=True),
    "export-feed": Job(
        files.export_feed, ["topic"], options=["feed"], uses_registry=True
    ),
    "split-dump": Job(files.split_dump, ["dump"]),
    "recover-dump": Job(files.recover_dump, ["dump"]),
}
