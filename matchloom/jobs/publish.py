"""Batch jobs that publish statistics and statuses for consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from matchloom.analytics.estimates import player_sketches
from matchloom.functions.columns import union_all
from matchloom.operators.documents import filter_timeline_events
from matchloom.operators.feeds import (
    build_club_records,
    build_match_records,
    build_player_records,
)
from matchloom.operators.match_stats import (
    TEAM_LAYOUT,
    enrich_participants,
    build_team_rows,
)
from matchloom.operators.messages import encode_statuses, validate_statuses
from matchloom.operators.pairing import pair_matches
from matchloom.operators.profiles import (
    ITEMS_LAYOUT,
    SPIDER_KEYS,
    SPIDER_LAYOUT,
    build_club_profiles,
    build_profile_rows,
)
from matchloom.operators.wire import (
    encode_feed,
    build_log_feeds,
    build_statistics_feeds,
)
from matchloom.session import cached, materialize, run_concurrently, unsorted_writes
from matchloom.sources.keyed import KeyedTable
from matchloom.sources.outputs import MESSAGES_PER_GROUP, OutputTable
from matchloom.sources.registry import STANDARD_REGISTRY, Registry


def publish_player_stats(
    envelopes: DataFrame, players: DataFrame, output: str, stores: Sequence[str] = ()
) -> None:
    """Write users' Global and SpiderGraph records to `feed`, then sync each result store with it.

    The stores default to `primary` and `replica` in the output directory. Only changed buckets are written.
    """
    spark = envelopes.sparkSession
    feed = OutputTable(spark, f"{output}/feed")
    with cached(
        build_profile_rows(pair_matches(envelopes, SPIDER_LAYOUT | ITEMS_LAYOUT))
    ) as rows:
        feed.replace(build_player_records(rows, players))
    paths = stores or (f"{output}/primary", f"{output}/replica")
    tables = [
        KeyedTable(spark, path, ["kind", *SPIDER_KEYS], bucket_by=["period"])
        for path in paths
    ]
    run_concurrently(spark, *(partial(table.sync, feed.read()) for table in tables))


def publish_match_stats(envelopes: DataFrame, output: str) -> None:
    """Write a Summary and a Contribution record for every match to `feed`."""
    OutputTable(envelopes.sparkSession, f"{output}/feed").replace(
        build_match_records(pair_matches(envelopes, TEAM_LAYOUT))
    )


def publish_club_stats(envelopes: DataFrame, output: str) -> None:
    """Upsert monthly and seasonal club profiles into `profiles`, keyed by club and period."""
    records = build_club_records(
        build_club_profiles(build_team_rows(pair_matches(envelopes, TEAM_LAYOUT)))
    )
    with cached(records):
        KeyedTable(
            envelopes.sparkSession,
            f"{output}/profiles",
            ["teamId", "period"],
            ["period"],
        ).sync(records)


def publish_player_sketches(events: DataFrame, output: str) -> None:
    """Write a mergeable sketch of each champion's players per month to `sketches`."""
    OutputTable(events.sparkSession, f"{output}/sketches").replace(
        player_sketches(events)
    )


def publish_statuses(statuses: DataFrame, output: str) -> None:
    """Write valid status records to `messages` as framed JSON keyed by user, and invalid ones to `rejected`."""
    spark = statuses.sparkSession
    validated = validate_statuses(statuses)
    run_concurrently(
        spark,
        lambda: OutputTable(spark, f"{output}/messages").replace(
            encode_statuses(validated.filter("reason IS NULL"))
        ),
        lambda: OutputTable(spark, f"{output}/rejected").replace(
            validated.filter("reason IS NOT NULL")
        ),
    )


def publish_feeds(
    requests: DataFrame,
    statuses: DataFrame,
    envelopes: DataFrame,
    players: DataFrame,
    output: str,
    registry: Registry = STANDARD_REGISTRY,
) -> None:
    """Write all ten feeds as framed `messages` partitioned by topic. Records matching no schema go to a dead-letter topic."""
    enriched = materialize(
        enrich_participants(filter_timeline_events(pair_matches(envelopes)))
    )
    feeds = {
        **build_log_feeds(requests, statuses, envelopes),
        **build_statistics_feeds(enriched, players),
    }
    messages = union_all(
        *(encode_feed(records, topic, registry) for topic, records in feeds.items())
    )
    table_options = {"partition_by": ["topic"], "rows_per_group": MESSAGES_PER_GROUP}
    # Each task processes one feed, so it writes to at most two topics: the feed's topic and the dead-letter topic.
    with unsorted_writes(envelopes.sparkSession, 2):
        OutputTable(
            envelopes.sparkSession, f"{output}/messages", **table_options
        ).replace(messages)
