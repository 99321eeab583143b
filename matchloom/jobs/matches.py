"""Batch jobs that rebuild per-match tables from the full envelope log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchloom.operators.documents import (
    filter_timeline_events,
    get_rejected_envelopes,
    validate_envelopes,
)
from matchloom.operators.feeds import build_archive_records
from matchloom.operators.gold import GOLD_LAYOUT, build_gold_series
from matchloom.operators.match_stats import enrich_participants
from matchloom.operators.pairing import pair_matches
from matchloom.operators.profiles import ITEMS_LAYOUT, SPIDER_LAYOUT, build_profile_rows
from matchloom.sources.outputs import DOCUMENTS_PER_GROUP, OutputTable

# Keep row groups small: the series for one match contain about 20,000 values.
_SERIES_PER_GROUP = 64


def quarantine_envelopes(envelopes: DataFrame, output: str) -> None:
    """Write envelopes that fail validation to `quarantine`, in full and with their rejection reason."""
    OutputTable(envelopes.sparkSession, f"{output}/quarantine").replace(
        get_rejected_envelopes(validate_envelopes(envelopes))
    )


def rebuild_archive(envelopes: DataFrame, output: str) -> None:
    """Write the filtered and enriched documents of every paired match to `archive`."""
    records = build_archive_records(
        enrich_participants(filter_timeline_events(pair_matches(envelopes)))
    )
    OutputTable(
        envelopes.sparkSession, f"{output}/archive", rows_per_group=DOCUMENTS_PER_GROUP
    ).replace(records)


def store_player_stats(envelopes: DataFrame, output: str) -> None:
    """Write each player's row of each match by month to `player_match_stats`, with every input of the profiles."""
    rows = build_profile_rows(pair_matches(envelopes, SPIDER_LAYOUT | ITEMS_LAYOUT))
    OutputTable(
        envelopes.sparkSession, f"{output}/player_match_stats", partition_by=["month"]
    ).replace(rows)


def store_gold_series(envelopes: DataFrame, output: str) -> None:
    """Write each match's per-second gold series, by slot and by team, to `gold`."""
    series = build_gold_series(pair_matches(envelopes, GOLD_LAYOUT))
    OutputTable(
        envelopes.sparkSession, f"{output}/gold", rows_per_group=_SERIES_PER_GROUP
    ).replace(series)
