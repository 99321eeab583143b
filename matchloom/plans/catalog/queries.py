"""Queries that process catalog calls and sync the catalog with downloaded matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.jobs.catalog import (
    answer_reads,
    export_catalog,
    index_catalog,
    merge_calls,
    sync_catalog,
)
from matchloom.operators import catalog
from matchloom.operators.backfill import new_fetch_tasks
from matchloom.plans.common import read_halves
from matchloom.session import new_scratch_path
from matchloom.sources.catalog_store import load_catalog, read_catalog
from matchloom.sources.inputs import read_table, read_tables
from matchloom.sources.outputs import read_output


def match_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each status lookup against the current catalog snapshot."""
    return catalog.lookup_statuses(
        *read_tables(spark, data_dir, "catalog_calls", "match_status")
    )


def match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the roster of each requested match in the current catalog snapshot."""
    return catalog.lookup_rosters(
        *read_tables(spark, data_dir, "catalog_calls", "match_status", "player_match")
    )


def catalog_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay catalog calls in order and return each call's outcome."""
    outcomes = catalog.replay_calls(
        *read_tables(spark, data_dir, "catalog_calls", "match_status", "player_match")
    )
    return outcomes.drop("match_id")


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with discrepancies between the catalog and the downloaded documents."""
    documents = read_halves(spark, data_dir, catalog.ROSTER_LAYOUT)
    return catalog.reconcile(
        *read_tables(spark, data_dir, "match_status", "player_match"), documents
    )


def catalog_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, status updates and deletes to the catalog and return the merged `match_status` table."""
    output = new_scratch_path(spark, "catalog-merge")
    merge_calls(
        *read_tables(spark, data_dir, "catalog_calls", "match_status", "player_match"),
        output,
    )
    return read_output(spark, f"{output}/match_status")


def catalog_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert downloaded matches into the three catalog tables and summarize the changes per match."""
    output = new_scratch_path(spark, "catalog-sync")
    initial_catalog = read_catalog(spark, data_dir)
    sync_catalog(
        read_table(spark, data_dir, "match_envelopes"), *initial_catalog, output
    )
    return catalog.summarize_catalog_changes(
        initial_catalog, load_catalog(spark, output)
    )


def keyed_catalog_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as bucketed tables, run all lookups without shuffling it, and return the responses."""
    output = new_scratch_path(spark, "catalog-reads")
    index_catalog(*read_catalog(spark, data_dir), output)
    bucketed_catalog = load_catalog(spark, output)
    answer_reads(
        read_table(spark, data_dir, "catalog_calls"),
        bucketed_catalog.match_status,
        bucketed_catalog.player_match,
        output,
    )
    responses = read_output(spark, f"{output}/answers")
    return responses.select(
        "call_id", "call_type", "match_id", "outcome", "status", "puuids"
    )


def fetch_tasks_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the bucketed catalog with the downloads and return fetch tasks for matches that are still missing."""
    output = new_scratch_path(spark, "catalog-tasks")
    envelopes, listings = read_tables(
        spark, data_dir, "match_envelopes", "match_listings"
    )
    sync_catalog(envelopes, *read_catalog(spark, data_dir), output)
    synced_catalog = load_catalog(spark, output)
    return new_fetch_tasks(
        listings, synced_catalog.players, synced_catalog.match_status
    )


def catalog_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export net catalog changes in the catalog service's format and return one row per change."""
    logs = read_tables(spark, data_dir, "catalog_calls", "match_envelopes")
    exports = export_catalog(
        *logs, *read_catalog(spark, data_dir), new_scratch_path(spark, "catalog-export")
    )
    changes = [
        df.select("*", *aliased(table_name=F.lit(table), action=F.lit(action)))
        for (table, action), df in exports.items()
    ]
    key_columns = ["match_id", "puuid"]
    return (
        union_all(*changes)
        .fillna("", key_columns)
        .select("table_name", *key_columns, "action", "status")
    )
