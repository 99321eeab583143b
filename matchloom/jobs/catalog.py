"""Batch jobs that update the catalog. They write a new version without modifying their input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import union_all
from matchloom.operators.catalog import (
    APPLIED_OUTCOMES,
    MUTATING_CALLS,
    ROSTER_LAYOUT,
    apply_calls,
    extract_rosters,
    find_integrity_violations,
    lookup_rosters,
    lookup_statuses,
    upsert_rosters,
    compute_net_changes,
    replay_calls,
)
from matchloom.operators.pairing import pair_matches
from matchloom.session import cached, materialize, run_concurrently
from matchloom.sources.catalog_store import (
    Catalog,
    Changes,
    Names,
    read_catalog_jdbc,
    store_catalog,
    write_changes_jdbc,
)
from matchloom.sources.outputs import OutputTable

_MAX_ERRORS_SHOWN = 5


class CatalogIntegrityError(ValueError):
    """Raised when a catalog has a duplicate key or a link that references a missing match or player."""


def merge_calls(
    calls: DataFrame, match_status: DataFrame, player_match: DataFrame, output: str
) -> None:
    """Apply insert, mark and delete calls, writing the updated `match_status` and the unapplied calls to `refused`.

    The job is idempotent: each run starts from the input catalog and overwrites its outputs. Inserts of existing ids
    and deletes of matches with players are rejected, which preserves key uniqueness and referential integrity.
    """
    spark = calls.sparkSession
    mutations_df = calls.filter(F.col("call_type").isin(*MUTATING_CALLS))
    with cached(replay_calls(mutations_df, match_status, player_match)) as outcomes_df:
        rejected_df = outcomes_df.filter(
            ~F.col("outcome").isin(*APPLIED_OUTCOMES)
        ).selectExpr("call_id", "call_type", "match_id", "outcome AS reason")
        run_concurrently(
            spark,
            lambda: OutputTable(spark, f"{output}/match_status").replace(
                apply_calls(match_status, outcomes_df)
            ),
            lambda: OutputTable(spark, f"{output}/refused").replace(rejected_df),
        )


def sync_catalog(
    envelopes: DataFrame,
    match_status: DataFrame,
    players: DataFrame,
    player_match: DataFrame,
    output: str,
    strict: bool = False,
    buckets: int | None = None,
) -> None:
    """Upsert downloaded matches and their players into the catalog and write its three bucketed tables.

    The result is checked for duplicate keys and orphaned links, which can only originate in the input. Violations are
    written to `faults`. With `strict`, any violation raises `CatalogIntegrityError` before the catalog is written.
    """
    spark = envelopes.sparkSession
    with cached(extract_rosters(pair_matches(envelopes, ROSTER_LAYOUT))) as rosters_df:
        merged_catalog = upsert_rosters(
            Catalog(match_status, players, player_match), rosters_df
        )
        violations_table = OutputTable(spark, f"{output}/faults")
        violations_table.replace(find_integrity_violations(merged_catalog))
        if strict and (violations := violations_table.read().take(_MAX_ERRORS_SHOWN)):
            raise CatalogIntegrityError(
                "; ".join(f"{row.fault}: {row.key}" for row in violations)
            )
        store_catalog(merged_catalog, output, buckets)


def index_catalog(
    match_status: DataFrame,
    players: DataFrame,
    player_match: DataFrame,
    output: str,
    buckets: int | None = None,
) -> None:
    """Write the catalog unchanged, bucketed by key for downstream lookups."""
    store_catalog(Catalog(match_status, players, player_match), output, buckets)


def answer_reads(
    calls: DataFrame, match_status: DataFrame, player_match: DataFrame, output: str
) -> None:
    """Run all status and roster lookups against the current catalog and write the results to `answers`."""
    statuses_df = lookup_statuses(calls, match_status).withColumn(
        "call_type", F.lit("lookup")
    )
    rosters_df = lookup_rosters(calls, match_status, player_match).withColumn(
        "call_type", F.lit("players")
    )
    OutputTable(calls.sparkSession, f"{output}/answers").replace(
        union_all(statuses_df, rosters_df)
    )


def export_catalog(
    calls: DataFrame,
    envelopes: DataFrame,
    match_status: DataFrame,
    players: DataFrame,
    player_match: DataFrame,
    output: str,
    names: Names | None = None,
    target: Catalog | str | None = None,
) -> Changes:
    """Apply the calls, upsert the downloaded matches, and write only the net changes to `<table>/<action>`.

    Changes are computed against `target`, which may be another catalog or a JDBC URL and defaults to the input tables.
    For a JDBC URL, they are also applied to that database. Returns the written changes, with new links ordered after
    the matches and players they reference.
    """
    spark, input_catalog, names = (
        calls.sparkSession,
        Catalog(match_status, players, player_match),
        dict(names or {}),
    )
    target_catalog = (
        read_catalog_jdbc(spark, target, names)
        if isinstance(target, str)
        else target or input_catalog
    )
    outcomes_df = replay_calls(
        calls.filter(F.col("call_type").isin(*MUTATING_CALLS)),
        match_status,
        player_match,
    )
    with cached(extract_rosters(pair_matches(envelopes, ROSTER_LAYOUT))) as rosters_df:
        merged_catalog = upsert_rosters(
            input_catalog._replace(match_status=apply_calls(match_status, outcomes_df)),
            rosters_df,
        )
        changes = compute_net_changes(
            target_catalog,
            merged_catalog._replace(
                match_status=materialize(merged_catalog.match_status)
            ),
        )
        renamed_changes = {
            (names.get(table, table), action): df
            for (table, action), df in changes.items()
        }
        tables = {
            key: OutputTable(spark, "/".join([output, *key])) for key in renamed_changes
        }
        writes = (
            partial(tables[key].replace, df.withColumnsRenamed(names))
            for key, df in renamed_changes.items()
        )
        run_concurrently(spark, *writes)
    written_changes = {key: table.read() for key, table in tables.items()}
    if isinstance(target, str):
        write_changes_jdbc(written_changes, target)
    return written_changes
