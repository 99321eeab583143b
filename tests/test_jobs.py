"""Tests for batch job side outputs, idempotency and crash recovery."""

from pathlib import Path

import pytest

from matchloom.jobs import catalog, downloads, files, publish
from matchloom.jobs.refresh import refresh_monthly_stats
from matchloom.operators.catalog import find_integrity_violations
from matchloom.plans.index import load_sql_statements
from matchloom.sources.catalog_store import (
    Catalog,
    load_catalog,
    read_catalog,
    store_catalog,
)
from matchloom.sources.inputs import read_table, read_tables
from matchloom.sources.outputs import OutputTable, read_output
from tests.builders import USER, envelope, to_epoch_seconds, result, table, timeline
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

STATEMENTS = load_sql_statements()


def test_fetched_documents_are_published_and_audited_exactly_once(
    spark, odd_dir, output, crash_after
):
    tasks_df, attempts_df = read_tables(spark, odd_dir, "queue_tasks", "fetch_attempts")
    with crash_after(2):
        downloads.publish_fetched(
            tasks_df, attempts_df.filter("task_id > 2000000"), output
        )
    for _ in range(2):
        downloads.publish_fetched(tasks_df, attempts_df, output)
    for name in ("envelopes", "audit"):
        log_df = read_output(spark, f"{output}/{name}").drop("log_offset")
        assert_matches_sql(log_df, STATEMENTS["match_fetch_job"], odd_dir)
    first_batch, second_batch = (
        OutputTable(spark, f"{output}/envelopes").read_batch(batch_id).collect()
        for batch_id in (0, 1)
    )
    assert max(row.log_offset for row in first_batch) < min(
        row.log_offset for row in second_batch
    )
    misses = read_output(spark, f"{output}/misses").collect()
    published_count = read_output(spark, f"{output}/envelopes").count()
    assert (
        len(misses) + published_count == tasks_df.filter("queue_name = 'match'").count()
    )
    reasons = {row.reason for row in misses}
    assert {
        "bad_puuid",
        "not_attempted",
        "transport_error",
        "error_status",
        "bad_body",
    } <= reasons


def test_queue_windows_rejects_invalid_manual_tasks(spark, odd_dir, output):
    downloads.queue_windows(
        *read_tables(spark, odd_dir, "queue_tasks", "download_requests", "players"),
        output,
    )
    invalid_sql = f"""SELECT task_id, reason FROM ({STATEMENTS["task_validation"]}) JOIN queue_tasks USING (task_id, origin)
                 WHERE origin = 'manual' AND queue_name = 'matchIds'"""
    assert_matches_sql(
        read_output(spark, f"{output}/refused").select("task_id", "reason"),
        invalid_sql,
        odd_dir,
    )
    assert Path(output, "windows", "batch=0", "queue=europe-matchIds").is_dir()


def test_end_to_end_pipeline_overwrites_outputs_on_rerun(spark, odd_dir, output):
    inputs = read_tables(
        spark,
        odd_dir,
        "download_requests",
        "players",
        "match_listings",
        "match_envelopes",
    )
    for _ in range(2):
        downloads.requests_to_statistics(*inputs, output)
    assert_matches_sql(
        read_output(spark, f"{output}/statistics"),
        STATEMENTS["request_to_statistics_job"],
        odd_dir,
    )
    assert read_output(spark, f"{output}/statuses").count() == inputs[0].count()
    missing_sql = f"""SELECT DISTINCT user_id, puuid, match_id FROM ({STATEMENTS["backfill_plan_job"]})
                  ANTI JOIN ({STATEMENTS["pair_latest"]}) USING (match_id)"""
    assert_matches_sql(
        read_output(spark, f"{output}/missing").select("user_id", "puuid", "match_id"),
        missing_sql,
        odd_dir,
    )


def test_merge_calls_is_idempotent_after_crash(spark, odd_dir, output, crash_after):
    inputs = read_tables(
        spark, odd_dir, "catalog_calls", "match_status", "player_match"
    )
    with crash_after(1):
        catalog.merge_calls(*inputs, output)
    catalog.merge_calls(*inputs, output)
    assert_matches_sql(
        read_output(spark, f"{output}/match_status"),
        STATEMENTS["catalog_merge_job"],
        odd_dir,
    )
    rejected_sql = f"""SELECT call_id, outcome AS reason FROM ({STATEMENTS["catalog_call_outcomes"]})
                  WHERE call_type NOT IN ('lookup', 'players') AND outcome NOT IN ('inserted', 'updated', 'deleted')"""
    assert_matches_sql(
        read_output(spark, f"{output}/refused").select("call_id", "reason"),
        rejected_sql,
        odd_dir,
    )


def test_sync_catalog_is_idempotent(spark, odd_dir, output):
    envelopes_df = read_table(spark, odd_dir, "match_envelopes")
    catalog.sync_catalog(envelopes_df, *read_catalog(spark, odd_dir), output)
    synced_catalog = load_catalog(spark, output)
    catalog.sync_catalog(envelopes_df, *synced_catalog, output)
    for before_df, after_df in zip(synced_catalog, load_catalog(spark, output)):
        assert_same_rows(after_df.collect(), before_df.collect())
    assert read_output(spark, f"{output}/faults").isEmpty()
    new_players_df = synced_catalog.players.join(
        read_table(spark, odd_dir, "players"), "puuid", "left_anti"
    )
    assert {row[1:] for row in new_players_df.collect()} == {(None, None, False, None)}


def test_strict_sync_reports_integrity_violations_without_writing_catalog(
    spark, output
):
    invalid_catalog = Catalog(
        table(spark, "match_status", [{"match_id": "m"}] * 2),
        table(spark, "players", [{"puuid": "p"}] * 2),
        table(spark, "player_match", [{"match_id": "x", "puuid": "y"}] * 2),
    )
    with pytest.raises(catalog.CatalogIntegrityError, match="missing_player: y"):
        catalog.sync_catalog(
            table(spark, "match_envelopes", []), *invalid_catalog, output, strict=True
        )
    violations = {
        row.fault for row in find_integrity_violations(invalid_catalog).collect()
    }
    assert violations == {
        "repeated_match",
        "repeated_player",
        "repeated_link",
        "missing_match",
        "missing_player",
    }
    # The merge deduplicates links but leaves the other violations unchanged.
    assert {
        row.fault for row in read_output(spark, f"{output}/faults").collect()
    } == violations - {"repeated_link"}
    with pytest.raises(FileNotFoundError):
        load_catalog(spark, output)


def test_load_catalog_ignores_partial_writes(
    spark, odd_dir, empty_dir, output, crash_after
):
    store_catalog(read_catalog(spark, empty_dir), output)
    with crash_after(2):
        store_catalog(read_catalog(spark, odd_dir), output)
    assert all(df.isEmpty() for df in load_catalog(spark, output))


def test_primary_and_replica_converge_after_crash_without_extra_batches(
    spark, odd_dir, output, crash_after
):
    inputs = read_tables(spark, odd_dir, "match_envelopes", "players")
    with crash_after(2):
        publish.publish_player_stats(*inputs, output)
    publish.publish_player_stats(*inputs, output)
    primary, replica = (
        OutputTable(spark, f"{output}/{name}") for name in ("primary", "replica")
    )
    assert primary.batches() == replica.batches() == [0]
    assert sorted(primary.read().toJSON().collect()) == sorted(
        replica.read().toJSON().collect()
    )
    assert primary.read().count() == len(
        run_sql(STATEMENTS["player_stats_publish_job"], odd_dir)[1]
    )


def test_club_profiles_reflect_corrected_result(spark, output):
    envelopes = [
        envelope(1, result(team100Id="misspelt")),
        envelope(2, timeline()),
        envelope(3, result(team100Id="right")),
    ]
    for envelope_count in (2, 3):
        publish.publish_club_stats(
            table(spark, "match_envelopes", envelopes[:envelope_count]), output
        )
    profiles_df = read_output(spark, f"{output}/profiles").select(
        "teamId", "period", "matches"
    )
    assert_same_rows(
        profiles_df.collect(), [("right", "2024-10", 1), ("right", "2024-S3", 1)]
    )


def test_export_log_round_trips_and_appends_only_newer_records(spark, odd_dir, output):
    log_df = read_table(spark, odd_dir, "match_envelopes")
    for snapshot_df in (
        log_df.limit(0),
        log_df.filter("log_offset < 2000000"),
        log_df,
        log_df,
    ):
        files.export_log(snapshot_df, output)
    assert_same_rows(read_output(spark, f"{output}/export").collect(), log_df.collect())


def test_refresh_completes_pairs_applies_corrections_and_ignores_replays(
    spark, output, crash_after
):
    players_df = table(
        spark, "players", [{"puuid": "p1", "user_id": USER, "registered": True}]
    )
    original = envelope(1, result())
    corrected = envelope(
        3, result(gameStart=to_epoch_seconds("2024-09-30T23:59:59"), winningTeam=200)
    )

    def refresh(*envelopes):
        refresh_monthly_stats(
            table(spark, "match_envelopes", envelopes), players_df, output
        )
        return [row[1:] for row in read_output(spark, f"{output}/stats").collect()]

    assert refresh(original) == []
    assert refresh(envelope(2, timeline())) == [("2024-10", 1, 1, 2, 1, 3)]
    with crash_after(1):
        refresh(corrected)
    assert refresh(original) == [("2024-09", 1, 0, 2, 1, 3)]
    assert refresh(corrected) == [("2024-09", 1, 0, 2, 1, 3)]
    assert OutputTable(spark, f"{output}/stats").read_batch(4).isEmpty()
