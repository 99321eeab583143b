"""Queries that convert download requests into listing windows and fetch tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from matchloom.domain import LISTING_QUEUE
from matchloom.functions.columns import aliased, union_all
from matchloom.functions.identifiers import queue_of
from matchloom.jobs.downloads import queue_windows, requests_to_statistics
from matchloom.jobs.recovery import plan_catch_up
from matchloom.operators import backfill
from matchloom.operators.accounts import get_registered_accounts
from matchloom.plans.common import AS_OF, NOW, fresh_run, read_halves
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table, read_tables, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.downloads import plan_backfill, plan_gated_backfill
from matchloom.streaming.gate import gate_downloads


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each download request to a regional queue and parse its player name and tag."""
    routed = backfill.route_requests(read_table(spark, data_dir, "download_requests"))
    return routed.select(
        "log_offset", "region", "queue", "tag_valid", "game_name", "tag_line"
    )


def request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's game account and initial download status."""
    resolved = backfill.resolve_requests(
        *read_tables(spark, data_dir, "download_requests", "players")
    )
    return resolved.select(
        "log_offset", "user_id", "puuid", "resolved_by", "status", "failure_reason"
    )


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full backfill with one listing window per registered account and month."""
    account_ranges = backfill.with_month_range(
        get_registered_accounts(read_table(spark, data_dir, "players")),
        f"DATE '{AS_OF}'",
    )
    return backfill.month_windows(account_ranges).select(
        "puuid", "month", "user_id", "start_ts", "end_ts"
    )


def window_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranked matches in each queued listing window, whether planned or manual."""
    tasks, listings = read_tables(spark, data_dir, "queue_tasks", "match_listings")
    listing_tasks = tasks.filter(F.col("queue_name") == LISTING_QUEUE)
    windows = listing_tasks.select("task_id", "user_id", "puuid", "start_ts", "end_ts")
    return backfill.list_matches(windows, listings).select(
        "task_id", "match_id", "user_id", "puuid", "game_start"
    )


def new_fetch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fetch tasks for registered accounts' matches that are missing from the catalog."""
    return backfill.new_fetch_tasks(
        *read_tables(spark, data_dir, "match_listings", "players", "match_status")
    )


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fully downloaded, partially downloaded and missing ranked matches per user and month."""
    listings, players = read_tables(spark, data_dir, "match_listings", "players")
    return backfill.backfill_coverage(listings, players, read_halves(spark, data_dir))


def backfill_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream download requests through the backfill planner and return the resulting fetch tasks."""
    run = fresh_run(spark, "backfill")
    players, listings = read_tables(spark, data_dir, "players", "match_listings")
    plan_backfill(
        stream_table(spark, data_dir, "download_requests"), players, listings, run
    )
    return read_output(spark, f"{run.output}/tasks").drop("region")


def gated_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill, skipping blocked requests and cataloged matches, and summarize the output per request."""
    run = fresh_run(spark, "gated-backfill")
    tables = read_tables(
        spark,
        data_dir,
        "players",
        "match_listings",
        "download_statuses",
        "match_status",
    )
    plan_gated_backfill(
        stream_table(spark, data_dir, "download_requests"), *tables, run
    )
    columns_by_table = {
        "blocked": ["log_offset AS request_offset", "'blocked' AS outcome"],
        "statuses": [
            "request_offset",
            "puuid",
            "IF(status = 'FAILED', 'not_found', 'planned') AS outcome",
        ],
        "known": ["request_offset", "true AS known"],
        "tasks": ["request_offset", "match_id"],
    }
    return _group_by_request(spark, run.output, columns_by_table).agg(
        *aliased(
            outcome="max(outcome)",
            puuid="max(puuid)",
            known="count(known)",
            tasks="count(match_id)",
        ),
        *aliased(match_ids="sort_array(collect_set(match_id))"),
    )


def live_download_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and statuses, allowing one active download per user, and return each request's outcome."""
    run = fresh_run(spark, "gate")
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("download_requests", "download_statuses")
    ]
    gate_downloads(
        *streams,
        *read_tables(spark, data_dir, "players", "match_listings", "match_status"),
        run,
    )
    columns_by_table = {
        "blocked": [
            "log_offset AS request_offset",
            "user_id",
            "'blocked' AS outcome",
            "blocked_by",
        ],
        "statuses": [
            "request_offset",
            "user_id",
            "IF(status = 'FAILED', 'not_found', 'planned') AS outcome",
        ],
        "closed": ["opened_by AS request_offset", "closed_by"],
        "tasks": ["request_offset", "match_id"],
    }
    agg_exprs = {
        name: f"max({name})"
        for name in ("user_id", "outcome", "blocked_by", "closed_by")
    }
    return _group_by_request(spark, run.output, columns_by_table).agg(
        *aliased(**agg_exprs, tasks="count(match_id)")
    )


def catch_up_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue listing windows to fill gaps in registered accounts' coverage and return the new windows."""
    output = new_scratch_path(spark, "catch-up")
    plan_catch_up(
        *read_tables(spark, data_dir, "players", "queue_tasks", "fetch_attempts"),
        output,
        NOW,
    )
    queue = queue_of("region", LISTING_QUEUE).alias("queue")
    return read_output(spark, f"{output}/added").select(
        "puuid", "start_ts", "end_ts", "user_id", queue
    )


def manual_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add valid manual windows to the planned windows and return the resulting listing queues."""
    output = new_scratch_path(spark, "windows")
    queue_windows(
        *read_tables(spark, data_dir, "queue_tasks", "download_requests", "players"),
        output,
    )
    return read_output(spark, f"{output}/windows")


def request_to_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run planning, pairing and aggregation in batch and return the statistics for each requested account."""
    output = new_scratch_path(spark, "statistics")
    tables = read_tables(
        spark,
        data_dir,
        "download_requests",
        "players",
        "match_listings",
        "match_envelopes",
    )
    requests_to_statistics(*tables, output)
    return read_output(spark, f"{output}/statistics")


def _group_by_request(
    spark: SparkSession, output: str, written: dict[str, list[str]]
) -> GroupedData:
    """Union output tables and group by request offset. `written` maps each table name to its select expressions."""
    combined = union_all(
        *(
            read_output(spark, f"{output}/{table}").selectExpr(*exprs)
            for table, exprs in written.items()
        )
    )
    return combined.groupBy(*aliased(log_offset="request_offset"))
